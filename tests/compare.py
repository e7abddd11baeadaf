"""Helpers comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["fuel_readings", "fuel_halfhourly", "site_output", "site_register", "weather_responses"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    try:
        if v is None or pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]

    def key(row):
        return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)
    return sorted(rows, key=key)


def _date_like(v):
    import datetime as dt
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def assert_same_rows(expected: pd.DataFrame, actual: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats equal to a relative tolerance."""
    assert list(expected.columns) == list(actual.columns), (list(expected.columns), list(actual.columns))
    assert len(expected) == len(actual), (len(expected), len(actual))
    for i, (e, a) in enumerate(zip(_rows(expected), _rows(actual))):
        for c, x, y in zip(expected.columns, e, a):
            if x is None or y is None:
                assert x is None and y is None, (i, c, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (i, c, x, y)
            else:
                assert _date_like(x) == _date_like(y), (i, c, x, y)
