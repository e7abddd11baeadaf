"""Forecast skill against a brute-force pairing of forecast and observed hours (made-up weather)."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampNTZType

from gridspark.operators import reports

FORECAST = StructType([
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("requested_at", TimestampNTZType()), StructField("time", TimestampNTZType()),
    StructField("windSpeed", DoubleType()),
])
HISTORY = StructType([
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("time", TimestampNTZType()), StructField("windSpeed", DoubleType()),
])
POINTS = [(56.1, -2.5), (57.3, -1.48316)]
START = dt.datetime(2024, 6, 1)


def brute_force(forecast, history):
    observed = defaultdict(list)
    for lat, lon, time, speed in history:
        if speed is not None:
            observed[(lat, lon, time)].append(speed)
    errors = defaultdict(list)
    for lat, lon, requested, time, speed in forecast:
        key = (lat, lon, time)
        if speed is None or requested is None or key not in observed:
            continue
        lead = math.floor((time - requested).total_seconds() / 3600)
        errors[(lat, lon, lead)].append(speed - sum(observed[key]) / len(observed[key]))
    out = []
    for key in sorted(errors):
        e = errors[key]
        out.append((*key, len(e), sum(e) / len(e), sum(abs(x) for x in e) / len(e),
                    math.sqrt(sum(x * x for x in e) / len(e))))
    return out


def skill(spark, forecast, history):
    df = reports.forecast_skill(spark.createDataFrame(forecast, FORECAST), spark.createDataFrame(history, HISTORY))
    assert df.columns == ["latitude", "longitude", "lead_hours", "pairs", "mean_error", "mean_absolute_error", "rmse"]
    return [tuple(r) for r in df.collect()]


def assert_same(got, want):
    assert [g[:4] for g in got] == [w[:4] for w in want]
    for g, w in zip(got, want):
        for a, b in zip(g[4:], w[4:]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_edge_rows(spark):
    lat, lon = POINTS[0]
    hour = START + dt.timedelta(hours=10)
    forecast = [
        (lat, lon, hour - dt.timedelta(hours=2, minutes=30), hour, 5.0),   # lead 2
        (lat, lon, hour + dt.timedelta(minutes=20), hour, 7.0),            # requested after the hour began: lead -1
        (lat, lon, hour - dt.timedelta(hours=1), hour, None),              # no forecast value
        (lat, lon, None, hour, 4.0),                                       # no request time
        (lat, lon, hour - dt.timedelta(hours=3), hour + dt.timedelta(hours=1), 9.0),  # hour never observed
    ]
    history = [(lat, lon, hour, 4.0), (lat, lon, hour, 6.0), (lat, lon, hour, None)]   # mean observation 5.0
    got = skill(spark, forecast, history)
    assert [g[:5] for g in got] == [(lat, lon, -1, 1, 2.0), (lat, lon, 2, 1, 0.0)]
    assert_same(got, brute_force(forecast, history))


forecast_row = st.tuples(st.sampled_from(POINTS), st.integers(0, 40), st.integers(0, 12 * 60),
                         st.one_of(st.none(), st.floats(0, 30, allow_nan=False)))
history_row = st.tuples(st.sampled_from(POINTS), st.integers(0, 40),
                        st.one_of(st.none(), st.floats(0, 30, allow_nan=False)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(forecast_row, max_size=40), st.lists(history_row, max_size=40))
def test_matches_brute_force(spark, f_rows, h_rows):
    forecast = [(p[0], p[1], START + dt.timedelta(hours=h) - dt.timedelta(minutes=m), START + dt.timedelta(hours=h), v)
                for p, h, m, v in f_rows]
    history = [(p[0], p[1], START + dt.timedelta(hours=h), v) for p, h, v in h_rows]
    assert_same(skill(spark, forecast, history), brute_force(forecast, history))
