"""Low-share spells against a brute-force walk over the days (made-up daily shares)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from gridspark.plans import utilisation as util_plans

REPORT = StructType([
    StructField("settlementDate", DateType()),
    StructField("max_percentage_of_total_generation", DoubleType()),
    StructField("max_generation_as_percentage_of_installed_capacity", DoubleType()),
])
COLUMNS = ["spell_start", "spell_end", "spell_days", "lowest_max_share", "mean_max_share", "mean_max_utilisation"]


def brute_force(rows, threshold):
    """Walk the low days in date order, starting a new spell wherever a day is skipped."""
    low = sorted((d, s, u) for d, s, u in rows if d is not None and s is not None and s < threshold)
    spells, current = [], []
    for day in low:
        if current and day[0] != current[-1][0] + dt.timedelta(days=1):
            spells.append(current)
            current = []
        current.append(day)
    if current:
        spells.append(current)
    out = []
    for spell in spells:
        shares = [s for _, s, _ in spell]
        utils = [u for _, _, u in spell if u is not None]
        out.append((spell[0][0], spell[-1][0], len(spell), min(shares), sum(shares) / len(shares),
                    sum(utils) / len(utils) if utils else None))
    return out


def assert_same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        for a, b in zip(g[3:], w[3:]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)


def spells(spark, rows, threshold=0.1):
    df = util_plans.low_share_spells(spark.createDataFrame(rows, REPORT), threshold)
    assert df.columns == COLUMNS
    return [tuple(r) for r in df.collect()]


def test_edge_days(spark):
    d = dt.date
    rows = [
        (d(2023, 12, 30), 0.05, 0.02),   # spell across the year end
        (d(2023, 12, 31), 0.07, None),
        (d(2024, 1, 1), 0.01, 0.04),
        (d(2024, 1, 2), 0.10, 0.30),     # at the threshold: not low, ends the spell
        (d(2024, 1, 3), 0.02, None),     # one-day spell with no utilisation
        (d(2024, 1, 5), 0.03, 0.01),     # 4 January missing from the report
        (d(2024, 1, 31), None, 0.20),    # no share: takes no part
        (d(2024, 2, 1), 0.04, 0.05),     # spell across a month end
        (d(2024, 2, 2), 0.09, 0.06),
        (None, 0.01, 0.01),              # no date: takes no part
    ]
    got = spells(spark, rows)
    assert [(g[0], g[1], g[2]) for g in got] == [
        (d(2023, 12, 30), d(2024, 1, 1), 3),
        (d(2024, 1, 3), d(2024, 1, 3), 1),
        (d(2024, 1, 5), d(2024, 1, 5), 1),
        (d(2024, 2, 1), d(2024, 2, 2), 2),
    ]
    assert got[1][5] is None
    assert_same(got, brute_force(rows, 0.1))


def test_no_low_days(spark):
    assert spells(spark, [(dt.date(2024, 3, 1), 0.5, 0.1)]) == []


day_row = st.tuples(
    st.integers(0, 800),                                          # day offset from 2023-06-01
    st.one_of(st.none(), st.floats(0.0, 0.3, allow_nan=False)),
    st.one_of(st.none(), st.floats(0.0, 1.2, allow_nan=False)),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(day_row, min_size=0, max_size=80, unique_by=lambda r: r[0]), st.sampled_from([0.05, 0.1, 0.2]))
def test_matches_brute_force(spark, offsets, threshold):
    start = dt.date(2023, 6, 1)
    rows = [(start + dt.timedelta(days=o), s, u) for o, s, u in offsets]
    assert_same(spells(spark, rows, threshold), brute_force(rows, threshold))
