"""Approximate daily medians stay within their promised rank error."""

from __future__ import annotations

from gridspark import jobs


def test_approximate_median_is_a_value_near_the_middle(spark, sf001):
    accuracy = 100
    groups = {}
    for r in jobs.domestic_generation_share(spark, sf001).where("generation is not null").collect():
        groups.setdefault((r["settlementDate"], r["name"]), []).append(r["generation"])
    rows = [r for r in jobs.daily_fuel_stats_approx(spark, sf001, accuracy).collect() if r["median_generation"] is not None]
    assert len(rows) == len(groups) > 0
    for r in rows:
        values = groups[r["settlementDate"], r["name"]]
        below, up_to = (sum(v < r["median_generation"] for v in values), sum(v <= r["median_generation"] for v in values))
        assert below < up_to
        slack = len(values) / accuracy + 1
        assert below - slack <= len(values) / 2 <= up_to + slack
