"""Editions of a table loaded into a history, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from gridspark.sinks.history import load_edition, read_history, valid_on
from gridspark.session import new_run_dir

SCHEMA = "ref_id long, status string, mw double"
EDITIONS = {
    "2024-10-01": [(1, "a", 1.0), (2, "a", None), (3, "a", 1.0), (3, "a", 1.0)],
    "2024-11-01": [(1, "a", 1.0), (2, "b", None), (4, "a", 1.0)],
    "2024-12-01": [(1, "a", 1.0), (2, "b", None), (3, "a", 1.0)],
}


def _day(month: int) -> dt.date:
    return dt.date(2024, month, 1)


def test_versions_follow_the_editions(spark):
    path = new_run_dir(spark, "history")
    for published, rows in EDITIONS.items():
        load_edition(spark.createDataFrame(rows, SCHEMA), path, published)
    expected = {(1, "a", 1.0, _day(10), None), (2, "a", None, _day(10), _day(11)), (2, "b", None, _day(11), None),
                (3, "a", 1.0, _day(10), _day(11)), (3, "a", 1.0, _day(12), None), (4, "a", 1.0, _day(11), _day(12))}
    schema = spark.createDataFrame([], SCHEMA).schema
    history = lambda: sorted(map(tuple, read_history(spark, path, schema).collect()), key=str)
    assert history() == sorted(expected, key=str)
    for published, rows in EDITIONS.items():
        assert sorted(map(tuple, valid_on(read_history(spark, path, schema), published).collect())) == sorted(set(rows))
    load_edition(spark.createDataFrame(EDITIONS["2024-12-01"], SCHEMA), path, "2024-12-01")
    assert history() == sorted(expected, key=str)
    # a mended edition takes the place of its earlier load
    load_edition(spark.createDataFrame(EDITIONS["2024-11-01"], SCHEMA), path, "2024-12-01")
    assert history() == sorted({(1, "a", 1.0, _day(10), None), (2, "a", None, _day(10), _day(11)), (2, "b", None, _day(11), None),
                                (3, "a", 1.0, _day(10), _day(11)), (4, "a", 1.0, _day(11), None)}, key=str)
    with pytest.raises(ValueError):
        load_edition(spark.createDataFrame([], SCHEMA), path, "2024-11-01")
