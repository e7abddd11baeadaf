"""Repeated, mended, overlapping and stopped loads: nothing old is left, and nothing good is lost."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.payload import HISTORY
from gridspark.plans import weather as plans
from gridspark.sinks import ingest, responses
from gridspark.sinks.versions import current_parts, read_parts, replace_parts, superseded_parts
from gridspark.sources.schemas import FUEL_READINGS, WEATHER_RESPONSES
from tests.test_reloads import _reading, _response

ROWS = T.StructType([T.StructField("day", T.StringType()), T.StructField("x", T.LongType())])


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), ROWS)


def test_parts_are_replaced_whole(spark, tmp_path):
    path, day = str(tmp_path / "table"), F.col("day")
    replace_parts(_rows(spark, ("a", 1), ("a", 2), ("b", 3)), path, day, _rows(spark, ("a", 0), ("b", 0), ("c", 0)))
    before = read_parts(spark, path, ROWS)
    replace_parts(_rows(spark, ("c", 4)), path, day, _rows(spark, ("a", 0), ("c", 0)))
    assert sorted(map(tuple, read_parts(spark, path, ROWS).collect())) == [("b", 3), ("c", 4)]
    assert sorted(map(tuple, before.collect())) == [("a", 1), ("a", 2), ("b", 3)]  # a reader that began earlier
    assert [tuple(r) for r in read_parts(spark, path, ROWS, _rows(spark, ("b", 0))).collect()] == [("b", 3)]
    assert [r["part"] for r in superseded_parts(spark, path).collect()] == ["a"]
    assert current_parts(spark, path).count() == 3


def test_a_stopped_write_leaves_the_table_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_parts(_rows(spark, ("a", 1)), path, F.col("day"), _rows(spark, ("a", 0)))
    broken = _rows(spark, ("a", 2), ("a", 3)).withColumn("x", F.when(F.col("x") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("x")))
    with pytest.raises(Exception, match="stopped"):
        replace_parts(broken, path, F.col("day"), _rows(spark, ("a", 0)))
    (tmp_path / "table" / "current" / "000000007").mkdir()  # a list that was begun, but never completed
    assert [tuple(r) for r in read_parts(spark, path, ROWS).collect()] == [("a", 1)]
    replace_parts(_rows(spark, ("a", 5)), path, F.col("day"), _rows(spark, ("a", 0)))
    assert [tuple(r) for r in read_parts(spark, path, ROWS).collect()] == [("a", 5)]


def test_a_mended_day_keeps_no_rejects_and_a_spoilt_one_no_readings(spark, tmp_path):
    for period, readings, rejects in ((None, 1, 1), (1, 2, 0), (None, 1, 1)):
        landed = spark.createDataFrame([_reading("2024-01-01", period=period)], FUEL_READINGS)
        if readings == 1 and rejects == 1:
            other = spark.createDataFrame([_reading("2024-01-02")], FUEL_READINGS)
            landed = landed.union(other)
        assert ingest.ingest_generation_readings(spark, landed, str(tmp_path)).count() == readings
        assert ingest.read_reading_rejects(spark, str(tmp_path)).count() == rejects


def test_a_repeated_weather_load_leaves_nothing_old(spark, tmp_path):
    first = [_response(n, f"2024-0{n}-01T00:00:00+00:00") for n in (1, 2, 3)] + [_response(4, "no time")]
    for rows in (first, first[:1]):
        stored = ingest.ingest_weather_history(spark, spark.createDataFrame(rows, WEATHER_RESPONSES), str(tmp_path), "2024-05-01", load="spring")
    assert [r["response_id"] for r in stored.collect()] == [1]
    assert ingest.read_rejects(spark, f"{tmp_path}/weather_history_rejects").count() == 0


def _answer(*readings: tuple[int, int | None, str]) -> str:
    """A made-up answer of the feed: minute of publishing, generation and fuel of each reading."""
    return json.dumps([{"dataset": "FUELINST", "publishTime": f"2024-01-01T12:{minute:02d}:00Z", "startTime": "2024-01-01T12:00:00Z",
                        "settlementDate": "2024-01-01", "settlementPeriod": 25, "fuelType": fuel, "generation": mw} for minute, mw, fuel in readings])


def test_loads_that_meet_within_a_day_keep_both_halves(spark, tmp_path):
    for name, answer in (("morning", _answer((1, 5, "WIND"), (1, 5, "WIND"))), ("evening", _answer((2, 6, "WIND"))), ("evening", _answer((2, 6, "WIND")))):
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / "x.json").write_text(answer)
        rows = responses.load_readings_json(spark, str(tmp_path / name), str(tmp_path / "out"))
    assert sorted(r["generation"] for r in rows.collect()) == [5, 5, 6]


def test_overlapping_ranges_merge_by_reading(spark, tmp_path):
    out = str(tmp_path)

    def load(*answers: tuple[str, str]) -> list[tuple]:
        merged = responses.merge_publish_ranges(spark.createDataFrame(list(answers), "response string, value string"), out)
        return sorted((r["publishTime"].minute, r["generation"], r["fuelType"]) for r in merged.collect())

    first = ("a", _answer((1, 5, "WIND"), (1, None, "WIND"), (2, 7, "COAL")))
    assert load(first, ("e", '{"error": "quota exceeded"}')) == [(1, 5, "WIND"), (2, 7, "COAL")]
    second = ("b", _answer((2, 6, "COAL"), (3, 1, "COAL"), (3, 2, "COAL")))
    for _ in range(2):  # repeating a load changes nothing
        assert load(second) == [(1, 5, "WIND"), (2, 6, "COAL"), (3, 2, "COAL")]
    assert responses.read_response_rejects(spark, out).count() == 1
    assert load(("e", _answer((1, None, "WIND")))) == [(1, None, "WIND"), (2, 6, "COAL"), (3, 2, "COAL")]
    assert responses.read_response_rejects(spark, out).count() == 0


def test_answers_are_parsed_once(spark, tmp_path):
    parsed = spark.sparkContext.accumulator(0)

    def counted(text: str) -> str:
        parsed.add(1)
        return text

    answers = spark.createDataFrame([(name, _answer((1, 5, "WIND"))) for name in "abc"], "response string, value string")
    merged = responses.merge_publish_ranges(answers.withColumn("value", F.udf(counted)("value")), str(tmp_path))
    assert merged.count() == 1 and parsed.value == 3


def test_timeline_answers_many_moments_as_single_calls_do(spark, sf001):
    table = spark.read.schema(WEATHER_RESPONSES).parquet(f"{sf001}/weather_responses.parquet")
    timeline = plans.forecast_timeline(table).checkpoint()
    requests = [r[0] for r in timeline.select("valid_from").distinct().orderBy("valid_from").limit(3).collect()]
    moments = spark.createDataFrame([(m,) for m in requests], "now timestamp_ntz")
    found = plans.forecasts_at_moments(timeline, moments, 6)
    for now in requests:
        single = plans.forecast_at_horizon(table, now, 6).select("response_id", "latitude", "longitude", "time", "windSpeed")
        assert sorted(map(tuple, found.where(F.col("now") == F.lit(now)).select(single.columns).collect()), key=str) == sorted(map(tuple, single.collect()), key=str)
    latest = plans.latest_forecast(table).select("response_id", "time")
    assert sorted(map(tuple, timeline.where("valid_to is null").select("response_id", "time").collect())) == sorted(map(tuple, latest.collect()))
    assert table.where(F.col("kind") == HISTORY).count() > 0
