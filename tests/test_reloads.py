"""Later loads, late files and restarts keep every earlier row, and odd payloads keep their good values."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from gridspark.functions.payload import FORECAST, FORECAST_PARAMETERS, HISTORY, HISTORY_PARAMETERS
from gridspark.functions.times import utc_literal
from gridspark.operators import generation as gen
from gridspark.operators.weather import flatten_weather, validate_weather
from gridspark.plans.weather import latest_forecast
from gridspark.sinks import ingest
from gridspark.sources.schemas import FUEL_READINGS, WEATHER_RESPONSES
from gridspark.streaming import weather as streams


def _reading(day: str, fuel: str = "WIND", mw: int | None = 10, period: int | None = 1, minute: int = 5, landed: int = 1):
    """A made-up landed reading."""
    return ("FUELINST", f"{day}T00:{minute:02d}:00Z", f"{day}T00:00:00Z", day, period, fuel, mw, dt.datetime(2024, 1, landed))


def _response(number: int, hour: str, value: object = 7.0, kind: str = HISTORY, requested: int = 1, others: dict | None = None):
    """A made-up response body with one hour."""
    names = HISTORY_PARAMETERS if kind == HISTORY else FORECAST_PARAMETERS
    body = {"hours": [{"time": hour, **{p: {**(others or {}), "sg": value} for p in names}}]}
    at = dt.datetime(2024, 1, requested)
    return (number, kind, 1.0, 2.0, at, at, at, at, json.dumps(body))


def test_second_weather_load_keeps_the_first(spark, tmp_path):
    loads = [[_response(1, "2024-01-01T00:00:00+00:00")],
             [_response(2, "2024-01-01T01:00:00+00:00"), _response(1, "2024-01-01T00:00:00+00:00")]]
    for rows in loads:
        stored = ingest.ingest_weather_history(spark, spark.createDataFrame(rows, WEATHER_RESPONSES), str(tmp_path), "2024-02-01")
    assert sorted(r["response_id"] for r in stored.collect()) == [1, 2]


def test_one_day_rerun_keeps_other_rejects(spark, tmp_path):
    bad = spark.createDataFrame([_reading("2024-01-01", period=None), _reading("2024-01-02", period=None)], FUEL_READINGS)
    ingest.ingest_generation_readings(spark, bad, str(tmp_path))
    ingest.ingest_generation_readings(spark, bad.where("settlementDate = '2024-01-01'"), str(tmp_path))
    assert ingest.read_reading_rejects(spark, str(tmp_path)).count() == 2


def test_other_providers_do_not_spoil_a_response(spark):
    rows = [_response(1, "2024-01-01T00:00:00+00:00", others={"alt": "n/a", "ens": {"low": 1}}),
            _response(2, "2024-01-01T00:00:60+00:00"), _response(3, "2024-01-01T00:00:00+00:00\n")]
    responses = spark.createDataFrame(rows, WEATHER_RESPONSES)
    assert {r["response_id"]: r["reason"] for r in validate_weather(responses).collect()} == {2: "bad time", 3: "bad time"}
    assert flatten_weather(responses.where("response_id = 1")).first()["windSpeed"] == 7.0


def test_killed_forecast_merge_repeats_without_loss(spark, tmp_path):
    table = str(tmp_path / "forecast")
    batches = [spark.createDataFrame([_response(n, f"2024-01-01T{hour:02d}:00:00+00:00", float(n), FORECAST, n)], WEATHER_RESPONSES)
               for n, hour in ((1, 0), (2, 1), (3, 0), (4, 2))]
    for number, batch in enumerate(batches):
        streams.merge_forecasts(batch, number, table)
        streams.merge_forecasts(batch, number, table)  # as after a stop between the write and the commit
    merged = streams.newest_versions(spark, table).select("response_id", "time")
    expected = latest_forecast(batches[0].union(batches[1]).union(batches[2]).union(batches[3])).select("response_id", "time")
    assert sorted(merged.collect()) == sorted(expected.collect())


def test_late_history_file_is_kept(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    for number, (day, response) in enumerate(((20, 1), (2, 2))):
        spark.createDataFrame([_response(response, "2024-01-01T00:00:00+00:00", requested=day)], WEATHER_RESPONSES).write.parquet(str(landing / str(number)))
        streams.start_weather_history_stream(streams.read_response_stream(spark, f"{landing}/*"), state, "2024-02-01").awaitTermination()
    assert streams.read_weather_history(spark, state).count() == 2


def test_text_bound_with_offset_is_converted(spark):
    at = spark.range(1).select(utc_literal("2024-06-01T00:00:00+01:00").alias("t")).first()["t"]
    assert at == dt.datetime(2024, 5, 31, 23)


def test_settled_readings_keep_the_last_published(spark):
    rows = [_reading("2024-01-01", mw=5), _reading("2024-01-01", mw=5), _reading("2024-01-01", mw=6, minute=6),
            _reading("2024-01-01", mw=None, minute=6), _reading("2024-01-01", "COAL", None)]
    settled = gen.settled_readings(spark.createDataFrame(rows, FUEL_READINGS))
    assert sorted((r["fuelType"], r["generation"], r["versions"]) for r in settled.collect()) == [("COAL", None, 1), ("WIND", 6, 2)]
