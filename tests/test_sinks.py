"""Writers: partition-scoped republishing, rejects, and the layer manifest."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gridspark import jobs
from gridspark.sinks import ingest
from gridspark.sources import schemas
from gridspark.sources.tables import read_fuel_readings


def _files(root: str) -> dict[str, tuple[int, float]]:
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            p = os.path.join(folder, n)
            out[os.path.relpath(p, root)] = (os.path.getsize(p), os.path.getmtime(p))
    return out


def test_ingest_rejects_with_reasons(spark, tmp_path):
    # Made-up landed rows, one per failure kind and one good row.
    rows = [
        ("FUELINST", "2024-01-01T00:05:00Z", "2024-01-01T00:00:00Z", "2024-01-01", 1, "WIND", 10, dt.datetime(2024, 1, 1)),
        ("FUELINST", "2024-01-01 00:05:00", "2024-01-01T00:00:00Z", "2024-01-01", 1, "WIND", 10, dt.datetime(2024, 1, 1)),
        ("FUELINST", "2024-01-01T00:05:00Z", "2024-02-30T00:00:00Z", "2024-01-01", 1, "WIND", 10, dt.datetime(2024, 1, 1)),
        ("FUELINST", "2024-01-01T00:05:00Z", "2024-01-01T00:00:00Z", "01/01/2024", 1, "WIND", 10, dt.datetime(2024, 1, 1)),
        ("FUELINST", "2024-01-01T00:05:00Z", "2024-01-01T00:00:00Z", "2024-01-01", None, "wind", None, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schemas.FUEL_READINGS)
    typed = ingest.ingest_generation_readings(spark, df, str(tmp_path / "gen"))
    assert typed.count() == 1
    rejects = ingest.read_reading_rejects(spark, str(tmp_path / "gen"))
    assert sorted(r["reason"] for r in rejects.collect()) == [
        "bad publishTime", "bad settlementDate", "bad startTime", "null settlementPeriod"]


def test_a_weather_load_reads_each_body_once(spark, tmp_path):
    # Made-up responses: two hours, no hours and a body that is not JSON.
    hour = '{"time": "2024-01-01T0%d:00:00+00:00", ' + ", ".join(f'"{p}": {{"sg": 1.5}}' for p in schemas.HISTORY_PARAMETERS) + "}"
    bodies = ['{"hours": [%s, %s]}' % (hour % 0, hour % 1), '{"hours": []}', "broken"]
    at = dt.datetime(2024, 1, 1)
    responses = spark.createDataFrame([(i, "history", 50.0, 1.0, at, at, at, at, b) for i, b in enumerate(bodies)], schemas.WEATHER_RESPONSES)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    hours = ingest.ingest_weather_history(spark, responses.withColumn("payload", counted("payload")), str(tmp_path))
    assert read.value == len(bodies)
    assert sorted((r["response_id"], r["time"].hour, r["windSpeed"]) for r in hours.collect()) == [(0, 0, 1.5), (0, 1, 1.5)]
    rejects = ingest.read_rejects(spark, str(tmp_path / "weather_history_rejects"))
    assert [(r["response_id"], r["reason"]) for r in rejects.collect()] == [(2, "no hours")]


def test_write_layers_manifest(spark, sf001, tmp_path):
    manifest = jobs.write_layers(spark, sf001, out_dir=str(tmp_path / "lake")).collect()
    by_table = {(r["layer"], r["table"]): r["rows"] for r in manifest}
    assert by_table[("landed", "fuel_readings")] == read_fuel_readings(spark, sf001).count()
    assert by_table[("clean", "site_register")] == by_table[("landed", "site_register")]
    assert by_table[("reports", "wind_utilisation")] == jobs.wind_utilisation(spark, sf001).count()
    assert {layer for layer, _ in by_table} == {"landed", "clean", "reports"}
