"""Streaming jobs: restart without loss or double counting, and agreement with the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from gridspark.plans import weather as weather_plans
from gridspark.sources.tables import read_fuel_readings, read_weather_responses
from gridspark.streaming import generation as stream_gen
from gridspark.streaming import weather as stream_weather

from compare import assert_same_rows


def _land(df, landing: str, parts: list[tuple[str, str]], first: int = 0, column: str = "landed_at") -> None:
    """Write ``df`` into ``landing`` as one folder of files per landed_at range (made-up landing)."""
    for i, (lo, hi) in enumerate(parts, start=first):
        df.where((F.col(column) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(column) < F.lit(hi).cast("timestamp_ntz"))) \
            .coalesce(1).write.mode("errorifexists").parquet(os.path.join(landing, f"part-{i:03d}"))


def _split(df, n: int) -> list[tuple[str, str]]:
    times = sorted(r[0] for r in df.select("landed_at").distinct().collect())
    cuts = [times[len(times) * k // n] for k in range(n)] + [None]
    bounds = [(str(cuts[k]), str(cuts[k + 1]) if cuts[k + 1] else "9999-12-31 00:00:00") for k in range(n)]
    return bounds


def test_weather_streams(spark, sf001, tmp_path):
    responses = read_weather_responses(spark, sf001)
    landing = str(tmp_path / "landing")
    _land(responses, landing, _split(responses, 3))
    hist_state, fc_state = str(tmp_path / "hist"), str(tmp_path / "fc")
    stream_weather.start_weather_history_stream(
        stream_weather.read_response_stream(spark, landing + "/*", 1), hist_state, "2025-01-01T00:00:00"
    ).awaitTermination()
    expected, _ = weather_plans.weather_history(responses, "2025-01-01T00:00:00")
    assert_same_rows(expected.toPandas(), stream_weather.read_weather_history(spark, hist_state).toPandas())

    stream_weather.start_latest_forecast_merge(
        stream_weather.read_response_stream(spark, landing + "/*", 1), fc_state).awaitTermination()
    assert_same_rows(weather_plans.latest_forecast(responses).toPandas(),
                     stream_weather.read_latest_forecast(spark, fc_state).toPandas())


def test_small_and_repeated_batches_leave_few_files(spark, sf001, tmp_path):
    readings = read_fuel_readings(spark, sf001).limit(600).checkpoint()
    store, counted = str(tmp_path / "store"), readings.withColumn("n", F.lit(1).cast("long")).select(*[f.name for f in stream_gen.COUNT_SCHEMA.fields])
    for number in range(12):
        part = counted.where(F.pmod(F.xxhash64("publishTime", "fuelType"), F.lit(12)) == number)
        for _ in range(2):  # the second time as after a stop before the batch was marked as done
            state = stream_gen.merge_into_days(part, number, store, stream_gen.count_values)
    touched = {r[0] for r in part.select("settlementDate").distinct().collect()}
    expected = stream_gen.count_values(counted).where(F.col("settlementDate").isin(touched))
    assert_same_rows(expected.toPandas(), state.toPandas())
    days = counted.select("settlementDate").distinct().count()
    files = [name for _, _, names in os.walk(store) for name in names if name.endswith(".parquet")]
    assert len(files) <= 2 * days * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files) < 12 * days
