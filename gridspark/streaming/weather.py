"""Streaming weather loads: flattened history and a merged table of freshest forecasts.

History: each micro-batch's hours and rejects are written under the batch id,
so a replayed batch rewrites its own output instead of repeating it.  A
response may land again at any time; copies are told by response and position
and are left out when the table is read, so no late file is ever dropped.

Forecasts: each micro-batch is reduced to its freshest row per (point, hour)
and merged into a stored table partitioned by forecast day.  Only the days a
batch touches are read back and written again, see :func:`merge_forecasts`.
An older forecast that lands late never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridspark.functions.payload import FORECAST, HISTORY
from gridspark.operators.weather import checked_responses, freshest, rejected
from gridspark.plans import weather as weather_plans
from gridspark.sinks.ingest import FORECAST_SCHEMA, HISTORY_SCHEMA, WEATHER_REJECT_SCHEMA, read_hours
from gridspark.sinks.tables import path_exists, write_partitioned
from gridspark.sources.schemas import WEATHER_RESPONSES

BATCH = "_batch"
FORECAST_KEYS = ["latitude", "longitude", "time"]
SLOT = "_slot"
MERGED_SCHEMA = T.StructType([f for f in FORECAST_SCHEMA.fields if f.name != "timestamp"])
VERSIONED_SCHEMA = T.StructType([*MERGED_SCHEMA.fields, T.StructField("day", T.DateType()),
                                 T.StructField(SLOT, T.IntegerType()), T.StructField(BATCH, T.LongType())])


def read_response_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder (or glob) of response files as a stream with the declared schema."""
    reader = spark.readStream.schema(WEATHER_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _write_rejects(checked: DataFrame, batch_id: int, path: str) -> None:
    write_partitioned(rejected(checked).withColumn(BATCH, F.lit(batch_id).cast("long")), path, [BATCH])


def start_weather_history_stream(stream: DataFrame, state_dir: str, ingested_at=None,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Flatten history responses as they land into ``state_dir/weather_history`` (+ ``_rejects``)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = checked_responses(batch, HISTORY)
        hours = weather_plans.hours_to_store(checked, HISTORY, ingested_at).withColumn(BATCH, F.lit(batch_id).cast("long"))
        write_partitioned(hours, f"{state_dir}/weather_history", [BATCH])
        _write_rejects(checked, batch_id, f"{state_dir}/weather_history_rejects")

    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{state_dir}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def merge_forecasts(batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one batch's forecast hours into the stored days that it touches.

    A day's newest version stays in place while the next one is written to the
    other of two slots, so a job that is killed at any point loses nothing:
    the repeated batch reads versions of earlier batches only.
    """
    spark = batch.sparkSession
    columns = [f.name for f in MERGED_SCHEMA.fields]
    hours = weather_plans.forecast_from_checked(checked_responses(batch, FORECAST)).select(*columns)
    incoming = freshest(hours, FORECAST_KEYS, columns).withColumn("day", F.to_date("time")).checkpoint()
    touched = incoming.select("day").distinct()
    if path_exists(spark, table):
        newest = newest_versions(spark, table, batch_id)
        kept = newest.join(F.broadcast(touched), on="day", how="left_semi")  # one row for each day
        slots = touched.join(kept.groupBy("day").agg(F.max(SLOT).alias("_last")), "day", "left")
        candidates = kept.select(*columns, "day").unionByName(incoming)
    else:
        slots, candidates = touched.withColumn("_last", F.lit(None).cast("int")), incoming
    merged = (freshest(candidates, FORECAST_KEYS, columns).withColumn("day", F.to_date("time"))
              .join(F.broadcast(slots), "day")
              .withColumns({SLOT: F.coalesce(1 - F.col("_last"), F.lit(0)), BATCH: F.lit(batch_id).cast("long")}).drop("_last"))
    write_partitioned(merged.checkpoint(), table, ["day", SLOT])


def newest_versions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The rows of each day's newest version, or of the newest written before a given batch."""
    stored = spark.read.schema(VERSIONED_SCHEMA).parquet(table)
    if before is not None:
        stored = stored.where(F.col(BATCH) < before)
    newest = stored.groupBy("day").agg(F.max(BATCH).alias(BATCH))
    return stored.join(F.broadcast(newest), ["day", BATCH], "left_semi")  # one row for each day


def start_latest_forecast_merge(stream: DataFrame, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge valid forecast hours as they land into ``state_dir/latest_forecast`` (+ rejects)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_rejects(checked_responses(batch, FORECAST), batch_id, f"{state_dir}/latest_forecast_rejects")
        merge_forecasts(batch, batch_id, f"{state_dir}/latest_forecast")

    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{state_dir}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_weather_history(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_hours(spark, f"{state_dir}/weather_history", HISTORY_SCHEMA)


def read_latest_forecast(spark: SparkSession, state_dir: str) -> DataFrame:
    return newest_versions(spark, f"{state_dir}/latest_forecast").select(*[f.name for f in MERGED_SCHEMA.fields])


def read_stream_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WEATHER_REJECT_SCHEMA).parquet(path).dropDuplicates(["response_id"])
