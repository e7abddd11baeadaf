"""Incremental generation tables kept current from a stream of landed readings.

Snapshot shares and daily medians are not incremental aggregates (a late
reading changes its snapshot's total and its day's median), and Spark does
not run such windows on a stream.  So each micro-batch is handled with
``foreachBatch``:

1. the batch's rows are merged into what is stored of the settlement days they
   touch.  The generation mix needs every landed row; the statistics need only
   how often each value occurred, so repeats and later landings add to a count;
2. these days' results are computed from the merged state and replace exactly
   those days in the output table (dynamic partition overwrite).

Each day is stored in one of two slots.  A batch reads the current slot and
writes the other one, so a batch replayed after a failure finds what it started
from and repeats itself, and a day never has more files than two writes leave,
however many batches have touched it.

Progress (which landed files are done) lives in the stream checkpoint, so a
stopped job restarts where it left off.  A snapshot never spans two settlement
days, so per-day recomputation is exact.  Late rows simply touch an older day again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridspark.operators.generation import SNAPSHOT_KEYS
from gridspark.plans import generation as gen_plans
from gridspark.sinks.ingest import STATS_SCHEMA
from gridspark.sinks.tables import path_exists, read_back, write_partitioned
from gridspark.sources.schemas import FUEL_READINGS

#: The slot that holds a day's state, and the batch that wrote it.
SLOT, BATCH = "_slot", "_batch"
COUNT_SCHEMA = T.StructType([*(f for f in FUEL_READINGS.fields if f.name in (*SNAPSHOT_KEYS, "fuelType", "generation")),
                             T.StructField("n", T.LongType())])

MIX_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("publishTime", T.StringType()),
    T.StructField("startTime", T.StringType()), T.StructField("settlementDate", T.DateType()),
    T.StructField("settlementPeriod", T.IntegerType()), T.StructField("fuelType", T.StringType()),
    T.StructField("generation", T.LongType()), T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("group", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("total_generation", T.LongType()),
    T.StructField("percentage_of_total_generation", T.DoubleType()),
])


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder (or glob) of reading files as a stream with the declared schema."""
    reader = spark.readStream.schema(FUEL_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def merge_into_days(rows: DataFrame, batch_id: int, store: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``rows`` into the stored state of their settlement days and return these days' state.

    ``merge`` turns the union of stored and new rows, which have the same
    columns, into the new state.
    """
    spark, columns = rows.sparkSession, rows.columns
    # One row per settlement day in the batch: bounded by the calendar, so it is
    # broadcast, which lets dynamic partition pruning skip other days.
    touched = F.broadcast(rows.select("settlementDate").distinct())
    schema = T.StructType([*rows.schema.fields, T.StructField(SLOT, T.IntegerType()), T.StructField(BATCH, T.LongType())])

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(store).join(touched, "settlementDate", "left_semi")

    state = rows
    slots = touched.select("settlementDate", F.lit(1).alias("held"))
    if path_exists(spark, store):
        earlier = stored().where(F.col(BATCH) < batch_id)
        slots = earlier.groupBy("settlementDate").agg(F.max_by(SLOT, BATCH).alias("held"))
        state = earlier.join(F.broadcast(slots), "settlementDate").where(F.col(SLOT) == F.col("held")).select(columns).union(rows)
    written = (merge(state).join(F.broadcast(slots), "settlementDate", "left")
               .withColumns({SLOT: 1 - F.coalesce("held", F.lit(1)), BATCH: F.lit(batch_id).cast("long")}).drop("held"))
    write_partitioned(written, store, ["settlementDate", SLOT])
    return stored().where(F.col(BATCH) == batch_id).select(columns)


def count_values(rows: DataFrame) -> DataFrame:
    """Rows that are alike in all but ``n``, with their ``n`` added up."""
    return rows.groupBy(*[c for c in rows.columns if c != "n"]).agg(F.sum("n").alias("n")).select(rows.columns)


def start_recompute_by_day(stream: DataFrame, state_dir: str, output: str,
                           compute: Callable[[DataFrame], DataFrame], trigger: dict | None = None,
                           query_name: str | None = None, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> StreamingQuery:
    """Start a stream that keeps ``state_dir/output`` equal to ``compute`` over the merged state of all landed rows."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        days = merge_into_days(batch, batch_id, f"{state_dir}/landed", merge)
        write_partitioned(compute(days), f"{state_dir}/{output}", ["settlementDate"])

    writer = (stream.writeStream
              .foreachBatch(apply)
              .option("checkpointLocation", f"{state_dir}/_checkpoint"))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_generation_mix_incremental(stream: DataFrame, state_dir: str, fuel_dim: DataFrame,
                                     trigger: dict | None = None) -> StreamingQuery:
    """Keep ``state_dir/generation_mix`` equal to the generation mix of every landed reading."""
    return start_recompute_by_day(stream, state_dir, "generation_mix",
                                  lambda rows: gen_plans.generation_mix(rows, fuel_dim), trigger)


def start_daily_fuel_stats_stream(stream: DataFrame, state_dir: str, fuel_dim: DataFrame,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Keep ``state_dir/daily_fuel_stats`` equal to the domestic daily fuel statistics.

    What is kept of the readings are counts of each value, to which batches add.
    """
    counted = stream.withColumn("n", F.lit(1).cast("long")).select(*[f.name for f in COUNT_SCHEMA.fields])
    return start_recompute_by_day(counted, state_dir, "daily_fuel_stats",
                                  lambda counts: gen_plans.daily_stats_of_counts(counts, fuel_dim), trigger, merge=count_values)


def read_generation_mix(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_back(spark, f"{state_dir}/generation_mix", MIX_SCHEMA)


def read_daily_fuel_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_back(spark, f"{state_dir}/daily_fuel_stats", STATS_SCHEMA)
