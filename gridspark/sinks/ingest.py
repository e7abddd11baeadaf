"""Ingest and publish jobs: typed tables with quarantined rejects, and published reports."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.times import try_parse_date, try_parse_iso_z
from gridspark.operators.generation import STATS_COLUMNS
from gridspark.operators.sites import project_site_columns
from gridspark.operators.weather import POSITION, distinct_hours, rejected
from gridspark.plans import generation as gen_plans
from gridspark.plans import weather as weather_plans
from gridspark.functions.payload import FORECAST, HISTORY
from gridspark.session import new_run_dir
from gridspark.sinks.tables import read_back, write_partitioned, write_table
from gridspark.sinks.versions import read_parts, replace_parts
from gridspark.sources import schemas
from gridspark.sources.register import register_csv_rows

READING_REJECT_SCHEMA = T.StructType(schemas.FUEL_READINGS.fields + [T.StructField("reason", T.StringType())])
WEATHER_REJECT_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("parameter", T.StringType()),
])
STATS_SCHEMA = T.StructType([
    T.StructField("settlementDate", T.DateType()), T.StructField("group", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("max_generation", T.LongType()),
    T.StructField("median_generation", T.DoubleType()), T.StructField("min_generation", T.LongType()),
    T.StructField("min_percentage_of_total_generation", T.DoubleType()),
    T.StructField("max_percentage_of_total_generation", T.DoubleType()),
    T.StructField("median_percentage_of_total_generation", T.DoubleType()),
    T.StructField("row_count", T.LongType()),
])
HISTORY_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("latitude", T.DoubleType()),
     T.StructField("longitude", T.DoubleType()), T.StructField("time", T.TimestampNTZType())]
    + [T.StructField(p, T.DoubleType()) for p in schemas.HISTORY_PARAMETERS]
    + [T.StructField("timestamp", T.TimestampNTZType())])
FORECAST_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("latitude", T.DoubleType()),
     T.StructField("longitude", T.DoubleType()), T.StructField("requested_at", T.TimestampNTZType()),
     T.StructField("time", T.TimestampNTZType())]
    + [T.StructField(p, T.DoubleType()) for p in schemas.FORECAST_PARAMETERS]
    + [T.StructField("timestamp", T.TimestampNTZType())])


def reading_fault() -> Column:
    """The first check that a landed reading fails, or null."""
    return (F.when(try_parse_iso_z("publishTime").isNull(), F.lit("bad publishTime"))
            .when(try_parse_iso_z("startTime").isNull(), F.lit("bad startTime"))
            .when(try_parse_date("settlementDate").isNull(), F.lit("bad settlementDate"))
            .when(F.col("settlementPeriod").isNull(), F.lit("null settlementPeriod")))


def type_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed readings into typed rows and rejects with a reason.

    ``publishTime`` and ``startTime`` must be ``yyyy-MM-ddTHH:mm:ssZ``,
    ``settlementDate`` ``yyyy-MM-dd`` and ``settlementPeriod`` non-null.  The
    reason is the first failing check.  Everything else is kept once per
    occurrence, text unchanged.
    """
    pub, start, day = try_parse_iso_z("publishTime"), try_parse_iso_z("startTime"), try_parse_date("settlementDate")
    marked = readings.withColumns({"_pub": pub, "_start": start, "_day": day, "reason": reading_fault()})
    typed = marked.where(F.col("reason").isNull()).select(
        "dataset", F.col("_pub").alias("publishTime"), F.col("_start").alias("startTime"),
        F.col("_day").alias("settlementDate"), "settlementPeriod", "fuelType", "generation", "landed_at")
    rejects = marked.where(F.col("reason").isNotNull()).select(*[f.name for f in READING_REJECT_SCHEMA.fields])
    return typed, rejects


def as_landed(typed: DataFrame) -> DataFrame:
    """Typed readings with their times as the feed writes them, the form that the reports take."""
    return typed.withColumns({
        **{c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'") for c in ("publishTime", "startTime")},
        "settlementDate": F.col("settlementDate").cast("string")})


def ingest_generation_readings(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    """Write typed readings partitioned by settlement day and the rejects; return the typed table.

    A rerun replaces the days of its rows, by their ``settlementDate`` text, and
    no other; a day whose rows are all good, or all bad, keeps nothing of the other kind.
    """
    typed, rejects = type_readings(readings)
    day = F.coalesce(F.col("settlementDate").cast("string"), F.lit("none"))
    days = readings.select(day.alias("day")).distinct()
    replace_parts(typed, f"{out_dir}/readings", day, days)
    replace_parts(rejects, f"{out_dir}/rejects", day, days)
    return read_parts(spark, f"{out_dir}/readings", schemas.TYPED_FUEL_READINGS)


def read_reading_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected readings, each with its reason."""
    return read_parts(spark, f"{out_dir}/rejects", READING_REJECT_SCHEMA)


def _replace_table(rows: DataFrame, path: str) -> None:
    """Replace a table that has no parts; readers keep the earlier one until the new one is complete."""
    replace_parts(rows, path, F.lit("all"), rows.sparkSession.createDataFrame([("all",)], "part string"))


def ingest_site_register(spark: SparkSession, register: DataFrame, out_dir: str) -> DataFrame:
    """Write the register's 17 working columns as a typed table and return it."""
    _replace_table(project_site_columns(register), f"{out_dir}/site_register")
    return read_parts(spark, f"{out_dir}/site_register", schemas.REGISTER)


def load_register_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load the register's CSV edition into the typed site table and return it.

    Rows with an unreadable number or date are written to
    ``site_register_rejects`` with the reason, instead of losing the value.
    """
    rows = register_csv_rows(spark, path)
    _replace_table(rows.where("reason is not null"), f"{out_dir}/site_register_rejects")
    return ingest_site_register(spark, rows.where("reason is null"), out_dir)


def read_register_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Register rows that could not be read whole, each with its reason."""
    return read_parts(spark, f"{out_dir}/site_register_rejects", T.StructType([*schemas.SITE_REGISTER.fields, T.StructField("reason", T.StringType())]))


def publish_daily_fuel_stats(spark: SparkSession, readings: DataFrame, fuel_dim: DataFrame, out_dir: str,
                             dates: list[str] | None = None) -> DataFrame:
    """Publish daily domestic fuel statistics partitioned by settlement day.

    With ``dates`` (``yyyy-MM-dd`` texts) only those days are rebuilt, each
    from all of its readings, and only their partitions are replaced.  The
    date filter is on the raw text column, so it reaches the Parquet scan;
    it runs before shares are taken, which is exact because a snapshot never
    spans two settlement days.  A chosen day that has no readings left is
    replaced by one row without a fuel, which readers of the table leave out.
    """
    if dates is not None:
        readings = readings.where(F.col("settlementDate").isin([str(d) for d in dates]))
    stats = gen_plans.daily_fuel_stats(gen_plans.domestic_generation_share(readings, fuel_dim))
    stats = stats.select(*STATS_COLUMNS)
    if dates is not None:
        chosen = spark.createDataFrame([(str(d),) for d in dates], "day string").select(F.to_date("day").alias("settlementDate"))
        stats = chosen.distinct().join(stats, "settlementDate", "left")
    write_partitioned(stats, f"{out_dir}/daily_fuel_stats", ["settlementDate"])
    return read_published_stats(spark, out_dir)


def _with_position(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(POSITION, T.IntegerType())])


def read_hours(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored hourly table, each hour of a response once however often the response was loaded."""
    stored = spark.read.schema(_with_position(schema)).parquet(path)
    return distinct_hours(stored).select(*[f.name for f in schema.fields])


def read_published_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published statistics, without the rows that stand for emptied days."""
    return read_back(spark, f"{out_dir}/daily_fuel_stats", STATS_SCHEMA).where(F.col("name").isNotNull())


def _weather_load(spark: SparkSession, responses: DataFrame, kind: str, out_dir: str, table: str,
                  ingested_at, schema: T.StructType, load: str | None) -> DataFrame:
    """Write one load's hours and rejects; the bodies are parsed once, into a working table that both are read from.

    A repeated load replaces itself whole and no other.
    """
    name = load or uuid.uuid4().hex
    this = spark.createDataFrame([(name,)], "load string")
    parsed, path = weather_plans.load_rows(responses, kind), new_run_dir(spark, f"{table}_load")
    write_table(parsed, path)
    parsed = read_back(spark, path, parsed.schema)
    hours = weather_plans.hours_of_load(parsed, kind, ingested_at)
    # Monthly partitions: an hourly table partitioned by day makes many tiny files.
    replace_parts(hours.withColumn("month", F.date_format("time", "yyyy-MM")), f"{out_dir}/{table}", F.lit(name), this, ("month",))
    replace_parts(rejected(parsed), f"{out_dir}/{table}_rejects", F.lit(name), this)
    return distinct_hours(read_parts(spark, f"{out_dir}/{table}", _with_position(schema))).select(*[f.name for f in schema.fields])


def ingest_weather_history(spark: SparkSession, responses: DataFrame, out_dir: str, ingested_at=None,
                           load: str | None = None) -> DataFrame:
    """Add the valid history hours of one load, and its rejects; return all stored hours.

    ``load`` names the load; repeating a name replaces that load.  By default each call is a new one.
    """
    return _weather_load(spark, responses, HISTORY, out_dir, "weather_history", ingested_at, HISTORY_SCHEMA, load)


def ingest_weather_forecasts(spark: SparkSession, responses: DataFrame, out_dir: str,
                             ingested_at=None, load: str | None = None) -> DataFrame:
    """Add the valid forecast hours of one load with nine parameters, and its rejects; return all stored hours."""
    return _weather_load(spark, responses, FORECAST, out_dir, "weather_forecasts", ingested_at, FORECAST_SCHEMA, load)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected weather responses of all loads, one row per response."""
    return read_parts(spark, path, WEATHER_REJECT_SCHEMA).dropDuplicates(["response_id"])
