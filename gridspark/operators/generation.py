"""Relational steps on generation readings: fuel mapping, snapshot shares, daily statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.fuel import INTERCONNECTOR_GROUP, PUMPED_STORAGE_NAME
from gridspark.functions.times import parse_settlement_date, require, try_parse_iso_z, utc_literal

# A snapshot is one published set of readings: the four fields, compared as text.
SNAPSHOT_KEYS = ["publishTime", "startTime", "settlementDate", "settlementPeriod"]

STATS_KEYS = ["settlementDate", "group", "name"]
STATS_COLUMNS = [
    "settlementDate", "group", "name",
    "max_generation", "median_generation", "min_generation",
    "min_percentage_of_total_generation", "max_percentage_of_total_generation",
    "median_percentage_of_total_generation", "row_count",
]


def filter_publish_time(readings: DataFrame, start, end, strict: bool = True) -> DataFrame:
    """Keep readings whose ``publishTime`` lies in ``[start, end]`` (UTC, both ends included).

    The bound is on publish time, not settlement date.  With ``strict`` a
    publish time that does not parse as ``yyyy-MM-ddTHH:mm:ssZ`` fails the
    query; otherwise such rows are dropped.  A bound of None is open.
    """
    parsed = try_parse_iso_z("publishTime")
    if strict:
        parsed = require(parsed, "publishTime", "publishTime")
    if start is not None:
        readings = readings.where(parsed >= utc_literal(start))
    return readings if end is None else readings.where(parsed <= utc_literal(end))


def published_between(readings: DataFrame, start, end) -> DataFrame:
    """Readings published in ``[start, end]``, found by a plain range on the text.

    Publish times of the feed have a fixed width and are in UTC, so they sort
    by time as text, and the range reaches the Parquet scan, which skips row
    groups outside it.  Rows whose publish time is not in the feed's format are dropped.
    """
    low, high = (F.date_format(utc_literal(t), "yyyy-MM-dd'T'HH:mm:ss'Z'") for t in (start, end))
    return filter_publish_time(readings.where(F.col("publishTime").between(low, high)), start, end, strict=False)


def enrich_fuel(readings: DataFrame, fuel_dim: DataFrame) -> DataFrame:
    """Attach ``group`` and ``name`` by exact ``fuelType`` match; unknown codes drop out.

    The dimension is a fixed 20-row table, so it is broadcast: the readings
    are never shuffled for this join.
    """
    return readings.join(F.broadcast(fuel_dim.select("fuelType", "group", "name")), on="fuelType", how="inner") \
        .select(*readings.columns, "group", "name")


def exclude_interconnectors(df: DataFrame) -> DataFrame:
    """Drop interconnector flows (rows with a null group drop out too)."""
    return df.where(F.col("group") != F.lit(INTERCONNECTOR_GROUP))


def exclude_pumped_storage(df: DataFrame) -> DataFrame:
    """Drop pumped-storage rows (rows with a null name drop out too)."""
    return df.where(F.col("name") != F.lit(PUMPED_STORAGE_NAME))


def select_fuels(df: DataFrame, names) -> DataFrame:
    """Keep rows whose fuel ``name`` is one of ``names``."""
    return df.where(F.col("name").isin(list(names)))


def share_of(value: Column, total: Column) -> Column:
    """``value / total`` as a double; null when either is null or the total is 0."""
    return F.when(total != F.lit(0), value.cast("double") / total.cast("double"))


def with_snapshot_share(df: DataFrame, keys: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """Add ``total_generation`` per snapshot and each row's ``percentage_of_total_generation``.

    The total is the sum of non-null generation over every row of the
    snapshot present in ``df`` (0 when none), so the caller decides the scope
    by filtering before or after this step.  The share is a fraction.  With
    ``weight`` a row stands for as many equal readings as that column says.

    Plan: snapshot totals are a partial (map-side combined) aggregate joined
    back on the snapshot key, instead of a window.  Repeated rows of a
    snapshot collapse before the shuffle, a hot snapshot is split by adaptive
    skew-join handling, and filters on other columns (for example one fuel)
    still push below the join to the row side.
    """
    keys = keys or SNAPSHOT_KEYS
    given = F.col("generation") if weight is None else F.col("generation") * F.col(weight)
    totals = (df.groupBy(*keys)
              .agg(F.coalesce(F.sum(given), F.lit(0)).cast("long").alias("total_generation")))
    renamed = totals.select(*[F.col(k).alias(f"_snap_{k}") for k in keys], "total_generation")
    cond = [df[k].eqNullSafe(renamed[f"_snap_{k}"]) for k in keys]
    joined = df.join(renamed, on=cond, how="inner")
    return joined.select(
        *[df[c] for c in df.columns],
        F.col("total_generation"),
        share_of(F.col("generation"), F.col("total_generation")).alias("percentage_of_total_generation"))


def with_settlement_date(df: DataFrame) -> DataFrame:
    """Parse ``settlementDate`` text to a date in place, failing the job on malformed text."""
    return df.withColumn("settlementDate", parse_settlement_date("settlementDate"))


def daily_fuel_stats(df: DataFrame, approx_accuracy: int | None = None, weight: str | None = None) -> DataFrame:
    """Per (settlementDate, group, name): max/median/min generation and share, and the row count.

    Aggregates ignore nulls; ``row_count`` counts every row, nulls and
    repeats included.  The median is exact (mean of the two middle values
    for an even count) unless ``approx_accuracy`` is given, in which case it
    is ``percentile_approx`` with that accuracy: a value of the group with a
    rank error of at most ``1 / accuracy``, kept in a fixed-size sketch.

    The exact median keeps, per group, a map of distinct value -> count (with
    map-side partial aggregation), so repeated readings do not grow it; the
    approximate form is for very long histories.  With ``weight`` a row stands
    for as many equal readings as that column says; medians are then exact.
    """
    gen = F.col("generation")
    share = F.col("percentage_of_total_generation")

    def median(c: Column) -> Column:
        if weight is not None:
            return F.percentile(c, 0.5, F.col(weight))
        if approx_accuracy is None:
            return F.median(c)
        return F.percentile_approx(c, 0.5, approx_accuracy).cast("double")

    return (df.groupBy(*STATS_KEYS).agg(
        F.max(gen).alias("max_generation"),
        median(gen).cast("double").alias("median_generation"),
        F.min(gen).alias("min_generation"),
        F.min(share).alias("min_percentage_of_total_generation"),
        F.max(share).alias("max_percentage_of_total_generation"),
        median(share).cast("double").alias("median_percentage_of_total_generation"),
        (F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("row_count"),
    ).select(*STATS_COLUMNS))


def settled_readings(readings: DataFrame) -> DataFrame:
    """One final value per interval and fuel: repeats, later landings and superseded corrections removed.

    The row published last stands, then the one landed last, then the larger
    generation.  ``versions`` counts the distinct publish times, so 1 means
    never corrected.  A partial aggregate, so an interval that landed very
    often is reduced before the shuffle.
    """
    last = F.max(F.struct("publishTime", "landed_at", "generation"))
    return (readings.groupBy("settlementDate", "settlementPeriod", "startTime", "fuelType")
            .agg(last.alias("last"), F.count_distinct("publishTime").alias("versions"))
            .select(parse_settlement_date("settlementDate").alias("settlementDate"), "settlementPeriod", "startTime", "fuelType",
                    "last.publishTime", "last.generation", "last.landed_at", "versions"))
