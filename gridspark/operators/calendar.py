"""Daily series: capacity additions, running totals, the calendar and dense cumulative capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.times import date_literal


def daily_capacity_additions(sites: DataFrame, date_col: str = "date_operational",
                             capacity_col: str = "installed_capacity_mw") -> DataFrame:
    """Capacity brought into operation per day: (``date``, ``daily_installed_capacity_mw``).

    Days without sites are absent; nulls count as 0.  A partial aggregate,
    so the shuffle carries one row per day and map task.
    """
    return (sites.groupBy(F.col(date_col).alias("date"))
            .agg(F.coalesce(F.sum(F.coalesce(F.col(capacity_col), F.lit(0.0))), F.lit(0.0))
                 .alias("daily_installed_capacity_mw")))


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str,
                  totals: DataFrame | None = None) -> DataFrame:
    """Running sum of ``value_col`` in ``order_col`` order (one row per ``order_col`` value).

    ``order_col`` is a date.  Rather than one unpartitioned window (which
    moves every row into a single task), the sum runs in two levels: each
    calendar year starts from the sum of all earlier years (a tiny table with
    one row per year), and a window partitioned by year adds the running sum
    within the year.  Years are processed in parallel.

    ``totals`` optionally supplies the rows whose per-year sums form the
    offsets (columns ``order_col`` and ``value_col``), when a smaller table
    than ``df`` has the same sums (for example the sparse additions behind a
    dense calendar).
    """
    value = F.coalesce(F.col(value_col), F.lit(0.0))
    blocked = df.withColumn("_year", F.year(F.col(order_col)))
    source = totals if totals is not None else df
    year_sums = source.groupBy(F.year(F.col(order_col)).alias("_year")).agg(F.sum(value).alias("_year_sum"))
    years = blocked.select("_year").distinct().join(year_sums, on="_year", how="left")
    earlier = Window.orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = years.select(
        "_year", F.coalesce(F.sum(F.coalesce(F.col("_year_sum"), F.lit(0.0))).over(earlier), F.lit(0.0))
        .alias("_offset"))
    within = Window.partitionBy("_year").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (blocked.join(offsets, on="_year", how="inner")
            .withColumn(out_col, F.col("_offset") + F.sum(value).over(within))
            .drop("_year", "_offset"))


def running_capacity(additions: DataFrame) -> DataFrame:
    """Daily additions with ``cumulative_installed_capacity_mw`` up to and including each date."""
    return running_total(additions, "date", "daily_installed_capacity_mw", "cumulative_installed_capacity_mw") \
        .select("date", "daily_installed_capacity_mw", "cumulative_installed_capacity_mw")


def date_spine(sites: DataFrame, as_of, date_col: str = "date_operational") -> DataFrame:
    """Every day from the earliest ``date_col`` of ``sites`` to ``as_of``, both included.

    No rows when there are no sites or the earliest date is after ``as_of``
    (Spark's ``sequence`` would otherwise count backwards).  The calendar has
    one row per day, so its size is bounded by the date range, not by the
    number of sites.
    """
    end = date_literal(as_of)
    first = sites.agg(F.min(date_col).alias("_start"))
    return (first.where(F.col("_start").isNotNull() & (F.col("_start") <= end))
            .select(F.explode(F.sequence(F.col("_start"), end, F.expr("INTERVAL 1 DAY"))).alias("date")))


def cumulative_capacity(sites: DataFrame, as_of, date_col: str = "date_operational",
                        capacity_col: str = "installed_capacity_mw") -> DataFrame:
    """Dense daily cumulative capacity from the first site's date to ``as_of``.

    On each calendar day the value is the capacity of all sites dated on or
    before it: the calendar is left-joined to the daily additions and one
    running sum carries the total across days without additions.  Sites
    dated after ``as_of`` appear on no row.

    Everything derives from one daily aggregate of the sites.  The running
    sum has two levels, as in :func:`running_total`: the first-date row
    yields both the calendar and the list of its years, each year starts
    from the additions of all earlier years (a table with one row per year),
    and a window partitioned by year adds the days within it.
    """
    end = date_literal(as_of)
    all_days = daily_capacity_additions(sites, date_col, capacity_col)
    additions = all_days.where(F.col("date") <= end)
    first = all_days.agg(F.min("date").alias("_start")).where(F.col("_start").isNotNull() & (F.col("_start") <= end))
    calendar = first.select(F.explode(F.sequence(F.col("_start"), end, F.expr("INTERVAL 1 DAY"))).alias("date"))
    years = first.select(F.explode(F.sequence(F.year("_start"), F.year(end))).alias("_year"))
    year_sums = additions.groupBy(F.year("date").alias("_year")) \
        .agg(F.sum("daily_installed_capacity_mw").alias("_year_sum"))
    earlier = Window.orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = years.join(year_sums, on="_year", how="left").select(
        "_year", F.coalesce(F.sum(F.coalesce(F.col("_year_sum"), F.lit(0.0))).over(earlier), F.lit(0.0))
        .alias("_offset"))
    within = Window.partitionBy("_year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    daily = F.coalesce(F.col("daily_installed_capacity_mw"), F.lit(0.0))
    return (calendar.join(additions, on="date", how="left")
            .withColumn("_year", F.year("date"))
            .join(offsets, on="_year", how="inner")
            .select("date", (F.col("_offset") + F.sum(daily).over(within)).alias("cumulative_installed_capacity_mw")))
