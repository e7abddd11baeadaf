"""Reporting steps: capacity joins, utilisation, low-wind days and spells, and chart-ready series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.fuel import INTERCONNECTOR_GROUP, PUMPED_STORAGE_NAME, STACK_ORDER, stack_position
from gridspark.functions.times import floor_hour, parse_start_time
from gridspark.operators.calendar import running_total
from gridspark.operators.generation import enrich_fuel, share_of

UTILISATION = "max_generation_as_percentage_of_installed_capacity"
MAX_SHARE = "max_percentage_of_total_generation"


def attach_capacity(stats: DataFrame, capacity: DataFrame) -> DataFrame:
    """Left-join daily statistics to cumulative capacity on ``settlementDate = date``.

    Days outside the capacity calendar get null.  The capacity table has at
    most one row per calendar day; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and falls back to a
    sort-merge join otherwise.
    """
    cap = capacity.select(F.col("date").alias("_cap_date"), "cumulative_installed_capacity_mw")
    return (stats.join(cap, stats["settlementDate"] == cap["_cap_date"], "left")
            .select(*[stats[c] for c in stats.columns], "cumulative_installed_capacity_mw"))


def with_capacity_utilisation(df: DataFrame) -> DataFrame:
    """Daily peak generation over installed capacity, a fraction not clipped at 1."""
    return df.withColumn(UTILISATION, share_of(F.col("max_generation"), F.col("cumulative_installed_capacity_mw")))


def low_share_days(utilisation: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Days whose maximum share is strictly below ``threshold`` (null maxima excluded), by date."""
    return utilisation.where(F.col(MAX_SHARE) < F.lit(threshold)).orderBy("settlementDate")


def low_share_spells(utilisation: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Runs of consecutive calendar days on which the peak share stayed below ``threshold``.

    One row per spell: first and last day, its length in days, the lowest
    and the mean daily peak share, and the mean peak utilisation of capacity
    over the spell (null when no day of the spell has one).  A day missing
    from the report, or one at or above the threshold, ends a spell; rows
    without a date or a share take no part.

    Each low day is numbered in date order; along a run of consecutive days
    the date minus that number is constant, so it keys the spell.  The
    numbering is the two-level running count of :func:`running_total`
    (per-year offsets and a window partitioned by year), never one window
    over every day, and the spells are one grouped aggregate.  The low days
    (at most one row per calendar day) are checkpointed to the shared
    checkpoint folder first, so the report behind them is computed once
    rather than once for each level of the count.
    """
    low = (utilisation
           .where(F.col("settlementDate").isNotNull() & (F.col(MAX_SHARE) < F.lit(threshold)))
           .select("settlementDate", MAX_SHARE, UTILISATION, F.lit(1.0).alias("_one"))
           .checkpoint())
    numbered = running_total(low, "settlementDate", "_one", "_rank")
    return (numbered
            .groupBy(F.date_sub("settlementDate", F.col("_rank").cast("int")).alias("_spell"))
            .agg(F.min("settlementDate").alias("spell_start"),
                 F.max("settlementDate").alias("spell_end"),
                 F.count(F.lit(1)).alias("spell_days"),
                 F.min(MAX_SHARE).alias("lowest_max_share"),
                 F.avg(MAX_SHARE).alias("mean_max_share"),
                 F.avg(UTILISATION).alias("mean_max_utilisation"))
            .drop("_spell")
            .orderBy("spell_start"))


def count_rows(df: DataFrame, name: str = "low_share_days") -> DataFrame:
    """One row with the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def fuel_mix_stack(mix: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Per (start time, fuel name): generation, fraction of that start time, stacking band.

    ``names`` are all fuel names that can occur (from the fuel dimension);
    names missing from the fixed stacking order follow it, sorted by name.
    Generation is first reduced per (start time, name) with a partial
    aggregate; the per-start-time window then runs on at most one row per
    fuel.
    """
    extra = sorted({n for n in (names or []) if n not in STACK_ORDER})
    extra_pos = F.array_position(F.array(*[F.lit(n) for n in extra]), F.col("name")) if extra else F.lit(0)
    position = stack_position("name")
    order = (F.when(position > 0, position)
             .otherwise(F.when(extra_pos > 0, extra_pos + F.lit(len(STACK_ORDER)))))
    per_name = (mix.withColumn("startTime", parse_start_time("startTime"))
                .groupBy("startTime", "name")
                .agg(F.coalesce(F.sum("generation"), F.lit(0)).cast("long").alias("generation")))
    total = F.sum("generation").over(Window.partitionBy("startTime"))
    with_fraction = per_name.select("startTime", "name", order.cast("int").alias("stack_order"), "generation",
                                    share_of(F.col("generation"), total).alias("fraction"))
    band = Window.partitionBy("startTime").orderBy("stack_order", "name") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return with_fraction.withColumn(
        "cumulative_fraction", F.when(F.col("fraction").isNotNull(), F.sum("fraction").over(band)))


def generation_envelope_series(stats: DataFrame, names=("Wind", "CCGT", "Nuclear")) -> DataFrame:
    """Long format (date, ``'<fuel> <column>'``, value) for max/median/min generation, by date."""
    cols = ["max_generation", "median_generation", "min_generation"]
    picked = stats.where(F.col("name").isin(list(names))) \
        .select("settlementDate", "name", *[F.col(c).cast("double").alias(c) for c in cols])
    long = picked.unpivot(["settlementDate", "name"], cols, "column", "value")
    return long.select("settlementDate", F.concat_ws(" ", "name", "column").alias("series"), "value") \
        .orderBy("settlementDate", "series")


def wind_ratio_series(utilisation: DataFrame) -> DataFrame:
    """Long format (date, series, value) of peak utilisation and peak share, by date."""
    cols = [UTILISATION, MAX_SHARE]
    return (utilisation.select("settlementDate", *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot(["settlementDate"], cols, "series", "value")
            .orderBy("settlementDate", "series"))


def hourly_wind_weather(wind_share: DataFrame, weather: DataFrame) -> DataFrame:
    """National wind output against mean observed wind speed, per hour present on both sides.

    ``wind_share`` are domestic readings of Wind (text ``startTime``);
    ``weather`` are hourly weather rows (``time``, ``windSpeed``).  Each side
    is reduced to one row per hour by a partial aggregate before the join.
    """
    wind = (wind_share.withColumn("hour", floor_hour(parse_start_time("startTime")))
            .groupBy("hour")
            .agg(F.avg("generation").alias("wind_generation_mw"), F.count("generation").alias("readings")))
    obs = (weather.groupBy(F.col("time").alias("hour"))
           .agg(F.avg("windSpeed").alias("mean_wind_speed"), F.count("windSpeed").alias("weather_rows")))
    return (wind.where(F.col("readings") > 0)
            .join(obs.where(F.col("weather_rows") > 0), on="hour", how="inner")
            .select("hour", "wind_generation_mw", "readings", "mean_wind_speed", "weather_rows"))


def forecast_skill(forecast: DataFrame, history: DataFrame, parameter: str = "windSpeed") -> DataFrame:
    """Forecast ``parameter`` against the value later observed at the same point and hour.

    One row per (latitude, longitude, lead_hours): the number of forecast
    hours with an observation, the mean error (forecast minus observed), the
    mean absolute error and the root mean square error.  ``lead_hours`` is
    the whole hours from the request to the forecast hour, rounded down (a
    forecast of an hour already begun has lead 0 or less).  Where several
    observations cover one point and hour their mean is the observed value.

    Observations are first reduced to one row per (point, hour) by a partial
    aggregate; the forecast rows then join them on (point, hour), a key fine
    enough that a point polled far more than others spreads over many
    partitions, and the errors are a partial aggregate per (point, lead).
    """
    keys = ["latitude", "longitude", "time"]
    observed = (history.where(F.col(parameter).isNotNull())
                .groupBy(*keys).agg(F.avg(parameter).alias("_observed")))
    lead = F.floor(F.timestamp_diff("SECOND", F.col("requested_at"), F.col("time")) / F.lit(3600))
    forecasts = forecast.where(F.col(parameter).isNotNull() & F.col("requested_at").isNotNull()) \
        .select(*keys, lead.cast("int").alias("lead_hours"), F.col(parameter).alias("_forecast"))
    error = F.col("_forecast") - F.col("_observed")
    return (forecasts.join(observed, on=keys, how="inner")
            .groupBy("latitude", "longitude", "lead_hours")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(error).alias("mean_error"),
                 F.avg(F.abs(error)).alias("mean_absolute_error"),
                 F.sqrt(F.avg(error * error)).alias("rmse"))
            .orderBy("latitude", "longitude", "lead_hours"))


def site_clusters(labelled_sites: DataFrame) -> DataFrame:
    """Per cluster of sites: plain mean position, installed capacity and number of sites."""
    return (labelled_sites.groupBy("cluster")
            .agg(F.avg("latitude").alias("cluster_latitude"), F.avg("longitude").alias("cluster_longitude"),
                 F.sum("installed_capacity_mw").alias("cluster_capacity_mw"),
                 F.count(F.lit(1)).alias("sites")))


def near_site_clusters(points: DataFrame, labelled_sites: DataFrame, max_distance_km: float = 50.0) -> DataFrame:
    """The rows of ``points`` within ``max_distance_km`` of a cluster centre, with the nearest one's ``cluster``.

    The centres are one row per cluster (bounded by k) and are applied as
    literals, so the rows are labelled where they are and never joined.
    """
    from gridspark.functions.geo import with_nearest_centre

    centres = site_clusters(labelled_sites).orderBy("cluster").collect()
    if not centres:
        return points.withColumn("cluster", F.lit(None).cast("int")).limit(0)
    label = F.array(*[F.lit(int(r["cluster"])) for r in centres])
    return (with_nearest_centre(points, [(r["cluster_latitude"], r["cluster_longitude"]) for r in centres])
            .where(F.col("centre_km") <= F.lit(max_distance_km))
            .withColumn("cluster", F.element_at(label, F.col("centre") + 1).cast("int"))
            .drop("centre", "centre_km"))


def wind_weather_by_cluster(labelled_sites: DataFrame, weather: DataFrame, wind_share: DataFrame,
                            max_distance_km: float = 50.0) -> DataFrame:
    """Hourly observed wind at each wind-site cluster against national wind output.

    ``labelled_sites`` are clean wind sites with a ``cluster`` label;
    ``weather`` are valid hourly weather rows (point, ``time``, values);
    ``wind_share`` are domestic readings of Wind with shares.

    Each weather point is attached to the nearest cluster centre by
    :func:`near_site_clusters`.  Weather rows that have a ``cluster`` already are
    taken as they are: a response holds many hours of one point, so labelling
    responses before they are flattened saves most of that work.  Per (cluster,
    hour): mean wind speed, circular mean wind direction, number of weather
    rows and points; joined to the national hourly mean wind output and mean
    domestic wind share on the hour.
    """
    centres = site_clusters(labelled_sites)
    located = weather if "cluster" in weather.columns else near_site_clusters(weather, labelled_sites, max_distance_km)
    rad = F.radians(F.col("windDirection"))
    # Two levels instead of a distinct count: per point and hour first, then
    # per cluster and hour, where each row is one point.
    per_point = (located.groupBy("cluster", F.col("time").alias("hour"), "latitude", "longitude")
                 .agg(F.sum("windSpeed").alias("_speed"), F.count("windSpeed").alias("_n"),
                      F.sum(F.sin(rad)).alias("_s"), F.sum(F.cos(rad)).alias("_c"),
                      F.count("windDirection").alias("_nd")))
    per_hour = (per_point.groupBy("cluster", "hour")
                .agg(share_of(F.sum("_speed"), F.sum("_n")).alias("mean_wind_speed"),
                     F.sum("_s").alias("_s"), F.sum("_c").alias("_c"), F.sum("_nd").alias("_nd"),
                     F.sum("_n").alias("weather_rows"), F.count(F.lit(1)).alias("weather_points")))
    per_hour = per_hour.withColumn(
        "mean_wind_direction",
        F.when(F.col("_nd") > 0, F.pmod(F.degrees(F.atan2("_s", "_c")), F.lit(360.0)))).drop("_s", "_c", "_nd")
    national = (wind_share.withColumn("hour", floor_hour(parse_start_time("startTime")))
                .groupBy("hour")
                .agg(F.avg("generation").alias("national_wind_generation_mw"),
                     F.avg("percentage_of_total_generation").alias("national_wind_share")))
    return (per_hour.join(centres, on="cluster", how="inner")
            .join(national, on="hour", how="inner")
            .select("cluster", "hour", "cluster_latitude", "cluster_longitude", "cluster_capacity_mw", "sites",
                    "weather_points", "weather_rows", "mean_wind_speed", "mean_wind_direction",
                    "national_wind_generation_mw", "national_wind_share"))


def calm_day_cover(settled: DataFrame, fuel_dim: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Each fuel's mean output on calm days against all other days, to see what stands in for wind.

    ``settled`` holds one value per interval and fuel.  A day is calm when
    wind's highest share of domestic generation stays below ``threshold``; days
    without any share are left out.  ``cover_mw`` is what a fuel adds on calm days.
    """
    known = enrich_fuel(settled.where("generation is not null"), fuel_dim)
    domestic = (F.col("group") != INTERCONNECTOR_GROUP) & (F.col("name") != PUMPED_STORAGE_NAME)
    shares = (known.groupBy("settlementDate", "startTime")
              .agg(F.sum(F.when(domestic, F.col("generation"))).alias("total"),
                   F.sum(F.when(F.col("fuelType") == "WIND", F.col("generation"))).alias("wind")))
    days = (shares.where("total <> 0 and wind is not null").groupBy("settlementDate")
            .agg((F.max(F.col("wind") / F.col("total")) < threshold).alias("calm")))
    day_sums = known.groupBy("fuelType", "group", "name", "settlementDate").agg(F.sum("generation").alias("mw"), F.count("*").alias("n"))
    calm, other = F.col("calm"), ~F.col("calm")
    result = day_sums.join(days, "settlementDate").groupBy("fuelType", "group", "name").agg(
        F.count_if(calm).alias("calm_days"), F.count_if(other).alias("other_days"),
        *(F.try_divide(F.sum(F.when(kind, F.col("mw"))), F.sum(F.when(kind, F.col("n")))).alias(name)
          for kind, name in ((calm, "calm_mean_mw"), (other, "other_mean_mw"))))
    return result.withColumn("cover_mw", F.round(F.col("calm_mean_mw") - F.col("other_mean_mw"), 3))


def wind_only_balance(settled: DataFrame, fuel_dim: DataFrame) -> DataFrame:
    """Daily surplus or deficit if wind were scaled up to meet all demand, and the store this would take.

    ``settled`` holds one value per half-hour and fuel.  Demand is the energy
    of all known fuels, interconnectors and pumped storage included with their
    sign.  ``wind_multiple`` makes wind meet demand over all days together;
    ``store_mwh`` is the day-end level of a loss-free store that never runs
    dry.  Without any wind these columns and the balance are null.

    The readings are reduced to one row per day first, in whole numbers, so
    running sums carry no rounding from day to day.
    """
    known = enrich_fuel(settled.where("generation is not null"), fuel_dim)
    wind = F.when(F.col("fuelType") == "WIND", F.col("generation")).otherwise(0)
    days = known.groupBy("settlementDate").agg(F.sum("generation").alias("demand"), F.sum(wind).alias("wind")).checkpoint()
    sums = running_total(running_total(days, "settlementDate", "demand", "demand_so_far"), "settlementDate", "wind", "wind_so_far")
    multiple = days.agg(F.try_divide(F.sum("demand"), F.sum("wind"))).scalar()
    levels = sums.withColumn("wind_multiple", multiple).withColumn(
        "level", (F.col("wind_so_far") * F.col("wind_multiple") - F.col("demand_so_far")) * 0.5).checkpoint()
    lowest = levels.agg(F.least(F.min("level"), F.lit(0.0))).scalar()
    return levels.select(
        "settlementDate", (F.col("demand") * 0.5).cast("double").alias("demand_mwh"), (F.col("wind") * 0.5).cast("double").alias("wind_mwh"),
        "wind_multiple", F.round((F.col("wind") * F.col("wind_multiple") - F.col("demand")) * 0.5, 3).alias("balance_mwh"),
        F.round(F.col("level") - lowest, 3).alias("store_mwh"))


def wind_storage_sizing(settled: DataFrame, fuel_dim: DataFrame, overbuilds: tuple[float, ...] = (1.0, 1.25, 1.5, 2.0, 3.0)) -> DataFrame:
    """The smallest loss-free store with which wind alone always meets demand, for each degree of overbuilding wind.

    Supply is wind's energy scaled to all demand, times ``overbuild``.  The store
    starts full; surplus refills it, and what no longer fits is curtailed.

    With the running sum of what supply lacks, the store must hold the largest
    rise from any earlier low, and what is curtailed is how far the sum falls
    below zero.  Sums and lows run in two levels, by year and within it.
    """
    known = enrich_fuel(settled.where("generation is not null"), fuel_dim)
    wind = F.when(F.col("fuelType") == "WIND", F.col("generation")).otherwise(0)
    halves = (known.groupBy(parse_start_time("startTime").alias("at"))
              .agg(F.sum("generation").alias("demand"), F.sum(wind).alias("wind")).checkpoint())
    sums = running_total(running_total(halves, "at", "demand", "demand_so_far"), "at", "wind", "wind_so_far")
    multiple = halves.agg(F.try_divide(F.sum("demand"), F.sum("wind"))).scalar()
    levels = (sums.withColumn("overbuild", F.explode(F.array(*map(F.lit, overbuilds)))).withColumn("scale", multiple * F.col("overbuild"))
              .select("overbuild", "at", F.year("at").alias("year"), "demand", (F.col("wind") * F.col("scale") < F.col("demand")).alias("short"),
                      ((F.col("demand_so_far") - F.col("wind_so_far") * F.col("scale")) * 0.5).alias("lack")).checkpoint())
    earlier = Window.partitionBy("overbuild").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = levels.groupBy("overbuild", "year").agg(F.min("lack").alias("low")).select("overbuild", "year", F.min("low").over(earlier).alias("before"))
    within = Window.partitionBy("overbuild", "year").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    low = F.least(F.lit(0.0), F.coalesce("before", F.lit(0.0)), F.min("lack").over(within))
    sized = (levels.join(years, ["overbuild", "year"]).withColumn("rise", F.col("lack") - low).groupBy("overbuild")
             .agg(F.max("rise").alias("storage"), (-F.least(F.min("lack"), F.lit(0.0))).alias("curtailed"), F.avg("demand").alias("mean"),
                  F.avg(F.col("short").cast("int")).alias("short_share"), F.count("lack").alias("n")))
    known_wind = F.col("n") > 0
    return sized.select("overbuild", F.round("storage", 3).alias("storage_mwh"), F.try_divide("storage", 24 * F.col("mean")).alias("storage_days"),
                        F.when(known_wind, F.round("curtailed", 3)).alias("curtailed_mwh"), "short_share")
