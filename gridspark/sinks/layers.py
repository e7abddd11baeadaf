"""The three storage layers: landed copies, typed clean tables and published reports.

``landed``   raw rows exactly as received, by load and landing month, so that a
             repeated load replaces itself and no other;
``clean``    typed tables with rejects quarantined beside them;
``reports``  the published daily fuel statistics, wind utilisation and
             cumulative capacity.

The upper layers are rebuilt from all landed rows.  The register is a full
extract each time, so its latest copy replaces the one before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.fuel import fuel_dimension
from gridspark.operators.calendar import cumulative_capacity
from gridspark.plans import utilisation as util_plans
from gridspark.sinks import ingest
from gridspark.sinks.ingest import (
    as_landed, ingest_generation_readings, ingest_site_register, ingest_weather_forecasts, ingest_weather_history,
    publish_daily_fuel_stats,
)
from gridspark.sinks.tables import write_partitioned
from gridspark.sinks.versions import read_parts, replace_parts
from gridspark.sources import schemas
from gridspark.operators.sites import clean_wind_sites

CAPACITY_SCHEMA = T.StructType([T.StructField("date", T.DateType()),
                                T.StructField("cumulative_installed_capacity_mw", T.DoubleType())])
UTILISATION_SCHEMA = T.StructType(ingest.STATS_SCHEMA.fields + [
    T.StructField("cumulative_installed_capacity_mw", T.DoubleType()),
    T.StructField("max_generation_as_percentage_of_installed_capacity", T.DoubleType())])

LANDED = "landed"
CLEAN = "clean"
REPORTS = "reports"


def write_landed(readings: DataFrame, register: DataFrame, responses: DataFrame, root: str,
                 load: str | None = None) -> dict[str, str]:
    """Copy the raw tables into the landed layer; returns table name -> path.

    ``load`` names the load; repeating a name replaces that load.  By default each call is a new one.
    """
    name = load or uuid.uuid4().hex
    this = readings.sparkSession.createDataFrame([(name,), ("all",)], "load string")
    paths = {
        "fuel_readings": f"{root}/{LANDED}/fuel_readings",
        "site_register": f"{root}/{LANDED}/site_register",
        "weather_responses": f"{root}/{LANDED}/weather_responses",
    }
    month = F.date_format("landed_at", "yyyy-MM")
    for table, rows in (("fuel_readings", readings), ("weather_responses", responses)):
        replace_parts(rows.withColumn("landed_month", month), paths[table], F.lit(name), this.where("load <> 'all'"), ("landed_month",))
    replace_parts(register, paths["site_register"], F.lit("all"), this.where("load = 'all'"))
    return paths


def write_layers(spark: SparkSession, readings: DataFrame, register: DataFrame, responses: DataFrame,
                 root: str, as_of, ingested_at=None, load: str | None = None) -> DataFrame:
    """Persist all three layers under ``root`` and return a manifest.

    The manifest has one row per written table: ``layer``, ``table``,
    ``path`` and ``rows`` (counted from the written files).  The clean
    layer is built from the landed copies and the reports from the clean
    tables, so each layer can be rebuilt from the one below it.
    """
    landed = write_landed(readings, register, responses, root, load)
    raw_schemas = {"fuel_readings": schemas.FUEL_READINGS, "site_register": schemas.SITE_REGISTER,
                   "weather_responses": schemas.WEATHER_RESPONSES}
    written = [(LANDED, name, path, raw_schemas[name]) for name, path in landed.items()]

    landed_readings, landed_register, landed_responses = (read_parts(spark, landed[name], schema) for name, schema in raw_schemas.items())

    clean_root = f"{root}/{CLEAN}"
    clean_readings = as_landed(ingest_generation_readings(spark, landed_readings, f"{clean_root}/generation"))
    ingest_site_register(spark, landed_register, f"{clean_root}/register")
    ingest_weather_history(spark, landed_responses, f"{clean_root}/weather", ingested_at, load="all")
    ingest_weather_forecasts(spark, landed_responses, f"{clean_root}/weather", ingested_at, load="all")
    written += [
        (CLEAN, "fuel_readings", f"{clean_root}/generation/readings", schemas.TYPED_FUEL_READINGS),
        (CLEAN, "fuel_reading_rejects", f"{clean_root}/generation/rejects", ingest.READING_REJECT_SCHEMA),
        (CLEAN, "site_register", f"{clean_root}/register/site_register", schemas.REGISTER),
        (CLEAN, "weather_history", f"{clean_root}/weather/weather_history", ingest.HISTORY_SCHEMA),
        (CLEAN, "weather_history_rejects", f"{clean_root}/weather/weather_history_rejects",
         ingest.WEATHER_REJECT_SCHEMA),
        (CLEAN, "weather_forecasts", f"{clean_root}/weather/weather_forecasts", ingest.FORECAST_SCHEMA),
        (CLEAN, "weather_forecasts_rejects", f"{clean_root}/weather/weather_forecasts_rejects",
         ingest.WEATHER_REJECT_SCHEMA),
    ]

    report_root = f"{root}/{REPORTS}"
    fuel_dim = fuel_dimension(spark)
    publish_daily_fuel_stats(spark, clean_readings, fuel_dim, report_root)
    clean_sites = clean_wind_sites(read_parts(spark, f"{clean_root}/register/site_register", schemas.REGISTER))
    capacity = cumulative_capacity(clean_sites, as_of)
    write_partitioned(capacity.withColumn("year", F.year("date")), f"{report_root}/cumulative_capacity", ["year"])
    capacity_back = spark.read.schema(CAPACITY_SCHEMA).parquet(f"{report_root}/cumulative_capacity")
    utilisation = util_plans.wind_utilisation(clean_readings, fuel_dim, capacity_back)
    write_partitioned(utilisation, f"{report_root}/wind_utilisation", ["settlementDate"])
    written += [
        (REPORTS, "daily_fuel_stats", f"{report_root}/daily_fuel_stats", ingest.STATS_SCHEMA),
        (REPORTS, "cumulative_capacity", f"{report_root}/cumulative_capacity", CAPACITY_SCHEMA),
        (REPORTS, "wind_utilisation", f"{report_root}/wind_utilisation", UTILISATION_SCHEMA),
    ]

    counts = [(spark.read.schema(schema).parquet(path) if layer == REPORTS else read_parts(spark, path, schema)).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(layer).alias("layer"), F.lit(table).alias("table"), F.lit(path).alias("path"), "rows")
              for layer, table, path, schema in written]
    return reduce(DataFrame.unionByName, counts)

