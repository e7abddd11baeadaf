"""Readers for the landed raw tables.

Each reader takes the folder holding the tables (or a path to one table) and
always passes the declared schema, so Parquet column pruning and filter
pushdown apply from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.sources import schemas

FUEL_READINGS = "fuel_readings"
FUEL_HALFHOURLY = "fuel_halfhourly"
SITE_REGISTER = "site_register"
SITE_OUTPUT = "site_output"
WEATHER_RESPONSES = "weather_responses"

_SCHEMAS = {
    FUEL_READINGS: schemas.FUEL_READINGS,
    FUEL_HALFHOURLY: schemas.FUEL_READINGS,
    SITE_REGISTER: schemas.SITE_REGISTER,
    SITE_OUTPUT: schemas.SITE_OUTPUT,
    WEATHER_RESPONSES: schemas.WEATHER_RESPONSES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table under a folder of landed tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_fuel_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FUEL_READINGS)


def read_site_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SITE_REGISTER)


def read_weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEATHER_RESPONSES)


def read_landed_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read landed API bodies stored as JSON arrays (one array per file).

    Multi-line JSON files do not split, so land many moderate files and
    convert them once to Parquet with the ingest jobs in ``gridspark.sinks``.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)
