"""Relational steps on the renewable project register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.geo import with_wgs84
from gridspark.sources.schemas import REGISTER_COLUMNS

OPERATIONAL = "Operational"
WIND_PREFIX = "Wind"

CLEAN_SITE_COLUMNS = [name for _, name, _ in REGISTER_COLUMNS] + ["latitude", "longitude"]


def project_site_columns(register: DataFrame) -> DataFrame:
    """Keep the register's 17 working columns, renamed, in a fixed order.

    Source columns are selected by exact (quoted) name, so a missing or
    renamed source column fails the query instead of passing silently.
    """
    return register.select(*[F.col(f"`{src}`").cast(dtype).alias(name) for src, name, dtype in REGISTER_COLUMNS])


def filter_operational(sites: DataFrame) -> DataFrame:
    """Projects whose status is exactly ``Operational`` (case and spaces count)."""
    return sites.where(F.col("development_status") == F.lit(OPERATIONAL))


def filter_wind_technology(sites: DataFrame) -> DataFrame:
    """Projects whose technology starts with ``Wind`` (case-sensitive, untrimmed)."""
    return sites.where(F.col("technology_type").startswith(WIND_PREFIX))


def drop_missing_coordinates(sites: DataFrame) -> DataFrame:
    """Drop a project if either grid coordinate is null; zero is kept."""
    return sites.where(F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull())


def drop_missing_operational_date(sites: DataFrame) -> DataFrame:
    """Drop projects with no operational date."""
    return sites.where(F.col("date_operational").isNotNull())


def fill_missing_capacity(sites: DataFrame) -> DataFrame:
    """Null installed capacity becomes 0.0 (NaN is left as it is)."""
    return sites.withColumn("installed_capacity_mw", F.coalesce(F.col("installed_capacity_mw"), F.lit(0.0)))


def add_coordinates(sites: DataFrame) -> DataFrame:
    """Add WGS84 ``latitude`` and ``longitude`` from the grid coordinates."""
    return with_wgs84(sites, "x_coordinate", "y_coordinate", "latitude", "longitude")


def clean_wind_sites(projected: DataFrame) -> DataFrame:
    """Operational wind projects with both coordinates and a date, geolocated.

    ``projected`` has the 17 working columns.  The filters come first so the
    scan only decodes matching rows (status and technology predicates reach
    the Parquet reader); the coordinate conversion runs on survivors only.
    """
    return (projected
            .transform(filter_operational)
            .transform(filter_wind_technology)
            .transform(drop_missing_coordinates)
            .transform(drop_missing_operational_date)
            .transform(fill_missing_capacity)
            .transform(add_coordinates)
            .select(*CLEAN_SITE_COLUMNS))


def site_centroid(sites: DataFrame) -> DataFrame:
    """One row: the unweighted mean latitude and longitude of ``sites`` (nulls when empty)."""
    return sites.agg(F.avg("latitude").alias("center_latitude"), F.avg("longitude").alias("center_longitude"))


def site_map_layer(sites: DataFrame, color_column: str = "technology_type") -> DataFrame:
    """Per site: position, label, marker size, colour category and the map centre.

    The centre is a scalar subquery over the same sites: computed once and
    handed to every task as a value, with no join.
    """
    centre = site_centroid(sites)
    return sites.select(
        "ref_id", "site_name", "latitude", "longitude",
        F.col("installed_capacity_mw").alias("size"),
        F.col(color_column).cast("string").alias("color"),
        centre.select("center_latitude").scalar().alias("center_latitude"),
        centre.select("center_longitude").scalar().alias("center_longitude"),
    )
