"""Readers for the renewable project register's published editions.

The register is published as a spreadsheet and as a CSV file whose headers
are the long display names.  The CSV reader maps those headers to the plain
source names of :data:`gridspark.sources.schemas.SITE_REGISTER` and casts
types, so the rest of the library sees one schema whichever edition landed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.sources.schemas import SITE_REGISTER

# Display headers of the register's working columns in the published CSV
# edition, mapped to the plain source names used by the typed table.
CSV_HEADERS = {
    "Ref ID": "ref_id",
    "Operator (or Applicant)": "operator_or_applicant",
    "Site Name": "site_name",
    "Technology Type": "technology_type",
    "Storage Type": "storage_type",
    "Installed Capacity (MWelec)": "installed_capacity_mwelec",
    "Turbine Capacity (MW)": "turbine_capacity_mw",
    "No. of Turbines": "no_of_turbines",
    "Height of Turbines (m)": "height_of_turbines_m",
    "Development Status": "development_status",
    "County": "county",
    "Region": "region",
    "Country": "country",
    "Post Code": "post_code",
    "X-coordinate": "x_coordinate",
    "Y-coordinate": "y_coordinate",
    "Operational": "operational",
}


NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` by their header line; empty files have none and are left out.

    One line per file reaches the driver.
    """
    first = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), first.alias("place"), "value")
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    # file paths come as addresses, in which special characters are written as codes
    name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    return {r["header"]: r["files"] for r in headers.groupBy("header").agg(F.sort_array(F.collect_list(name)).alias("files")).collect()}


def register_csv_rows(spark: SparkSession, path: str, date_format: str = "dd/MM/yyyy",
                      encoding: str = "UTF-8") -> DataFrame:
    """The CSV edition (header row, quoted multi-line fields) in the register schema, with a ``reason``.

    Headers are matched by exact text, in any order and in each file on its own;
    a missing header fails the read.  Columns of the register schema that the CSV does not carry are
    null, as is empty text.  ``reason`` names the first column whose number or
    date cannot be read, and is null for a row that is read whole.
    """
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("encoding", encoding).option("inferSchema", False))
    groups = list(files_by_header(spark, path).values()) or [path]
    return reduce(DataFrame.union, [_read_columns(reader.csv(files), date_format) for files in groups])


def _read_columns(raw: DataFrame, date_format: str) -> DataFrame:
    """The register's columns of files that share a header line."""
    by_name = {plain: header for header, plain in CSV_HEADERS.items()}
    cols, reasons = [], []
    for field in SITE_REGISTER.fields:
        header = by_name.get(field.name)
        if header is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = value = F.nullif(F.col(f"`{header}`"), F.lit(""))
        if isinstance(field.dataType, T.DateType):
            value = F.try_to_date(F.trim(text), date_format)
        elif not isinstance(field.dataType, T.StringType):
            number = F.regexp_replace(F.trim(text), ",", "")
            value = F.when(number.rlike(NUMBER), number.try_cast(field.dataType))
        if value is not text:
            reasons.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"unreadable {header}")))
        cols.append(value.alias(field.name))
    return raw.select(*cols, F.coalesce(*reasons).alias("reason"))


def read_register_csv(spark: SparkSession, path: str, date_format: str = "dd/MM/yyyy",
                      encoding: str = "UTF-8") -> DataFrame:
    """The CSV edition in the register schema; a row that cannot be read whole fails the query."""
    rows = register_csv_rows(spark, path, date_format, encoding)
    checked = F.when(F.col("reason").isNull(), F.col("ref_id")).otherwise(F.raise_error(F.col("reason")))
    return rows.withColumn("ref_id", checked).select(*[f.name for f in SITE_REGISTER.fields])
