"""History of a table that is published in editions, each holding all rows.

A version of a row is valid from the date of the first edition that holds it to
the date of the next edition that holds it no more, or holds it with other values.
Versions are stored in two kinds of parts: the open ones in one, and those that an
edition ended in one for each edition.  So a new edition is compared with the open
versions only, and what ended earlier is neither read nor written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.times import date_literal
from gridspark.sinks.versions import PART, current_parts, read_parts, replace_parts

OPEN, ENDED = "open", "ended "
VALID_FROM, VALID_TO = "valid_from", "valid_to"


def _history_schema(rows: T.StructType) -> T.StructType:
    return T.StructType([*[T.StructField(f.name, f.dataType) for f in rows.fields],
                         T.StructField(VALID_FROM, T.DateType()), T.StructField(VALID_TO, T.DateType())])


def load_edition(edition: DataFrame, path: str, published: str) -> None:
    """Add the edition published on a date (``yyyy-MM-dd``) to the history at ``path``.

    The latest edition may be loaded again, also with other rows, and takes the
    place of its earlier load.  An edition older than the latest raises
    ``ValueError``.  Rows are compared in all columns, nulls being equal; rows
    that an edition repeats are one row.
    """
    spark, schema, columns = edition.sparkSession, _history_schema(edition.schema), edition.columns
    ended = f"{ENDED}{published}"
    latest = current_parts(spark, path).where(F.col(PART).startswith(ENDED)).agg(F.max(PART)).first()[0]
    if latest is not None and latest > ended:
        raise ValueError(f"the history already has an edition of {latest.removeprefix(ENDED)}, which is after {published}")
    parts = spark.createDataFrame([(OPEN,), (ended,)], "part string")
    day = date_literal(published)
    # the open versions as they were before this edition, also if it has been loaded already
    before = read_parts(spark, path, schema, parts).where(F.col(VALID_FROM) < day) if latest else spark.createDataFrame([], schema)
    held = (before.select(*columns, VALID_FROM, F.lit(False).alias("now"))
            .union(edition.select(*columns, F.lit(None).cast("date").alias(VALID_FROM), F.lit(True).alias("now")))
            .groupBy(*columns).agg(F.max(VALID_FROM).alias(VALID_FROM), F.max("now").alias("now")))
    versions = held.select(*columns, F.coalesce(VALID_FROM, day).alias(VALID_FROM), F.when(~F.col("now"), day).alias(VALID_TO))
    replace_parts(versions, path, F.when(F.col(VALID_TO).isNull(), OPEN).otherwise(ended), parts)


def read_history(spark: SparkSession, path: str, rows: T.StructType) -> DataFrame:
    """All versions, with ``valid_from`` and ``valid_to`` (null while a version is valid); ``rows`` is the schema of an edition."""
    return read_parts(spark, path, _history_schema(rows))


def valid_on(history: DataFrame, day: str) -> DataFrame:
    """The rows that were valid on a day, as the last edition up to then had them."""
    at = date_literal(day)
    return history.where((F.col(VALID_FROM) <= at) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > at))).drop(VALID_FROM, VALID_TO)
