"""Tables whose parts, such as days or loads, are replaced whole.

Every write brings a new folder ``data/version=<id>`` and then one new list under
``current`` that names the version of each part.  Readers follow the newest
complete list, so

* a write that is stopped leaves the table as it was;
* a part that is written again leaves nothing old behind, even where it has become empty;
* a reader never sees half of a write.

One writer at a time: of two that start from the same list, the second fails and
can be repeated.  Files of earlier versions stay until they are cleared away, which
:func:`superseded_parts` lists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART, VERSION = "part", "version"
CURRENT_SCHEMA = T.StructType([T.StructField(PART, T.StringType()), T.StructField(VERSION, T.StringType())])


def _lists(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """Numbers of the lists under ``path``, and whether each is complete."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/current")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = [status.getPath() for status in fs.listStatus(folder)]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted((int(p.getName()), fs.exists(done(p, "_SUCCESS"))) for p in found)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether the table has had a complete write."""
    return any(complete for _, complete in _lists(spark, path))


def current_parts(spark: SparkSession, path: str) -> DataFrame:
    """``part`` and ``version`` of every part of the table; no rows before the first write."""
    complete = [number for number, whole in _lists(spark, path) if whole]
    if not complete:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{path}/current/{complete[-1]:09d}")


def replace_parts(rows: DataFrame, path: str, part: Column, parts: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
    """Make ``rows`` the whole content of the given parts of the table at ``path``.

    ``part`` names the part of each row as text.  The first column of ``parts``
    names all parts to replace; those without rows become empty.  Within a part,
    files are laid out by the columns ``partition_by``.
    """
    spark = rows.sparkSession
    version, lists = uuid.uuid4().hex, _lists(spark, path)
    kept = current_parts(spark, path)
    layout = [PART, *partition_by]
    (rows.withColumn(PART, part.cast("string")).hint("rebalance", *layout)
     .write.partitionBy(*layout).parquet(f"{path}/data/{VERSION}={version}"))
    replaced = parts.select(F.col(parts.columns[0]).cast("string").alias(PART)).distinct()
    now = kept.join(replaced, PART, "left_anti").unionByName(replaced.withColumn(VERSION, F.lit(version)))
    # One file, so that the list appears at once; it has a row for each day or load.
    now.coalesce(1).write.parquet(f"{path}/current/{lists[-1][0] + 1 if lists else 0:09d}")


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: DataFrame | None = None) -> DataFrame:
    """The table's current rows with the columns of ``schema``; of the parts named in the first column of ``parts`` only, if given.

    The list of current parts has a row for each day or load, so it is
    broadcast, and files of other versions and parts are skipped.
    """
    current = current_parts(spark, path)
    if parts is not None:
        current = current.join(parts.select(F.col(parts.columns[0]).cast("string").alias(PART)), PART, "left_semi")
    data = spark.read.schema(T.StructType([*schema.fields, *CURRENT_SCHEMA.fields])).parquet(f"{path}/data")
    return data.join(F.broadcast(current), [PART, VERSION], "left_semi").select(*[f.name for f in schema.fields])


def superseded_parts(spark: SparkSession, path: str) -> DataFrame:
    """``version`` and ``part`` of the folders under ``data`` that no new reader needs."""
    written = spark.read.schema(CURRENT_SCHEMA).parquet(f"{path}/data").select(VERSION, PART).distinct()
    return written.join(F.broadcast(current_parts(spark, path)), [VERSION, PART], "left_anti")
