"""Writers for typed tables and published reports.

Partitioned tables are written with dynamic partition overwrite: a write
replaces exactly the partitions present in the new data and leaves every
other partition's files untouched, so one settlement day can be re-published
without rewriting the rest.  Before a partitioned write the rows are
rebalanced on the partition key; adaptive execution splits a hot partition
value across several tasks and merges small ones, so file sizes stay even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing only those partitions."""
    (df.hint("rebalance", *partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an unpartitioned table (by default refusing to replace an existing one)."""
    df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema, columns in schema order.

    Partition columns come back at the end of a partitioned Parquet table;
    selecting by the schema's names restores the declared order.
    """
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
