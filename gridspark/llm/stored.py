"""Written intermediate tables and size-checked broadcasts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridspark.session import new_run_dir

#: Most rows of a two-column table of integers that is worth sending to every executor (about 16 MB).
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    This cuts the lineage: a lost executor costs no earlier step, and a table
    used several times is computed once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(keys: DataFrame) -> DataFrame:
    """``keys`` marked for broadcast if counting shows it to be small, else unchanged.

    ``keys`` is a stored table of a few integers per row, so the count reads
    no data.  Beyond the bound the join shuffles both sides.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows made on the driver.

    It is handed over as Arrow data.  A list of rows would start Python workers
    on the executors, which then stay and hold memory.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields))
