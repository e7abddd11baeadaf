"""Load landed answers of the generation feed, each a JSON array of readings, into stored tables.

The feed is fetched by ranges of publish time, so answers meet or overlap within
settlement days.  :func:`load_readings_json` keeps every load's readings side by
side, repeats included; :func:`merge_publish_ranges` keeps one row per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.session import new_run_dir
from gridspark.sinks.ingest import reading_fault, type_readings
from gridspark.sinks.versions import is_written, read_parts, replace_parts
from gridspark.sources import schemas

RESPONSE_REJECT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("response", "element", "reason")])
#: Typed readings as the feed answers them, without the time of landing.
ANSWERED_READINGS = T.StructType([f for f in schemas.TYPED_FUEL_READINGS.fields if f.name != "landed_at"])
READING_KEYS = [f.name for f in ANSWERED_READINGS.fields if f.name != "generation"]


def read_responses(spark: SparkSession, path: str, name: str = r"([^/]+)$") -> DataFrame:
    """``response`` and ``value`` of every file under ``path``.

    The first group of the pattern ``name`` is what a file's path calls the
    response; by default it is the file's name.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return files.select(F.regexp_extract("_metadata.file_path", name, 1).alias("response"), "value")


def type_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into typed readings and rejected elements with a reason.

    Each element is taken apart on its own, so a bad one costs no other.  What
    :func:`type_readings` rejects or whose generation is no whole number is a
    reject, and so is a response that is no JSON array, such as an error answer.
    Responses are parsed once, into a table in the shared working folder that
    both results read.
    """
    spark, path = responses.sparkSession, new_run_dir(responses.sparkSession, "response-elements")
    listed = F.transform(F.when(F.col("value").rlike(r"\A\s*\["), F.from_json("value", "array<string>")),
                         lambda element: F.struct(element.alias("element"), F.lit(True).alias("listed")))
    whole = F.array(F.struct(F.col("value").alias("element"), F.lit(False).alias("listed")))
    fields = [f for f in schemas.FUEL_READINGS.fields if f.name != "landed_at"]
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    read = (responses.select("response", F.explode(F.coalesce(listed, whole)).alias("e")).select("response", "e.*")
            .withColumn("r", F.from_json("element", texts))
            .select("response", "element", "listed", F.col("r.generation").alias("given"),
                    *[F.col(f"r.{f.name}").try_cast(f.dataType).alias(f.name) for f in fields]))
    reason = F.when(~F.col("listed"), F.lit("not a JSON array")).otherwise(F.coalesce(
        reading_fault(), F.when(F.col("given").isNotNull() & F.col("generation").isNull(), F.lit("bad generation"))))
    marked = read.withColumn("reason", reason).select(
        "response", F.when(F.col("reason").isNotNull(), F.col("element")).alias("element"), "reason", *[f.name for f in fields])
    marked.write.parquet(path)
    marked = spark.read.schema(marked.schema).parquet(path)
    typed, _ = type_readings(marked.where("reason is null").withColumn("landed_at", F.lit(None).cast("timestamp_ntz")))
    return typed.drop("landed_at"), marked.where("reason is not null").select("response", "element", "reason")


def read_response_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected elements of all responses, each with its reason."""
    return read_parts(spark, f"{out_dir}/rejects", RESPONSE_REJECT_SCHEMA)


def load_readings_json(spark: SparkSession, path: str, out_dir: str, load: str | None = None) -> DataFrame:
    """Load landed responses, one JSON array per file, into the typed readings table and return it.

    ``load`` names the load, by default after ``path``.  A repeated load replaces
    itself, with its rejects; readings of other loads stay, also on the same day.
    """
    typed, rejects = type_responses(read_responses(spark, path))
    name = load or path
    this = spark.createDataFrame([(name,)], "load string")
    replace_parts(typed, f"{out_dir}/readings", F.lit(name), this, ("settlementDate",))
    replace_parts(rejects, f"{out_dir}/rejects", F.lit(name), this)
    return read_parts(spark, f"{out_dir}/readings", ANSWERED_READINGS)


def merge_publish_ranges(responses: DataFrame, out_dir: str) -> DataFrame:
    """Merge responses for overlapping ranges of publish time into the stored readings and return them all.

    Readings alike in everything but ``generation`` are one: within a load the
    largest generation stands, and that of a later load replaces it.  Only the
    settlement days that the load touches are read and written anew.  Rejects
    are kept by response, so one that is loaded again leaves none of its earlier ones.
    """
    spark, path = responses.sparkSession, f"{out_dir}/readings"
    typed, rejects = type_responses(responses)
    days = typed.select("settlementDate").distinct()
    merged = typed.withColumn("later", F.lit(True))
    if is_written(spark, path):
        merged = merged.unionByName(read_parts(spark, path, ANSWERED_READINGS, days).withColumn("later", F.lit(False)))
    newest = F.when(F.max("later"), F.max(F.when(F.col("later"), F.col("generation")))).otherwise(F.max("generation"))
    replace_parts(merged.groupBy(*READING_KEYS).agg(newest.alias("generation")), path, F.col("settlementDate"), days)
    replace_parts(rejects, f"{out_dir}/rejects", F.col("response"), responses.select("response"))
    return read_parts(spark, path, ANSWERED_READINGS)
