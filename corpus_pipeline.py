"""From raw documents to training tokens: five steps, each written before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import byte_pairs, mixing, personal_data, shingle_join, toxicity
from gridspark.llm.stored import stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table ``labels`` does not find toxic."""
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.keep_clean(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id."""
    return shingle_join.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with mail and network addresses, card and phone numbers replaced by their kind."""
    return _measured(personal_data.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix with source weights 1, 2, 3, repeating, takes them."""
    return _measured(mixing.mixed_documents(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document, by the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
