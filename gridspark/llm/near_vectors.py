"""Near-duplicate embeddings by quantised tile products with error bounds.

Vectors are dealt into blocks, and every pair of blocks forms a tile that one
task compares.  A tile multiplies eight-bit codes of the unit vectors.  Each
vector's quantisation error is measured, which bounds the error of every
product: most pairs are settled by the bounds, and only those that may lie on
either side of the threshold are computed in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.components import connected_components
from gridspark.llm.stored import stored

#: Distinct vectors in a block, about; a task holds two blocks.
BLOCK_ROWS = 4096
#: Rows of a tile that are compared at once.
STRIP_ROWS = 512
#: Covers rounding in the single-precision scaling of exact integer products.
ROUNDING = 1e-5


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their eight-bit codes, the codes' scales and the length of what the codes miss."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None])
    return unit, codes.astype(np.int8), scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def close_pairs(left: tuple, right: tuple, threshold: float) -> np.ndarray:
    """Which pairs of quantised vectors have a cosine of ``threshold`` or more."""
    (unit_a, codes_a, scale_a, miss_a), (unit_b, codes_b, scale_b, miss_b) = left, right
    kind = np.float32 if codes_a.shape[1] * 127 * 127 < 1 << 24 else np.float64  # sums of products stay exact
    about = codes_a.astype(kind) @ codes_b.astype(kind).T
    about *= scale_a.astype(kind)[:, None]
    about *= scale_b.astype(kind)
    # |a.b - a'.b'| <= |a'||b - b'| + |a - a'||b|, with |b| = 1 and |a'| <= 1 + |a - a'|
    error = (miss_a[:, None] + (1 + miss_a[:, None]) * miss_b + ROUNDING).astype(kind)
    close = about >= threshold + error
    i, j = np.nonzero((about >= threshold - error) & ~close)
    for part in range(0, len(i), 1 << 16):
        a, b = i[part:part + (1 << 16)], j[part:part + (1 << 16)]
        close[a, b] = np.einsum("ij,ij->i", unit_a[a], unit_b[b]) >= threshold
    return close


def _compare(threshold: float):
    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
        vectors = tile["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        one, two = tile["one"][0].as_py(), tile["two"][0].as_py()
        block = tile["block"].to_numpy()
        rows, columns = np.flatnonzero(block == one), np.flatnonzero(block == two)
        described = quantise(vectors)
        right = tuple(x[columns] for x in described)
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(rows), STRIP_ROWS):
            strip = rows[start:start + STRIP_ROWS]
            close = close_pairs(tuple(x[strip] for x in described), right, threshold)
            if one == two:
                close &= strip[:, None] != columns
            else:
                links[columns] += copies[strip] @ close
            links[strip] += close @ copies[columns]
            for k in np.flatnonzero(close.any(axis=1)):
                met = np.unique(np.append(group[columns[close[k]]], group[strip[k]]))
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "low": ids[group[found]]})
    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more and group them by links.

    ``vectors`` needs ``vec_id`` (an integer) and ``embedding`` (an array of
    numbers).  Returns one row per input row: ``vec_id``, ``n_links`` (other
    vectors linked directly, copies counted), ``component_id`` (the smallest
    ``vec_id`` reachable by links, itself included) and ``kept``, true for the
    row that stands for its component.

    A vector that is null, empty, all zero or holds a null or non-finite
    component links with nothing, as do vectors of different lengths.  Equal
    vectors are compared once and counted as often as they occur.  Rows that
    share a ``vec_id`` take one another's links; one without ``vec_id`` has no
    component.

    All pairs of distinct vectors are compared, so the work grows with the
    square of their number, in tasks of constant size and memory.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.coalesce(F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = stored(rows.where("vector is not null and vec_id is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    blocks = max(1, math.ceil(distinct.count() / BLOCK_ROWS))
    dealt = distinct.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    tiles = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("id", "copies", "vector", "block", F.size("vector").alias("length"),
                     F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))
    found = stored(tiles.groupBy("length", "one", "two").applyInArrow(_compare(threshold), "id long, links long, low long"),
                   "vector-links")
    groups = connected_components(found.select("id", "low"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    described = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.join(described, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def near_vector_report(spark, tables_dir: str) -> DataFrame:
    """Links and groups of all vectors in ``embeddings`` with a cosine of 0.9 or more."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), threshold=0.9)
