"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.stored import stored


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star step and one small-star step; edges point from larger to smaller ids.

    Both steps only replace an edge by edges between nodes that were already
    connected, so components never change while every path gets shorter.
    """
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    large = (both.where("other > node").join(lowest, "node")
             .select(F.col("other").alias("high"), "low").distinct())
    lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = (large.join(lowest, "high").where("low <> lowest")
             .select(F.col("low").alias("high"), F.col("lowest").alias("low")))
    return moved.union(lowest.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every node that has a link.

    ``links`` holds pairs of integer ids in its first two columns, in either
    order; repeated pairs, self-links and nulls are harmless.  Returns ``id``
    and ``component_id``; a node without links to other nodes is absent.

    The steps alternate until the edges stop changing, which takes a number of
    steps logarithmic in the number of nodes.  A node with very many links is
    reduced before each shuffle or split by the skew handling of joins.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
                   "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
                edges.select("low", "low").distinct())
        state, edges = now, stored(_stars(edges), "components")
