"""Mix sources to target weights by apportioning equal blocks of words.

Every source's documents are laid end to end in a seeded order, as a tape that
is cut into blocks of equal length.  Highest quotients (Sainte-Laguë) give each
source a whole number of blocks in each shard, and a source's shares are taken
from its tape one after the other, from the start again once it is used up.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.stored import small_table, stored

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARDS = 16
#: Most times that a document may be taken.
MOST_REPEATS = 3
#: Parts into which each source's tape is cut to sum it up in parallel.
LANES = 1024


@dataclass(frozen=True)
class Share:
    """What the mix takes from one source: its target and the blocks in each shard."""

    source: str | None
    size: int
    target: float
    blocks: list[int]


def capped_targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Split the sum of ``sizes`` by ``weights``; what exceeds a source's limit goes to the others by weight."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > MOST_REPEATS * sizes[i]}
        for i in full or open_:
            targets[i] = float(MOST_REPEATS * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def apportion(weights: list[float], seats: int) -> list[int]:
    """Whole seats by highest quotients weight / (2 * seats + 1); the first wins a tie."""
    total, spare = sum(weights), seats - len(weights) / 2
    if not total:
        return [0] * len(weights)
    # a divisor too large for all seats gives nobody too many; the few seats left go one by one
    given = [int(w * spare / total + 0.5) if spare > 0 else 0 for w in weights]
    quotients = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(weights, given, strict=True))]
    heapq.heapify(quotients)
    for _ in range(seats - sum(given)):
        i = quotients[0][1]
        given[i] += 1
        heapq.heapreplace(quotients, (-weights[i] / (2 * given[i] + 1), i))
    return given


def shares(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3), shards: int = SHARDS) -> list[Share]:
    """Each source's share of the mix; ``weights`` repeat over the sources by code point, null last.

    More seats never cost a source any under highest quotients, so a shard's
    blocks are the difference between two apportionments.
    """
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    targets = capped_targets([sizes[s] for s in names], [w for w, _ in zip(cycle(weights), names)])
    seats = round(sum(sizes.values()) / BLOCK_WORDS)
    steps = [apportion(targets, seats * k // shards) for k in range(shards + 1)]
    return [Share(s, sizes[s], targets[i], [b[i] - a[i] for a, b in zip(steps, steps[1:])]) for i, s in enumerate(names)]


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``size`` and ``place``: where a document lies on its source's tape, by lane and seeded order."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64("doc_id", "size", F.lit(seed))
    return docs.withColumn("size", size).withColumn(
        "place", F.struct(F.pmod(F.xxhash64(order), F.lit(LANES)).alias("lane"), order.alias("order"), F.col("doc_id").alias("id"), "size"))


def _laid_out(docs: DataFrame, weights: tuple[float, ...], seed: int) -> DataFrame:
    """Each document with its ``start`` on the tape, its source's share, and the ``rounds`` and ``rest`` that the mix takes of the tape."""
    rows = stored(_measured(docs.select("doc_id", F.col("source").cast("string").alias("source"), "text"), seed)
                  .select("doc_id", "source", "size", "place"), "mixing")
    lanes = stored(rows.groupBy("source", "place.lane").agg(F.sum("size").alias("words")), "mixing-lanes")
    plan = shares({r[0]: r[1] for r in lanes.groupBy("source").agg(F.sum("words")).collect()}, weights)
    table = small_table(
        docs.sparkSession,
        [(s.source, s.size, s.target, *divmod(min(BLOCK_WORDS * sum(s.blocks), MOST_REPEATS * s.size), max(1, s.size)),
          [BLOCK_WORDS * sum(s.blocks[:k + 1]) for k in range(len(s.blocks))]) for s in plan],
        "name string, source_size long, target double, rounds long, rest long, shard_ends array<long>")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("lane")) - F.col("words")
    lanes = lanes.select(F.col("source").alias("s"), F.col("lane").alias("l"), before.alias("before"))
    within = Window.partitionBy("source", "place.lane").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("upto", F.sum("size").over(within))
            .join(lanes, F.col("source").eqNullSafe(F.col("s")) & (F.col("place.lane") == F.col("l")))
            .join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))  # one row for each source, made on the driver
            .withColumn("start", F.col("before") + F.col("upto") - F.col("size")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """How many words a mix of the size of ``docs`` takes from each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (its
    words), ``source_size``, ``target`` (words wanted from its source),
    ``taken`` (words taken, repeats counted) and ``shard`` (where its first
    taken word goes; null if none is).  A source's target stops at three times
    its size, and no document is taken more often than that.

    Null texts are empty; null is a source of its own, the last in order.  The
    order of the tape depends on ``seed`` and the rows alone, so reruns agree.
    One row per source reaches the driver.
    """
    last = F.least(F.greatest(F.col("rest") - F.col("start"), F.lit(0)), F.col("size"))
    taken = F.col("rounds") * F.col("size") + last
    return _laid_out(docs, weights, seed).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
        F.when(taken > 0, F.size(F.filter("shard_ends", lambda end: end <= F.col("start")))).alias("shard"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    Documents stay whole: where the last round over a source's tape ends within
    one, it is taken or left out, whichever comes nearer to the target.
    Documents without words have no part in a mix.
    Texts are not shuffled: each document compares its place on the tape with
    the place where its source's last round ends.
    """
    laid = _laid_out(docs, weights, seed)
    ends = laid.groupBy(F.col("name"), "rounds").agg(F.max(F.when(F.col("start") < F.col("rest"), F.struct(
        "place", (F.col("rest") - F.col("start")).alias("words")))).alias("end"))
    ends = stored(ends, "mixing-ends")
    rows = _measured(docs.select(F.struct("*").alias("row"), "doc_id", F.col("source").cast("string").alias("source"), "text"), seed)
    rows = rows.where("size > 0").join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("name")))  # one row for each source
    last = (F.col("place") < F.col("end.place")) | (F.col("place") == F.col("end.place")) & (2 * F.col("end.words") >= F.col("size"))
    times = F.col("rounds").cast("int") + F.coalesce(last, F.lit(False)).cast("int")
    return rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def mix_report(spark, tables_dir: str) -> DataFrame:
    """The words that a mix of all ``documents`` takes from each, with source weights 1, 2, 3 repeating."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "shard")
