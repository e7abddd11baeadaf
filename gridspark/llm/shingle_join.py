"""Exact Jaccard join of documents on word shingles, by parity sketches.

A *parity sketch* hashes every shingle of a document to a bit and flips it.
Shingles that two documents share flip the same bits, so the Hamming distance
of two sketches never exceeds the size of the symmetric difference of the two
shingle sets.  A wanted similarity bounds that difference by ``d``; cut a
sketch into more than ``d`` pieces and two similar documents agree on at least
one whole piece (pigeonhole).  Documents are joined on equal pieces, within
bands of set size that share one number of pieces.  These sketches are so wide
that no two shingles share a bit; a piece is kept as the exclusive or of random
codes of its set bits.

Sketches have more pieces than ``d + 1``, and a document offers only the
``d + 1`` with the most set bits.  Of the pieces on which two similar documents
agree, the one that ranks highest is offered by both: each leaves out fewer
pieces than they agree on.  Nearly empty pieces, on which unrelated documents
agree by chance, are so left out without losing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from gridspark.llm.arrow_parts import parts
from gridspark.llm.components import connected_components
from gridspark.llm.stored import small_side, stored

#: Sizes in a band differ by about this factor.
BAND_WIDTH = 2.5
#: Longs of the fixed-width sketch with which candidates are compared.
SKETCH_LONGS = 16
#: Bytes of text that a worker takes on at once, unless one text is longer.
PART_BYTES = 2_000_000
#: Passes that compare each document with one other document of a bucket before all remaining pairs are compared.
LEADER_PASSES = 2

_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``words`` words.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text of fewer words is one shingle; one without words has none.
    """
    split = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return np.empty(0, _U)
    hashed = np.fromiter(map(xxh3_64_intdigest, split), _U, len(split))
    width = min(words, len(split))
    total = np.full(len(split) - width + 1, width, _U)
    for _ in range(width):
        total = total * _U(0x9E3779B97F4A7C15)
        total += hashed[_:len(hashed) - width + 1 + _]
    return np.unique(_mix(total))


def most_different(size: int, partner: int, percent: int) -> int:
    """Largest symmetric difference of two sets of these sizes whose Jaccard similarity reaches ``percent``."""
    return (size + partner) * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def size_bands(percent: int, largest: int) -> list[tuple[int, int]]:
    """Overlapping bands [low, high) of set sizes; any two similar sets lie together in one of them."""
    bands = [(1, 8)]
    while bands[-1][1] <= largest:
        low = max(bands[-1][0] + 1, bands[-1][1] * percent // 100)
        bands.append((low, max(low + 2, int(low * BAND_WIDTH), bands[-1][1] + 1)))
    return bands


def offered_pieces(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the sketch pieces on which a similar set must meet this one."""
    size, keys = len(hashes), []
    largest_partner = size * 100 // percent
    for band, (low, high) in enumerate(size_bands(percent, 1 << max(3, largest_partner.bit_length()))):
        if not low <= size < high:
            continue
        pieces = most_different(high, high, percent) * 4 // 3 + 2
        offered = most_different(size, min(size * 100 // percent, high - 1), percent) + 1
        place = (hashes >> _U(32)) * _U(pieces) >> _U(32)  # ascending, as the hashes are
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        parity, filled = np.zeros(pieces, _U), np.zeros(pieces, _U)
        used = place[starts].astype(np.int64)
        parity[used] = np.bitwise_xor.reduceat(_mix(hashes), starts)
        filled[used] = np.diff(starts, append=size)
        key = _mix(parity ^ _mix(np.arange(pieces, dtype=_U) + _U(band << 40)))
        rank = (np.minimum(filled, _U(127)) << _U(57)) | (key >> _U(7))
        keys.append(key[np.argpartition(rank, pieces - offered)[pieces - offered:]])
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def fixed_sketch(hashes: np.ndarray) -> np.ndarray:
    """Parity sketch of ``SKETCH_LONGS`` longs."""
    flips = np.bincount((hashes >> _U(6)).astype(np.int64) & (64 * SKETCH_LONGS - 1), minlength=64 * SKETCH_LONGS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _describe(words: int, percent: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("sketch", pa.list_(pa.int64())), ("pieces", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, "text", PART_BYTES)):
            rows = []
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py(), words)
                rows.append((len(hashes), xxh3_128_digest(hashes.tobytes()), fixed_sketch(hashes),
                             offered_pieces(hashes, percent)))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, schema.types[1:], strict=True))],
                                  schema=schema)
    return run


def _similar(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, "text_a", PART_BYTES)):
            keep = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                a, b = shingle_hashes(one.as_py(), words), shingle_hashes(two.as_py(), words)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _may_be_similar(percent: int) -> Column:
    """Whether the sketches and sizes of rows ``a`` and ``b`` allow the wanted similarity."""
    distance = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_LONGS)),
                   F.lit(0))
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    return distance * (100 + percent) <= sizes * (100 - percent)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``n_shingles`` (size
    of the shingle set) and ``component_id`` (the smallest ``doc_id`` reachable
    by links, the document itself included).

    Null and empty texts have an empty set and no links.  Ids should be unique:
    rows that share one are one node, compared by the greatest of their texts.
    A row without ``doc_id`` takes no part and has no component.

    No link between different texts is lost: candidates come from the
    pigeonhole principle, not from sampling, and all that are not connected
    already are compared exactly.  Equal sets are joined as one; a large group
    of near copies is first compared with one document per bucket, which leaves
    few pairs to compare with each other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(texts.mapInArrow(
        _describe(words, percent), "doc_id long, n_shingles long, digest binary, sketch array<long>, pieces array<long>"),
        "shingles")
    full = described.where("n_shingles > 0 and doc_id is not null")
    firsts = stored(full.groupBy("digest").agg(F.min("doc_id").alias("id")), "shingle-sets")
    copies = stored(full.select("doc_id", "digest").join(firsts, "digest").where("doc_id <> id").select("doc_id", "digest").distinct(), "shingle-copies")
    sets = full.join(small_side(copies), ["doc_id", "digest"], "left_anti").withColumnRenamed("doc_id", "id")
    # one shuffle of two integers per piece serves both the search for shared pieces and the join with them
    offers = sets.select(F.explode("pieces").alias("piece"), "id").repartition("piece")
    shared = offers.groupBy("piece").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    met = stored(offers.join(shared.select("piece"), "piece"), "shingle-buckets")
    members = stored(met.select("id").distinct(), "shingle-members")
    known = stored(sets.join(small_side(members), "id", "left_semi").select("id", "n_shingles", "sketch"), "shingle-sketches")
    texts = stored(texts.withColumnRenamed("doc_id", "id").join(small_side(members), "id", "left_semi"), "shingle-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar; only texts that occur in a pair are shuffled."""
        ends = stored(pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id")), "shingle-pairs")
        both = texts.join(small_side(ends), "id").groupBy("a", "b").agg(
            *(F.max(F.when(F.col("id") == F.col(c), F.col("text"))).alias(f"text_{c}") for c in ("a", "b")))
        return both.mapInArrow(_similar(words, percent), "a long, b long")

    def apart(groups: DataFrame | None) -> DataFrame:
        """Bucket members with the group that each belongs to so far."""
        if groups is None:
            return met.withColumn("grp", F.col("id"))
        return met.join(groups, "id", "left").select("piece", "id", F.coalesce("component_id", "id").alias("grp"))

    links, groups = None, None
    for _ in range(LEADER_PASSES):
        now = apart(groups)
        # members outside a bucket's largest group meet one document of that group
        sizes = now.groupBy("piece", "grp").agg(F.count("*").alias("n"), F.min("id").alias("id"))
        main = sizes.groupBy("piece").agg(F.max(F.struct("n", "grp", "id")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
        pairs = (now.alias("m").join(main.alias("b"), (F.col("m.piece") == F.col("b.piece")) & (F.col("m.grp") != F.col("b.main.grp")))
                 .select("m.id", F.col("b.main.id").alias("other")).distinct())
        near = (pairs.join(known.alias("a"), F.col("a.id") == pairs["id"]).join(known.alias("b"), F.col("b.id") == F.col("other"))
                .where(_may_be_similar(percent))
                .groupBy(F.col("a.id").alias("a")).agg(F.min("other").alias("b")))
        found = stored(verified(near), "shingle-links")
        links = found if links is None else links.union(found)
        groups = connected_components(links)

    now = apart(groups)
    mixed = now.groupBy("piece").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("piece")
    rest = stored(now.join(mixed, "piece").join(known, "id"), "shingle-rest")
    pairs = (rest.alias("a").join(rest.alias("b"), (F.col("a.piece") == F.col("b.piece")) & (F.col("a.grp") < F.col("b.grp"))
                                  & _may_be_similar(percent))
             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())
    found = stored(verified(pairs), "shingle-links")
    if not found.isEmpty():
        groups = connected_components(links.union(found))
    owners = firsts.join(groups, "id", "left").select(
        "digest", F.coalesce("component_id", "id").alias("component_id"))
    return (described.select("doc_id", "n_shingles", "digest").join(owners, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar documents, that of the smallest ``doc_id``.

    All columns stay.  Documents without words are no duplicates of each other
    and all stay, as do rows without ``doc_id``; of rows that repeat a kept
    ``doc_id``, one of the smallest text stays.
    """
    groups = similar_documents(docs, words, percent)
    others = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "near-duplicates")
    kept = docs.join(small_side(others), "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    # a null text comes last; the other columns settle which of equal texts stays
    order = F.struct(F.col("text").isNull(), "text", F.to_json(F.struct(*(c for c in docs.columns if c != "text"))))
    one = (kept.join(small_side(repeated), "doc_id", "left_semi").select(docs.columns)
           .groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), order).alias("row")).select("row.*"))
    return kept.join(small_side(repeated), "doc_id", "left_anti").select(docs.columns).union(one)


def near_duplicate_report(spark, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, over the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
