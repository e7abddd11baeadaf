"""Align the tokens that two tokenizers make of the same text.

A byte-level BPE and a SentencePiece model cut each text into tokens.  Byte
offsets at which tokens of both end cut it into groups, the smallest spans that
both tokenizers can express.  Groups are found by pointer jumping: every token
points to the farthest-right token that overlaps it, and pointers are doubled
until each reaches the last token of its group.

Which ids stand for the same text shows over the whole corpus: two ids that are
linked in many documents correspond, those linked in few only met by chance.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrow_parts import parts
from gridspark.llm.byte_pairs import SPLIT
from gridspark.llm.stored import small_side, stored

#: The vocabulary files, in the folder that ``TOKENIZER_DIR`` names by default.
BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text whose tokens are aligned at once, unless one text is longer.
PART_BYTES = 2_000_000
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>"


def byte_vocabulary(tokenizer: str) -> dict[bytes, int]:
    """Token bytes and their ids from the JSON text of a byte-level tokenizer; special tokens are left out.

    Such files write each byte as one printable character: printable Latin-1
    characters stand for themselves, all other bytes for the characters from 256
    on.  Ids are in the order of the merges, so they serve as ranks.
    """
    spec = json.loads(tokenizer)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    coded = dict(zip([*map(chr, plain), *map(chr, range(256, 512))], [*plain, *sorted({*range(256)} - {*plain})]))
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(coded.__getitem__, piece)): i for piece, i in spec["model"]["vocab"].items() if piece not in special}


class _ByteTokenizer:
    """Byte-level BPE without special tokens; ``pieces`` holds each id's bytes."""

    def __init__(self, tokenizer: str):
        ranks = byte_vocabulary(tokenizer)
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.merges = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.merges.encode_ordinary(text)


class _PieceTokenizer:
    """A SentencePiece model; it puts a space before each text by itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.pieces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of two tokenizations of the same bytes, given where their tokens end.

    Each token points to the token of the other side that holds its last byte,
    which is the farthest-right one that overlaps it.  Where both end together
    the second side's token points to itself.  Doubling the pointers leads every
    token to the last one of its group in a logarithmic number of steps.
    """
    n = len(a_ends)
    own = np.arange(n, n + len(b_ends))
    other = np.searchsorted(a_ends, b_ends - 1, "right")
    last = a_ends[other] == b_ends
    target = np.concatenate([n + np.searchsorted(b_ends, a_ends - 1, "right"), np.where(last, own, other)])
    while not np.array_equal(target, farther := target[target]):
        target = farther
    number = np.cumsum(last) - 1
    groups = number[target - n]
    return groups[:n], groups[n:]


def _written(a: np.ndarray, b: np.ndarray, groups_a: np.ndarray, groups_b: np.ndarray, ends: np.ndarray, codes: pa.Array,
             n_a: int) -> pa.Array:
    """The groups of each document as text, ``a1,a2|b1;a3|b2,b3``, given how many tokens of both sides precede its end.

    ``codes`` holds every id with each separator that can follow it, so one
    lookup lays all texts out behind one another.
    """
    last_a, last_b = (np.append(g[1:] != g[:-1], True) if len(g) else np.zeros(0, bool) for g in (groups_a, groups_b))
    place_a = np.arange(len(a)) + np.searchsorted(groups_b, groups_a, "left")
    place_b = np.arange(len(b)) + np.searchsorted(groups_a, groups_b, "right")
    order = np.empty(len(a) + len(b), np.int64)
    order[place_a] = 2 * a + last_a
    order[place_b] = 2 * n_a + 3 * b + last_b
    order[ends[1:][ends[1:] > ends[:-1]] - 1] += 1  # nothing follows a document's last token
    text = codes.take(pa.array(order))
    offsets = np.frombuffer(text.buffers()[1], np.int32)[:len(order) + 1] if len(order) else np.zeros(1, np.int32)
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets[ends].astype(np.int32).tobytes()), text.buffers()[2])


def _linked(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, a_sizes: np.ndarray, b_ends: np.ndarray, rows: np.ndarray,
            n_rows: int, n_b: int) -> pa.Array:
    """Per document its linked id pairs and how often each is linked: all tokens that share a byte."""
    first = np.searchsorted(b_ends, a_ends - a_sizes, "right")
    count = np.searchsorted(b_ends, a_ends - 1, "right") - first + 1
    mate = b[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
    pairs = np.repeat(a, count) * n_b + mate
    width = int(pairs.max(initial=0)) + 1
    found, n = np.unique(np.repeat(rows, count) * width + pairs, return_counts=True)
    row, pair = np.divmod(found, width)
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair // n_b, pair % n_b, n)], ["a", "b", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n_rows + 1)).astype(np.int32)), links)


def align(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Each row of ``docs`` as ``doc_id`` with the alignment of its ``text``.

    ``byte_tokenizer`` is the JSON text of a byte-level tokenizer (side a, which
    sees a space before the text), ``piece_model`` a SentencePiece model (side b,
    which adds that space).  Returns ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``groups`` (``a1,a2|b1;a3|b2,b3``, ids in order) and ``links`` (pairs of ids
    whose tokens share a byte, and how often).

    Null and empty texts have no tokens, and neither have texts that a tokenizer
    alters, so that its tokens do not spell them.  Repeated rows stay repeated;
    other columns are left out.  Special tokens' strings are ordinary text.
    """
    vocabularies = docs.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [_ByteTokenizer(vocabularies.value[0]), _PieceTokenizer(vocabularies.value[1])]
        sizes = [np.array([*map(len, side.pieces)]) for side in sides]
        pieces = [pa.array(side.pieces, pa.binary()) for side in sides]
        n_a, n_b = map(len, sizes)
        codes = pa.array([f"{i}{mark}" for i in range(n_a) for mark in ",|"] + [f"{i}{mark}" for i in range(n_b) for mark in (",", ";", "")])
        none = np.zeros(0, np.int64)

        def tokens(text: str | None) -> list[np.ndarray]:
            if not text:
                return [none, none]
            whole = (" " + text).encode()
            found = [np.array(sides[0].encode(" " + text), np.int64), np.array(sides[1].encode(text), np.int64)]
            spelled = all(b"".join(map(side.pieces.__getitem__, ids.tolist())) == whole for side, ids in zip(sides, found))
            return found if spelled else [none, none]

        for batch in batches:
            for part in parts(batch, "text", PART_BYTES):
                found = [tokens(text) for text in part.column("text").to_pylist()]
                counts = np.array([[len(a), len(b)] for a, b in found])
                a, b = (np.concatenate([pair[k] for pair in found]) for k in (0, 1))
                a_ends, b_ends = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
                groups_a, groups_b = group_ends(a_ends, b_ends) if len(a) else (none, none)
                ends = np.concatenate([[0], np.cumsum(counts.sum(1))])
                rows = np.repeat(np.arange(len(found)), counts[:, 0])
                last_group = np.concatenate([[0], groups_b + 1])[np.cumsum(counts[:, 1])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(np.diff(last_group, prepend=0)),
                     _written(a, b, groups_a, groups_b, ends, codes, n_a),
                     _linked(a, b, a_ends, sizes[0][a], b_ends, rows, len(found), n_b)],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def link_counts(links: DataFrame) -> DataFrame:
    """In how many rows each pair of ids is linked: ``a``, ``b``, ``count``, given a table with the column ``links``."""
    return links.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("count"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Weigh each row's links by how many rows of the corpus have the same link.

    ``aligned`` is a stored table with a unique ``row`` and ``links``.  Returns
    ``row``, ``n_links``, ``n_best`` (links to the partner that an id of side a
    has most often, ties included) and ``count_sum`` (counts over all links).  A
    row without links is absent.  There are at most as many counts as pairs of
    ids; only those above one are joined, by broadcast while they are few.
    """
    counts = stored(link_counts(aligned), "token-links")
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    common = stored(counts.where("count > 1"), "token-links-common")
    links = aligned.select("row", F.inline("links")).join(small_side(common), ["a", "b"], "left")
    count = F.coalesce("count", F.lit(1).cast("long"))
    return (links.join(F.broadcast(best), "a")  # one row for each id of side a, so never more than its vocabulary
            .groupBy("row").agg(F.sum("n").alias("n_links"), F.sum(F.when(count == F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                F.sum(F.col("n") * count).alias("count_sum")))


def alignment_report(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens correspond in all ``documents``: counts, a digest of the groups, and how usual the links are.

    ``tokenizer_dir`` holds the vocabulary files; by default it is the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        aligned = align(spark.read.parquet(f"{tables_dir}/documents.parquet"), a.read(), b.read())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
                                 digest.alias("groups_sha256"), "links"), "token-alignment")
    rated = ["n_links", "n_best", "count_sum"]
    return rows.drop("links").join(rate_links(rows), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in rated), "groups_sha256")
