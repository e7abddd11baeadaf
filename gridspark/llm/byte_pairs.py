"""Byte-level byte-pair encoding and decoding with a given vocabulary.

Each distinct word of a task is encoded once, by folding ranked merges over
its bytes, and looked up from then on.  Documents are neither shuffled nor
taken apart, so memory is bounded by a batch of them.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The multilingual vocabulary's rank file.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts were split into words before their bytes were merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a Python worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 300_000
#: Rows handed back to Spark at once.
ROWS_OUT = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a rank file with their ranks, which are also the token ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: neighbours are merged in order of rank, the leftmost first among equals.

    A heap of possible merges keeps this near linear for words of any length.
    """
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))  # of the piece that starts at a place; 0 once it was merged away
    before = list(range(-1, len(word) - 1))
    merges = [(rank, i, i + 2) for i in range(len(word) - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
            if (rank := ranks.get(word[start:ends[end]])) is not None:
                heapq.heappush(merges, (rank, start, ends[end]))
        if (left := before[start]) >= 0 and (rank := ranks.get(word[left:end])) is not None:
            heapq.heappush(merges, (rank, left, end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class _Words(dict):
    """Packed token ids by word, filled on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        packed = np.array(merge_word(word.encode(), self.ranks), "<u4").tobytes()
        if len(word) < 64:
            self[word] = packed
        return packed


def _mapped(column: str, kind: pa.DataType, start):
    """A batch function that replaces ``column`` by what ``start()``'s function makes of each value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            place = batch.schema.get_field_index(column)
            for first in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(first, ROWS_OUT)
                values = pa.array([convert(x.as_py()) for x in part.column(place)], kind)
                yield part.set_column(place, pa.field(column, kind), values)
    return run


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row: unsigned 32-bit little-endian ids, packed.

    Whole texts are encoded, without special tokens; their strings are ordinary
    text.  Null and empty texts have no tokens.  Repeated rows stay repeated,
    and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        words, split = _Words(shared.value), regex.compile(SPLIT)
        return lambda text: b"".join(map(words.__getitem__, split.findall(text or "")))

    rows = docs.select("doc_id", F.col("text").cast("string").alias("token_ids"))
    return rows.mapInArrow(_mapped("token_ids", pa.binary(), start),
                           f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ``token_ids`` stand for (null: none)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def start():
        pieces = {rank: piece for piece, rank in shared.value.items()}
        return lambda ids: b"".join(map(pieces.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))

    rows = encoded.withColumn("decoded", F.col("token_ids"))
    return rows.mapInArrow(_mapped("decoded", pa.binary(), start), rows.schema)


def token_report(spark, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    ``ranks_path`` names the vocabulary's rank file; by default the
    multilingual one in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
    return decode(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
