"""Find passages that repeat a few words over and over, such as generated loops.

A run is a stretch of words that keeps repeating its first ``period`` words, as
long as it can be.  Runs are found exactly, whatever their period, with an
enhanced suffix array.  Two equal neighbours of ``period`` words whose next words
differ are suffixes that part within the array after exactly ``period`` common
words.  So for each interval of common prefixes the suffixes of the smaller side
ask whether the one a period further on, or back, lies on the other side.  Each
such square ends a run; rotating it to the left finds where the run starts.

Only words in a five-word sequence that their text repeats can lie in a run.  All
others are cut out first, so most texts cost little more than their splitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrow_parts import parts

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Length of the repeated sequences that make their words candidates; every place of a run lies in one.
SEQUENCE = 5
#: Bytes of text searched at once, unless one text is longer.
PART_BYTES = 4_000_000
#: Suffixes that look for their partners together.
TOGETHER = 2_000_000
FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _repeated(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether each word lies in a sequence that its text holds more than once.

    Sequences are compared by hash; a rare collision only leaves in a few words more.
    """
    n = max(0, len(words) - SEQUENCE + 1)
    code = texts[:n].astype(np.uint64)
    for k in range(SEQUENCE):
        code = (code ^ words[k:k + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    order = np.argsort(code)
    same = np.flatnonzero(code[order[1:]] == code[order[:-1]])
    starts = np.zeros(len(words) + 1, np.int64)
    starts[order[same] + 1] = starts[order[same + 1] + 1] = 1
    begun = np.cumsum(starts)
    return begun[1:] > begun[np.maximum(np.arange(len(words)) - SEQUENCE + 1, 0)]


class _Suffixes:
    """Suffix array of numbered words whose last number is unique.

    ``ranks[k]`` orders all suffixes by their first ``2 ** k`` words, so two of
    them agree in that many words exactly if their ranks do.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        order = np.argsort(words, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = _latest(np.append(True, words[order[1:]] != words[order[:-1]]))
        self.ranks = [rank]
        while len(tied := np.flatnonzero(np.bincount(rank)[rank] > 1)):
            then = rank[tied + (1 << len(self.ranks) - 1)]
            order = np.lexsort((then, rank[tied]))
            tied, then = tied[order], then[order]
            tie = np.append(True, rank[tied[1:]] != rank[tied[:-1]])
            rank = rank.copy()
            rank[tied] += _latest(tie | np.append(True, then[1:] != then[:-1])) - _latest(tie)
            self.ranks.append(rank)
        self.place = rank
        self.array = np.argsort(rank)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes ``a`` and ``b``, which differ, have in common."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            n += (self.ranks[k][a + n] == self.ranks[k][b + n]).astype(np.int64) << k
        return n

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before ``a`` agree with those just before ``b``, where a is less than b."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            x, y = a - n - (1 << k), b - n - (1 << k)
            n += ((x >= 0) & (self.ranks[k][np.maximum(x, 0)] == self.ranks[k][np.maximum(y, 0)])).astype(np.int64) << k
        return n


def _latest(marks: np.ndarray) -> np.ndarray:
    """Place of the latest mark up to each place."""
    return np.maximum.accumulate(np.where(marks, np.arange(len(marks)), 0))


def _sides(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of the interval that each place of the suffix array parts.

    ``common[x]`` is the common prefix of places ``x - 1`` and ``x``.  Places from
    the first up to ``x - 1`` share with those from ``x`` to the last exactly that many words.
    """
    first, last, open_ = [0] * len(common), [len(common) - 1] * len(common), []
    depth = common.tolist()
    for x, d in enumerate(depth):
        while open_ and depth[open_[-1]] >= d:
            last[open_.pop()] = x - 1
        first[x] = open_[-1] if open_ else 0
        open_.append(x)
    return np.array(first), np.array(last)


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start``, ``length`` and ``period`` of all runs in numbered words, by start, then period.

    The last number must be unique; numbers that occur once part texts from one another.
    """
    suffixes = _Suffixes(words)
    common = np.append(-1, suffixes.common(suffixes.array[:-1], suffixes.array[1:]))
    first, last = _sides(common)
    parting = np.flatnonzero((common > 0) & (common * LEAST_PERIODS <= len(words)))
    left = parting - first[parting] <= last[parting] - parting + 1  # the smaller side
    begin = np.where(left, first[parting], parting)
    size = np.where(left, parting, last[parting] + 1) - begin
    other = np.where(left, parting, first[parting]), np.where(left, last[parting], parting - 1)
    ends, periods = [], []
    upto = np.cumsum(size)
    cuts = np.unique(np.searchsorted(upto, np.arange(0, upto[-1] if len(upto) else 0, TOGETHER), "right"))
    for lo, hi in zip(cuts, [*cuts[1:], len(parting)]):
        each = np.repeat(np.arange(lo, hi), size[lo:hi])
        suffix = suffixes.array[begin[each] + np.arange(len(each)) - (upto - size)[each] + (upto - size)[lo]]
        period = common[parting[each]]
        for partner, square in ((suffix + period, suffix), (suffix - period, suffix - period)):
            place = suffixes.place[np.maximum(partner, 0)]
            hit = (partner >= 0) & (place >= other[0][each]) & (place <= other[1][each])
            ends.append((square + 2 * period)[hit])
            periods.append(period[hit])
    end, period = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ends, periods))
    start = end - 2 * period
    start = start - suffixes.common_before(start, start + period)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # Multiples of a run's period fit the same stretch; the smallest comes first.
    own = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    own &= end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[own], end[own], period[own]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and the texts without the repeats."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words, offsets = lists.flatten(), lists.offsets.to_numpy()
    full = pc.not_equal(words, "")  # an empty text comes as one empty word
    offsets = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))[offsets - offsets[0]]
    words = words.filter(full)
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    at = np.flatnonzero(_repeated(numbers, text))
    apart = np.flatnonzero((np.diff(at, append=-2) != 1) | (np.diff(text[at], append=-1) != 0)) + 1  # a unique number ends each stretch
    start, length, period = find_runs(np.insert(numbers[at], apart, len(words) + np.arange(len(apart)))) if len(at) else [at] * 3
    start = np.insert(at, apart, -1)[start]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    left = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[offsets].astype(np.int32)), words.filter(pa.array(kept)))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - offsets[text[start]], length, period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, offsets).astype(np.int32)), runs), pc.binary_join(left, " ")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc_id`` with the ``runs`` of its ``text`` and the text ``collapsed``.

    Words are separated by ASCII white space and numbered from 0.  A run has a
    smallest period, at least four times that many words and six at least, and no
    neighbouring word continues it.  ``collapsed`` joins by one space all words
    but those that some run holds after its first period.

    Null and empty texts have no runs and collapse to an empty text.  Repeated
    rows stay repeated; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", PART_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_search(part.column("text"))], ["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {FOUND}")


def run_summary(found: DataFrame) -> DataFrame:
    """Number of runs of each row, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
