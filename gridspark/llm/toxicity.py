"""A small convolutional text classifier for toxic documents.

A word's vector is the sum of hashed embeddings of the word and its first
characters, so inflected and made-up forms share what is learned.  Filters
over one, two and three neighbouring words are pooled by their maximum over
the whole text, and a logistic layer weighs them.  The network is trained in
numpy on a bounded sample of labelled documents; scoring runs on all documents
in parallel.  Each language, told by its function words, has its own threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from xxhash import xxh3_64_intdigest

#: Rows of the embedding table, numbers in an embedding, filters of each width.
SLOTS, DEPTH, WIDTHS, FILTERS = 1 << 18, 8, (1, 2, 3), 8
#: Lengths in bytes of the word beginnings that have embeddings of their own.
BEGINNINGS = (4, 5)
#: Most labelled documents of each class that are used for training, and the most bytes in one of them.
SAMPLE_ROWS, SAMPLE_BYTES = 1500, 200_000
#: A feature must occur in so many training documents to be learned.
LEAST_DOCUMENTS = 3
CLEAN_WEIGHT = 3
EPOCHS, RATE = 2, 0.02
#: Words compared at once; longer texts are pooled strip by strip.
STRIP = 50_000
#: Words that a Python worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 300_000
#: Frequent function words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the and of to that was with for".split(),
    "de": "der die und das den ist mit von".split(),
    "fr": "le les et des une est dans pour".split(),
    "es": "el los las y del con por una".split(),
}
_LANGUAGE = {w.encode(): k for k, words in enumerate(FUNCTION_WORDS.values(), 1) for w in words}
_SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, split at anything but letters and digits in ASCII."""
    return (text or "").lower().encode().translate(_SPACED).split()


def features(word: bytes) -> list[int]:
    """Embedding rows of a word and its beginnings."""
    return [xxh3_64_intdigest(word) % SLOTS, *(xxh3_64_intdigest(word[:n], seed=n) % SLOTS for n in BEGINNINGS)]


@dataclass
class Classifier:
    """Embeddings, filters (one row for each word position and number), output weights and thresholds."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray

    def pooled(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response to the words' vectors and the place where it begins."""
        best, places = np.full(len(self.bias), -np.inf, np.float32), np.zeros(len(self.bias), np.int64)
        for start in range(0, len(vectors), STRIP):
            strip = vectors[start:start + STRIP + WIDTHS[-1] - 1]
            for k, width in enumerate(WIDTHS):
                if len(strip) < width:
                    continue
                n = len(strip) - width + 1
                out = sum(strip[i:i + n] @ self.filters[width][i] for i in range(width))
                at = out.argmax(axis=0)
                own, top = slice(k * FILTERS, (k + 1) * FILTERS), out[at, np.arange(FILTERS)]
                places[own] = np.where(top > best[own], start + at, places[own])
                best[own] = np.maximum(top, best[own])
        return best + self.bias, places

    def logit(self, vectors: np.ndarray) -> float:
        return float(np.maximum(self.pooled(vectors)[0], 0) @ self.weights + self.offset)


def _language(counts: np.ndarray) -> int:
    """The language whose function words are most frequent; 0 if there are none."""
    return int(counts[1:].argmax()) + 1 if counts[1:].any() else 0


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut that best balances both kinds of error; a share of clean texts weighs ``CLEAN_WEIGHT`` times as much."""
    order = np.argsort(logits, kind="stable")
    x, y = logits[order], toxic[order]
    gain = np.concatenate(([0], np.cumsum(np.where(y, -1 / max(1, y.sum()), CLEAN_WEIGHT / max(1, (~y).sum())))))
    best = np.flatnonzero(gain >= gain.max() - 1e-9)[0]
    return float((x[max(0, best - 1)] + x[min(best, len(x) - 1)]) / 2)


def _evidence(toxic: np.ndarray, seen: np.ndarray, share: float) -> np.ndarray:
    """How surely a feature marks toxic (positive) or other texts, given the share of toxic ones; at most 8."""
    rate = toxic / np.maximum(seen, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(rate * np.log(rate / share)) + np.nan_to_num((1 - rate) * np.log((1 - rate) / (1 - share)))
    return np.clip(np.sign(rate - share) * np.sqrt(2 * seen * np.maximum(ratio, 0)), -8, 8)


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> Classifier:
    """Fit a classifier; a fifth of the texts only sets the thresholds.

    With texts of one class only, or none, the score is below one half for all.
    """
    rng, toxic = np.random.default_rng(seed), np.asarray(toxic, bool)
    # texts are kept as numbers of their distinct words, which takes a tenth of the memory of the words
    known: dict[bytes, int] = {}
    texts = [np.fromiter((known.setdefault(w, len(known)) for w in words_of(t)), np.int32) for t in texts]
    rows = np.fromiter((row for w in known for row in features(w)), np.int32).reshape(-1, 1 + len(BEGINNINGS))
    languages = np.fromiter((_LANGUAGE.get(w, 0) for w in known), np.int8)
    del known
    order = rng.permutation(len(texts))
    held = np.zeros(len(texts), bool)
    for kind in (True, False):
        held[[i for i in order if toxic[i] == kind][::5]] = True
    fit = [i for i in order if not held[i]]

    found = np.zeros((2, SLOTS), np.float32)
    for i in fit:
        found[int(toxic[i]), np.unique(rows[texts[i]])] += 1
    seen, share = found.sum(axis=0), toxic[fit].mean() if fit else 0.5
    learned = seen >= LEAST_DOCUMENTS
    embeddings = rng.normal(0, 0.1, (SLOTS, DEPTH)).astype(np.float32) * learned[:, None]
    # training starts from the evidence that a feature marks a class: the root of its likelihood ratio
    embeddings[:, 0] = _evidence(found[1], seen, share) * learned / (1 + len(BEGINNINGS))
    filters = {w: rng.normal(0, 0.1, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0, :FILTERS // 2] += 1 / w
    size = FILTERS * len(WIDTHS)
    model = Classifier(embeddings, filters, np.zeros(size, np.float32), np.full(size, 2 / size, np.float32), -4.0,
                       np.zeros(len(FUNCTION_WORDS) + 1))
    if not toxic.any() or toxic.all():
        model.weights, model.offset = np.zeros_like(model.weights), -4.0
        return model

    for _ in range(EPOCHS):
        for i in rng.permutation(fit):
            if not len(texts[i]):
                continue
            ids = rows[texts[i]]
            vectors = embeddings[ids].sum(axis=1)
            out, places = model.pooled(vectors)
            out[~np.isfinite(out)] = -1
            active = np.maximum(out, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ model.weights + model.offset, -30, 30))) - toxic[i]
            if abs(error) < 0.01:
                continue
            back = np.clip(error * model.weights * (out > 0), -1, 1) * RATE
            model.weights -= RATE * np.clip(error * active, -1, 1)
            model.offset -= RATE * error
            model.bias -= back
            for k, width in enumerate(WIDTHS):
                if len(vectors) < width:
                    continue
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    at = places[own] + j
                    change = filters[width][j] * back[own]
                    filters[width][j] -= vectors[at].T * back[own]
                    for column in ids[at].T:
                        np.subtract.at(embeddings, column, change.T * learned[column][:, None])

    logits = np.array([model.logit(embeddings[rows[x]].sum(axis=1)) if len(x) else model.offset for x in texts])
    spoken = np.array([_language(np.bincount(languages[x], minlength=len(FUNCTION_WORDS) + 1)) for x in texts])
    model.thresholds[:] = _threshold(logits[held], toxic[held])
    for k in range(1, len(model.thresholds)):
        own = held & (spoken == k)
        if min(toxic[own].sum(), (~toxic[own]).sum()) >= 10:
            model.thresholds[k] = _threshold(logits[own], toxic[own])
    return model


class _Words(dict):
    """Row of each word in a table of vectors that is filled on first use."""

    def __init__(self, model: Classifier):
        self.model = model
        self.vectors = np.zeros((REMEMBERED_WORDS, DEPTH), np.float32)
        self.languages = np.zeros(REMEMBERED_WORDS, np.int64)
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def score(self, text: str | None) -> float:
        words, vectors, counts = words_of(text), [], np.zeros(len(FUNCTION_WORDS) + 1, np.int64)
        for start in range(0, len(words), STRIP):
            part = words[start:start + STRIP]
            if len(self) + len(part) > REMEMBERED_WORDS:
                self.clear()
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            if self.new:
                places = slice(len(self) - len(self.new), len(self))
                self.vectors[places] = self.model.embeddings[[features(w) for w in self.new]].sum(axis=1)
                self.languages[places] = [_LANGUAGE.get(w, 0) for w in self.new]
                self.new = []
            vectors.append(self.vectors[rows])
            counts += np.bincount(self.languages[rows], minlength=len(counts))
        logit = self.model.logit(np.concatenate(vectors)) if words else self.model.offset
        return float(1 / (1 + np.exp(-np.clip(logit - self.model.thresholds[_language(counts)], -30, 30))))


def toxicity_scores(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` of every row: from 0 to 1, one half or more for toxic texts.

    The score depends on the text alone.  Null and empty texts get that of a text without evidence.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).select("doc_id", scorer(docs, model)("text").alias("score"))


def scorer(docs: DataFrame, model: Classifier):
    """A function that scores a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # texts leave Arrow one by one, so that a worker never holds a batch of them twice
    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _Words(shared.value)
        for texts in batches:
            yield pa.array((words.score(text.as_py()) for text in texts), pa.float64(), size=len(texts))
    return score


def keep_clean(docs: DataFrame, model: Classifier) -> DataFrame:
    """The rows of ``docs`` whose text scores below one half, with all their columns."""
    return docs.where(scorer(docs, model)(F.col("text").cast("string")) < 0.5)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Classifier:
    """Train on a sample of at most ``rows`` labelled documents of each class.

    Labels other than 0 and 1 are ignored; a document labelled more than once
    is toxic if one label says so.  Documents kept from training, and those of
    more than ``SAMPLE_BYTES``, are not drawn.
    """
    usable = (labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .join(docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id"), "doc_id", "left_semi"))
    order = F.xxhash64("doc_id")
    drawn = [usable.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(rows) for kind in (0, 1)]
    chosen = F.broadcast(drawn[0].union(drawn[1]))  # at most twice ``rows`` ids
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy(order, "doc_id", "text").collect()
    return train([r["text"] for r in sample], np.array([r["toxic"] for r in sample], bool))


def toxicity_report(spark, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from those of ``labels`` that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
