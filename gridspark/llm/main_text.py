"""Extract the main text of web pages: the article without menus, adverts, comments and other surroundings.

Each block of a page gets a score from boosted trees over its measures: how dense
its text and links are, the words in its attributes, its depth and its neighbours.
Decisions are then made for the whole page, so that none contradicts another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrow_parts import parts
from gridspark.llm.boosted_trees import Trees, fit
from gridspark.llm.page_tree import PageTree, consistent, measures
from gridspark.llm.practice_pages import MARK, practice_page

#: Pages that the model practises on, and the number that their making starts from.
PRACTICE_PAGES, SEED = 1200, 1
#: Bytes of pages judged at once, unless one page is longer.
PART_BYTES = 1_000_000


def _joined(pages: list[PageTree]) -> np.ndarray:
    """The nodes of several pages behind one another."""
    first, tables = 0, []
    for page in pages:
        nodes = np.array(page.nodes, np.int64)
        nodes[1:, 0] += first
        nodes[:, 1] += first
        tables.append(nodes)
        first += len(nodes)
    return np.concatenate(tables)


@cache
def train(pages: int = PRACTICE_PAGES, seed: int = SEED) -> Trees:
    """Boosted trees that score whether a node of a page holds main text, trained on practice pages."""
    rng = Random(seed)
    trees = [PageTree(practice_page(rng)) for _ in range(pages)]
    nodes = _joined(trees)
    marked = np.append(0, np.cumsum([MARK in text for tree in trees for text in tree.texts]))
    return fit(measures(nodes), (marked[nodes[:, 1]] > marked[:-1]).astype(float))


def main_texts(pages: list[str | None], model: Trees) -> list[str]:
    """The main text of each page: its blocks in page order, joined by one space."""
    trees = [PageTree(page or "") for page in pages]
    nodes = _joined(trees)
    kept = consistent(model.scores(measures(nodes)), nodes).tolist()
    texts, first = [], 0
    for tree in trees:
        texts.append(" ".join(text for text, keep in zip(tree.texts, kept[first:first + len(tree.texts)]) if keep and text))
        first += len(tree.texts)
    return texts


def extract_main_text(pages: DataFrame, model: Trees | None = None) -> DataFrame:
    """``pages`` with the column ``text``: the main text of the page in the column ``html``.

    Character references are decoded, white space within a block becomes one
    space, and nothing is cut.  Null and empty pages, and pages without an
    article, have an empty text.  Other columns stay, but for an earlier ``text``;
    repeated rows stay repeated.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", PART_BYTES):
                place = part.schema.get_field_index("text")
                found = pa.array(main_texts(part.column(place).to_pylist(), shared.value), pa.string())
                yield part.set_column(place, "text", found)

    rows = pages.withColumn("text", F.col("html").cast("string")).drop("html")
    return rows.mapInArrow(run, rows.schema)


def main_text_report(spark, tables_dir: str) -> DataFrame:
    """The main text of all ``pages`` and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
