"""Periodic runs against their definition, tried for every start and period, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re

import pytest

from gridspark.llm import periodic_runs


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by trying every period: stretches of words that equal the one a period before."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "\x0bab\x0c ab ab\x1fab ab ab ab ab", "a a " * 9, "a b " * 4, "a " * 5000]
    for letters in (1, 2, 3, 5, 50):
        for size in (3, 7, 20, 60, 150):
            for _ in range(6):
                texts.append(" ".join(rng.choices([f"w{i}" for i in range(letters)], k=size)))
    for _ in range(60):
        parts = [rng.choices("abcdefgh", k=rng.randrange(1, 9)) * rng.randrange(1, 9) for _ in range(rng.randrange(1, 6))]
        texts.append("  ".join(sum(parts, [])))
    return texts


@pytest.mark.parametrize("part_bytes, together", [(periodic_runs.PART_BYTES, periodic_runs.TOGETHER), (200, 7)])
def test_runs_match_definition(spark, monkeypatch, part_bytes, together):
    monkeypatch.setattr(periodic_runs, "PART_BYTES", part_bytes)
    monkeypatch.setattr(periodic_runs, "TOGETHER", together)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs int, collapsed string")
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs.repartition(2)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_summary_takes_the_first_of_the_longest_runs(spark):
    docs = spark.createDataFrame([(1, "x a a a a a a y b b b b b b"), (2, "no run"), (2, "no run")], "doc_id long, text string")
    rows = periodic_runs.run_summary(periodic_runs.periodic_runs(docs)).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in rows] == [(1, 2, 1, 6, 1, 6000), (2, 0, None, None, None, None), (2, 0, None, None, None, None)]
    assert all(len(r["runs_sha256"]) == len(r["collapsed_sha256"]) == 64 for r in rows)
    assert periodic_runs.run_summary(periodic_runs.periodic_runs(docs.where("doc_id is null"))).count() == 0
