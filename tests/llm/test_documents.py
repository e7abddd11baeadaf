"""Document operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken

from gridspark.llm import byte_pairs, fingerprints, licences, mixing, personal_data, shingle_join, toxicity
from gridspark.llm.stored import small_table

SCHEMA = "doc_id long, text string, source string, id int, size string, n_chars long"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: originals, edited and exact copies, shared passages, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    shared = rng.choices(words, k=30)
    found: list[str | None] = [None, "", "  \n", "one", "ONE", "one two", "x" * 5000, "Ünï\u00a0code  \t text"]
    for size in (5, 12, 40, 90, 200, 700):
        for _ in range(4):
            base = shared + rng.choices(words, k=size)
            for edits in (0, 0, 1, 2, 3, 5, 9):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                found.append(" ".join(copy))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "clash", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _groups(texts: list[str | None], words: int, percent: int) -> dict[int, int]:
    sets = []
    for text in texts:
        split = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(split[i:i + words]) for i in range(max(1, len(split) - words + 1))} if split else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_documents_match_brute_force(docs, texts, words, percent):
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.similar_documents(docs, words, percent).collect()}
    assert found == _groups(texts, words, percent)


def test_similar_sets_always_share_a_piece():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 6, 7, 8, 19, 20, 50, 333, 2000):
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            keep = a[rng.permutation(size)[:max(1, int(np.ceil(size * rng.uniform(0.8, 1))))]]
            b = np.unique(np.concatenate([keep, rng.integers(0, 1 << 63, int(size * rng.uniform(0, 0.2)), dtype=np.uint64)]))
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 80 * (len(a) + len(b) - shared):
                assert np.intersect1d(shingle_join.offered_pieces(a, 80), shingle_join.offered_pieces(b, 80)).size


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_a_set_shares_a_piece_with_its_extensions(percent):
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 1000, dtype=np.uint64)
    for size in (*range(100, 136), *range(230, 260), *range(490, 516)):
        offered = shingle_join.offered_pieces(np.sort(hashes[:size]), percent)
        for longer in {size + 1, (size + size * 100 // percent) // 2, size * 100 // percent}:
            assert np.intersect1d(offered, shingle_join.offered_pieces(np.sort(hashes[:longer]), percent)).size, (size, longer)


def test_copies_with_appended_words_are_similar(spark):
    words = [f"w{i}" for i in range(600)]
    texts = [" ".join(words[start:start + n]) for start, size, longer in ((0, 123, 138), (150, 253, 283)) for n in (size, longer)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.similar_documents(rows, 4, 85).collect()}
    assert found == _groups(texts, 4, 85) == {0: 0, 1: 0, 2: 2, 3: 2}


def test_keep_one_of_each(docs, texts):
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(_groups(texts, 5, 80).values())


def test_one_row_of_each_repeated_id_stays(spark):
    rows = [(1, "b c", "x"), (1, "b c", "x"), (1, "b c", "y"), (2, "d", "x"), (3, None, "x"), (3, "e", "x"), (4, None, "x"), (4, None, "x"),
            (None, "f", "x"), (None, "f", "x"), (5, "d", "x"), (5, "d", "x")]
    kept = shingle_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "b c", "x"), (2, "d", "x"), (3, "e", "x"), (4, None, "x"), (None, "f", "x"), (None, "f", "x")], key=str)


def test_tokens_round_trip(docs, texts):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    other = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_fingerprints(spark, docs, texts):
    marks = {r["doc_id"]: r["mark"] for r in docs.select("doc_id", fingerprints.fingerprint("text").alias("mark")).collect()}
    assert marks[0] == marks[1]
    base, copy, near, far = (next(i for i, t in enumerate(texts) if t == texts[-7]), len(texts) - 6, len(texts) - 1, 6)
    assert marks[base] == marks[copy]
    pairs = spark.createDataFrame([(marks[base], marks[x]) for x in (copy, near, far)] + [(None, marks[base])], "a string, b string")
    same, close, apart, unknown = (r[0] for r in pairs.coalesce(1).select(fingerprints.likeness("a", "b")).collect())
    assert same == 1 and 1 >= close > 0.5 > apart >= 0 and unknown is None


def _digest_by_hand(text: str) -> str:
    data, counts = text.encode(), [0] * 256
    for a, b, c in zip(data, data[1:], data[2:]):
        counts[(a + 256 * b + 65536 * c) * 0x9E3779B1 % 2**32 >> 24] += 1
    cuts = [sorted(counts)[k] for k in (63, 127, 191)]
    quartiles = [sum(count > cut for cut in cuts) for count in counts]
    packed = [sum(quartiles[i + k] << 2 * k for k in range(4)) for i in range(0, 256, 4)]
    return bytes([min(255, round(8 * math.log2(len(data) + 1))), *packed]).hex()


def test_fingerprints_match_brute_force(texts):
    marks = [fingerprints.digest(text) for text in texts[:60]]
    assert marks == [_digest_by_hand(text or "") for text in texts[:60]]
    quartiles = [[byte >> k & 3 for byte in bytes.fromhex(mark)[1:] for k in (0, 2, 4, 6)] for mark in marks]
    lengths = [int(mark[:2], 16) for mark in marks]
    expected = [1 - min(1, sum(abs(x - y) for x, y in zip(quartiles[0], other)) / (1.25 * 256) + 0.01 * abs(lengths[0] - length))
                for other, length in zip(quartiles, lengths)]
    assert fingerprints.compare(pd.Series([marks[0]] * len(marks)), pd.Series(marks)).tolist() == pytest.approx(expected)


def test_highest_quotients():
    rng = random.Random(2)
    for _ in range(50):
        weights, seats = [rng.randint(0, 50) for _ in range(rng.randint(1, 6))], rng.randint(0, 40)
        given = [0] * len(weights)
        for _ in range(seats if sum(weights) else 0):
            best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))
            given[best] += 1
        assert mixing.apportion(weights, seats) == given


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * mixing.BLOCK_WORDS
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    given, taken = {tuple(r) for r in docs.collect()}, mixed.collect()
    assert {tuple(r) for r in taken} <= given  # whole documents, unchanged
    for source in {r["source"] for r in rows}:
        words, own = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) for r in taken if r["source"] == source), [r for r in rows if r["source"] == source]
        assert abs(words - sum(r["taken"] for r in own)) <= max(r["size"] for r in own) / 2


def test_mix_without_rows_or_words(spark, docs):
    assert mixing.mix(docs.limit(0)).count() == 0 == mixing.mixed_documents(docs.limit(0)).count()
    assert [r["taken"] for r in mixing.mix(docs.where("doc_id < 3")).collect()] == [0, 0, 0]


#: Made-up personal data.
PERSONAL = ["jo@mail.example.com,a@b.c_d@e.f x@y 1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.002.003.004 é", None, "",
            "4012888888881881 4012 8888 8888 1881 4012888888881882 +1 (713) 555-8702 tel +4 +12345678901234567 " * 3,
            "1" * 3000 + "." * 50 + "a." * 3000 + "@x.y", "@@@@....++++----1-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1",
            "10.0.0.1 0.0.0.0 192.168.000.1 000.0.00.0000 0.256.0.1 0.0.0.0300 10.0.0"]


def test_strict_spans_match_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind: str, text: str) -> bool:
        digits = [int(c) for c in text if c.isdigit()]
        double = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in text.split(".")),
                "card": 16 <= len(digits) <= 19 and sum(double) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    rows = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = personal_data.find_personal_data(rows.select("doc_id", personal_data.candidates().alias("spans"))).collect()
    for row in found:
        text = PERSONAL[row["doc_id"]] or ""
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] or [] if s["strict"]] == expected


def test_redaction_keeps_other_text_and_columns(spark):
    rows = spark.createDataFrame([("write to jo@mail.example.com or call +1 (713) 555-8702 now", 1), (None, 2), ("nothing", 3)], "text string, spans_ int")
    assert {tuple(r) for r in personal_data.redact(rows).collect()} == {("write to [EMAIL] or call [PHONE] now", 1), (None, 2), ("nothing", 3)}
    assert personal_data.redact(rows.limit(0)).count() == 0


@pytest.mark.parametrize("text, redacted", [("mail a@b.com now", "mail [EMAIL] now"), ("host 10.1.2.3", "host [IP]"), ("call +1 713 555 8702 x", "call [PHONE] x"),
                                            ("4012888888881881", "[CARD]")])
def test_one_candidate_is_enough(spark, text, redacted):
    rows = spark.createDataFrame([(text, "clash")], "text string, spans string")  # made-up data
    assert [tuple(r) for r in personal_data.redact(rows).collect()] == [(redacted, "clash")]


def test_many_spans_in_one_text(spark):
    text = " ".join(f"n{i}@mail.example.com" for i in range(20_000))  # made-up addresses
    rows = spark.createDataFrame([(text,)], "text string")
    assert personal_data.redact(rows).first()["text"] == " ".join(["[EMAIL]"] * 20_000)


def test_addresses_with_zero_parts_are_redacted(spark):
    rows = spark.createDataFrame([("hosts 10.0.0.1, 0.0.0.0 and 192.168.000.1",)], "text string")  # made-up addresses
    assert personal_data.redact(rows).first()["text"] == "hosts [IP], [IP] and [IP]"


def test_licences_come_from_notices_or_directories(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "text"), ("a/b/y.txt", "Licensed under the Apache License, Version 2.0."),
             ("a/b/c/d/COPYING", "GNU General Public License, version 3"), ("a/b/c/d/e/z.txt", None), ("q.txt", ""), (None, "text")]
    found = {r["path"]: (r["licence"], r["declared_in"]) for r in licences.detect_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/c/x.txt": ("MIT", "a"), "a/b/y.txt": ("Apache-2.0", None), "a/b/c/d/COPYING": ("GPL-3.0", None),
                     "a/b/c/d/e/z.txt": ("GPL-3.0", "a/b/c/d"), "q.txt": (None, None), None: (None, None)}


def test_a_notice_is_found_whatever_surrounds_it(spark):
    own = "Licensed by Zorblax under the Apache License, Version 2.0"
    others = [(f"o{i}", f"Licensed by holder{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)} under the terms of a license") for i in range(3000)]
    schema, found = "path string, text string", []
    for files in ([("x", own)], [("x", own), *others]):
        rows = licences.detect_licences(spark.createDataFrame(files, schema)).where("licence is not null").collect()
        found.append([(r["path"], r["licence"], r["score"]) for r in rows])
    assert found[0] == found[1] and [f[:2] for f in found[0]] == [("x", "Apache-2.0")]
    filler = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(139))
    for text in (f"{filler} {own} {filler}", f"{filler} Licensed under the\nApache License, Version 2.0 {filler}"):
        assert licences.detect_licences(spark.createDataFrame([("y", text)], schema)).first()["licence"] == "Apache-2.0"


def test_texts_that_name_no_licence_match_none():
    matcher = licences.Matcher(licences.TEMPLATES)
    for text in (None, "", "released under a license", "licensed under the", "see the license", "a driver's licence mit dem Auto", "License version 2.0"):
        assert matcher.best(text) is None, text
    for licence, wording in licences.TEMPLATES:
        assert matcher.best(wording) == (-1, licence)
    assert [matcher.best(t)[1] for t in ("License: MIT", "the GPL version 3 license")] == ["MIT", "GPL-3.0"]


@pytest.mark.parametrize("text,licence", [
    ("GNU General Public License, version 2", "GPL-2.0"),
    ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("GNU Library General Public License, version 2", "LGPL-2.0"),
    ("the GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("GNU Free Documentation License, Version 1.3", None),
    ("licensed under the GPL", None),
    ("SPDX-License-Identifier: LGPL-2.1-only", "LGPL-2.1"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("License: GPLv3", "GPL-3.0"),
    ("redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or later", "GPL-3.0"),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n combine it with a work under version 3 of the GNU Affero General Public License", "GPL-3.0"),
    ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Creative Commons Attribution-NoDerivatives 4.0 International Public License", "CC-BY-ND-4.0"),
    ("Licensed under the Apache License, Version 1.1", "Apache-1.1"),
    ("Licensed under the Apache License, Version 1.0", None),
    ("This file is not licensed under the MIT License", None),
    ("Not yours. Licensed under the MIT License", "MIT"),
    ("permission is hereby granted to print this photo", None),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided", "BSD-2-Clause"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted. Nor may its name endorse products", "BSD-3-Clause"),
])
def test_licences_of_one_family_are_told_apart(text, licence):
    found = licences.Matcher(licences.TEMPLATES).best(text)
    assert (found and found[1]) == licence


def test_training_keeps_texts_small():
    texts = [" ".join(f"word{(i * j) % 5000}" for j in range(4000)) for i in range(400)]
    tracemalloc.start()
    try:
        toxicity.train(texts, np.zeros(len(texts), bool))
        assert tracemalloc.get_traced_memory()[1] < 80e6  # their words take more than that as objects
    finally:
        tracemalloc.stop()


def test_scoring_takes_texts_out_of_a_batch_one_by_one(spark):
    score = toxicity.scorer(spark.range(1), toxicity.train([], np.array([]))).func
    texts = pa.array(["x" * 100_000] * 400)
    tracemalloc.start()
    try:
        scores, = score(iter([texts]))
        assert len(scores) == len(texts) and tracemalloc.get_traced_memory()[1] < texts.nbytes
    finally:
        tracemalloc.stop()


def test_small_tables_need_no_python_workers(spark):
    rows = [("a", 1.5, [1, 2]), (None, 2.0, [])]
    table = small_table(spark, rows, "name string, x double, ends array<long>")
    assert [tuple(r) for r in table.collect()] == rows
    assert "ExistingRDD" not in table._jdf.queryExecution().executedPlan().toString()
    assert small_table(spark, [], "name string, x double").count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]

    def made_up(toxic: bool) -> str:
        text = rng.choices(words, k=rng.randint(20, 200))
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), "zzog" + rng.choice(words))
        return " ".join(text)

    kinds = [i % 4 == 0 for i in range(400)]
    docs = spark.createDataFrame([(i, made_up(k)) for i, k in enumerate(kinds)] + [(400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k)) for i, k in enumerate(kinds)] + [(400, None)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    scores = toxicity.toxicity_scores(docs, model).withColumn("held", toxicity.held_out()).where("held").collect()
    assert len(scores) > 50 and np.mean([(r["score"] >= 0.5) == (r["doc_id"] < 400 and kinds[r["doc_id"]]) for r in scores]) > 0.95
    assert toxicity.keep_clean(docs, toxicity.train([], np.array([]))).count() == 402
