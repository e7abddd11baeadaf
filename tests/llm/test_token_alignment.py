"""Token alignment against brute force over all pairs of tokens, on small made-up texts with odd rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridspark.llm import token_alignment
from gridspark.llm.stored import stored

TEXTS = [None, "", " ", "a", "naïve café", "The cat sat. The cat sat.", "  two  spaces\n\ttab ", "<|endoftext|> and </s> <unk>",
         "x" * 3000, "日本語 テキスト 🙂 123", "ﬁne ① ½", "The cat sat. The cat sat.", "Über-größe " * 40, "don't we'll    end"]


def _expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_FILE))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    coded = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}

    def spans(pieces):
        end, found = 0, []
        for i, piece in pieces:
            found.append((i, end, end + len(piece)))
            end += len(piece)
        return found

    rows, documents = [], Counter()
    for text in texts:
        text = text or ""
        a = [(i, bytes(coded[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode())
             for i in (b_side.encode(text) if text else []) for p in [b_side.id_to_piece(i)]]
        if any(b"".join(p for _, p in side) != (" " + text).encode() for side in (a, b)):
            a, b = [], []
        a, b = spans(a), spans(b)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = "; ".join(",".join(str(i) for i, _, e in a if lo < e <= hi) + "|" + ",".join(str(i) for i, _, e in b if lo < e <= hi)
                           for lo, hi in zip([0, *ends], ends)).replace("; ", ";")
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        documents.update(set(links))
        rows.append((len(a), len(b), len(ends), links, groups))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, n, len(links), sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links),
             sha256(groups.encode()).hexdigest() if n_a else "") for n_a, n_b, n, links, groups in rows]


@pytest.mark.parametrize("part_bytes", [token_alignment.PART_BYTES, 30])
def test_alignment_matches_brute_force(spark, tmp_path, monkeypatch, part_bytes):
    monkeypatch.setattr(token_alignment, "PART_BYTES", part_bytes)
    rows = [(i, text, 1, "clash") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int, links string").repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.alignment_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == _expected(TEXTS)


def test_many_common_links_are_joined_by_shuffle(spark, monkeypatch):
    rows = [(1, [(1, 7, 2), (1, 8, 1)]), (2, [(1, 7, 1)]), (3, [(2, 9, 4)]), (4, [])]
    table = stored(spark.createDataFrame(rows, "row long, links array<struct<a:int,b:int,n:int>>"), "test-links")
    monkeypatch.setattr("gridspark.llm.stored.BROADCAST_ROWS", 0)
    found = {tuple(r) for r in token_alignment.rate_links(table).collect()}
    assert found == {(1, 3, 2, 5), (2, 1, 1, 2), (3, 4, 4, 4)}


def test_repeated_rows_and_empty_tables(spark):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, token_alignment.BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, token_alignment.PIECE_FILE), "rb") as b:
        names = a.read(), b.read()
    docs = spark.createDataFrame([(5, "one two"), (5, "one two"), (None, "one two")], "doc_id long, text string")
    found = token_alignment.align(docs, *names)
    assert found.count() == 3 and found.select("groups").distinct().count() == 1
    assert token_alignment.align(docs.where(F.lit(False)), *names).count() == 0
