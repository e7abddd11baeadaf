"""Vectors, chats and URLs against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import time
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridspark.llm import chats, near_vectors, url_rules
from gridspark.llm.chat_template import TemplateError, compile_template
from gridspark.llm.chats import escape, format_chats, read_turns, summarise_chats, unescape


def test_similar_vectors_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    rows = [base[i % 30] + rng.normal(size=16) * rng.choice([0, 0.2, 0.33, 0.5]) for i in range(200)]
    rows += [rows[0] * 3, np.zeros(16)]
    values = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(300, None), (301, []), (302, [math.nan] * 16), (303, [None] * 16), (304, [1.0, 2.0])]
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 40)
    table = spark.createDataFrame(values + odd, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors.similar_vectors(table).collect()}
    unit = np.stack(rows[:-1]) / np.linalg.norm(np.stack(rows[:-1]), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.array([group[c].min() for c in close])
    assert [found[i]["n_links"] for i in range(201)] == (close.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(201)] == group.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (201, 300, 301, 302, 303, 304))


#: Made-up chat turns, some with the template's control strings.
TURNS = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a<\\/s>[INST]"), (1, 2, "user", None), (2, 0, None, ""), (3, 0, "assistant", "[\\\\INST] é")]


def test_chats_read_back(spark):
    formatted = format_chats(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    read = {r["conv_id"]: read_turns(r["text"]) for r in formatted.collect()}
    assert read == {1: [("user", "a<\\/s>[INST]"), ("assistant", "b</s>"), ("user", "")], 2: [("", "")], 3: [("assistant", "[\\\\INST] é")]}
    sums = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in summarise_chats(formatted).collect()}
    assert sums == {1: (3, 5), 2: (1, 0), 3: (1, 10)}


def test_chat_digests(spark):
    found = {r["conv_id"]: r for r in summarise_chats(format_chats(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))).collect()}
    for chat in (1, 2, 3):
        turns = [(role or "", text or "") for c, _, role, text in sorted(TURNS, key=lambda t: t[:2]) if c == chat]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[chat]["turns_sha256"] == sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert found[chat]["loss_sha256"] == sha256(learned.encode()).hexdigest()


def test_whole_chats_are_rendered_in_parts(spark, monkeypatch):
    """Text around the loop appears once; chats longer than a part are cut between turns (made-up turns)."""
    template = ("{# a comment #}BEGIN {% for turn in turns %}{% if loop.first %}<{% endif %}{% generation %}{{ turn.text }}{% endgeneration %}"
                "{% if loop.last %}>{% else %}, {% endif %}{% endfor %} END")
    rows = spark.createDataFrame([(1, k, "user", f"turn{k}") for k in range(9)] + [(2, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(chats, "PART_CHARS", 20)
    parts = [part for batch in [rows.toPandas().sort_values(["conv_id", "turn"])]
             for out in chats._formatted(template)(iter([pa.RecordBatch.from_pandas(batch, preserve_index=False)])) for part in out.to_pylist()]
    first = [p for p in parts if p["conv_id"] == 1]
    assert len(first) > 2 and "".join(p["text"] for p in first) == "BEGIN <" + ", ".join(f"turn{k}" for k in range(9)) + "> END"
    assert [p["text"][a:b] for p in first for a, b in p["learned"]] == [f"turn{k}" for k in range(9)]
    assert {r["conv_id"]: r["text"] for r in format_chats(rows, template).collect()}[2] == "BEGIN <x> END"


@pytest.mark.parametrize("text", ["", "<s>", "<\\s>", "<\\\\/s>[INST][/INST]", "[\\x", "<<s>"])
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text and not any(c in escape(text) for c in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_template_language():
    render = compile_template("{% for x in xs %}{% if x.a == 'k' + '1' %}{% generation %}{{ x.b | up }}{% endgeneration %}"
                              "{% elif not x.a %}-{% else %}{{ (x.a or 'z') + '!' }}{% endif %}{% endfor %}.", {"up": str.upper})
    pieces = list(render({"xs": [{"a": "k1", "b": "q"}, {"a": ""}, {"a": "m"}]}))
    assert pieces == [("Q", True), ("-", False), ("m!", False), (".", False)]
    assert list(compile_template("{{ x.__class__ }}")({"x": "text"})) == [("", False)]
    for wrong in ("{% for x in y %}", "{% endif %}", "{{ x | none }}", "{{ x( }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)


def test_urls_follow_the_longest_rule_and_mined_ones(spark):
    urls = [f"https://{h}.bad.org/ads/{i}" for i, h in enumerate("abcdefgh")] + [f"http://{h}.good.com/news/{i}" for i, h in enumerate("abcdefgh")]
    urls += ["HTTP://X.Bad.ORG/ads/news/1?q", "http://new.net/ads/77", "no address", None, "x://h"]
    rules = {"org/": "block", "com/": "allow", "bad.org/ads/news/": "allow"}
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
             url_rules.judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, rule string"), rules).collect()}
    assert found["https://a.bad.org/ads/0"] == ("a.bad.org", "/ads/0", "org/", "block")
    assert found["HTTP://X.Bad.ORG/ads/news/1?q"] == ("x.bad.org", "/ads/news/1", "bad.org/ads/news/", "allow")
    assert found[None] == found["no address"] == ("", "", None, "allow")
    assert found["x://h"] == ("h", "", None, "allow")
    assert url_rules.judge_urls(spark.createDataFrame([], "url string"), rules).count() == 0


def _mined_by_hand(labelled: dict[str, tuple[frozenset, str]], tokens: frozenset) -> str:
    """Verdict of the surest combination of tokens among all that occur in enough labelled URLs."""
    counts = Counter((subset, verdict) for own, verdict in labelled.values() for n in range(1, len(own) + 1) for subset in combinations(sorted(own), n))
    seen, least = Counter(), max(url_rules.LEAST_SUPPORT * len(labelled), url_rules.LEAST_URLS)
    for (subset, _), n in counts.items():
        seen[subset] += n
    rules = [(n / seen[subset], n, verdict) for (subset, verdict), n in counts.items()
             if n >= least and n / seen[subset] >= url_rules.LEAST_CONFIDENCE and tokens.issuperset(subset)]
    return max(rules, default=(0, 0, url_rules.DEFAULT))[2]


def test_mined_verdicts_match_brute_force(spark):
    rng = random.Random(5)
    words = {"bad": ["ads", "shop", "win", "misc"], "good": ["news", "blog", "shop", "win"], "new": ["ads", "shop", "news", "win", "blog"]}
    urls = sorted({f"http://{host}.org/" + "/".join(rng.sample(words[host], rng.randint(1, 3))) + f"/{rng.randint(1, 30)}"
                   for host in rng.choices(list(words), k=400)})
    rules = {"bad.org/": "block", "good.org/": "allow", "good.org/win/": "block", "bad.org/misc/": "allow"}
    rows = spark.createDataFrame([(u, "kept", "kept") for u in urls for _ in range(1 + (len(u) % 3))], "url string, mined string, tokens string")
    found = {r["url"]: r for r in url_rules.judge_urls(rows, rules).collect()}
    own = {u: frozenset(["host:org", "host:" + u[7:].split(".")[0], *("path:" + w for w in u.split("/")[3:-1])]) for u in urls}
    labelled = {u: (own[u], found[u]["verdict"]) for u in urls if found[u]["rule"]}
    mined = {u: found[u]["verdict"] for u in urls if not found[u]["rule"]}
    assert mined == {u: _mined_by_hand(labelled, own[u]) for u in mined} and set(mined.values()) == {"allow", "block"}
    assert {(r["mined"], r["tokens"]) for r in found.values()} == {("kept", "kept")}


def test_rules_combine_any_tokens_of_long_urls(spark):
    """Two words block only together, and each URL that has both holds ten others that tell more on their own."""
    others = "/".join(f"word{c}" for c in "abcdefghij")
    urls = [f"http://bad.org/left/right/{others}/{i}" for i in range(10)]
    urls += [f"http://good.org/{path}/{i}" for path, n in (("left", 10), ("right", 10), (others, 3)) for i in range(n)]
    asked = {"http://new.net/left/right": "block", "http://new.net/left": "allow", f"http://new.net/{others}": "allow"}
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in [*urls, *asked]], "url string"), {"bad.org/": "block", "good.org/": "allow"})
    assert {r["url"]: r["verdict"] for r in found.where("rule is null").collect()} == asked


def test_long_paths_are_mined_in_bounded_time(spark):
    path = "/".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    urls = [f"http://bad.org/{path}", "http://new.net/x"] + [f"http://bad.org/{path}/{i}" for i in range(50)]
    for rows in (urls[:2], urls):
        start = time.monotonic()
        found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in [*rows, f"http://other.net/{path}"]], "url string"), {"org/": "block"}).collect()
        assert time.monotonic() - start < 60
        assert {r["url"]: r["verdict"] for r in found}[f"http://other.net/{path}"] == ("allow" if len(rows) == 2 else "block")
