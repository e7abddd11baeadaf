"""Main text of pages in made-up layouts that differ from the practice pages, and the parts that the extraction is made of."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from gridspark.llm import boosted_trees, main_text
from gridspark.llm.page_tree import PageTree, consistent
from gridspark.llm.practice_pages import MARK, practice_page

NEWS = "Officials said on Monday that the bridge would reopen after months of repairs, and that traffic should return to normal by the weekend."
# Invented pages; every piece of text says whether it is main text.
PAGES = {
    "weblog": f"""<body class="home single"><div id="page"><header id="masthead" class="site-header"><h1><a href=/>DROP Daily</a></h1></header>
        <div class="site-content"><main><article id="post-1" class="post hentry"><header class="entry-header"><h1>KEEP Bridge</h1></header>
        <div class="entry-content"><p>KEEP {NEWS}</p><div class="ad">DROP Buy our fine shoes. {NEWS}</div><p>KEEP It is done.</p></div></article>
        <div id="comments" class="comments-area"><h2>DROP Two thoughts</h2><ol class="comment-list"><li><p>DROP {NEWS} I disagree.</p></li></ol></div></main>
        <aside class="widget-area"><h2>DROP Recent</h2><ul><li><a href=x>DROP post</a></li></ul></aside></div><footer>DROP Proudly powered</footer></div>""",
    "table layout": f"""<table width=100%><tr><td colspan=2><a href=/>DROP Home</a> | <a href=/a>DROP About</a> | <a href=b>DROP Links</a></td></tr>
        <tr><td><a href=1>DROP One</a><br><a href=2>DROP Two</a><br><a href=3>DROP Three</a></td>
        <td><h1>KEEP Bridge</h1>KEEP {NEWS}<br><br>KEEP {NEWS}<br><br>KEEP It is done.</td></tr></table><center>DROP Copyright 1999</center>""",
    "within the article": f"""<article><h1>KEEP A</h1><p>KEEP {NEWS}</p><div class="cookie-banner">DROP We use cookies. <button>DROP OK</button></div>
        <form>DROP Subscribe <input></form><p>KEEP It is done.</p></article><section class="comments"><p>DROP First! {NEWS}</p></section>""",
    "very short": "<nav><a href=1>DROP a</a></nav><article><p>KEEP Hi.</p></article><footer>DROP x</footer>",
    "no article": "<nav><a href=1>DROP a</a></nav><footer>DROP foot</footer>",
}


@pytest.fixture(scope="module")
def model():
    return main_text.train()


@pytest.mark.parametrize("name", PAGES)
def test_articles_are_told_from_their_surroundings(model, name):
    text = main_text.main_texts([PAGES[name]], model)[0]
    assert text.count("KEEP") == PAGES[name].count("KEEP") and "DROP" not in text


def test_most_unseen_practice_pages_are_extracted_exactly(model):
    rng = Random(7)
    pages = [practice_page(rng) for _ in range(200)]
    wanted = [" ".join(text for text in PageTree(page).texts if MARK in text) for page in pages]
    assert sum(a == b for a, b in zip(main_text.main_texts(pages, model), wanted)) >= 170


def test_blocks_white_space_and_references():
    tree = PageTree("<p>a<b>b</b>&amp;c\n\t d<br>e<!-- x --><p>&lt;f&gt;<script>'</p>'</script><ul><li>g<li>h</ul>i</div></h2><td>j")
    assert [text for text in tree.texts if text] == ["ab&c d e", "<f>", "g", "h", "i", "j"]


def test_decisions_never_contradict_each_other():
    rng = np.random.default_rng(2)
    tree = PageTree(practice_page(Random(3)))
    nodes = np.array(tree.nodes)
    for _ in range(50):
        kept = consistent(rng.normal(0, 3, len(nodes)), nodes)
        assert all(kept[parent] for parent, keep in zip(nodes[1:, 0], kept[1:]) if keep)


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(1).normal(size=(2000, 6)).astype(np.float32)
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    trees = boosted_trees.fit(rows[:1500], labels[:1500], seen=1)
    assert ((trees.scores(rows[1500:]) > 0) == labels[1500:]).mean() > 0.95


def test_odd_pages(spark, monkeypatch, model):
    monkeypatch.setattr(main_text, "PART_BYTES", 100)
    odd = [None, "", "<", "<div " * 50, "<div>" * 3000 + "KEEP deep", "<article><p>" + "word " * 200_000, "</p></p><li>", PAGES["very short"], PAGES["very short"]]
    pages = spark.createDataFrame([(k, html, "old", 1) for k, html in enumerate(odd)], "page_id long, html string, text string, kept int")
    found = {r["page_id"]: r for r in main_text.extract_main_text(pages, model).collect()}
    assert len(found) == len(odd) and found[0]["text"] == found[1]["text"] == "" and found[0]["kept"] == 1
    assert found[5]["text"] == ("word " * 200_000).strip() and found[7]["text"] == found[8]["text"] == "KEEP Hi."
    assert main_text.extract_main_text(pages.where("page_id < 0"), model).count() == 0
