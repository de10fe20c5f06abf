"""Main text on pages with known articles, and the quality score on held-out labels."""

from __future__ import annotations

import random
import time

import numpy as np

from quay.llm.main_text import chosen_texts, extract_main_text, train_judge
from quay.llm.dom import ATTRIBUTE_GROUPS, TAG_GROUPS, Blocks, page_features
from quay.llm.page_layouts import MARK, training_pages
from quay.llm.quality_model import isotonic, score_quality
from tests.llm.conftest import ODD_ROWS

# A made-up page in a common layout, with an unclosed paragraph and bold text.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>The  title &amp;\n more</h1><p>First <b>paragraph,<br>with</b> a break.<p>Second one.</p><div class="ad">Buy this now.</div>
<ul><li>An item of the story.</li></ul></article><aside class="sidebar"><a href="/c">Other story</a></aside>
<section id="comments"><p>I disagree with all of this.</p></section><form><label>Mail</label><input></form><footer>&copy; example.com</footer></body></html>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "v", "", "x"), (None, "w", "<p", "x"), (4, "z", "<b>" * 5000 + "<div>" * 3000 + "deep", "x")],
                                  "page_id bigint, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got[1] == "The title & more\n\nFirst paragraph, with a break.\n\nSecond one.\n\nAn item of the story."
    assert got[2] == got[3] == got[None] == "" and len(got) == 5
    assert extract_main_text(pages.limit(0)).count() == 0


def test_text_after_elements_without_an_end_tag():
    def texts(html):
        return [t for t in Blocks(html).texts if t]

    assert texts("<html><head><meta charset=utf-8><title>No</title><style>p{}</style><body><p>One<p>Two") == ["One", "Two"]
    assert texts("<head><title>No</title><p>One</p>") == ["One"] and texts("<title>No</title>One") == ["One"]
    assert texts('<p>One <svg/>two <svg><title/><path d="M0"/><text>no</text></svg>three</p><math/><p>Four</p>') == ["One two three", "Four"]
    assert texts("<p hidden>no<p>One<ul><li>Two<li style='display:none'>no <b>no<li>Three</ul><div><p hidden>no</div>Four") == ["One", "Two", "Three", "Four"]
    assert texts("<div hidden><div>no</div><p>no</div>One <span hidden>no</span>two") == ["One two"]
    assert texts("<div><button>no</div>One<select><option>no<option>no</select> two<template></div>no</template> three") == ["One two three"]


def test_deep_pages_take_time_in_proportion_to_their_length():
    deep = {"<div>" * 100_000 + "end": ["end"], "<div></i></p></q>" * 100_000 + "end": ["end"], "<table><tr><td>" * 50_000 + "end": ["end"],
            "<p><b>" * 100_000 + "end": ["end"], "<svg>" + "<g/>" * 100_000 + "</svg>end": ["end"]}
    start = time.monotonic()
    pages = [Blocks(html) for html in deep]
    features = page_features(pages)
    assert time.monotonic() - start < 120  # a search through all open elements per tag takes an hour
    assert [[t for t in page.texts if t] for page in pages] == list(deep.values()) and len(features) == sum(len(p.parent) for p in pages)


def test_nodes_know_all_their_ancestors():
    page = Blocks("<nav class=menu><ul><li>a<li id=story><div class=ad><p>b</p></div></ul></nav><article><p>c<section class=ad>d")
    features = page_features([Blocks("x<p>y"), page, Blocks("")])[4:-1]
    assert len(features) == len(page.parent)
    for node, row in enumerate(features):
        above, up = [], page.parent[node]
        while up > 0:
            above.append(up)
            up = page.parent[up]
        bits = [any(page.bits[i] >> b & 1 for i in above) for b in range(len(ATTRIBUTE_GROUPS))]
        first = len(TAG_GROUPS)
        assert row[first + 1:first + 2 * len(bits):2].tolist() == bits and len(above) in row


def test_main_text_on_unseen_layouts():
    pages = [Blocks(html) for html in training_pages(3_000)[2_700:]]
    log_odds = train_judge().log_odds(page_features(pages))
    ends = np.cumsum([len(p.parent) for p in pages])
    exact = [chosen_texts(p, log_odds[e - len(p.parent):e]) == [t for t in p.texts if t.startswith(MARK)] for p, e in zip(pages, ends)]
    assert np.mean(exact) > 0.95


def test_isotonic_pools_what_is_out_of_order():
    assert isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1.0, 1.0, 3.0, 1.0])).tolist() == [0.1, 0.35, 0.35, 0.9]


def test_quality_score_on_held_out_rows(spark, texts):
    r = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        good = i % 2
        words = ["".join(r.choices("etaoinsh", k=r.randint(2, 8))) + ("" if good else r.choice(["###", "$$", "!!"])) for _ in range(r.randint(20, 80))]
        rows.append((100 + i, " ".join(words)))
        labels.append((100 + i, good))
    table = spark.createDataFrame(labels + [(None, 1), (1, None), (2, 1), (2, 0)], "doc_id bigint, quality int")
    got = score_quality(texts(rows + ODD_ROWS), table).collect()
    assert len(got) == len(rows) + len(ODD_ROWS) and all(0 <= r.score <= 1 for r in got)
    known = dict(labels)
    held_out = [(known[r.doc_id], r.predicted) for r in got if r.held_out and r.doc_id in known]
    assert len(held_out) > 100 and np.mean([a == b for a, b in held_out]) > 0.97
    assert {r.score for r in score_quality(texts(ODD_ROWS), table.limit(0)).collect()} == {0.5}
