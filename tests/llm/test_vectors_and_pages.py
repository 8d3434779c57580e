"""Exact search against brute force, and main text of pages with known articles."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm.norm_buckets import BestVectors, search_bucket, top_products
from panelforge.llm.page_text import MARK, extract_main_text, fit_page_model, made_page
from panelforge.llm.page_tree import kept_nodes, node_features, parse, text_of


def test_top_products(spark):
    rnd = np.random.default_rng(2)
    rows = [(k, (rnd.normal(size=8) * rnd.choice((0.2, 1, 4))).tolist()) for k in range(300)]
    rows += [(300 + k, rows[7][1]) for k in range(30)]  # ties
    rows += [(400, None), (401, [1.0, None]), (402, [math.nan] * 8), (403, [math.inf] * 8), (404, [2.0, 2.0]), (405, []), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    found = top_products(table, F.col("vec_id") % 5 == 0, k=6)
    usable = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    ints = {i: [math.floor(64 * x) for x in v] + [0] * (8 - len(v)) for i, v in usable}
    want = set()
    for q, v in ints.items():
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in ints.items() if i != q)
            want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:6])}
    assert {tuple(r) for r in found.collect()} == want
    assert top_products(table.limit(0), F.lit(True)).count() == 0


def test_a_block_of_queries_keeps_only_its_best_over_all_buckets():
    """Lists stay as long as asked for, however many buckets pass by."""
    rnd = np.random.default_rng(5)
    vectors = np.round(rnd.normal(size=(400, 4)) * 20)
    vectors = vectors[np.argsort(-(vectors**2).sum(axis=1))]
    found = BestVectors(np.arange(30), vectors[:30], np.full(30, -np.inf), 7)
    for at in range(0, 400, 50):
        found.meet(np.arange(at, at + 50), vectors[at : at + 50])
    for q, products in enumerate(vectors[:30] @ vectors.T):
        others = sorted((-s, i) for i, s in enumerate(products) if i != q)[:7]
        assert sorted(zip((-found.lists[q][1]).tolist(), found.lists[q][0].tolist(), strict=True)) == others


@pytest.mark.parametrize("share", [0.0, 0.5, 0.85, 0.99, 1.0])
def test_pruning_loses_nothing(share):
    """Whatever the bound, a bucket returns just the products that reach it."""
    rnd = np.random.default_rng(1)
    vectors = np.round(rnd.normal(size=(200, 6)) * 50)
    vectors = vectors[np.argsort(-(vectors**2).sum(axis=1))]
    queries = np.round(rnd.normal(size=(20, 6)) * 50)
    products = queries @ vectors.T
    bounds = share * products.max(axis=1)
    got = search_bucket(np.full(20, -1), queries, bounds, np.arange(200), vectors, 200)
    assert {(q, int(i)) for q, near, _ in got for i in near} == {(int(q), int(i)) for q, i in zip(*np.nonzero(products >= bounds[:, None]), strict=True)}


@pytest.mark.parametrize("share", [0.8, 0.9, 0.99, 1.0])
def test_pruning_keeps_vectors_near_an_axis(share):
    """A query along an axis finds all vectors within the angle, those nearest to the axis included."""
    rnd = np.random.default_rng(3)
    axes = np.concatenate([np.eye(3), -np.eye(3)])
    vectors = np.concatenate([axes * 100, np.round(100 * (np.repeat(axes, 40, axis=0) + rnd.normal(size=(240, 3)) * 0.3))])
    vectors = vectors[np.argsort(-(vectors**2).sum(axis=1))]
    products = axes @ vectors.T
    bounds = share * np.sqrt((vectors[0] ** 2).sum()) * np.ones(6)
    got = search_bucket(np.full(6, -1), axes, bounds, np.arange(len(vectors)), vectors, len(vectors))
    assert {(q, int(i)) for q, near, _ in got for i in near} == {(int(q), int(i)) for q, i in zip(*np.nonzero(products >= bounds[:, None]), strict=True)}


LINES = [f"Short line {k} of text" for k in range(40)]
PROSE = [f"Sentence {k} is a longer piece of prose, with some commas, and goes on for a while. It ends & stops." for k in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(1)
    pages = spark.createDataFrame([(k, made_page(rnd, PROSE, LINES)) for k in range(60)], "page_id long, html string")
    return fit_page_model(pages)


def test_main_text_of_other_layouts(model):
    rnd, right = random.Random(77), 0
    for _ in range(150):
        source = made_page(rnd, PROSE[::-1], LINES[::-1])
        page = parse(source)
        tags = [t for t in source.replace("<", "\0<").split("\0") if len(parse(t[: t.find(">") + 1]).nodes) > 1]
        truth = np.array([True, *(MARK in t[: t.find(">")] for t in tags)])
        right += text_of(page, kept_nodes(page, model.log_odds(node_features(page)))) == text_of(page, truth)
    assert right / 150 >= 0.8


def test_main_text_of_odd_pages(spark, model):
    article = f'<nav><a href="/">Home</a></nav><article><h1>Title &amp; more</h1><p><b>{PROSE[0]}</b><br><p>{PROSE[1]}\n  end</article><footer>&copy; us</footer>'
    pages = [article, None, "", "<", "<p", "<!-- open", "<script>var a = '</p>'", "</div></div>"]
    rows = spark.createDataFrame([(k, "u", p, "t") for k, p in enumerate(pages)], "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in extract_main_text(rows, model).collect()}
    assert texts[0] == f"Title & more\n{PROSE[0]}\n{PROSE[1]} end"
    assert texts[1] == texts[2] == texts[5] == texts[6] == texts[7] == ""
    assert len(texts) == len(pages)
    assert extract_main_text(rows.limit(0), model).count() == 0 and fit_page_model(rows.limit(0)) is None


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<html><head><title>x</title><body><article>Story</article>", "Story"),
        ("<html><head><title>x</title><meta name=a>Story <b>goes</b> on<p>More", "Story goes on\nMore"),
        ("<head><title>x</head><body><p>Story", "Story"),
        *[(f"<body><div><{t}>Label</div><p>Story</p><{t}>Label</{t}><p>More</p>", "Story\nMore") for t in ("button", "select", "object", "canvas", "iframe", "textarea", "noscript", "template", "svg")],
        ("<body><button>Label<article>Story</article><button>Label</button></body>", "Story"),
        ("<p>One <a href=x><svg><path></a> two <svg viewBox='0'/> three", "One two three"),
        ("<p>One <button><div>Label</div></button> two<textarea></p><p></textarea> three", "One two three"),
    ],
)
def test_open_elements_hide_no_other_text(source, text):
    page = parse(source)
    assert text_of(page, np.ones(len(page.nodes), dtype=bool)) == text


def test_no_choice_contradicts_its_parent():
    page = parse("<div><section><p>a</p></section><p>b</p></div>")
    keep = kept_nodes(page, np.array([0.0, -3.0, -1.0, 9.0, -1.0]))
    assert keep.tolist() == [True, True, True, True, False]  # a strong child carries its parents
    assert kept_nodes(page, np.array([0.0, -30.0, 1.0, 2.0, 3.0])).tolist() == [True, False, False, False, False]
