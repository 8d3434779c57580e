"""Main text of web pages by boosted trees over the nodes of the page.

Pages come without labels, so the trees learn from pages whose layout is known: paragraphs and link
texts of a bounded sample of the given pages are set into many layouts that sites use, with menus,
headers, sidebars, notices, adverts, forms, comments and footers around and inside the article.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.boosted_trees import BoostedTrees
from panelforge.llm.page_tree import kept_nodes, node_features, parse, text_of
from panelforge.llm.tables import slices, whole_text

SAMPLE = 200
LAYOUTS = 700
ARTICLES = ("<article>", "<main>", '<div class="post">', '<div class="content">', '<div id="main-content">', '<section class="entry">', '<div class="article-body">', '<div class="story text">', '<article class="post">', "<div>")
#: Openings of parts that are not the article, by what they hold: links, short lines, prose or fields.
PARTS = {
    "links": ("<nav>", '<ul class="menu">', '<div id="navbar">', '<div class="breadcrumbs">', '<div class="share social">', '<aside class="related">', '<div class="tags">', '<div role="navigation">', '<div class="pagination">', '<div class="sidebar">'),
    "lines": ("<footer>", '<div id="footer">', '<div class="copyright">', '<header class="site-header">', "<header>", '<div class="masthead">', '<div class="cookie-notice">', '<div class="alert">', '<div class="banner">', '<div id="consent">', '<div class="ad">', '<div class="sponsored">', '<p class="notice">'),
    "prose": ('<div class="comments">', '<section id="comments">', '<div class="comment">', '<ul class="replies">', "<aside>", '<div class="sidebar">', '<div class="ad">', '<div class="advert promo">', '<aside class="widget">', '<div class="cookie-consent">', "<footer>", '<div class="disqus discussion">'),
    "fields": ("<form>", '<form class="newsletter">', '<div class="signup">', '<form id="search">', '<div class="subscribe form">'),
}
MARK = "keep-this"


def _close(opening: str) -> str:
    return f"</{re.match('<([a-z]+)', opening)[1]}>"


def _styled(rnd: random.Random, text: str) -> str:
    """The text with inline elements here and there, as in any part of a page."""
    while rnd.random() < 0.45:
        words = text.split(" ")
        a = rnd.randint(0, len(words) - 1)
        tag = rnd.choice(("b", "i", "em", "strong", "span", "a", "br"))
        if tag == "br":
            words.insert(a + 1, "<br>")
        else:
            b = rnd.choice((a + 1, a + 3, len(words)))
            words[a:b] = [f'<{tag}{" href=/x" * (tag == "a")}>{" ".join(words[a:b])}' + f"</{tag}>" * (rnd.random() < 0.9)]
        text = " ".join(words)
    return text


def _part(rnd: random.Random, prose: list[str], lines: list[str]) -> str:
    kind = rnd.choice(list(PARTS))
    opening = rnd.choice(PARTS[kind])
    if kind == "links":
        links = [f'<a href="/{k}">{rnd.choice(lines)[:30]}</a>' for k in range(rnd.randint(2, 9))]
        item = rnd.choice(("li", "p", ""))
        inside = "".join(f"<{item}>{x}</{item}>" if item else f" {x} " for x in links)
        inside = f"<ul>{inside}</ul>" if item == "li" and not opening.startswith("<ul") else inside
    elif kind == "lines":
        inside = rnd.choice(lines)
    elif kind == "prose":
        wrap = rnd.choice(("<p>{}</p>", "<div>{}</div>", "{}", '<div class="comment"><b>{}</b><p>{}</p></div>', "<li>{}</li>"))
        inside = "".join(wrap.replace("<b>{}</b>", "<b>" + rnd.choice(lines)[:12] + "</b>").format(_styled(rnd, rnd.choice(prose))) for _ in range(rnd.randint(1, 5)))
    else:
        inside = f"<label>{rnd.choice(lines)[:20]}</label><input name=q><p>{rnd.choice(lines)}</p>"
    return opening + inside + _close(opening)


def made_page(rnd: random.Random, prose: list[str], lines: list[str]) -> str:
    """A page in a random layout; elements of the article carry the attribute ``MARK``."""
    body = [f"<h1 {MARK}>{rnd.choice(lines)}</h1>"] if rnd.random() < 0.85 else []
    if body and rnd.random() < 0.2:
        body = [f"<header {MARK}>{body[0]}</header>"]
    for _ in range(rnd.randint(1, 12)):
        tag = rnd.choices(("p", "div", "blockquote", "h2", "li"), (12, 1, 1, 2, 1))[0]
        texts = [_styled(rnd, rnd.choice(lines if tag == "h2" or rnd.random() < 0.2 else prose)) for _ in range(rnd.randint(1, 5))]
        if tag == "li":
            body.append(f"<ul {MARK}>" + "".join(f"<li {MARK}>{t[:rnd.choice((12, 40, 900))]}" for t in texts) + "</ul>")
        else:
            body.append(f"<{tag} {MARK}>{texts[0]}" + f"</{tag}>" * (tag != "p" or rnd.random() < 0.8))
    for _ in range(rnd.choice((0, 0, 0, 1, 2))):
        body.insert(rnd.randint(1, len(body)), _part(rnd, prose, lines))
    opening = rnd.choice(ARTICLES)
    page = f"{opening[:-1]} {MARK}>{''.join(body)}{_close(opening)}"
    around = [_part(rnd, prose, lines) for _ in range(rnd.randint(1, 7))]
    cut = rnd.randint(0, len(around))
    page = "".join([*around[:cut], page, *around[cut:]])
    if rnd.random() < 0.3:
        page = f'<div class="{rnd.choice(("page", "wrapper", "container"))}" {MARK}>{page}</div>'
    return f"<html {MARK}><body {MARK}>{page}</body></html>"


def fit_page_model(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", sample: int = SAMPLE) -> BoostedTrees | None:
    """Trees learned from ``LAYOUTS`` made pages with texts of at most ``sample`` given pages, chosen by
    a hash of their ids. None if these pages hold no text."""
    rows = pages.select(F.col(id_column).alias("id"), whole_text(html_column).alias("html"))
    # Ids are chosen first, so that no task sends pages that others outrank.
    ids = rows.select("id").filter("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(sample)
    chosen = rows.join(F.broadcast(ids), "id").limit(sample).collect()
    blocks = []
    for row in chosen:
        page = parse(row["html"])
        blocks += [b.replace("<", "&lt;") for b in text_of(page, np.ones(len(page.nodes), dtype=bool)).split("\n") if b]
    if not blocks:
        return None
    blocks = sorted(set(blocks))
    prose = [b for b in blocks if len(b) >= 80] or blocks
    lines = [b for b in blocks if len(b) < 80] or [b[:60] for b in blocks]
    rnd, features, kept, weights = random.Random(0), [], [], []
    for _ in range(LAYOUTS):
        source = made_page(rnd, prose, lines)
        marks = [m[0] for m in re.finditer(r"<[a-z0-9]+[^>]*>", source)]
        page = parse(source)
        # Nodes stand in the order of the opening tags of block elements.
        openings = iter([m for m in marks if len(parse(m).nodes) > 1])
        features.append(node_features(page)[1:])
        kept += [MARK in next(openings) for _ in page.nodes[1:]]
        weights += [(1 + x.chars) ** 0.25 for x in page.nodes[1:]]
    return BoostedTrees().fit(np.concatenate(features), np.array(kept, dtype=float), np.array(weights))


def extract_main_text(pages: DataFrame, model: BoostedTrees | None, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """The table with the html replaced by the main text of each whole page, one line a block.

    Null and empty pages, and pages without an article, give an empty text. A column of the text's
    name is replaced; all others are kept.
    """
    rows = pages.drop(text_column) if text_column != html_column else pages
    rest = [f for f in rows.schema if f.name != html_column]
    names = [f.name for f in rest]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_column):
            parsed = [parse(source or "") for source in batch.column(html_column).to_pylist()]
            odds = np.zeros(sum(len(p.nodes) for p in parsed)) if model is None else model.log_odds(np.concatenate([*map(node_features, parsed)]))
            ends = np.cumsum([len(p.nodes) for p in parsed])
            texts = [text_of(p, kept_nodes(p, odds[end - len(p.nodes) : end])) for p, end in zip(parsed, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, type=pa.string())], names=[*names, text_column])

    return rows.mapInArrow(extract, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), f"`{text_column}` string"]))
