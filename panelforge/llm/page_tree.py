"""Web pages as trees of block elements, and the features of their nodes."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

#: Comments, elements that hold no tags, other tags, declarations. Scripts and styles run to their end
#: tag or the end of the page, as in browsers.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<plain>title|iframe|textarea)\b[^>]*+>[^<]*+(?:<(?!/?(?P=plain)\b)[^<]*+)*+</(?P=plain)\s*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text.
HIDDEN = frozenset("head title template noscript svg iframe select button textarea object canvas".split())
#: Elements that an opening tag of the same group ends.
ENDS = {t: g for g in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}
#: What tag names, classes, ids and roles say about an element.
HINTS = {
    "content": "article main content post entry story body text page blog news prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs tabs pagination pager toc links skip",
    "header": "header masthead banner logo topbar branding",
    "footer": "footer foot copyright legal colophon bottom imprint",
    "side": "aside sidebar side rail widget related recommended popular trending more complementary",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay message warning privacy paywall toast",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner commercial",
    "form": "form newsletter subscribe signup login search contact register input",
    "comments": "comment comments reply replies discussion respond disqus feedback reviews",
    "share": "share sharing social follow tools toolbar tags meta byline",
}
GROUP_OF = {}
for _k, _words in enumerate(HINTS.values()):
    for _word in _words.split():
        GROUP_OF.setdefault(_word, []).append(_k)
N_HINTS = len(HINTS)
TAGS = {t: k for k, ts in enumerate((("p", "pre", "blockquote"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("li", "dd", "dt"), ("ul", "ol", "dl", "menu"), ("table", "tr", "td", "th", "tbody"))) for t in ts}


@dataclass
class Node:
    parent: int
    depth: int
    place: int
    tag: str
    hints: tuple[int, ...]
    children: int = 0
    chars: int = 0
    linked: int = 0
    inline: int = 0
    stops: int = 0


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=lambda: [Node(-1, 0, 0, "#page", ())])
    #: Text in page order with its node; None ends a block.
    texts: list[tuple[int, str | None]] = field(default_factory=list)


def hints_of(tag: str, rest: str) -> tuple[int, ...]:
    words = [tag]
    if "=" in rest:
        for values in ATTRIBUTE.findall(rest):
            words += [w.lower() for w in TOKEN.findall("".join(values))]
    return tuple({k for w in words for k in GROUP_OF.get(w, ())})


def hidden_ends(marks: list[tuple[str, bool]]) -> dict[int, tuple[int, bool]]:
    """For each opening tag of a hidden element, the tag that ends it and whether that is its own end tag.

    ``marks`` are the page's tags by name, and whether each is an end tag. Elements without an end tag
    end with their parent, a head also where a block starts.
    """
    ends: dict[int, tuple[int, bool]] = {}
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()

    def close(k: int, own: bool) -> str:
        tag, start = stack.pop()
        opened[tag] -= 1
        if tag in HIDDEN:
            ends[start] = k, own
        return tag

    for k, (tag, end) in enumerate(marks):
        if end:
            while opened[tag] and close(k, stack[-1][0] == tag) != tag:
                pass
        elif tag and tag not in EMPTY:
            if tag in BLOCKS and stack and stack[-1][0] == "head":
                close(k, False)
            stack.append((tag, k))
            opened[tag] += 1
    while stack:
        close(len(marks), False)
    return ends


def parse(source: str) -> Page:
    """Block elements as nodes; missing and stray end tags are repaired as browsers do for common cases.

    The text of a hidden element is dropped up to its end tag. One that is left open hides no block.
    """
    page, at, links, position = Page(), 0, 0, 0
    found_tags = list(MARKUP.finditer(source))
    marks = [((found["tag"] or "").lower(), bool(found["end"])) for found in found_tags]
    ends = hidden_ends(marks) if any(tag in HIDDEN for tag, _ in marks) else {}
    closed = left_open = -1  # the tags up to which text is hidden
    in_head = False
    nodes, texts = page.nodes, page.texts

    def add(text: str) -> None:
        if text:
            node = nodes[at]
            texts.append((at, text))
            node.chars += len(text)
            node.linked += len(text) * (links > 0)
            node.stops += text.count(".") + text.count(",")

    for k, (found, (tag, end)) in enumerate(zip(found_tags, marks, strict=True)):
        text, position = source[position : found.start()], found.end()
        if k <= closed:
            continue
        if in_head and text.strip():  # readable text ends a head that is left open
            left_open = -1
        if k > left_open:
            add(text)
        if k in ends:
            last, own = ends[k]
            if own:
                closed = last
            elif not found["rest"].endswith("/"):
                left_open, in_head = max(left_open, last), tag == "head"
            continue
        if tag in BLOCKS or k >= left_open:
            left_open, in_head = -1, False
        else:
            continue
        if tag == "a":
            links = 0 if end else 1
        if tag not in BLOCKS:
            nodes[at].inline += bool(tag)
            if tag == "br":
                texts.append((at, " "))
            continue
        texts.append((at, None))
        links = 0
        if end:
            up = at
            while up and nodes[up].tag != tag:
                up = nodes[up].parent
            at = nodes[up].parent if up else at
            continue
        if nodes[at].tag == "p" or (nodes[at].tag in ENDS and tag in ENDS[nodes[at].tag]):
            at = nodes[at].parent
        nodes[at].children += 1
        nodes.append(Node(at, nodes[at].depth + 1, nodes[at].children, tag, hints_of(tag, found["rest"] or "")))
        at = len(nodes) - 1
    if left_open < 0 or in_head:
        add(source[position:])
    return page


def node_features(page: Page) -> np.ndarray:
    """One row a node: own and inherited hints, kind of element, and the text and siblings around it."""
    nodes, n = page.nodes, len(page.nodes)
    parent = np.array([x.parent for x in nodes])
    own = np.array([(x.chars, x.linked, x.inline, x.stops, 1) for x in nodes], dtype=float)
    tree = own.copy()
    for k in range(n - 1, 0, -1):  # parents come before their children
        tree[parent[k]] += tree[k]
    hints = np.zeros((n, N_HINTS))
    above = np.zeros((n, N_HINTS))
    kinds = np.zeros((n, 5))
    for k, node in enumerate(nodes):
        hints[k, list(node.hints)] = 1
        if k:
            above[k] = np.maximum(above[parent[k]], hints[parent[k]])
        if node.tag in TAGS:
            kinds[k, TAGS[node.tag]] = 1
    up = np.maximum(parent, 0)
    chars, total = np.maximum(tree[:, 0], 1), max(tree[0, 0], 1)
    before = np.cumsum(own[:, 0]) - own[:, 0]
    siblings = np.array([nodes[p].children if p >= 0 else 1 for p in parent])
    shape = np.stack(
        [
            np.log1p(tree[:, 0]), np.log1p(own[:, 0]), tree[:, 1] / chars, tree[:, 0] / tree[:, 4], tree[:, 3] / chars * 100,
            tree[:, 2] / chars * 100, tree[:, 0] / total, tree[:, 0] / chars[up], before / total, [x.depth for x in nodes],
            [x.place for x in nodes], siblings, [x.children for x in nodes],
        ],
        axis=1,
    )
    return np.concatenate([hints, above, kinds, shape], axis=1)


def kept_nodes(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of main-text nodes in which no node is kept below a dropped one.

    Keeping a node adds its log odds, weighted by its own text; a subtree is kept when its best choice
    gains.
    """
    gain = [s * (1 + x.chars) ** 0.5 for s, x in zip(log_odds.tolist(), page.nodes, strict=True)]
    for k in range(len(gain) - 1, 0, -1):
        if gain[k] > 0:
            gain[page.nodes[k].parent] += gain[k]
    keep = np.zeros(len(gain), dtype=bool)
    keep[0] = True  # the page itself is no element
    for k in range(1, len(gain)):
        keep[k] = gain[k] > 0 and keep[page.nodes[k].parent]
    return keep


def text_of(page: Page, keep: np.ndarray) -> str:
    """Kept text: references decoded, white space joined, one line a block."""
    blocks, open_block = [], []
    for node, text in [*page.texts, (0, None)]:
        if text is None:
            if open_block:
                block = " ".join(html.unescape("".join(open_block)).split())
                if block:
                    blocks.append(block)
                open_block = []
        elif keep[node]:
            open_block.append(text)
    return "\n".join(blocks)
