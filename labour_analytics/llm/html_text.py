"""Extract the main text of web pages with a linear-chain conditional random field.

A page is cut into blocks of text.  Every block gets features from the tags and
names around it and from its text.  The model weighs them together with the label
of the block before, and the best sequence of labels over the page is found by
the Viterbi algorithm.  It is trained on the pages in ``labelled_pages``.

Defined cases: a null or empty page, and one without a main block, gives an empty
text; tags that are not closed end with the element around them; an unclosed
comment or script hides the rest of the page; equal pages give equal texts; long
pages, deep nesting and open tags take time in proportion to their length; other
columns stay as they are; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labour_analytics.llm.frames import fields, with_measures
from labour_analytics.llm.labelled_pages import PAGES

TEXT = fields(string="text", long="n_chars")

_START = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][a-zA-Z0-9:-]*))")
_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that have no content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't shown as text.
HIDDEN = frozenset("script style noscript template title textarea svg iframe object select".split())
#: Elements that end when another of the same kind starts.
REPEATED = frozenset("li dt dd td th tr option".split())

#: What the names of classes, ids and roles tell.
HINTS = {
    "main": "article content entry main post story text",
    "menu": "banner breadcrumb header menu nav navbar navigation top",
    "margin": "aside complementary footer promo related share sidebar social widget",
    "advert": "ad ads advert advertisement sponsor sponsored",
    "notice": "alert consent cookie cookies login newsletter notice popup subscribe",
    "comment": "comment comments discussion replies reply",
}
#: The attribute by which a labelled page marks its main text.
MARK = "data-main"
_HINT_OF = {name: hint for hint, names in HINTS.items() for name in names.split()}


#: Elements that can tell something, as the model has seen them.
KNOWN = frozenset(re.findall(r"<([a-z][a-z0-9]*)", " ".join(PAGES)))


class Place(NamedTuple):
    """An element that blocks may stand in: its tag, features of all elements from the page down to it, and whether one is marked as main text."""

    tag: str
    features: frozenset[str]
    main: bool

    def inner(self, tag: str, attributes: str) -> "Place":
        """The place of an element inside this one."""
        names = " ".join(n.strip("\"'").lower() for n in _NAMES.findall(attributes))
        new = {f"named {_HINT_OF[n]}" for n in re.split(r"[\s_-]+", names) if n in _HINT_OF}
        if tag in KNOWN:
            new.add(f"in {tag}")
        # Most elements add nothing, so that deeply nested ones share one set.
        return Place(tag, self.features if new <= self.features else self.features | new, self.main or MARK in attributes)


class Block(NamedTuple):
    """Its text, the element that it stands in, and the share of its letters in links."""

    text: str
    place: Place
    linked: float


def tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Every mark-up of a page: where it starts and ends, ``/`` for a closing tag, the tag's name and its attributes.

    Comments and declarations have no name.  A tag with an open quote ends at the
    next ``>``; without any it is text.
    """
    at, last = 0, html.rfind(">")
    while mark := _START.search(html, at):
        start, at = mark.span()
        if mark[1]:
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, "", "", ""
        elif start > last:
            at = html.find("<!--", start)
            if at < 0:
                return
        else:
            rest = None if mark[2] else _REST.match(html, at)
            end = rest.end() if rest else html.find(">", at) + 1
            if not end:
                continue
            at, attributes = end, html[at : end - 1]
            yield start, at, mark[3] or "", (mark[4] or "").lower(), attributes


def blocks(html: str) -> Iterator[Block]:
    """The blocks of text of a page, in order."""
    page = Place("body", frozenset(), False)
    stack, opened = [page], Counter()
    parts: list[str] = []
    links = [0, 0]  # open links, letters in them
    at = 0

    def block() -> Iterator[Block]:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            yield Block(text, stack[-1], min(1.0, links[1] / len(text)))
        parts.clear()
        links[1] = 0

    def close() -> None:
        opened[stack.pop().tag] -= 1

    for start, end, closing, tag, attributes in chain(tags(html), [(len(html), len(html), "", "", "")]):
        if start < at:  # inside a hidden element
            continue
        if text := html[at:start]:
            parts.append(text)
            links[1] += len(text) if links[0] else 0
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links[0] = not closing
            continue
        yield from block()
        links[0] = 0
        if closing:
            if opened[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag in HIDDEN:
            ends = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = ends.end() if ends else len(html)
        elif tag not in VOID:
            above = stack[-1].tag
            if len(stack) > 1 and (above == "p" or above == tag and tag in REPEATED):
                close()
            stack.append(stack[-1].inner(tag, attributes))
            opened[tag] += 1
    yield from block()


def around(place: Place) -> set[str]:
    """Features of the elements around a block."""
    return {*place.features, f"block {place.tag}"}


def inside(block: Block) -> list[str]:
    """Features of a block's own text."""
    spaces = block.text.count(" ")
    out = ["any", "long" if spaces >= 12 else "medium" if spaces >= 3 else "short"]
    if block.linked > 0.5:
        out.append("linked")
    if block.text[-1] in ".!?:":
        out.append("sentence")
    if "©" in block.text:
        out.append("rights")
    return out


class Model(NamedTuple):
    """How much each feature speaks for main text, and each label (0 or 1) for the one after it."""

    weights: dict[str, float]
    follows: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, page: list[Block]) -> list[bool]:
        """The best sequence of labels (Viterbi)."""
        if not page:
            return []
        (a, b), (c, d) = self.follows
        no, yes, back = 0.0, 0.0, []
        get = self.weights.get
        weights: dict[int, float] = {}
        for i, block in enumerate(page):
            if (place := id(block.place)) not in weights:
                weights[place] = sum([get(f, 0.0) for f in around(block.place)])
            own = weights[place] + sum([get(f, 0.0) for f in inside(block)])
            if i:
                from_no, from_yes = yes + c > no + a, yes + d > no + b
                back.append((from_no, from_yes))
                no, yes = max(no + a, yes + c), max(no + b, yes + d)
            yes += own
        out = [yes > no]
        for step in reversed(back):
            out.append(step[out[-1]])
        return out[::-1]


def train(pages: tuple[str, ...] = PAGES, rounds: int = 400, rate: float = 0.3, decay: float = 0.002) -> Model:
    """Fit the model to marked pages by gradient ascent on the likelihood of their labels."""
    data = []
    for html in pages:
        page = list(blocks(html))
        truth = np.array([b.place.main for b in page], int)
        data.append(([[*sorted(around(b.place)), *inside(b)] for b in page], truth))
    names = sorted({f for page, _ in data for found in page for f in found})
    place = {f: i for i, f in enumerate(names)}
    tables = []
    for page, truth in data:
        x = np.zeros((len(page), len(names)))
        for i, found in enumerate(page):
            x[i, [place[f] for f in found]] = 1
        tables.append((x, truth))
    w, t = np.zeros(len(names)), np.zeros((2, 2))
    for _ in range(rounds):
        dw, dt = -decay * w, -decay * t
        for x, truth in tables:
            score = np.stack((np.zeros(len(x)), x @ w), axis=1)
            ahead, behind = score.copy(), np.zeros_like(score)
            for i in range(1, len(x)):
                ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + t))
            for i in range(len(x) - 2, -1, -1):
                behind[i] = np.logaddexp(*(t + score[i + 1] + behind[i + 1]).T)
            total = np.logaddexp(*ahead[-1])
            dw += x.T @ (truth - np.exp(ahead + behind - total)[:, 1]) / len(tables)
            for i in range(1, len(x)):
                dt -= np.exp(ahead[i - 1][:, None] + t + score[i] + behind[i] - total) / len(tables)
                dt[truth[i - 1], truth[i]] += 1 / len(tables)
        w, t = w + rate * dw, t + rate * dt
    return Model(dict(zip(names, w.tolist())), tuple(map(tuple, t.tolist())))


def main_text(html: str, model: Model) -> str:
    page = list(blocks(html))
    return "\n\n".join(b.text for b, main in zip(page, model.labels(page)) if main)


def extractor(model: Model) -> Callable[[pa.Array], dict[str, list]]:
    def extract(column: pa.Array) -> dict[str, list]:
        texts = [main_text(html or "", model) for html in column.to_pylist()]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return extract


def extract_text(pages: DataFrame, name: str, model: Model | None = None, html: str = "html", carry: list[str] | None = None) -> DataFrame:
    """``pages`` with a struct ``name`` of the main text and its number of characters."""
    model = model or train()
    return with_measures(pages, name, TEXT, lambda: extractor(model), html, carry)
