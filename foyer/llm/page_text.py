"""Main text of web pages from a linear-chain conditional random field over their blocks.

A page's leaf blocks (runs of text between block-level tags) form a sequence. Each
is described by the tags and class names above it and by its text. The field learns
from labelled pages how far each feature speaks for the article and how labels
follow each other; the likeliest labelling of a page is found with Viterbi's method.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foyer.llm.labelled_pages import labelled_pages

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template head title svg math iframe object".split())
SELF_CLOSING = frozenset(("svg", "math"))  # elements of other vocabularies, which "/>" ends as in XML
# All that can stand in a head, whose end tag may be left out: any other element ends it, and so does text.
HEAD_PARTS = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
# An element that the start of another one of its kind ends.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div body main aside nav form blockquote".split())
ROUNDS, RATE, DECAY = 80, 0.3, 3e-4
NO_NAMES: frozenset[str] = frozenset()


@dataclass
class Block:
    text: str
    features: frozenset[str]


class BlockParser(HTMLParser):
    """Collects the leaf blocks of one page in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []  # each element with the names on its path
        self.parts: list[str] = []
        self.linked = self.links = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = self.open[-1][1] if self.open else NO_NAMES
            self.blocks.append(Block(text, names | self.describe(text)))
        self.parts, self.linked = [], 0

    def describe(self, text: str) -> set[str]:
        words = text.count(" ") + 1
        tag = self.open[-1][0] if self.open else "body"
        found = {f"leaf {tag}", f"words {min(words.bit_length(), 6)}", "any"}
        if text[-1] in ".!?:;…":
            found.add("ends a sentence")
        if 2 * self.linked > len(text):
            found.add("mostly links")
        if "©" in text:
            found.add("copyright sign")
        return found

    def end_head(self) -> None:
        """Close a head that is the innermost open element."""
        if self.open and self.open[-1][0] == "head":
            self.open.pop()
            self.unseen -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self.end_head()
        if tag in INLINE and not (tag == "ins" and attrs):
            self.links += tag == "a"
            return
        self.end_block()
        if tag in UNSEEN:
            self.unseen += 1
            self.open.append((tag, NO_NAMES))
            return
        if tag in VOID:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in CLOSES.get(tag, ()):
                del self.open[at:]
            elif self.open[at][0] in SCOPES or tag not in CLOSES:
                break
        above = self.open[-1][1] if self.open else NO_NAMES
        names = {f"in {tag}"}
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names.update(f"named {word}" for word in re.findall("[a-z]+", value.lower()))
        self.open.append((tag, above if names <= above else above | names))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SELF_CLOSING:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and tag != "ins":
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.unseen -= sum(name in UNSEEN for name, _ in self.open[at:])
                del self.open[at:]
                self.links = 0
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str) -> list[Block]:
    """The visible leaf blocks of a page, with entities decoded and white space joined."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass
class PageField:
    """Weights of the two labels for each feature, and of each step from label to label."""

    weights: dict[str, float]  # for the article, against the rest
    steps: np.ndarray
    start: np.ndarray

    def labels(self, blocks: list[Block]) -> list[int]:
        """Likeliest labels (1: article) of a page's blocks."""
        if not blocks:
            return []
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        get, back = self.weights.get, []
        rest, main = self.start.tolist()
        for at, block in enumerate(blocks):
            own = sum([get(name, 0.0) for name in block.features])
            if at:
                back.append((int(main + to0 > rest + stay0), int(main + stay1 >= rest + to1)))
                rest, main = max(rest + stay0, main + to0), max(rest + to1, main + stay1)
            main += own
        label = int(main > rest)
        found = [label]
        for step in reversed(back):
            label = step[label]
            found.append(label)
        return found[::-1]


def _log_add(a: np.ndarray, axis: int) -> np.ndarray:
    most = a.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(a - most).sum(axis=axis))


def train_field(pages: list[tuple[list[Block], list[int]]]) -> PageField:
    """Fit the field to labelled pages by maximum likelihood (gradients from forward and backward sums)."""
    pages = sorted((p for p in pages if p[0]), key=lambda p: -len(p[0]))
    names = sorted(set().union(*(b.features for blocks, _ in pages for b in blocks)))
    index = {name: at for at, name in enumerate(names)}
    lengths = np.array([len(blocks) for blocks, _ in pages])
    longest, count = lengths.max(), len(pages)
    there = np.arange(longest)[:, None] < lengths
    x = np.zeros((longest, count, len(names)), np.float32)
    y = np.zeros((longest, count), np.int64)
    for page, (blocks, labels) in enumerate(pages):
        for at, (block, label) in enumerate(zip(blocks, labels, strict=True)):
            x[at, page, [index[name] for name in block.features]] = 1
            y[at, page] = label
    flat = x.reshape(-1, len(names))
    w, steps, start = np.zeros(len(names)), np.zeros((2, 2)), np.zeros(2)
    true_steps = np.zeros((2, 2))
    np.add.at(true_steps, (y[:-1][there[1:]], y[1:][there[1:]]), 1)
    sums = [np.zeros_like(v) for v in (w, steps, start)]
    for _ in range(ROUNDS):
        own = np.zeros((longest, count, 2))
        own[..., 1] = (flat @ w.astype(np.float32)).reshape(longest, count)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[0] = own[0] + start
        for t in range(1, longest):
            ahead[t] = np.where(there[t][:, None], own[t] + _log_add(ahead[t - 1][:, :, None] + steps, 1), ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            behind[t] = np.where(there[t + 1][:, None], _log_add(steps + (own[t + 1] + behind[t + 1])[:, None, :], 2), 0)
        total = _log_add(ahead[-1], 1)
        likely = np.exp(ahead + behind - total[None, :, None]) * there[..., None]
        pairs = np.exp(ahead[:-1, :, :, None] + steps + (own + behind)[1:, :, None, :] - total[None, :, None, None])
        found = [flat.T @ ((y * there) - likely[..., 1]).reshape(-1), true_steps - (pairs * there[1:, :, None, None]).sum(
            axis=(0, 1)), np.bincount(y[0], minlength=2) - likely[0].sum(axis=0)]
        for value, gradient, gathered in zip((w, steps, start), found, sums, strict=True):
            gradient = gradient / count - DECAY * value
            gathered += gradient ** 2
            value += RATE * gradient / (np.sqrt(gathered) + 1e-8)
    return PageField(dict(zip(names, w.tolist(), strict=True)), steps, start)


@lru_cache(maxsize=1)
def default_field() -> PageField:
    """The field trained on the labelled pages of this package."""
    return train_field([(page_blocks(html), labels) for html, labels in labelled_pages()])


def extract_text(pages: DataFrame, field: PageField | None = None, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars`` (code points), ``n_blocks`` kept.

    The article's blocks are joined by one space in page order. Menus, headers,
    footers, sidebars, notices, adverts, forms, comments, scripts and styles are
    left out. Null or empty html, and pages without an article, give an empty
    text. Repeated rows each get a row; an empty table gives none.
    """
    field = field or default_field()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, kept = [], []
            for html in batch["html"]:
                blocks = page_blocks(html or "")
                main = [b.text for b, label in zip(blocks, field.labels(blocks), strict=True) if label]
                texts.append(" ".join(main))
                kept.append(len(main))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts], "n_blocks": kept})

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    return rows.mapInPandas(extract, "page_id long, url string, text string, n_chars long, n_blocks int")
