"""The main text of web pages: flat text blocks, classified by a decision tree.

A block is described by its words, the part of them that are links, the same of both neighbours, whether it is
worded like a notice, and what the elements around it are for, where they tell. Many pages don't, and there the
numbers decide. The tree is trained on ``labelled_blocks.txt``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfcast.llm.workers import map_arrow

_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr br math semantics mrow mi mn mo ms mtext msup msub msubsup mfrac msqrt mroot".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
_HIDDEN = set("head title script style noscript template svg annotation iframe object select textarea audio video canvas".split())
#: What elements are for, by tag or by a word of their class, id or role.
_ASIDE = set("nav header footer aside form button dialog menu menubar navbar navigation breadcrumb breadcrumbs masthead sidebar ad ads adv advert "
             "adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
             "notices alert popup modal newsletter subscribe signup login share sharing social related recommended comment "
             "comments reply replies discussion disqus widget toolbar pagination pager copyright legal disclaimer search "
             "contentinfo complementary".split())
#: Names that hold even for an article, since comments and adverts are often marked up as articles.
_NEVER_MAIN = set("comment comments reply replies discussion disqus ad ads adv advert adverts advertisement advertising sponsored".split())
#: A name with one of these tells what is not there, or what stands beside the element.
_NOT_ITSELF = {"with", "has", "no", "without", "free"}
_MAIN = set("article main content post entry story maincontent articlebody".split())
_CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                   "td": {"td", "th"}, "th": {"td", "th"}}
_NOTICE = re.compile(r"\bcookies?\b|©|\bcopyright\b|\ball rights reserved\b", re.IGNORECASE)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Block(NamedTuple):
    """A text block: elements around it (``tag`` or ``tag.name.other-name``), its words, how many are links, and its text."""

    path: tuple[str, ...]
    words: int
    linked: int
    text: str = ""


class _Blocks(HTMLParser):
    """Cuts a page at the borders of all elements that aren't inline."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.hidden = 0

    def cut(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append(Block(tuple(x for _, x in self.open), len(words), min(self.linked, len(words)), " ".join(words)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.parts.append(" ")
        if tag in _INLINE or tag == "button" and "".join(self.parts).strip():  # a button within a sentence is part of it
            return
        if tag not in _HIDDEN and not self.hidden:
            self.cut()
        if tag in _VOID:
            return
        if tag == "body":  # ends a head that was left open
            self.open, self.hidden = [], 0
        closed = _CLOSED_BY_NEXT.get(tag, {"p"}) if tag not in _HIDDEN and not self.hidden else set()
        while self.open and self.open[-1][0] in closed:
            self.open.pop()
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v and tag not in ("html", "body"))
        names = ["-".join(re.findall(r"[A-Z]?[a-z]+|[A-Z]+", x)).lower() for x in names.split()]
        self.open.append((tag, ".".join([tag, *filter(None, names)])))
        self.hidden += tag in _HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if tag in _INLINE or tag in _VOID or tag == "button" and at is None:
            return
        hidden = sum(x in _HIDDEN for x, _ in self.open[at:]) if at is not None else 0
        if tag not in _HIDDEN and hidden == self.hidden:  # else it ends within hidden text
            self.cut()
            self.in_link = False
        if at is not None:
            self.hidden -= hidden
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.split())


def text_blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page, in order. White space within a block is one space."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.cut()
    return parser.blocks


@lru_cache(1 << 12)
def _purpose(path: tuple[str, ...]) -> tuple[bool, bool, bool]:
    """Whether the block is in main text, whether in anything else, and whether it's a heading.

    A name counts most if it is one word: ``post ad-free`` is a post, and ``ad-content`` an advert. A heading
    in the header of an article is its title, and belongs to it.
    """
    heading = any(x.partition(".")[0] in _HEADINGS for x in path[-2:])
    main = aside = False
    for element in path:
        tag, *names = element.split(".")
        words = [x for x in (set(name.split("-")) for name in names) if not x & _NOT_ITSELF]
        other = [x for x in words if x & _ASIDE]
        named_main = any(x & _MAIN for x in words if x not in other)
        if any(x & _NEVER_MAIN for x in words):
            aside = True
        elif tag in _MAIN:
            main = True
        elif any(x <= _ASIDE for x in other) or other and not named_main or tag in _ASIDE and not (tag == "header" and main and heading):
            aside = True
        elif named_main:
            main = True
    return main, aside, heading


NAMED_MAIN = 7  # the feature's number


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: words and link density of the block, the one before and the one after, its wording and purpose."""
    own = np.array([(x.words, x.linked / max(x.words, 1)) for x in blocks], float).reshape(-1, 2)
    around = np.pad(own, ((1, 1), (0, 0)))
    purpose = np.array([(_NOTICE.search(x.text) is not None, *_purpose(x.path)) for x in blocks], float).reshape(-1, 4)
    return np.hstack([own, around[:-2], around[2:], purpose])


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8, first: int | None = NAMED_MAIN) -> tuple | bool:
    """A binary decision tree by the Gini rule: (feature, threshold, tree up to it, tree above it), or a verdict.

    The first question is ``first``: pages that name their main text and those that don't are learnt apart.
    """
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = (2 * share * (1 - share) - 1e-9, None, None) if first is None else (2, None, None)
    for feature in range(rows.shape[1]) if first is None else [first]:
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= cut
            a, b = labels[low].mean(), labels[~low].mean()
            impurity = 2 * (low.mean() * a * (1 - a) + (1 - low.mean()) * b * (1 - b))
            if impurity < best[0] - 1e-12:
                best = (impurity, feature, float(cut))
    _, feature, cut = best
    if feature is None:
        return bool(share >= 0.5)
    low = rows[:, feature] <= cut
    return feature, cut, train_tree(rows[low], labels[low], depth - 1, None), train_tree(rows[~low], labels[~low], depth - 1, None)


def is_main(tree: tuple | bool, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        feature, cut, low, high = tree
        tree = low if row[feature] <= cut else high
    return tree


def labelled_blocks(text: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the training table."""
    text = text or Path(__file__).with_name("labelled_blocks.txt").read_text()
    rows, labels = [], []
    for page in text.split("\n\n"):
        lines = [x.split(" | ") for x in page.splitlines() if x and not x.startswith("#")]
        rows.append(features([Block(tuple(x[0].split()), int(x[1]), int(x[2]), "".join(x[4:])) for x in lines]))
        labels += [int(x[3]) for x in lines]
    return np.vstack(rows), np.array(labels, float)


def main_text(html: str | None, tree: tuple | bool) -> str:
    """The page's main blocks, joined by an empty line."""
    blocks = text_blocks(html)
    return "\n\n".join(x.text for x, row in zip(blocks, features(blocks)) if is_main(tree, row)) if blocks else ""


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id and url, ``text`` (empty if there is none) and ``n_chars``, its code points.

    Null and empty pages have empty text, broken markup is read as far as it goes, and
    repeated rows get equal results. Further columns are ignored.
    """
    tree = train_tree(*labelled_blocks())
    schema = T.StructType([pages.schema[id_col], pages.schema[url_col], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), tree) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                schema.names)

    return map_arrow(pages.select(id_col, url_col, html_col), run, schema)
