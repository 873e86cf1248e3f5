"""Token counts that survive edits: a tree of counts for each document, of which an edit renews only a path.

A text is cut into leaves of about ``LEAF_CHARS`` characters, always before a space that follows another
character than white space, where no token of a word-splitting tokenizer runs on. The tree holds
the characters and tokens below each node, the root at 1 and the children of i at 2i and 2i + 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.tokens import Encoder, encoder
from shelfcast.llm.workers import map_arrow

LEAF_CHARS = 256
_CUT = re.compile(r"(?<=\S)(?= )")
_TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<at: int, removed: int, inserted: string>>"


def cut_leaves(text: str) -> list[str]:
    """Leaves of ``LEAF_CHARS`` characters or a little more; only the last may be shorter."""
    leaves, start = [], 0
    while start < len(text):
        cut = _CUT.search(text, start + LEAF_CHARS)
        stop = cut.start() if cut else len(text)
        leaves.append(text[start:stop])
        start = stop
    return leaves


class TokenTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.sums = np.stack([chars, tokens]).astype(np.int64)

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        """The tree over leaves, given as two rows: their characters and their tokens."""
        room = 1 << max(0, (leaves.shape[1] - 1).bit_length())
        sums = np.zeros((2, 2 * room), np.int64)
        sums[:, room: room + leaves.shape[1]] = leaves
        while room > 1:
            sums[:, room // 2: room] = sums[:, room: 2 * room: 2] + sums[:, room + 1: 2 * room: 2]
            room //= 2
        return cls(*sums)

    @classmethod
    def of(cls, text: str, encode: Encoder) -> TokenTree:
        return cls.over(*_counts([cut_leaves(text)], encode))

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character ``at``, or the last one with text, and where it starts."""
        node, start, room = 1, 0, self.sums.shape[1] // 2
        while node < room:
            node *= 2
            below = int(self.sums[0, node])
            if at >= start + below and self.sums[0, node + 1]:
                start += below
                node += 1
        return node - room, start

    def touched(self, text: str, at: int, removed: int, inserted: str) -> Touched:
        """What an edit of ``text`` that puts ``inserted`` in place of ``removed`` characters from ``at`` on changes.

        Encoded anew are the leaves that the edit touches and one more on each side, whose outer ends it can't change.
        """
        at = min(max(at, 0), len(text))
        removed = min(max(removed, 0), len(text) - at)
        room = self.sums.shape[1] // 2
        used = int(np.count_nonzero(self.sums[0, room:]))
        first = max(self.find(max(at - 1, 0))[0] - 1, 0)
        last = min(self.find(at + removed)[0] + 2, used)
        start = int(self.sums[0, room: room + first].sum()) if first else 0
        stop = start + int(self.sums[0, room + first: room + last].sum())
        region = text[start:at] + inserted + text[at + removed: stop]
        return Touched(first, last, used, cut_leaves(region), text[:start] + region + text[stop:])

    def renewed(self, change: Touched, new: np.ndarray) -> TokenTree:
        """The tree after a change, given the characters and tokens of its leaves.

        If they are as many as before, only the sums above them change; else the tree is put together anew from the counts.
        """
        room, (first, last, used, *_) = self.sums.shape[1] // 2, change
        if new.shape[1] != last - first:
            leaves = self.sums[:, room: room + used]
            return TokenTree.over(np.hstack([leaves[:, :first], new, leaves[:, last:]]))
        tree = TokenTree(*self.sums)
        tree.sums[:, room + first: room + last] = new
        low, high = room + first, room + last - 1
        while low > 1:
            low, high = low // 2, high // 2
            tree.sums[:, low: high + 1] = tree.sums[:, 2 * low: 2 * high + 2: 2] + tree.sums[:, 2 * low + 1: 2 * high + 2: 2]
        return tree

    def edit(self, text: str, at: int, removed: int, inserted: str, encode: Encoder) -> tuple[str, TokenTree, int]:
        """Replace ``removed`` characters from ``at`` on; returns the text, its tree and the characters encoded."""
        change = self.touched(text, at, removed, inserted)
        new, = _counts([change.leaves], encode)
        return change.text, self.renewed(change, new), int(new[0].sum())


class Touched(NamedTuple):
    """An edit's ``leaves`` in place of those from ``first`` to before ``last`` of the ``used`` ones, and the ``text`` after it."""

    first: int
    last: int
    used: int
    leaves: list[str]
    text: str


def _counts(texts: list[list[str]], encode: Encoder) -> list[np.ndarray]:
    """For each text, given as leaves, their characters and their tokens in two rows. Words of all texts are encoded together."""
    leaves = [x for text in texts for x in text]
    counts = np.stack([np.fromiter(map(len, leaves), np.int64, len(leaves)), encode.count(leaves)])
    stops = np.cumsum([len(x) for x in texts]).tolist()
    return [counts[:, i:j] for i, j in zip([0, *stops], stops)]


def token_trees(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``row`` (a struct), with ``n_tokens`` and ``tree``. Null and empty texts have none."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("n_tokens", T.LongType()),
                           T.StructField("tree", T.StructType.fromDDL(f"x {_TREE}")["x"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            trees = [TokenTree.over(x) for x in _counts([cut_leaves(x.as_py() or "") for x in batch.column(1)], encode)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([int(x.sums[1, 1]) for x in trees], pa.int64()), _as_arrow(trees)], schema.names)

    return map_arrow(rows, run, schema, encodes=True)


def _as_arrow(trees: list[TokenTree]) -> pa.Array:
    columns = [pa.array([x.sums[i].astype(np.int32) for x in trees], pa.list_(pa.int32())) for i in range(2)]
    return pa.StructArray.from_arrays(columns, ["chars", "tokens"])


def recount(trees: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
            edits_col: str = "edits") -> DataFrame:
    """Apply each row's edits to its text and token tree.

    ``trees`` comes from ``token_trees``; the row's ``edits`` are (at, removed, inserted), in characters of the text
    as the edits before left it. Returns the id, the new ``text`` and ``tree``, ``n_before`` and ``n_tokens``, and
    ``n_encoded``, the characters that had to be encoded again.

    Edits beyond the end are moved there; null edits and null parts of one do nothing. A null text counts as
    empty, and stays null if nothing is inserted. Repeated rows get equal results.
    """
    rows = trees.select(F.col("row")[id_col].alias(id_col), F.col("row")[text_col].alias("text"),
                        F.col("row")[edits_col].alias("edits"), "n_tokens", "tree")
    schema = T.StructType([rows.schema[id_col], T.StructField("text", T.StringType()), rows.schema["tree"],
                           *[T.StructField(x, T.LongType()) for x in ("n_before", "n_tokens", "n_encoded")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            texts, edits = batch.column(1).to_pylist(), [
                [y for y in x or () if y and (y["removed"] or y["inserted"])] for x in batch.column(2).to_pylist()]
            new = [TokenTree(x["chars"].values.to_numpy(), x["tokens"].values.to_numpy()) for x in batch.column(4)]
            encoded = np.zeros(len(texts), np.int64)
            for k in range(max(map(len, edits), default=0)):  # the edit number k of all texts, as each builds on those before
                rows = [i for i, x in enumerate(edits) if len(x) > k]
                changes = [new[i].touched(texts[i] or "", x["at"] or 0, x["removed"] or 0, x["inserted"] or "")
                           for i in rows for x in edits[i][k: k + 1]]
                for i, change, counts in zip(rows, changes, _counts([x.leaves for x in changes], encode)):
                    texts[i], new[i] = change.text, new[i].renewed(change, counts)
                    encoded[i] += counts[0].sum()
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(texts, pa.string()), _as_arrow(new), batch.column(3),
                pa.array([int(x.sums[1, 1]) for x in new], pa.int64()), pa.array(encoded, pa.int64())], schema.names)

    return map_arrow(rows, run, schema, encodes=True)
