"""Removing passages that documents with smaller ids have already, by partitioned suffix trees.

A node of a suffix tree stands for a sequence of words, and its leaves are the places where the
sequence begins. Passages of ``min_words`` words that occur in several documents are the nodes at
that depth with leaves in several documents. No task holds the whole tree: suffixes are dealt out
by a prefix, and each task builds the subtrees of its own prefixes down to ``min_words``.

The prefix isn't the first words but the ``PREFIX_WORDS`` words with the smallest hash within the
passage, between none and all but so many words from its start. Neighbouring passages mostly share it, so
that they travel as one row. Equal passages choose equal prefixes, so they always meet. Before rows
are sent, equal passages of a batch of documents are reduced to the first, so that a passage which many
documents share makes one row for each batch. Passages across its edges differ, but share its prefixes.
Below such common prefixes every passage is sent by itself and dealt out by all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.links import whole_groups
from shelfcast.llm.words import split_words
from shelfcast.llm.workers import map_arrow

PREFIX_WORDS = 5
#: Words whose passages are compared within a task before they are sent.
BATCH_WORDS = 2_000_000
#: Rows from which a prefix is common, and the part of the documents in which they are counted.
COMMON_ROWS, COUNTED = 20_000, 1 / 64
_LAST = np.iinfo(np.int64).max
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of a passage's hash that are sent. It is compared only below an equal prefix of 64 bits, which at most ``COMMON_ROWS`` rows or so have.
_NODE = 6
_SUFFIXES = "prefix long, doc long, place long, nodes binary"


def _rolling(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of so many words."""
    n = max(len(hashes) - words + 1, 0)
    found = np.zeros(n, np.uint64)
    for k in range(words):
        found = found * _ODD + hashes[k: k + n]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def _first_of_equal(keys: np.ndarray) -> np.ndarray:
    """For each key, the index where it occurs first."""
    _, first, at = np.unique(keys, return_index=True, return_inverse=True)
    return first[at]


def _suffix_rows(docs: list[int], words: list[np.ndarray], min_words: int, common: np.ndarray) -> pa.RecordBatch:
    """Rows for runs of passages with a common prefix, from the word hashes of documents in ascending order.

    ``place`` holds the first passage of the run in its upper half, and in the lower one a bit for each passage that a smaller document
    of this batch has. ``nodes`` has a hash for each passage.
    """
    n = np.array([len(x) for x in words])
    hashes, begin = np.concatenate(words), np.cumsum(n) - n
    passages = _rolling(hashes, min_words)
    prefixes = _rolling(hashes, PREFIX_WORDS)
    span = min_words - PREFIX_WORDS + 1
    at = np.arange(len(passages)) + np.lib.stride_tricks.sliding_window_view(prefixes, span).argmin(axis=1)
    owner = np.repeat(np.arange(len(n)), n)[: len(passages)]
    inside = np.arange(len(passages)) + min_words <= (begin + n)[owner]
    place = np.flatnonzero(inside)
    at, owner, passages = at[place], owner[place], passages[place]
    ids = np.array(docs, np.int64)
    known = ids[owner] > ids[owner[_first_of_equal(passages)]]

    spread = np.isin(prefixes[at], common)
    new = np.r_[True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])] | spread
    run = np.flatnonzero(new)
    size = np.diff(np.r_[run, len(at)])
    bits = np.add.reduceat(known.astype(np.int64) << (np.arange(len(at)) - np.repeat(run, size)), run)
    done = bits == (1 << size) - 1
    # A run that is known whole needs no other document; it gets a prefix of its own, away from common ones.
    alone = (ids[owner[run]].astype(np.uint64) * _ODD) ^ (place[run].astype(np.uint64) * _ODD >> np.uint64(7))
    dealt = np.where(done, alone, np.where(spread[run], passages[run], prefixes[at[run]]))
    sent = np.repeat(~done, size)
    ends = np.cumsum(np.where(done, 0, size * _NODE))
    nodes = pa.Array.from_buffers(pa.binary(), len(run), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32).tobytes()),
                                                          pa.py_buffer(passages[sent].view(np.uint8).reshape(-1, 8)[:, :_NODE].tobytes())])
    return pa.RecordBatch.from_arrays([
        pa.array(dealt.view(np.int64)), pa.array(ids[owner[run]]),
        pa.array((place[run] - begin[owner[run]]) << 32 | bits), nodes], ["prefix", "doc", "place", "nodes"])


def _common_prefixes(docs: DataFrame, min_words: int) -> np.ndarray:
    """Prefixes with about ``COMMON_ROWS`` rows or more. Which ones are found has no effect on the result."""
    rows = _suffixes(docs.sample(COUNTED, seed=0), min_words, np.zeros(0, np.uint64))
    found = rows.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON_ROWS * COUNTED)
    return np.array([x.prefix for x in found.select("prefix").collect()], np.int64).view(np.uint64)


def _suffixes(docs: DataFrame, min_words: int, common: np.ndarray) -> DataFrame:
    """The suffixes of all texts (``doc``, ``text``) by their prefixes, or by all words of a passage below ``common`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray]] = []
        total = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_words(text.as_py())
                if len(words) < min_words:
                    continue
                held.append((doc, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))))
                total += len(words)
                if total >= BATCH_WORDS:
                    yield _suffix_rows(*zip(*sorted(held, key=lambda x: x[0])), min_words, common)
                    held, total = [], 0
        if held:
            yield _suffix_rows(*zip(*sorted(held, key=lambda x: x[0])), min_words, common)

    return map_arrow(docs, run, _SUFFIXES)


def _repeated(suffixes: DataFrame) -> DataFrame:
    """Passages that a smaller document has: ``doc``, ``start`` and ``passages``, a bit for each from ``start`` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["prefix"]):
            doc, place = table["doc"].to_numpy(), table["place"].to_numpy()
            start, known = place >> 32, place & 0xFFFFFFFF
            nodes = table["nodes"].combine_chunks()
            nodes = nodes.chunk(0) if isinstance(nodes, pa.ChunkedArray) else nodes
            size = np.array(pa.compute.binary_length(nodes)) // _NODE
            row = np.repeat(np.arange(len(doc)), size)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            hashes = np.zeros((len(row), 8), np.uint8)
            hashes[:, :_NODE] = np.frombuffer(b"".join(nodes.to_pylist()), np.uint8).reshape(-1, _NODE)
            hashes = hashes.view(np.uint64).ravel()
            # Equal passages have equal prefixes, and rows of a prefix are in ascending order of documents,
            # so the first leaf of a node is that of the smallest one.
            first = _first_of_equal(hashes)
            late = doc[row] > doc[row[first]]
            np.bitwise_or.at(known, row[late], np.int64(1) << nth[late])
            some = known != 0
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[some]), pa.array(start[some].astype(np.int32)), pa.array(known[some].astype(np.int32))],
                ["doc", "start", "passages"])

    dealt = suffixes.repartition("prefix").sortWithinPartitions("prefix", "doc")
    return map_arrow(dealt, run, "doc long, start int, passages int")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 13) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    A word is removed if it lies in a run of ``min_words`` words (6 to 30) that also begins in a document with
    a smaller id. All documents are compared as they came, not as they are left.

    Null and empty texts have no words. Documents without an id come last. Ids should be
    unique: repeated rows get equal results and don't count as smaller than one another, but texts that
    differ under one id lose words of each other's passages too. Further columns are ignored.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("doc"),
                       F.col(text_col).alias("text"))
    texts = rows.select("doc", "text")
    found = _repeated(_suffixes(texts, min_words, _common_prefixes(texts, min_words)))
    found = found.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("passages").alias("passages"))
    schema = T.StructType([rows.schema.fields[0], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, gone, texts = [], [], []
            for text, starts, passages in zip(*(batch.column(i) for i in (1, 2, 3))):
                words = split_words(text.as_py())
                kept = len(words)
                if starts.is_valid and words:
                    out = _covered(len(words), starts.values.to_numpy(), passages.values.to_numpy(), min_words)
                    words = [x for x, y in zip(words, out.tolist()) if not y]
                n.append(kept)
                gone.append(kept - len(words))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(texts, pa.string())], schema.names)

    return map_arrow(rows.join(found, "doc", "left").select(id_col, "text", "starts", "passages"), run, schema)


def _covered(n: int, starts: np.ndarray, passages: np.ndarray, min_words: int) -> np.ndarray:
    """Which of ``n`` words lie in the marked passages."""
    change = np.zeros(n + min_words + 32, np.int64)
    for k in range(min_words - PREFIX_WORDS + 1):
        begin = starts[(passages >> k) & 1 == 1] + k
        begin = begin[begin < n]
        np.add.at(change, begin, 1)
        np.add.at(change, begin + min_words, -1)
    return np.cumsum(change)[:n] > 0
