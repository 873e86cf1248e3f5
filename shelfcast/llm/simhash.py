"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.links import components, linked_bits
from shelfcast.llm.storage import stored
from shelfcast.llm.words import split_words
from shelfcast.llm.workers import map_arrow

_LOWER = bytes(x + 32 if 65 <= x <= 90 else x for x in range(256))
_HASH_SEED = 42
_EVEN_BITS = 0x5555555555555555
#: Shingles of one text whose bits are counted at once.
_CHUNK = 1 << 16
#: For each byte, its eight bits as bytes of one number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's lower-cased (A-Z) word shingles; 0 without words.

    A text of fewer words than a shingle has one shingle of all its words. A bit is set
    when more than half of the shingle hashes have it; repeated shingles count each time.
    """
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words).translate(_LOWER)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    k = min(shingle, len(words))
    starts = [0, *(ends[: len(words) - k]).tolist()]
    stops = (ends[k - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _CHUNK):
        some = zip(starts[i: i + _CHUNK], stops[i: i + _CHUNK])
        hashes = np.array([digest(joined[x:y], _HASH_SEED) for x, y in some], np.uint64)
        ones += _ones(hashes)
    return _packed(2 * ones > len(starts))


def majority_bits(hashes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each run of so many 64-bit hashes, the bits that more than half of them have."""
    found, at, upto = [np.zeros(0, np.uint64)], 0, np.cumsum(runs)
    while at < len(runs):  # some runs at a time, as each hash is spread over 64 bytes
        done = int(upto[at - 1]) if at else 0
        stop = max(at + 1, int(np.searchsorted(upto, done + _CHUNK, "right")))
        size = runs[at:stop]
        # The bits are counted in bytes, eight of which are added up at once, so no part of a run may be longer than 255.
        parts = -(-size // 255)
        first = np.cumsum(parts) - parts
        starts = np.repeat(upto[at:stop] - size - done, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
        spread = _SPREAD[hashes[done: upto[stop - 1]].astype("<u8").view(np.uint8)].reshape(-1, 8)
        ones = np.add.reduceat(spread, starts, axis=0).view(np.uint8)
        if len(starts) > len(size):
            ones = np.add.reduceat(ones, first, axis=0, dtype=np.int64)
        found.append(np.packbits(ones > size[:, None] // 2, axis=1).view("<u8").ravel())
        at = stop
    return np.concatenate(found)


def _packed(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit, lowest bit first."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    total = np.zeros(64, np.int64)
    whole = len(bits) // 255 * 255
    if whole:  # sums of 255 rows fit in a byte, which is the fast way to add them
        total += np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return total + bits[whole:].sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id and ``bits``, the fingerprint as a signed long."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("bits", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], [id_col, "bits"])

    return map_arrow(docs.select(id_col, text_col), run, schema)


def _segment_counts(bits: Column) -> Column:
    """The number of ones of each of the 32 two-bit segments, in place."""
    high, low = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_EVEN_BITS)), bits.bitwiseAND(F.lit(_EVEN_BITS))
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def _grid_masks(max_distance: int, grid: int) -> list[int]:
    """Masks over the segment counts: every choice of ``grid - max_distance`` of ``grid`` runs of segments."""
    from itertools import combinations

    edges = [round(i * 32 / grid) for i in range(grid + 1)]
    runs = [sum(3 << (2 * s) for s in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(runs, grid - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(distinct: DataFrame, max_distance: int, grid: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints (``bits``, distinct) at most ``max_distance`` bits apart.

    Each fingerprint is a point whose coordinates are the counts of ones in its two-bit
    segments. The Manhattan distance of two points never exceeds the number of differing
    bits, so near fingerprints have points that differ in ``max_distance`` coordinates at most,
    and agree on all of some ``grid - max_distance`` of ``grid`` runs of coordinates. These are the
    cells of the range join. Within a cell, pairs whose total counts are too far apart are
    skipped by the same bound, and the others are compared bit by bit.
    """
    counts = _segment_counts(F.col("bits"))
    cells = distinct.select("bits", F.explode(F.array(*[
        F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask))) for i, mask in enumerate(_grid_masks(max_distance, grid))
    ])).alias("cell"))

    return linked_bits(cells, max_distance)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_distance: int = 4, grid: int = 6) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id that a document reaches over such links, itself
    included. A larger ``grid`` makes more and smaller cells, for larger corpora; the result
    is the same.

    Null and empty texts have fingerprint 0 and are linked like any other. Equal
    fingerprints are compared once, so copies cost nothing more. Rows without an id get a
    result too, but never give their component its id (null if no member has one). Repeated
    rows get equal results; further columns are ignored; an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("bits"), max_distance, grid))
    classes = stored(
        distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
        .select("bits", "first", F.coalesce("root", "bits").alias("root")), "fingerprint-classes")
    ids = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(ids, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         max_distance: int = 4, grid: int = 6) -> DataFrame:
    """One row of ``docs`` from each group of near copies: the one with the smallest id, and null last.

    Of equal rows and of rows that are equal in id and text, one stays.
    """
    key = F.xxhash64(id_col, text_col)
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    prints = stored(fingerprints(docs.select(F.struct(key.alias("key"), F.col(id_col).alias("id")).alias("row"), text_col), "row", text_col, shingle)
                    .select("row.*", "bits"), "fingerprints")
    distinct = stored(prints.select("bits").distinct(), "distinct-fingerprints")
    roots = components(near_links(distinct, max_distance, grid)).withColumnRenamed("node", "bits")
    rooted = prints.join(roots, "bits", "left").select("key", "id", F.coalesce("root", "bits").alias("root"))
    first = rooted.groupBy("root").agg(F.min(F.struct(F.isnull("id").alias("last"), "id", "key")).alias("first"))
    rows = rooted.groupBy("root", "key").agg(F.count("*").alias("n")).join(first, "root")
    gone = stored(rows.select("key", (F.col("key") != F.col("first.key")).alias("gone"), "n").where("gone or n > 1"), "near-copies")
    kept = keyed.join(gone, "key", "left_anti")
    if gone.where("not gone").limit(1).count():
        again = gone.where("not gone").select("key")
        kept = kept.union(keyed.join(again, "key", "left_semi").groupBy("key").agg(F.first("doc").alias("doc")).select("key", "doc"))
    return kept.select("doc.*")
