"""Removing lines that occur before, in the same or nearly the same words, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.links import compare_blocks, components, group_starts, in_blocks, linked_bits, local_stars, near_pairs, whole_groups
from shelfcast.llm.simhash import majority_bits
from shelfcast.llm.storage import stored
from shelfcast.llm.workers import map_arrow

MIN_SIMILARITY = 0.8
#: Characters of texts whose words a task holds at a time.
SLICE_CHARS = 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Differing bits of the fingerprints of lines that are compared; one of one more 16-bit blocks is then equal.
MAX_DISTANCE = 3
#: Bits of ``word_bits`` in which lines can differ when two words are changed, added or left out.
MAX_WORD_BITS = 4
#: Lines of fewer words are compared where they meet. Their few words don't tell them apart well enough to be compared later.
SHORT_WORDS = 12
#: The thirds of a line of n - ``fewer`` words may begin so many words later in a line of n words: (fewer, third, later).
_SHIFTS = [(0, 0, 0), (0, 1, -1), (0, 1, 0), (0, 1, 1), (0, 2, 0), (1, 0, 0), (1, 1, 0), (1, 1, 1), (1, 2, 1), (2, 0, 0), (2, 1, 1), (2, 2, 2)]
#: Cells that travel together, and how many a task compares at a time on average.
PACKED_CELLS, BUCKET_CELLS = 500_000, 100_000
#: The constants of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
_PLAIN = bytes(ord(chr(x).lower()) if chr(x).isalnum() else 32 for x in range(128)) + bytes(range(128, 256))


def _in_slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Rows with about ``SLICE_CHARS`` bytes of text together; ``text`` is the number of its column."""
    for batch in batches:
        upto = np.cumsum(np.array(pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0), np.int64))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(upto, (upto[start - 1] if start else 0) + SLICE_CHARS)) + 1
            yield batch.slice(start, stop - start)
            start = stop


def normal_words(line: bytes) -> list[bytes]:
    """Words of a UTF-8 line with A-Z in lower case and ASCII punctuation as space; a line of punctuation alone is one word."""
    return line.translate(_PLAIN).split() or [line.strip()]


def line_bits(n: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The SimHash of each line's pairs of neighbouring words, from the lines' word counts and all word hashes.

    Single words won't do: long lines that have only the commonest words in common would look alike.
    """
    pairs = hashes * _ODD
    pairs[:-1] += hashes[1:]
    pairs = _mixed(pairs)
    single = np.repeat(n == 1, n)
    pairs[single] = hashes[single]
    last = np.zeros(len(hashes), bool)
    last[np.cumsum(n) - 1] = True
    return majority_bits(pairs[~last | single], np.maximum(n - 1, 1))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``_ODD`` and of its inverse."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, x, np.uint64)], dtype=np.uint64) for x in (int(_ODD), pow(int(_ODD), -1, 1 << 64)))


def _prefixes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``_run_hashes`` needs to know of all values before each place."""
    power, inverse = _powers(max(SLICE_CHARS, len(values) + 1))
    return np.r_[np.uint64(0), np.cumsum(values * power[: len(values)], dtype=np.uint64)], inverse


def _run_hashes(prefixes: tuple[np.ndarray, np.ndarray], start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the runs of values from ``start`` to before ``stop``; where a run lies doesn't matter."""
    upto, inverse = prefixes
    return (upto[stop] - upto[start]) * inverse[start]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """The same number of different hashes, with bits that look random."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _ODD
    return hashes ^ (hashes >> np.uint64(32))


def _turned(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def word_hashes(data: bytes, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The XXH64 of each word of ``data`` from ``start`` to before ``stop``, for all words at once: a call for each takes far longer."""
    size = stop - start
    padded = data + bytes(8)
    eights, fours = (np.ndarray(len(data) + 1, kind, padded, strides=(1,)) for kind in ("<u8", "<u4"))
    found = _P5 + size.astype(np.uint64)
    for done in (0, 8, 16):
        at = np.flatnonzero(size >= done + 8)
        found[at] = _turned(found[at] ^ (_turned(eights[start[at] + done] * _P2, 31) * _P1), 27) * _P1 + _P4
    at = np.flatnonzero(size & 4)
    found[at] = _turned(found[at] ^ (fours[start[at] + (size[at] & ~7)].astype(np.uint64) * _P1), 23) * _P2 + _P3
    for done in (0, 1, 2):
        at = np.flatnonzero((size & 3) > done)
        last = fours[start[at] + (size[at] & ~3) + done].astype(np.uint64) & np.uint64(255)
        found[at] = _turned(found[at] ^ (last * _P5), 11) * _P1
    found = (found ^ (found >> np.uint64(33))) * _P2
    found = (found ^ (found >> np.uint64(29))) * _P3
    found ^= found >> np.uint64(32)
    for i in np.flatnonzero(size >= 32).tolist():  # XXH64 takes longer ones another way
        found[i] = xxhash.xxh64_intdigest(data[start[i]: stop[i]])
    return found


class Lines(NamedTuple):
    """The lines with a word of some texts: their text (``row``), number in it (``line``), hash, and number of words (``n``).

    ``words`` has the hashes of all their words, ``plain`` the normalised bytes of all texts, and ``start`` and ``stop``
    the place of each line's words there.
    """

    row: np.ndarray
    line: np.ndarray
    hash: np.ndarray
    n: np.ndarray
    words: np.ndarray
    plain: bytearray
    start: np.ndarray
    stop: np.ndarray

    def text(self, i: int) -> str:
        """The words of a line, joined by spaces."""
        return b" ".join(self.plain[self.start[i]: self.stop[i]].split()).decode("utf-8", "replace")


def split_lines(texts: list[str | None]) -> Lines:
    """Lines and words as ``normal_words`` splits them, for many texts at once."""
    encoded = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
    data = b"\n".join(encoded)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
    begin, end = np.r_[0, ends + 1], np.r_[ends, len(data)]
    plain = bytearray(data.translate(_PLAIN))
    space = np.r_[True, np.frombuffer(plain, np.uint8) == 32, True]
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, stop = edges[::2], edges[1::2]
    n = np.diff(np.searchsorted(start, np.r_[begin, len(data) + 1]))
    marks = []
    for i in np.flatnonzero((n == 0) & (end > begin)).tolist():
        if word := data[begin[i]: end[i]].strip():
            at = data.index(word, begin[i])
            plain[at: at + len(word)] = word
            marks.append((at, at + len(word)))
            n[i] = 1
    if marks:
        start, stop = (np.sort(np.r_[x, y]) for x, y in zip((start, stop), np.array(marks).T))
    words = word_hashes(bytes(plain), start, stop)
    size = np.array([x.count(b"\n") + 1 for x in encoded], np.int64)
    row = np.repeat(np.arange(len(texts)), size)
    line = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    some = np.flatnonzero(n)
    n = n[some]
    last = np.cumsum(n)
    return Lines(row[some], line[some], _mixed(_run_hashes(_prefixes(words), last - n, last)), n, words, plain, start[last - n], stop[last - 1])


def word_bits(n: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each line, 64 bits that say whether an odd number of its words falls on each.

    A changed word flips two bits at most, and an added or missing one flips one.
    """
    return np.bitwise_xor.reduceat(np.uint64(1) << (hashes >> np.uint64(58)), np.cumsum(n) - n) if len(n) else hashes


def word_cells(n: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of lines (``line``, ``size``, ``cell``), so that lines of three words or more meet if two words at most are changed,
    added or left out between them.

    Two changes leave one third of the shorter line as it was, moved by as many words as were added before
    it. Each line goes to the cells of its own thirds, and to those where a line of up to two words
    fewer would have put a run of its words (the selection of Pass-Join, Li et al. 2011).
    """
    prefixes = _prefixes(hashes)
    begin = np.cumsum(n) - n
    lines, sizes, cells = [], [], []
    for fewer, third, later in _SHIFTS:
        size = n - fewer
        start, stop = third * size // 3 + later, (third + 1) * size // 3 + later
        at = np.flatnonzero((size >= 3) & (start >= 0) & (stop <= n))
        x, y = (begin + start)[at], (begin + stop)[at]
        found = _run_hashes(prefixes, x, y) + (size[at] * 3 + third).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        lines.append(at)
        sizes.append(size[at])
        cells.append(_mixed(found))
    return np.concatenate(lines), np.concatenate(sizes), np.concatenate(cells)


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance, with a column of the table in the bits of an integer (Myers 1999, Hyyro 2003)."""
    start = 0
    least = min(len(a), len(b))
    while start < least and a[start] == b[start]:
        start += 1
    end = 0
    while end < least - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start: len(a) - end], b[start: len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    at: dict[str, int] = {}
    for i, x in enumerate(a):
        at[x] = at.get(x, 0) | 1 << i
    every, last, found = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = every, 0
    for x in b:
        same = at.get(x, 0)
        level = (((same & up) + up) ^ up) | same
        more, less = (down | ~(level | up)) & every, up & level
        found += bool(more & last) - bool(less & last)
        more = more << 1 | 1
        same |= down
        up, down = (less << 1 | ~(same | more)) & every, more & same & every
    return found


def similar(a: str, b: str, least: float = MIN_SIMILARITY) -> bool:
    """Whether at least this part of the longer line remains without the edits."""
    longer = max(len(a), len(b))
    return abs(len(a) - len(b)) <= (1 - least) * longer and edit_distance(a, b) <= (1 - least) * longer + 1e-9


def _similar_groups(texts: list[str], sides: list[int], across: bool, least: float) -> tuple[list[int], list[int]]:
    """Links that connect similar lines. Lines that are connected already aren't compared again."""
    groups: list[list[int]] = []
    a, b = [], []
    for i, text in enumerate(texts):
        mine = [i]
        rest = []
        for group in groups:
            match = next((j for j in group if not (across and sides[i] == sides[j]) and similar(text, texts[j], least)), None)
            if match is None:
                rest.append(group)
            else:
                a.append(i)
                b.append(match)
                mine += group
        groups = [*rest, mine]
    return a, b


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line with a word: ``key`` of its document, ``doc``, ``line`` (from 0), ``hash``, ``bits`` and ``words``, its word bits."""
    names = ["key", "doc", "line", "hash", "bits", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches, 2):
            found = split_lines(batch.column(2).to_pylist())
            at = pa.array(found.row)
            numbers = (found.hash, line_bits(found.n, found.words), word_bits(found.n, found.words))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(at), batch.column(1).take(at), pa.array(found.line.astype(np.int32)),
                *[pa.array(x.view(np.int64)) for x in numbers]], names)

    return map_arrow(docs.select("key", "doc", "text"), run, "key long, doc long, line int, hash long, bits long, words long")


def _met(texts: DataFrame, n_lines: int) -> DataFrame:
    """Lines that meet others in a ``cell`` of ``word_cells``: their word ``bits``, and in cells of short lines also ``hash`` and ``text``.

    Most cells hold a single line. They are many, so that those of a ``bucket`` travel as one row, with a binary column for each of their numbers.
    """
    buckets = max(1024, len(_SHIFTS) * n_lines // BUCKET_CELLS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in _in_slices(batches, 0):
            held.append(_cells(batch.column(0).to_pylist()))
            if sum(x.num_rows for x in held) >= PACKED_CELLS:
                yield _packed_cells(pa.concat_tables(held), buckets)
                held = []
        if held:
            yield _packed_cells(pa.concat_tables(held), buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket"], rows=1):
            for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
                yield _shared_cells(table.slice(start, stop - start))

    packed = "bucket int, cell binary, bits binary, hash binary, size binary, text binary"
    dealt = map_arrow(texts.select("text"), deal, packed).repartition("bucket").sortWithinPartitions("bucket")
    return map_arrow(dealt, meet, "cell long, bits long, hash long, text string")


def _cells(texts: list[str | None]) -> pa.Table:
    """The distinct lines of some texts in each of their cells; ``hash`` is 0 and ``text`` null in those of longer lines."""
    found = split_lines(texts)
    once = np.zeros(len(found.n), bool)
    once[np.unique(found.hash, return_index=True)[1]] = True
    once &= found.n >= 3
    n, words, hashes = found.n[once], found.words[np.repeat(once, found.n)], found.hash[once]
    line, size, cell = word_cells(n, words)
    short = size < SHORT_WORDS
    lines = pa.array([found.text(i) if k < SHORT_WORDS + 2 else None for i, k in zip(np.flatnonzero(once).tolist(), n.tolist())], pa.large_string())
    return pa.table({"cell": cell, "bits": word_bits(n, words)[line], "hash": np.where(short, hashes[line], np.uint64(0)),
                     "text": lines.take(pa.array(line, mask=~short))})


def _packed_cells(cells: pa.Table, buckets: int) -> pa.RecordBatch:
    """A row for each bucket, with the values of its cells one after the other; ``size`` has the bytes of each text."""
    bucket = (cells["cell"].to_numpy() % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, cells = bucket[order], cells.take(order)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
    cuts = np.r_[starts, len(bucket)]
    text = cells["text"].combine_chunks().cast(pa.large_binary())
    size = np.array(pa.compute.fill_null(pa.compute.binary_length(text), 0), np.int32)
    joined = b"".join(pa.compute.drop_null(text).to_pylist())

    def parts(data: bytes, at: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])

    return pa.RecordBatch.from_arrays([
        pa.array(bucket[starts]), *[parts(cells[x].to_numpy().tobytes(), 8 * cuts) for x in ("cell", "bits", "hash")],
        parts(size.tobytes(), 4 * cuts), parts(joined, np.r_[0, np.cumsum(size, dtype=np.int64)][cuts])],
        ["bucket", "cell", "bits", "hash", "size", "text"])


def _shared_cells(packed: pa.Table) -> pa.RecordBatch:
    """The distinct lines of the cells of a bucket that hold several."""
    data = {x: b"".join(packed[x].to_pylist()) for x in ("cell", "bits", "hash", "size", "text")}
    cell, bits, hashes = (np.frombuffer(data[x], np.int64) for x in ("cell", "bits", "hash"))
    ends = np.cumsum(np.frombuffer(data["size"], np.int32), dtype=np.int64)

    def several(rows: np.ndarray) -> np.ndarray:
        same = cell[rows[1:]] == cell[rows[:-1]]
        return rows[np.r_[False, same][: len(rows)] | np.r_[same, False][: len(rows)]]

    rows = several(np.argsort(cell))
    rows = rows[np.lexsort([hashes[rows], bits[rows], cell[rows]])]
    new = np.ones(len(rows), bool)
    new[1:] = np.any([x[rows[1:]] != x[rows[:-1]] for x in (cell, bits, hashes)], axis=0)
    rows = several(rows[new])
    starts = np.r_[0, ends][rows]
    texts = [data["text"][i:j].decode("utf-8") if j > i else None for i, j in zip(starts.tolist(), ends[rows].tolist())]
    return pa.RecordBatch.from_arrays(
        [*[pa.array(x[rows]) for x in (cell, bits, hashes)], pa.array(texts, pa.string())], ["cell", "bits", "hash", "text"])


def _short_links(met: DataFrame, least: float) -> DataFrame:
    """Links that connect the similar ones of short lines (``hash``, ``bits``, ``text``) of a common ``cell``."""

    def compare(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        texts, root = table["text"].to_pylist(), list(range(table.num_rows))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, j in zip(*(x.tolist() for x in near_pairs(table, starts, MAX_WORD_BITS))):
            x, y = top(i), top(j)
            if x != y and similar(texts[i], texts[j], least):
                root[x] = y
        hashes = table["hash"].to_numpy()
        a, b = local_stars(hashes, hashes[[top(i) for i in range(len(root))]])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compare_blocks(in_blocks(met, "hash", 512), compare)


def _line_texts(docs: DataFrame) -> DataFrame:
    """The ``wanted`` lines of each text: ``hash``, ``cell`` and ``text``, normalised."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, str]] = []
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                lines = text.as_py().encode("utf-8", "surrogatepass").split(b"\n")
                found += [(x["hash"], x["cell"], b" ".join(normal_words(lines[x["line"]])).decode("utf-8", "replace"))
                          for x in wanted]
            yield pa.RecordBatch.from_arrays([
                pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64()),
                pa.array([x[2] for x in found], pa.string())], ["hash", "cell", "text"])

    return map_arrow(docs, run, "hash long, cell long, text string")


def _verified(candidates: DataFrame, least: float) -> DataFrame:
    """Links between the hashes of similar lines (``hash``, ``text``) of a common ``cell``."""

    def compare(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, texts = table["hash"].to_numpy(), table["text"].to_pylist()
        block, low, high = (table[x].to_numpy() for x in ("block", "low", "high"))
        a, b = [], []
        for lo, hi in zip(starts.tolist(), [*starts[1:].tolist(), len(texts)]):
            i, j = _similar_groups(texts[lo:hi], block[lo:hi].tolist(), low[lo] != high[lo], least)
            a += [lo + x for x in i]
            b += [lo + x for x in j]
        a, b = local_stars(hashes[a], hashes[b])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compare_blocks(in_blocks(candidates, "hash", 512), compare)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Each document as ``row`` (a struct), with its ``text`` without repeated lines and ``n_removed``, their number.

    Lines are normalised and fingerprinted. Candidates are lines of three words or more between which two
    words at most are changed, added or left out, and lines whose fingerprints chain together over
    ``MAX_DISTANCE`` bits or fewer; those with at least ``min_similarity`` by edit distance are linked. Of each connected group, the occurrence with the smallest document id
    and line number stays, and all others go.

    Null texts stay null, and lines without a word stay. Documents without an id come last. Rows
    that are equal in id and text count as one document and get the same result. Names of
    further columns can't clash, as the row stays a struct.
    """
    return _without_repeated_lines(docs, F.struct("*"), id_col, text_col, min_similarity)


def _without_repeated_lines(docs: DataFrame, row: Column, id_col: str, text_col: str, min_similarity: float) -> DataFrame:
    """The same with a ``row`` of what the caller needs; the texts in it would travel twice."""
    rows = docs.select(row.alias("row"), F.xxhash64(id_col, text_col).alias("key"),
                       F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    lines = stored(_lines(rows), "lines")
    groups = _line_groups(rows.select("key", "text"), lines, min_similarity)
    first = groups.groupBy("group").agg(F.min("first").alias("kept"))
    kept = groups.join(first, "group").select("hash", F.col("kept.key").alias("kept_key"), F.col("kept.line").alias("kept_line"))
    repeated = (
        lines.join(kept, "hash").where((F.col("key") != F.col("kept_key")) | (F.col("line") != F.col("kept_line")))
        .groupBy("key").agg(F.collect_set("line").alias("repeated"))
    )
    joined = rows.join(stored(repeated, "repeated-lines"), "key", "left").select("row", "text", "repeated")
    schema = T.StructType([joined.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, gone in zip(batch.column(1), batch.column(2).to_pylist()):
                text, gone = text.as_py(), set(gone or ())
                texts.append("\n".join([x for i, x in enumerate(text.split("\n")) if i not in gone]) if gone else text)
                removed.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], schema.names)

    return map_arrow(joined, run, schema)


def _line_groups(texts: DataFrame, lines: DataFrame, min_similarity: float) -> DataFrame:
    """Distinct lines by ``hash``, with their ``first`` place and the ``group`` of similar lines that they belong to."""
    place = F.struct(F.isnull("doc").alias("last"), "doc", "key", "line")
    distinct = stored(lines.groupBy("hash").agg(F.min(place).alias("first"), F.min("bits").alias("bits"), F.min("words").alias("words")), "distinct-lines")
    size = 64 // (MAX_DISTANCE + 1)
    cells = distinct.select("bits").distinct().select("bits", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.shiftright("bits", i * size).bitwiseAND((1 << size) - 1)) for i in range(MAX_DISTANCE + 1)
    ])).alias("cell"))
    near = components(linked_bits(cells, MAX_DISTANCE))
    met = stored(_met(texts, lines.count()), "met-lines")
    edited = components(linked_bits(met.where("text is null").select("cell", "bits"), MAX_WORD_BITS))
    rooted = distinct.join(near.withColumnRenamed("node", "bits"), "bits", "left").select(
        "hash", "first", F.coalesce("root", "bits").alias("cell"))
    nodes = edited.union(edited.select("root", "root").distinct()).toDF("words", "root")
    rooted = rooted.union(distinct.join(nodes, "words").select("hash", "first", F.xxhash64("root").alias("cell")))
    several = rooted.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    wanted = rooted.join(several, "cell").groupBy(F.col("first.key").alias("key")).agg(
        F.collect_list(F.struct("hash", "cell", F.col("first.line").alias("line"))).alias("wanted"))
    compared = _line_texts(texts.join(stored(wanted, "compared-lines"), "key").select("text", "wanted"))
    same = components(_verified(stored(compared.dropDuplicates(["hash", "cell"]), "compared-texts"), min_similarity)
                      .union(_short_links(met.where("text is not null"), min_similarity)))
    return stored(distinct.join(same.withColumnRenamed("node", "hash"), "hash", "left").select(
        "hash", "first", F.coalesce("root", "hash").alias("group")), "line-groups")


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document: its id, ``n_removed`` lines and the ``text`` that is left."""
    found = _without_repeated_lines(docs, F.struct(F.col(id_col).alias(id_col)), id_col, text_col, min_similarity)
    return found.select(F.col("row")[id_col].alias(id_col), "n_removed", "text")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with its own columns, and texts without their repeated lines. Every document stays."""
    others = F.struct(*[F.col(f"`{x}`") for x in docs.columns if x != text_col])
    found = _without_repeated_lines(docs, others, id_col, text_col, min_similarity)
    return found.select(*[F.col("text" if x == text_col else f"row.`{x}`").alias(x) for x in docs.columns])
