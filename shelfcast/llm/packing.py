"""Packing token sequences of a fixed length by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.storage import stored
from shelfcast.llm.tokens import encoder
from shelfcast.llm.workers import map_arrow, ship_package

#: Pieces that one task packs. The sequences left part full at its end are a few in ten thousand.
GROUP_PIECES = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode each text, append ``end_id``, and cut what is longer than ``capacity``.

    Returns the id and, for each piece, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit
    integers. Null and empty texts are one piece with the end id alone.
    """
    names = [id_col, "piece", "start", "length", "ids_crc32"]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
                           *[T.StructField(x, T.LongType()) for x in names[2:]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                *[pa.array(x, pa.int64()) for x in (start, length, crc)]], names)

    return map_arrow(docs.select(id_col, text_col), run, schema, encodes=True)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items one after the other, longest first; returns each one's bin and offset.

    Each item goes into the open bin that makes the sum of the squared numbers of open bins for
    each gap smallest, the fullest among equals. A new bin is opened only when it fits in none: the
    rule in its first form also opens bins to keep gaps varied, which leaves up to 3 % more of them.
    """
    open_bins = np.zeros(capacity + 1, np.int64)  # by gap; full bins aren't counted
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        before = open_bins[size:]
        # Half the change of the sum, for each gap before: one bin fewer there, one more at gap - size.
        change = np.where(before > 0, open_bins[: capacity + 1 - size] - before + 1, np.iinfo(np.int64).max)
        change[0] -= (before[0] > 0)  # a bin that becomes full leaves the sum
        best = int(np.argmin(change)) + size
        if open_bins[best]:
            bins[item] = by_gap[best].pop()
            open_bins[best] -= 1
        else:
            best = capacity
            bins[item] = made
            made += 1
        offsets[item] = capacity - best
        if left := best - size:
            by_gap[left].append(int(bins[item]))
            open_bins[left] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack pieces into sequences of at most ``capacity``: adds ``sequence_id`` and ``offset``.

    Pieces are dealt evenly to tasks of about ``group_pieces``, each of which packs its own.
    Every length must lie between 1 and ``capacity``. Repeated rows are placed each for itself.
    """
    ship_package(pieces.sparkSession)
    kept = stored(pieces, "pieces")
    groups = max(1, round(kept.count() / group_pieces))
    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        bins, offsets = sum_of_squares(rows[length_col].to_numpy().astype(np.int64), capacity)
        rows = rows.drop_columns("_group").append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
        return rows.append_column("offset", pa.array(offsets))

    dealt = kept.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Encode whole documents and pack them: the columns of ``token_pieces`` and ``pack``."""
    return pack(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col), capacity)
