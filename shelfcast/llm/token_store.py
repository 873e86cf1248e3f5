"""Token ids of a corpus in compressed planes, in the order of its documents.

A store is a folder with two Parquet tables. ``chunks`` has a row for each run of whole
documents with about ``CHUNK_IDS`` ids: their ids and lengths, and their token ids in blocks of
``BLOCK_IDS``, each transposed into four byte planes that are compressed one by one. The high planes
of small ids are nearly constant and take almost no space. ``index`` has a row for each chunk:
its documents and its place in the whole stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.tokens import encoder
from shelfcast.llm.workers import map_arrow

CHUNK_IDS = 1 << 20
BLOCK_IDS = 1 << 16

_CHUNKS = ("shard int, chunk int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
           "blocks array<array<binary>>")


def to_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """Transpose one block of unsigned 32-bit ids into four byte planes, lowest first, and compress each."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    press = zstandard.ZstdCompressor(level=level, write_checksum=True)
    return [press.compress(x.tobytes()) for x in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a block from its compressed planes."""
    expand = zstandard.ZstdDecompressor()
    parts = [np.frombuffer(expand.decompress(x), np.uint8) for x in planes]
    return np.ascontiguousarray(np.stack(parts, axis=1)).view("<u4").ravel()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", chunk_ids: int = CHUNK_IDS, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, append ``end_id`` to each, and write a token store to the new folder ``path``.

    Documents are in ascending order of their ids, null first; repeated ids follow the order of
    their texts. Null and empty texts have only the end id. Further columns are ignored. A
    document is never split between chunks, so a very long one makes a large chunk.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        shard, chunk, start = TaskContext.get().partitionId(), 0, 0
        names, texts, n = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            blocks = [to_planes(ids[i: i + block_ids]) for i in range(0, len(ids), block_ids)]
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "chunk": chunk, "start": start, "n_ids": n, "doc_ids": names,
                "lengths": [len(x) // 4 for x in texts], "blocks": blocks}], schema=form)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                texts.append(encode(text.as_py()) + end)
                n += len(texts[-1]) // 4
                if n >= chunk_ids:
                    yield row()
                    chunk, start, names, texts, n = chunk + 1, start + n, [], [], 0
        if names:
            yield row()

    form = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                      ("blocks", pa.list_(pa.list_(pa.binary())))])
    map_arrow(ordered, run, _CHUNKS, encodes=True).write.option("compression", "none").parquet(f"{path}/chunks")
    chunks = docs.sparkSession.read.schema(_CHUNKS).parquet(f"{path}/chunks")
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))  # a row for each task of the write
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    (chunks.join(shards.select("shard", before.alias("before")), "shard")
     .select("shard", "chunk", (F.col("before") + F.col("start")).alias("start"), "n_ids",
             F.element_at("doc_ids", 1).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc"),
             F.size("doc_ids").alias("n_docs"))
     .write.parquet(f"{path}/index"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a store: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``).
    """
    chunks = spark.read.schema(_CHUNKS).parquet(f"{path}/chunks")
    shards = spark.read.parquet(f"{path}/index").where("chunk = 0").select("shard", F.col("start").alias("before"))
    schema = "shard int, doc_id long, start long, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, start, names, lengths, blocks = (batch[x][row].as_py() for x in (
                    "shard", "start", "doc_ids", "lengths", "blocks"))
                data = np.concatenate([from_planes(x) for x in blocks]).tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(names), shard, np.int32)), pa.array(names, pa.int64()), pa.array(start + starts),
                    pa.array([data[4 * a: 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ], ["shard", "doc_id", "start", "ids"])

    documents = map_arrow(chunks.select("shard", "start", "doc_ids", "lengths", "blocks"), run, schema)
    return documents.join(shards, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")
