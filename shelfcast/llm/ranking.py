"""Ranked lexical search: the documents that share the rarest and most frequent terms with each query.

Documents are dealt out to shards of about ``SHARD_POSTINGS`` postings. In a shard, each term's postings are
sorted by what they add to a score, and each query reads its terms' lists from the top down (the NRA algorithm
of Fagin, Lotem and Naor). What was read bounds every document's score from below, and the next postings of the
lists bound it from above. A query reads on until no other document can reach the best ones and all of these
have their final scores. The best of all shards are then ranked together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.storage import stored
from shelfcast.llm.words import split_terms
from shelfcast.llm.workers import map_arrow, ship_package

#: Postings that a task holds, and terms of queries that it answers at a time.
SHARD_POSTINGS, BLOCK_TERMS = 2_000_000, 200_000
#: Bits of the filter that keeps most terms which no query has from leaving the documents. It has this size for any number of queries.
FILTER_BITS = 1 << 20
_LAST = np.iinfo(np.int64).max


def _term_counts(texts: DataFrame, asked: np.ndarray | None = None) -> DataFrame:
    """Each row with ``n``, its terms with repeats, and ``terms`` and ``counts`` of the distinct ones.

    ``texts`` has the columns ``id`` and ``text``. With a filter, only terms that may be ``asked`` for are listed.
    """
    schema = T.StructType([texts.schema["id"], *T.StructType.fromDDL("n long, terms array<string>, counts array<int>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, sizes, terms, counts = [], [0], [], []
            for text in batch.column(1):
                found = split_terms(text.as_py())
                total.append(len(found))
                found = Counter(found)
                names, times = list(found), list(found.values())
                if asked is not None:
                    hashes = np.fromiter(map(xxhash.xxh64_intdigest, names, repeat(42)), np.uint64, len(names))  # as Spark's xxhash64
                    some = np.flatnonzero(asked[hashes % np.uint64(FILTER_BITS)]).tolist()
                    names, times = [names[i] for i in some], [times[i] for i in some]
                terms += names
                counts += times
                sizes.append(len(terms))
            ends = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(total, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary()).cast(pa.string())),
                pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], schema.names)

    return map_arrow(texts.select("id", "text"), run, schema)


def _filter(terms: DataFrame) -> np.ndarray:
    """For each of ``FILTER_BITS`` hashes, whether a term of the queries has it."""
    places = terms.select((F.xxhash64("term").bitwiseAND(F.lit(FILTER_BITS - 1))).cast("int").alias("place")).distinct()
    asked = np.zeros(FILTER_BITS, bool)
    asked[places.toArrow()["place"].to_numpy()] = True
    return asked


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that are among the ``top`` best or equal to the last of them, and their scores.

    Each list has documents (below ``n_docs``, once each) and what it adds to their scores, largest first.
    """
    lists = [[docs, gains, 0] for docs, gains in lists if len(docs)]
    lower, alive = np.zeros(n_docs, np.int64), np.ones(n_docs, bool)
    level, held = max((int(x[1][0]) for x in lists), default=0), n_docs
    while True:
        level //= 4
        rest, ahead = np.zeros(n_docs, np.int64), 0
        for each in lists:
            docs, gains, read = each
            stop = len(gains) - int(np.searchsorted(gains[::-1], level))
            lower[docs[read:stop]] += gains[read:stop]
            each[2] = stop
            if stop < len(gains):  # a document that wasn't read here gains as much as the next one at most
                ahead += int(gains[stop])
                rest[docs[:stop]] -= gains[stop]
        upper = lower + rest + ahead
        scores = lower[alive]
        least = max(int(np.partition(scores, -top)[-top]), 1) if len(scores) > top else 1
        alive &= upper >= least
        if not (alive & (upper > lower)).any():
            found = np.flatnonzero(alive)
            return found, lower[found]
        if (left := int(alive.sum())) < held // 2:  # what the others add is read past
            held = left
            for each in lists:
                docs, gains, read = each
                keep = alive[docs]
                each[:] = docs[keep], gains[keep], int(keep[:read].sum())
            lists = [x for x in lists if len(x[0])]


def _answer(postings: pa.Table, queries: pa.Table, top: int, n_docs: int, n_terms: int) -> pa.Table:
    """The best documents of one shard for each query of one block."""
    queries = queries.sort_by("query")
    words = pc.unique(queries["term"])
    weight = np.zeros(len(words), np.int64)
    term_of = pc.index_in(queries["term"], words).to_numpy()
    weight[term_of] = queries["weight"].to_numpy()

    lists = postings["terms"].combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    term = pc.fill_null(pc.index_in(lists.flatten(), words), -1).to_numpy(zero_copy_only=False)
    times = postings["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
    length = 50 + 50 * postings["n"].to_numpy() * n_docs // n_terms
    doc = np.repeat(np.arange(len(sizes)), sizes)
    known = term >= 0
    term, times, doc = term[known], times[known], doc[known]
    gains = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
    order = np.lexsort((-gains, term))
    term, doc, gains = term[order], doc[order], gains[order]
    edges = np.searchsorted(term, np.arange(len(words) + 1))

    ids = pc.fill_null(postings["id"], _LAST).to_numpy()
    query = queries["query"].to_numpy()
    starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])
    rows: list[tuple] = [(order[:0], order[:0], order[:0])]
    for start, stop in zip(starts, np.r_[starts[1:], len(query)]):
        read = [slice(edges[t], edges[t + 1]) for t in term_of[start:stop].tolist()]
        found, scores = best_documents([(doc[x], gains[x]) for x in read], len(sizes), top)
        first = np.lexsort((ids[found], -scores))[:top]
        rows.append((np.full(len(first), query[start]), found[first], scores[first]))
    query, found, scores = map(np.concatenate, zip(*rows))
    return pa.table({"query": pa.array(query, pa.int64()), "id": postings["id"].take(pa.array(found, pa.int64())),
                     "score": pa.array(scores, pa.int64())})


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of each query: its id, ``rank`` (from 1), the document's id and ``score``.

    A term adds its weight, which grows with its rarity, times a share that grows with its occurrences in the document
    and falls with the document's length. Only scores above 0 count; equal ones are ranked by document id.

    Null and empty texts have no terms: such documents aren't found, and such queries find none. Documents
    without an id come last among equals. Repeated documents are ranked each for itself; queries that are equal in id
    and text count once. Further columns are ignored. Ids of documents must be integers.
    """
    ship_package(docs.sparkSession)
    asked = queries.select(F.col(query_id).alias("name"), F.col(query_text).alias("text")).distinct()
    asked = stored(_term_counts(asked.select(F.struct(F.xxhash64("name", "text").alias("query"), "name").alias("id"), "text"))
                   .select("id.*", F.explode("terms").alias("term")), "query-terms")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(_term_counts(rows, _filter(asked)), "postings")
    n_docs, n_terms, postings = found.agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()

    spread = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    weighed = stored(asked.join(spread, "term").select("query", "term", weight.alias("weight")).where("weight > 0"), "query-weights")
    shards, blocks = 1 + postings // SHARD_POSTINGS, 1 + weighed.count() // BLOCK_TERMS
    # Each shard gets all queries, and each block of queries all documents.
    left = found.where(F.size("terms") > 0).select(
        "*", F.pmod(F.xxhash64("id", "n", "terms"), F.lit(shards)).cast("int").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = weighed.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           F.pmod("query", F.lit(blocks)).cast("int").alias("block"))

    def answer(postings: pa.Table, queries: pa.Table) -> pa.Table:
        return _answer(postings, queries, top, n_docs, n_terms)

    best = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        answer, "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("query", "name").distinct(), "query").select(
        F.col("name").alias(query_id), "rank", F.col("id").alias(id_col), "score")
