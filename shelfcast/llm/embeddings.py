"""Near-duplicate vectors: small-world graphs for shards, searched by every shard of the same label."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.hnsw import Graph
from shelfcast.llm.links import components, local_stars
from shelfcast.llm.storage import stored
from shelfcast.llm.workers import ship_package

SHARD_VECTORS = 4096
FIRST_BEAM = 16
#: Queries are compared with all vectors, so many at a time, until so many links are known (or all are); the search has to find this part of them.
AUDITED, AUDITED_LINKS = 256, 64
MIN_RECALL = 0.99


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in single precision, for the search."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares within range
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def known_links(everything: np.ndarray, wanted: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, int]:
    """A sample of the queries that holds ``AUDITED_LINKS`` links, or all queries, and the links that it has.

    With ``same`` the queries are the indexed vectors, whose likeness to themselves doesn't count.
    """
    order, size, links = np.random.default_rng(0).permutation(len(wanted)), 0, 0
    while size < len(order) and links < AUDITED_LINKS:
        part = order[size: size + AUDITED]
        links += int((wanted[part] @ everything.T >= least).sum()) - same * len(part)
        size += len(part)
    return order[:size], links


def close_pairs(graph: Graph, vectors: np.ndarray, queries: np.ndarray, least: float, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of at least ``least``, in double precision.

    The search is repeated with twice the beam until it finds ``MIN_RECALL`` of the links known for a sample of
    the queries, or the beam holds all vectors.
    """
    wanted, loose, beam = unit(queries), least - 1e-5, FIRST_BEAM
    sample, expected = known_links(graph.vectors, wanted, loose, same)
    while True:
        a, b = graph.within(wanted, loose, beam)
        if beam >= len(vectors) or (np.isin(a, sample) & ~(same & (a == b))).sum() >= MIN_RECALL * expected:
            break
        beam *= 2
    keep = np.zeros(len(a), bool)
    for i in range(0, len(a), 1 << 16):
        x, y = queries[a[i: i + (1 << 16)]], vectors[b[i: i + (1 << 16)]]
        size = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
        keep[i: i + (1 << 16)] = (x * y).sum(axis=1) / size >= least
    return a[keep], b[keep]


def _shards(distinct: DataFrame, shard_vectors: int) -> DataFrame:
    """A row for each shard of about ``shard_vectors`` vectors of one kind: their ids, copies and values, and the graph."""
    counts = stored(distinct.groupBy("kind").agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards")), "vector-kinds")
    dealt = distinct.join(counts, "kind").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        graph = Graph(unit(vectors))
        layers = [x.astype("<i4").tobytes() for x in graph.layers]
        return pd.DataFrame([{
            "kind": key[0], "shard": key[1], "ids": rows["id"].to_numpy("<i8").tobytes(), "copies": rows["copies"].to_numpy("<i8").tobytes(),
            "vectors": vectors.astype("<f8").tobytes(), "start": int(graph.start[0]), "layers": layers}])

    return dealt.select("kind", "shard", "id", "copies", "vector").groupBy("kind", "shard").applyInPandas(
        build, "kind long, shard int, ids binary, copies binary, vectors binary, start int, layers array<binary>")


def _open(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies = (np.frombuffer(row[f"{side}_{x}"], "<i8") for x in ("ids", "copies"))
    return ids, copies, np.frombuffer(row[f"{side}_vectors"], "<f8").reshape(len(ids), -1)


def _search(shards: DataFrame, least: float) -> DataFrame:
    """For every two shards of a kind (and each with itself): ``node``, its ``links`` there, and ``root``, a smaller or equal node linked to it."""
    left = shards.select("kind", *[F.col(x).alias(f"left_{x}") for x in ("shard", "ids", "copies", "vectors")])
    right = shards.select("kind", *[F.col(x).alias(f"right_{x}") for x in ("shard", "ids", "copies", "vectors")], "start", "layers")
    pairs = left.join(right, "kind").where("left_shard <= right_shard")

    def search(table: pa.Table) -> pa.Table:
        node, links, root = [], [], []
        for row in table.to_pylist():
            (ids, copies, queries), (others, their_copies, vectors) = _open(row, "left"), _open(row, "right")
            graph = Graph.__new__(Graph)
            graph.vectors, graph.start = unit(vectors), np.array([row["start"]])
            graph.layers = [np.frombuffer(x, "<i4").reshape(len(others), -1) for x in row["layers"]]
            same = row["left_shard"] == row["right_shard"]
            a, b = close_pairs(graph, vectors, queries, least, same)
            if same:  # each pair once, whichever of the two found it
                pairs = np.unique(np.minimum(a, b)[a != b] * len(ids) + np.maximum(a, b)[a != b])
                a, b = pairs // len(ids), pairs % len(ids)
            x, y = local_stars(ids[a], others[b])
            items, at = np.unique(np.concatenate([ids[a], others[b]]), return_inverse=True)
            near = np.bincount(at, np.concatenate([their_copies[b], copies[a]]), len(items)).astype(np.int64)
            low = items.copy()
            low[np.searchsorted(items, x)] = y
            node.append(items)
            links.append(near)
            root.append(low)
        return pa.table({k: np.concatenate(v) for k, v in (("node", node), ("links", links), ("root", root))})

    return pairs.groupBy("kind", "left_shard", "right_shard").applyInArrow(search, "node long, links long, root long")


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal labels with a cosine of at least ``min_cosine`` are linked. ``n_links`` counts the others
    linked directly, ``component_id`` is the smallest id reached over links, and ``kept`` marks that vector. Every
    vector is indexed and searched for; equal vectors are searched once and counted each.

    Vectors without a label, null or all zero ones, and those with null or non-finite components link with
    nothing; so do vectors of different lengths. Ids must be unique and not null. Further columns are ignored.
    """
    ship_package(vectors.sparkSession)
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), x.alias("vector"),
                          F.coalesce(F.col(label_col).isNotNull() & finite, F.lit(False)).alias("usable"))
    kind = F.xxhash64("label", F.size("vector"))
    usable = rows.where("usable").select("id", kind.alias("kind"), "vector")
    distinct = stored(usable.groupBy("kind", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    found = stored(_search(stored(_shards(distinct, shard_vectors), "vector-shards"), min_cosine), "vector-links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        distinct.join(links, F.col("id") == F.col("node"), "left").drop("node")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select("kind", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "id").alias("component_id"))
    )
    linked = usable.join(nodes, ["kind", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
