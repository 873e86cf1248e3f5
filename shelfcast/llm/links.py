"""Groups of linked items: blocks for pairwise comparison, and connected components.

Links never leave a task as all pairs of a group. A task reduces the links that it
finds to one star for each connected part, and the stars of all tasks are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored
from shelfcast.llm.workers import map_arrow

#: Items of one cell that a task compares with one another; larger cells are compared block by block.
BLOCK_ROWS = 4096


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links a[i]-b[i] to links from each item to the smallest one that it reaches."""
    if not len(a):
        return a, b
    items, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    root = np.arange(len(items))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(before, root):
            break
    away = root != np.arange(len(items))
    return items[away], items[root[away]]


def in_blocks(cells: DataFrame, item: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the rows of each ``cell`` to pairs of blocks, so that every two rows of a cell meet once in a task.

    Adds ``block`` (the row's own), ``low`` and ``high`` (the pair of blocks). A cell of up
    to ``rows`` rows is one block; a larger one is split by a hash of ``item``.
    """
    large = stored(
        cells.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > rows)
        .select("cell", F.ceil(F.col("n") / rows).cast("int").alias("blocks")),
        "large-cells",
    )
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64(item, F.lit(7)), blocks).cast("int")
    return (
        cells.join(large, "cell", "left")
        .select(*cells.columns, own.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(*cells.columns, "block", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
    )


def compare_blocks(blocked: DataFrame, compare: Callable, schema: str = "a long, b long") -> DataFrame:
    """Run ``compare(table, starts)`` on the rows of every (cell, low, high).

    ``compare`` gets an Arrow table of whole groups and the first row of each.
    """
    keys = ["cell", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys):
            yield from compare(table, starts)

    return map_arrow(blocked.repartition(*keys).sortWithinPartitions(*keys), run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 50_000
                 ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by ``keys``, tables of whole groups with about ``rows`` rows, and the first row of each group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(x.num_rows for x in held) < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        starts = group_starts(table, keys)
        if last := int(starts[-1]):
            yield table.slice(0, last), starts[:-1]
        held = table.slice(last).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, group_starts(table, keys)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each run of equal keys in a sorted table."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        column = table[key].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def linked_bits(cells: DataFrame, most: int) -> DataFrame:
    """Links that connect all fingerprints (``bits``) of a common ``cell`` which differ in ``most`` bits or fewer."""

    def compare(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        bits = table["bits"].to_numpy()
        a, b = local_stars(*(bits[x] for x in near_pairs(table, starts, most)))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compare_blocks(in_blocks(cells, "bits"), compare)


def near_pairs(table: pa.Table, starts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the same group whose fingerprints differ in ``most`` bits or fewer, once for each pair.

    Rows hold ``bits`` and the blocks ``block``, ``low`` and ``high`` of their group; where a
    group joins two blocks, only pairs across them are compared.
    """
    bits = table["bits"].to_numpy().view(np.uint64)
    group = np.repeat(np.arange(len(starts)), np.diff([*starts, len(bits)]))
    across = table["low"].to_numpy() != table["high"].to_numpy()
    second = across & (table["block"].to_numpy() == table["high"].to_numpy())
    ones = np.bitwise_count(bits).astype(np.int64)
    # Sorted by group, side and number of ones, the partners of a row are one run of rows.
    key = (group * 2 + second) * 256 + ones
    order = np.argsort(key, kind="stable")
    key, bits, across, second = key[order], bits[order], across[order], second[order]
    first = np.where(across, np.searchsorted(key, key + 256 - most), np.arange(1, len(key) + 1))
    last = np.searchsorted(key, np.where(across, key + 256, key) + most, "right")
    size = np.where(second, 0, np.maximum(last - first, 0))
    a, b, at = [order[:0]], [order[:0]], 0
    upto = np.cumsum(size)
    while at < len(size):  # about a million pairs at a time
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + (1 << 20), "right")))
        some = size[at:stop]
        i = np.repeat(np.arange(at, stop), some)
        j = np.arange(len(i)) - np.repeat(np.cumsum(some) - some - first[at:stop], some)
        near = np.bitwise_count(bits[i] ^ bits[j]) <= most
        a.append(order[i[near]])
        b.append(order[j[near]])
        at = stop
    return np.concatenate(a), np.concatenate(b)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a long, b long): columns ``node`` and ``root``, the smallest node reached.

    Alternates two rewrites that keep components as they are: every neighbour larger than a
    node moves to the node's smallest neighbour, then every smaller one does. The links end as
    one star for each component, after a number of rounds that grows with the logarithm of the
    longest path. Each round is stored, and nothing but two totals reaches the driver.
    """
    a, b = F.col("a"), F.col("b")
    now = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    total = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == total or not found[0]:
            return now.select(a.alias("node"), b.alias("root"))
        total = tuple(found)
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        now = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
