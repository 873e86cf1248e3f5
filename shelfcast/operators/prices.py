"""Reports on how prices move: cuts against the prices before them, and an index per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.time import epoch_micros
from shelfcast.operators.changes import newest_of_load, with_neighbour

CUT_DAYS = 30
_DAY = 86_400_000_000


def price_cuts(history: DataFrame, days: int = CUT_DAYS) -> DataFrame:
    """Every load below the price of the load before it, and whether it is below all prices of the ``days`` before.

    A price holds until it changes, so only changes are compared, and the one in force when these days began counts too.
    Changes lie in blocks of ``days`` days, so these days end in a block and begin in the one before. The lowest
    price from any place to the end of a block, and from its start to any place, are running minima: each change is looked
    at a few times only, however many a busy product has.
    """
    loads = newest_of_load(history.where(F.col("price") > 0), ["price"])
    loads = with_neighbour(loads, ["product_id"], "loaded_at", ["price"], "_old")
    moves = loads.where(F.col("_old").isNull() | (F.col("price") != F.col("_old.price"))).withColumn("_at", epoch_micros(F.col("loaded_at")))
    moves = moves.withColumn("_block", F.floor(F.col("_at") / (days * _DAY)))

    block = Window.partitionBy("product_id", "_block")
    start, here = Window.unboundedPreceding, Window.currentRow
    moves = moves.withColumn("_since", F.min("price").over(block.orderBy(F.desc("_at")).rowsBetween(start, here)))
    # ``days`` after a change, the prices from it on to the end of its block are those that count.
    both = moves.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False)))).select(
        "product_id", "loaded_at", "price", "_old", "_own", F.when(~F.col("_own"), F.col("_since")).alias("_since"),
        F.when(F.col("_own"), F.col("_block")).otherwise(F.col("_block") + 1).alias("_block"),
        F.when(F.col("_own"), F.col("_at")).otherwise(F.col("_at") + days * _DAY).alias("_at"))
    order = block.orderBy("_at", "_own")
    since = F.last("_since", ignorenulls=True).over(order.rowsBetween(start, here))
    later = F.min(F.when(F.col("_own"), F.col("price"))).over(order.rowsBetween(start, -1))
    cuts = both.select("*", since.alias("_counted"), later.alias("_later")).where(F.col("_own") & (F.col("price") < F.col("_old.price")))

    # Where no change of the block before is so old: all its prices, and the last one before it.
    ends = moves.groupBy("product_id", "_block").agg(F.min("price").alias("_lowest"), F.max_by("price", "_at").alias("_last"))
    blocks = Window.partitionBy("product_id").orderBy("_block")
    follows = F.lag("_block").over(blocks) == F.col("_block") - 1
    whole = F.when(follows, F.least(F.lag("_lowest").over(blocks), F.lag("_last", 2).over(blocks))).otherwise(F.lag("_last").over(blocks))
    lowest = F.least("_later", F.coalesce("_counted", "_whole"))
    return cuts.join(ends.select("product_id", "_block", whole.alias("_whole")), ["product_id", "_block"]).select(
        "product_id", F.col("loaded_at").alias("cut_at"), F.col("_old.price").alias("old_price"), F.col("price").alias("new_price"),
        lowest.alias("lowest_price"), (F.col("price") < lowest).alias("genuine"))


def category_price_index(history: DataFrame) -> DataFrame:
    """Per category and month: products priced in the month before too, the geometric mean of their price ratios, and the chained index.

    Categories are compared without surrounding spaces and with A-Z in lower case. A month without such products keeps the index.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    priced = history.where((F.col("price") > 0) & F.col("loaded_at").isNotNull()).select(
        F.translate(F.trim("category"), upper, upper.lower()).alias("category"), "id",
        F.trunc(F.col("loaded_at").cast("date"), "month").alias("month"), "price")
    means = priced.groupBy("category", "id", "month").agg((F.sum("price").cast("double") / F.count("*")).alias("mean"))
    order = Window.partitionBy("category", "id").orderBy("month")
    ratio = F.when(F.lag("month").over(order) == F.add_months("month", -1), F.log(F.col("mean") / F.lag("mean").over(order)))
    moves = means.select("category", "month", ratio.alias("move")).groupBy("category", "month").agg(
        F.count("move").alias("matched"), F.avg("move").alias("move"))
    gaps = moves.groupBy("category").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    months = moves.unionByName(gaps.select("category", "month", F.lit(0).cast("long").alias("matched"), F.lit(None).cast("double").alias("move")))
    months = months.groupBy("category", "month").agg(F.sum("matched").alias("matched"), F.max("move").alias("move"))
    upto = Window.partitionBy("category").orderBy("month")
    return months.select("category", "month", "matched", F.exp("move").alias("ratio"),
                         (100 * F.exp(F.sum(F.coalesce("move", F.lit(0.0))).over(upto))).alias("price_index"))
