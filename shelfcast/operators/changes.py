"""How prices and products change from load to load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.time import ntz_literal, recency_cutoff
from shelfcast.operators.catalogue import classify_status
from shelfcast.schema import ACTIVITY_DAYS, SNAPSHOT_COLUMNS

VERSION_TEXTS = ["title", "category", "description", "image"]


def with_neighbour(df: DataFrame, keys: list[str], time: str, values: list[str], name: str, later: bool = False) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the row before (or ``later``, after) in each key's order of ``time``.

    ``time`` must be unique within a key. A key may hold a large part of all rows, so rows are ordered
    within months, and only the last row of each month meets those of other months.
    """
    part = F.trunc(F.col(time).cast("date"), "month")

    def order(column: str) -> Column:
        return F.col(column).desc() if later else F.col(column).asc()

    rows = df.withColumn("_month", part).withColumn("_here", F.struct(*values))
    within = Window.partitionBy(*keys, "_month").orderBy(order(time))
    edge = (F.min_by if later else F.max_by)(F.struct(*values), F.col(time))
    months = rows.groupBy(*keys, "_month").agg(edge.alias("_edge"))
    before = months.select(*keys, "_month", F.lag("_edge").over(Window.partitionBy(*keys).orderBy(order("_month"))).alias("_before"))
    return (
        rows.withColumn(name, F.lag("_here").over(within)).join(before, [*keys, "_month"])
        .withColumn(name, F.coalesce(name, "_before")).drop("_month", "_here", "_before")
    )


def newest_of_load(history: DataFrame, columns: list[str]) -> DataFrame:
    """One row per product and load time: the row synced last, on a tie the greatest by ``columns``."""
    newest = F.max(F.struct("_synched", *columns)).alias("_row")
    timed = history.where(F.col("loaded_at").isNotNull()).groupBy(F.col("id").alias("product_id"), "loaded_at").agg(newest)
    return timed.select("product_id", "loaded_at", *[F.col(f"_row.{x}").alias(x) for x in columns])


def price_change_events(history: DataFrame) -> DataFrame:
    """Every load of a product whose price differs from that of its load before, with both prices and times."""
    loads = with_neighbour(newest_of_load(history, ["price"]), ["product_id"], "loaded_at", ["loaded_at", "price"], "_old")
    return loads.where(F.col("_old").isNotNull() & ~F.col("price").eqNullSafe(F.col("_old.price"))).select(
        "product_id", F.col("_old.loaded_at").alias("old_loaded_at"), F.col("loaded_at").alias("new_loaded_at"),
        F.col("_old.price").alias("old_price"), F.col("price").alias("new_price"))


def product_versions(history: DataFrame) -> DataFrame:
    """Runs of a product's loads with the same price and texts, each valid until the next one begins.

    A product's texts rarely change. They are numbered in ascending order, so that loads are compared by price and number,
    and the texts themselves travel only once for each product and each version.
    """
    history = history.where(F.col("loaded_at").isNotNull())
    # Hashing leaves out nulls, so it is told where they are.
    key = F.xxhash64(*VERSION_TEXTS, *[F.col(x).isNull() for x in VERSION_TEXTS])
    number = F.row_number().over(Window.partitionBy("id").orderBy(*VERSION_TEXTS))
    texts = history.select("id", *VERSION_TEXTS).distinct().select("*", key.alias("_key"), number.alias("_texts"))
    numbered = history.select("id", "loaded_at", "_synched", "price", key.alias("_key")).join(texts.select("id", "_key", "_texts"), ["id", "_key"])
    loads = newest_of_load(numbered, ["price", "_texts"]).withColumn("_state", F.struct("price", "_texts"))
    loads = with_neighbour(loads, ["product_id"], "loaded_at", ["_state"], "_old")
    first = loads.where(F.col("_old").isNull() | ~F.col("_state").eqNullSafe(F.col("_old._state")))
    first = with_neighbour(first.drop("_old", "_state"), ["product_id"], "loaded_at", ["loaded_at"], "_next", later=True)
    return first.join(texts.withColumnRenamed("id", "product_id"), ["product_id", "_texts"]).select(
        "product_id", "title", "price", "category", "description", "image",
        F.col("loaded_at").alias("valid_from"), F.col("_next.loaded_at").alias("valid_to"))


def deduplicated(history: DataFrame) -> DataFrame:
    """Each history row once: rows equal in all but the sync time become one, with the earliest sync.

    Few rows are copies. They are dealt by load first, so that no task collects all the rows that it reads.
    """
    return history.repartition("id", "loaded_at").groupBy(*SNAPSHOT_COLUMNS).agg(F.min("_synched").alias("_synched"))


def snapshot_changes(history: DataFrame, snapshot: DataFrame, as_of: str | dt.date, days: int = ACTIVITY_DAYS) -> DataFrame:
    """Products that a snapshot adds to those on sale, drops from them or reprices."""
    newest = history.where(F.col("loaded_at").isNotNull()).groupBy("id").agg(
        F.max(F.struct("loaded_at", "_synched", "price")).alias("_row"))
    on_sale = newest.where(F.col("_row.loaded_at") >= recency_cutoff(as_of, days)).select(
        F.col("id").alias("product_id"), F.col("_row.price").alias("old_price"), F.lit(True).alias("_old"))
    new = snapshot.select(F.col("id").alias("product_id"), F.col("price").alias("new_price"), F.lit(True).alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "dropped").when(
        ~F.col("old_price").eqNullSafe(F.col("new_price")), "repriced")
    return on_sale.join(new, "product_id", "full").select(
        "product_id", change.alias("change"), "old_price", "new_price").where(F.col("change").isNotNull())


def endpoint_gaps(decisions: DataFrame) -> DataFrame:
    """Per endpoint: accepted responses, the longest time between two of them, the last one, and the silence since.

    The silence lasts until the newest fetch of any endpoint, whatever became of it.
    """
    accepted = decisions.where("accepted").select("endpoint", "fetched_at").distinct()
    paired = with_neighbour(accepted, ["endpoint"], "fetched_at", ["fetched_at"], "_old")
    gaps = paired.groupBy("endpoint").agg(F.max(F.timestamp_diff("SECOND", F.col("_old.fetched_at"), F.col("fetched_at"))).alias("gap"))
    counts = decisions.groupBy("endpoint").agg(
        F.count_if("accepted").alias("accepted"), F.max(F.when(F.col("accepted"), F.col("fetched_at"))).alias("last_accepted_at"))
    newest = decisions.agg(F.max("fetched_at").alias("_newest"))
    # Two accepted responses at the same moment are a gap of no seconds.
    gap = F.coalesce("gap", F.when(F.col("accepted") > 1, F.lit(0)))
    return counts.join(gaps, "endpoint", "left").join(F.broadcast(newest)).select(
        "endpoint", "accepted", gap.cast("bigint").alias("longest_gap_seconds"), "last_accepted_at",
        F.timestamp_diff("SECOND", F.col("last_accepted_at"), F.col("_newest")).cast("bigint").alias("silent_seconds"))


def history_growth(decisions: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Per accepted response, in order of landing: the rows it appends, and all rows the history then has.

    ``existing_rows`` is one row with ``rows``, the size of the history before. Running totals are made
    within days, and added to those of the days before.
    """
    loads = decisions.where("accepted").select(
        "fetch_id", "landed_at", F.col("valid_records").alias("loaded"), F.col("landed_at").cast("date").alias("_day"))
    upto = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = loads.groupBy("_day").agg(F.sum("loaded").alias("n")).select("_day", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("_before"))
    within = F.sum("loaded").over(Window.partitionBy("_day").orderBy("landed_at", "fetch_id"))
    return loads.withColumn("_within", within).join(days, "_day").join(F.broadcast(existing_rows)).select(
        "fetch_id", "landed_at", "loaded", (F.col("rows") + F.col("_before") + F.col("_within")).cast("bigint").alias("total_rows"))


def sale_periods(history: DataFrame, days: int = ACTIVITY_DAYS) -> DataFrame:
    """Unbroken runs of days on which a product was on sale: its load days and the ``days`` days after each."""
    loaded = history.where(F.col("loaded_at").isNotNull()).select(
        F.col("id").alias("product_id"), F.col("loaded_at").cast("date").alias("day")).distinct()
    order = Window.partitionBy("product_id").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(order)) > days + 1, F.lit(True))
    runs = loaded.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(order))
    return runs.groupBy("product_id", "_run").agg(
        F.min("day").alias("active_from"), F.date_add(F.max("day"), days).alias("active_until"), F.count("*").alias("load_days")).drop("_run")


def in_loads(start: dt.datetime, end: dt.datetime) -> Column:
    """Whether a history row was loaded from ``start`` on and before ``end``; false without a load time."""
    return F.coalesce((F.col("loaded_at") >= ntz_literal(start)) & (F.col("loaded_at") < ntz_literal(end)), F.lit(False))


def withdrawal_effects(history: DataFrame, withdrawn: Column, as_of: str | dt.date, days: int = ACTIVITY_DAYS) -> DataFrame:
    """Per product with a ``withdrawn`` row: their number, and its last sighting and sale status with and without them."""
    products = history.groupBy(F.col("id").alias("product_id")).agg(
        F.count_if(withdrawn).alias("withdrawn"), F.count_if(~withdrawn).alias("_rest"), F.max("loaded_at").alias("last_seen_before"),
        F.max(F.when(~withdrawn, F.col("loaded_at"))).alias("last_seen_after"))
    return products.where(F.col("withdrawn") > 0).select(
        "product_id", "withdrawn", "last_seen_before", "last_seen_after", classify_status(F.col("last_seen_before"), as_of, days).alias("status_before"),
        F.when(F.col("_rest") > 0, classify_status(F.col("last_seen_after"), as_of, days)).alias("status_after"))
