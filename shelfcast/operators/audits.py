"""Data-quality audits and monitoring summaries over the history and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.time import seconds_between, to_day
from shelfcast.schema import PRODUCT_COLUMNS, SNAPSHOT_COLUMNS, STATUS_VALUES

LATE_SECONDS = 86_400


def null_counts(relation_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per checked column: relation, column and the number of null values (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column", "failures").select(
        F.lit(relation_name).alias("relation"), "column", F.col("failures").cast("bigint")
    )


def accepted_values(df: DataFrame, column: str, values=STATUS_VALUES) -> DataFrame:
    """Values of ``column`` outside ``values`` with how many rows carry each; nulls pass."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("failures"))


def _fingerprint(columns: list[str]) -> list:
    """Two independent hashes (64 and 32 bits) of the given columns, with nulls marked so that
    moving a null between columns changes the hash."""
    flags = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return [F.xxhash64(flags, *columns).alias("_h1"), F.hash(flags, *columns).alias("_h2")]


def duplicate_rows(history: DataFrame) -> DataFrame:
    """Sets of history rows equal in all columns but ``_synched`` (nulls equal), with copy counts.

    Rows are first counted by a 96-bit fingerprint of their content, which
    shuffles a few bytes per row instead of the row. Only rows whose fingerprint
    occurs twice or more are then grouped exactly on their full content, so hash
    collisions can add candidates but never change the result.
    """
    printed = history.select(*SNAPSHOT_COLUMNS, "_synched", *_fingerprint(SNAPSHOT_COLUMNS))
    repeated = printed.groupBy("_h1", "_h2").agg(F.count("*").alias("n")).where(F.col("n") >= 2).select("_h1", "_h2")
    candidates = printed.join(repeated, ["_h1", "_h2"], "left_semi")
    # Equal rows share a fingerprint, so grouping by it as well changes nothing but lets the
    # exact grouping reuse the join's partitioning when the join shuffles.
    keys = ["_h1", "_h2", *SNAPSHOT_COLUMNS]
    per_sync = candidates.groupBy(*keys, "_synched").agg(F.count("*").alias("n"))
    sets = per_sync.groupBy(*keys).agg(F.sum("n").alias("copies"), F.count("*").alias("syncs"))
    return sets.where(F.col("copies") >= 2).select(*SNAPSHOT_COLUMNS, "copies", "syncs")


def non_positive_prices(history: DataFrame) -> DataFrame:
    """Products with any zero or negative price: zero rows, negative rows and all rows."""
    per_product = history.groupBy(F.col("id").alias("product_id")).agg(
        F.count_if(F.col("price") == 0).alias("zero_rows"),
        F.count_if(F.col("price") < 0).alias("negative_rows"),
        F.count("*").alias("rows"),
    )
    return per_product.where((F.col("zero_rows") + F.col("negative_rows")) > 0)


def latest_ties(staged: DataFrame) -> DataFrame:
    """Products whose newest non-null load time has rows that disagree on product columns.

    The newest time per product comes from a small partial aggregation; only rows
    at that time go on to be compared. The join is keyed on (product, time), so
    even when it shuffles, a heavily polled product spreads over its many load
    times, and adaptive execution broadcasts the per-product side when it is small.
    """
    timed = staged.where(F.col("loaded_at").isNotNull())
    newest = timed.groupBy("product_id").agg(F.max("loaded_at").alias("loaded_at"))
    at_newest = timed.join(newest, ["product_id", "loaded_at"], "left_semi")
    variants = at_newest.groupBy("product_id", "loaded_at", *PRODUCT_COLUMNS).agg(F.count("*").alias("n"))
    per_time = variants.groupBy("product_id", "loaded_at").agg(F.sum("n").alias("rows"), F.count("*").alias("variants"))
    return per_time.where(F.col("variants") > 1)


def sync_lag_summary(history: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per load day: rows, rows synced more than ``late_seconds`` late, and the largest lag."""
    timed = history.where(F.col("loaded_at").isNotNull())
    lag = seconds_between(F.col("loaded_at"), F.col("_synched"))
    return (
        timed.select(to_day(F.col("loaded_at")).alias("ds"), lag.alias("lag"))
        .groupBy("ds")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("lag") > late_seconds).alias("late_rows"),
            F.max("lag").cast("bigint").alias("max_lag_seconds"),
        )
    )


def daily_catalogue_size(history: DataFrame) -> DataFrame:
    """Per load day: rows, distinct products and distinct loads."""
    timed = history.where(F.col("loaded_at").isNotNull()).select(to_day(F.col("loaded_at")).alias("ds"), "id", "loaded_at")
    # Each distinct count comes from its own pre-reduced table (partial aggregations only);
    # the two per-day results are small and joined on the day.
    per_product = timed.groupBy("ds", "id").agg(F.count("*").alias("n")).groupBy("ds").agg(
        F.sum("n").alias("rows"), F.count("*").alias("products")
    )
    per_load = timed.select("ds", "loaded_at").distinct().groupBy("ds").agg(F.count("*").alias("loads"))
    return per_product.join(per_load, "ds").select("ds", "rows", "products", "loads")


def category_daily_mean_price(history: DataFrame) -> DataFrame:
    """Per (category as stored, day): positive-price rows, distinct products and exact mean price."""
    counted = history.where((F.col("price") > 0) & F.col("loaded_at").isNotNull())
    # Reduced per (category, day, product) first: the product count is then a plain count,
    # and every step is a partial aggregation (no row expansion for a distinct count).
    per_product = counted.groupBy("category", to_day(F.col("loaded_at")).alias("ds"), "id").agg(
        F.count("*").alias("n"), F.sum("price").alias("_sum")
    )
    grouped = per_product.groupBy("category", "ds").agg(
        F.sum("n").alias("rows"), F.count("*").alias("products"), F.sum("_sum").alias("_total")
    )
    return grouped.select(
        "category", "ds", "rows", "products", (F.col("_total").cast("double") / F.col("rows")).alias("y")
    )


def category_status_summary(latest: DataFrame) -> DataFrame:
    """Per category of the latest rows: products, active and out-of-sale counts."""
    return latest.groupBy("category").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("product_status") == STATUS_VALUES[0]).alias("active"),
        F.count_if(F.col("product_status") == STATUS_VALUES[1]).alias("out_of_sale"),
    )
