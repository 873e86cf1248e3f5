"""The catalogue model over the append-only history: staging, status and latest rows.

Every per-product result here comes out of one hash aggregation keyed by
``product_id``. The aggregation is partial (map-side) before its shuffle, so a
product polled all day long contributes one pre-reduced row per input task
instead of all of its rows to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.time import recency_cutoff
from shelfcast.schema import ACTIVE, ACTIVITY_DAYS, OUT_OF_SALE, PRODUCT_COLUMNS


def stage_products(history: DataFrame) -> DataFrame:
    """History under the modelled names: ``id`` becomes ``product_id``; ``_synched`` is dropped."""
    return history.select(F.col("id").alias("product_id"), *PRODUCT_COLUMNS, "loaded_at")


def newest_row_key(loaded_at: Column, columns: list[str] = PRODUCT_COLUMNS) -> list[Column]:
    """Ordering key of "the newest row": newest ``loaded_at`` first, null ranking last, then
    the product columns, each larger value first and null last, so ties resolve the same way
    on every run and every partitioning."""
    return [loaded_at.isNotNull().alias("_has_time"), loaded_at.alias("_time"), *map(F.col, columns)]


def newest_rows(staged: DataFrame, upto: str = PRODUCT_COLUMNS[-1]) -> DataFrame:
    """Per product: the newest row's product columns up to ``upto``, and the newest non-null load time.

    One scan: ``max`` over a struct ordered by the newest-row key, which compares field by field
    with null below any value. Each task keeps one row per product before the shuffle. Columns
    after ``upto`` can't change the ones before it, so they are neither compared nor read.
    """
    columns = PRODUCT_COLUMNS[: PRODUCT_COLUMNS.index(upto) + 1]
    newest = F.max(F.struct(*newest_row_key(F.col("loaded_at"), columns))).alias("_newest")
    return staged.groupBy("product_id").agg(newest).select(
        "product_id", *[F.col(f"_newest.{c}").alias(c) for c in columns], F.col("_newest._time").alias("last_seen_date")
    )


def classify_status(last_seen: Column, as_of: str | dt.date | None, days: int = ACTIVITY_DAYS) -> Column:
    """``active`` when last seen at or after midnight ``days`` days before ``as_of``; else
    ``out_of_sale``, also when never seen with a time."""
    cutoff = recency_cutoff(as_of, days)
    return F.when(last_seen >= cutoff, F.lit(ACTIVE)).otherwise(F.lit(OUT_OF_SALE))


def product_status(
    staged: DataFrame, as_of: str | dt.date | None = None, days: int = ACTIVITY_DAYS, newest: DataFrame | None = None
) -> DataFrame:
    """One row per product: a title, the last-seen time and the sale status.

    The title is the newest row's title (the newest-row rule), a legal choice for
    "any one of its titles" that stays stable across runs. ``as_of`` None means today.
    ``newest`` reuses an already computed ``newest_rows`` result.
    """
    latest = newest if newest is not None else newest_rows(staged, "title")
    return latest.select(
        "product_id",
        "title",
        "last_seen_date",
        classify_status(F.col("last_seen_date"), as_of, days).alias("product_status"),
    )


def sale_status(staged: DataFrame, as_of: str | dt.date | None = None, days: int = ACTIVITY_DAYS) -> DataFrame:
    """One row per product: last-seen time and sale status, from one two-column aggregation.

    The same status as ``product_status`` without the title, for jobs that only
    need to know which products are on sale.
    """
    seen = staged.groupBy("product_id").agg(F.max("loaded_at").alias("last_seen_date"))
    return seen.withColumn("product_status", classify_status(F.col("last_seen_date"), as_of, days))


def latest_products(
    staged: DataFrame,
    status: DataFrame | None = None,
    as_of: str | dt.date | None = None,
    days: int = ACTIVITY_DAYS,
    newest: DataFrame | None = None,
) -> DataFrame:
    """The current catalogue: each product's newest row whole, with last-seen time and status.

    With a stored ``status`` relation, last-seen time and status come from it (the
    run's single status); otherwise they are derived in the same aggregation.
    ``newest`` reuses an already computed ``newest_rows`` result.
    """
    latest = newest if newest is not None else newest_rows(staged)
    if status is None:
        result = latest.withColumn("product_status", classify_status(F.col("last_seen_date"), as_of, days))
    else:
        result = latest.drop("last_seen_date").join(
            status.select("product_id", "last_seen_date", "product_status"), "product_id", "inner"
        )
    return result.select("product_id", *PRODUCT_COLUMNS, "last_seen_date", "product_status")


def lookup_latest(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Answer look-up requests with the product's latest row; unknown or null ids give no row."""
    return requests.select("request_id", "product_id").join(latest, "product_id", "inner").select(
        "request_id", "product_id", *PRODUCT_COLUMNS, "last_seen_date", "product_status"
    )


def newly_out_of_sale(
    staged: DataFrame, as_of: str | dt.date, previous: str | dt.date, days: int = ACTIVITY_DAYS
) -> DataFrame:
    """Products active at ``previous`` but not at ``as_of`` (later rows are never hidden)."""
    seen = staged.groupBy("product_id").agg(F.max("loaded_at").alias("last_seen_date"))
    was_active = F.col("last_seen_date") >= recency_cutoff(previous, days)
    is_active = F.col("last_seen_date") >= recency_cutoff(as_of, days)
    return seen.where(was_active & ~is_active).select("product_id", "last_seen_date")
