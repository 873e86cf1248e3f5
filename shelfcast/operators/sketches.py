"""Approximate summaries that stay cheap at any history size.

Each is a single partial aggregation whose per-group state is a fixed-size
sketch (HyperLogLog++ or a quantile summary), never the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.time import to_day

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Shares above which a product is reported as a heavy hitter: halfway between the
# share every report must include (1%) and the share no report may include (0.5%).
HEAVY_HITTER_SHARE = 0.0075


def approx_daily_distinct_products(history: DataFrame) -> DataFrame:
    """Per load day: estimated distinct products and exact rows."""
    timed = history.where(F.col("loaded_at").isNotNull())
    return timed.groupBy(to_day(F.col("loaded_at")).alias("ds")).agg(
        F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("products_estimate"),
        F.count("*").alias("rows"),
    )


def approx_daily_median_price(observations: DataFrame) -> DataFrame:
    """Per (product, non-null day) of positive prices: exact count and an approximate median."""
    dated = observations.where(F.col("ds").isNotNull())
    return dated.groupBy("product_id", "ds").agg(
        F.count("*").alias("observations"),
        F.percentile_approx("y", 0.5, QUANTILE_ACCURACY).alias("median_estimate"),
    )


def approx_category_price_quantiles(latest: DataFrame) -> DataFrame:
    """Per category of the latest rows: product count and approximate price quartiles."""
    quartiles = F.percentile_approx("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), QUANTILE_ACCURACY)
    grouped = latest.groupBy("category").agg(F.count("*").alias("products"), quartiles.alias("q"))
    return grouped.select(
        "category", "products", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def heavy_hitter_products(history: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all history rows, with their share of rows.

    Per-product counts come from one partial aggregation; the total is a scalar
    subquery over the same scan, so no row is ever gathered in one place.
    """
    total = history.select(F.count("*")).scalar()
    counts = history.groupBy(F.col("id").alias("product_id")).agg(F.count("*").alias("n"))
    shares = counts.select("product_id", (F.col("n") / total).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= share)
