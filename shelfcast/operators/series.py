"""Daily price series: positive observations, daily means and the forecast input.

Daily means are computed from an exact decimal sum divided by the count, so
same-day prices such as 10.00, 10.00 and 10.01 give exactly 30.01 / 3.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.json_rules import code_list
from shelfcast.functions.time import to_day
from shelfcast.operators.catalogue import classify_status
from shelfcast.schema import ACTIVE, MIN_OBSERVATIONS


def positive_observations(staged: DataFrame) -> DataFrame:
    """One row per history row with a positive price: product, day and price (null day kept)."""
    return staged.where(F.col("price") > 0).select(
        "product_id", to_day(F.col("loaded_at")).alias("ds"), F.col("price").alias("y")
    )


def exact_mean(total, count):
    """An exact decimal sum over a count, as a double."""
    return total.cast("double") / count


def daily_totals(observations: DataFrame) -> DataFrame:
    """Per (product, day): number of observations and their exact price sum."""
    return observations.groupBy("product_id", "ds").agg(
        F.count("*").alias("observations"), F.sum("y").alias("_total")
    )


def daily_mean_prices(observations: DataFrame) -> DataFrame:
    """Per (product, non-null day): observations and their unweighted, unrounded mean price."""
    totals = daily_totals(observations.where(F.col("ds").isNotNull()))
    return totals.select("product_id", "ds", "observations", exact_mean(F.col("_total"), F.col("observations")).alias("y"))


def forecast_input(observations: DataFrame, status: DataFrame, min_rows: int = MIN_OBSERVATIONS) -> DataFrame:
    """Daily mean prices of active products with at least ``min_rows`` positive observations.

    The minimum counts observations (null days included), not days. The rows are
    first reduced to one per (product, day); the per-product total then runs over
    that bounded daily table, so no task ever holds a product's raw rows.
    """
    totals = daily_totals(observations)
    per_product = Window.partitionBy("product_id")
    counted = totals.withColumn("_rows", F.sum("observations").over(per_product))
    active = status.where(F.col("product_status") == ACTIVE).select("product_id")
    return (
        counted.where(F.col("_rows") >= min_rows)
        .join(active, "product_id", "left_semi")
        .select("product_id", "ds", exact_mean(F.col("_total"), F.col("observations")).alias("y"))
    )


def day_sums(staged: DataFrame) -> DataFrame:
    """Per product and day, all that the forecast input needs: positive prices (count and exact sum) and the last load.

    Sums of parts of a history add up to those of the whole, so they can be kept and only new rows read.
    """
    priced = F.col("price") > 0
    return staged.groupBy("product_id", to_day(F.col("loaded_at")).alias("ds")).agg(
        F.count_if(priced).alias("observations"), F.coalesce(F.sum(F.when(priced, F.col("price"))), F.lit(0)).alias("total"),
        F.max("loaded_at").alias("last_seen"))


def forecast_input_of_sums(sums: DataFrame, as_of: str | dt.date | None, min_rows: int = MIN_OBSERVATIONS) -> DataFrame:
    """The same rows as ``forecast_input``, from kept ``day_sums``."""
    per_product = Window.partitionBy("product_id")
    whole = sums.select("*", F.sum("observations").over(per_product).alias("_rows"), F.max("last_seen").over(per_product).alias("_seen"))
    eligible = (F.col("_rows") >= min_rows) & (classify_status(F.col("_seen"), as_of) == ACTIVE)
    return whole.where(eligible & (F.col("observations") > 0)).select("product_id", "ds", exact_mean(F.col("total"), F.col("observations")).alias("y"))


def observation_counts(observations: DataFrame, min_rows: int = MIN_OBSERVATIONS) -> DataFrame:
    """Per product with a positive price: observations, distinct non-null days, and eligibility."""
    per_day = observations.groupBy("product_id", "ds").agg(F.count("*").alias("n"))
    counts = per_day.groupBy("product_id").agg(
        F.sum("n").alias("observations"), F.count("ds").alias("days")
    )
    return counts.select(
        "product_id", "observations", "days", (F.col("observations") >= min_rows).alias("eligible")
    )


def thin_series(counts: DataFrame, status: DataFrame, min_days: int = MIN_OBSERVATIONS) -> DataFrame:
    """Active, eligible products whose observations cover fewer than ``min_days`` days."""
    active = status.where(F.col("product_status") == ACTIVE).select("product_id")
    return (
        counts.where(F.col("eligible") & (F.col("days") < min_days))
        .join(active, "product_id", "left_semi")
        .select("product_id", "observations", "days")
    )


def series_for_requests(requests: DataFrame, series: DataFrame) -> DataFrame:
    """The forecast-input series of each requested product; unknown or ineligible ids give none."""
    return (
        requests.select("request_id", "product_id")
        .join(series, "product_id", "inner")
        .select("request_id", "product_id", "ds", "y")
        .orderBy("request_id", "ds")
    )


def missing_forecast_reasons(requests: DataFrame, staged: DataFrame, as_of: str | dt.date, min_rows: int = MIN_OBSERVATIONS) -> DataFrame:
    """Requested products that can't be forecast, how often they were asked for, and all reasons."""
    asked = requests.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("requests"))
    priced = F.col("price") > 0
    days = staged.join(asked, "product_id", "left_semi").groupBy("product_id", to_day(F.col("loaded_at")).alias("ds")).agg(
        F.max("loaded_at").alias("seen"), F.count_if(priced).alias("priced"))
    products = days.groupBy("product_id").agg(
        F.max("seen").alias("seen"), F.sum("priced").alias("priced"), F.count_if((F.col("priced") > 0) & F.col("ds").isNotNull()).alias("days"))
    loaded = F.col("priced").isNotNull()
    reasons = code_list(
        (~loaded, "never_loaded"), (loaded & (classify_status(F.col("seen"), as_of) != ACTIVE), "out_of_sale"),
        (F.col("days") < 2, "too_few_days"), (F.col("priced") < min_rows, "too_few_prices"))
    return asked.join(products, "product_id", "left").select("product_id", "requests", reasons.alias("reasons")).where(F.size("reasons") > 0)


def category_trend_estimate(staged: DataFrame) -> DataFrame:
    """Each category's yearly relative price change, estimated from the history itself.

    Prices and days are both centred on the product's own mean, so products seen at different
    times don't mix with the trend. The slope of prices over days, as a share of the
    product's newest price, which is what the trend rates are relative to, comes from
    sums per category and is scaled to a year. Categories are compared exactly, as the trend rates are.
    """
    observations = staged.where(F.col("price") > 0).select(
        "product_id", "category", F.to_date("loaded_at").alias("ds"), F.col("price").alias("y")
    ).where(F.col("ds").isNotNull())
    daily = observations.groupBy("product_id", "category", "ds").agg(
        (F.sum("y").cast("double") / F.count("*")).alias("y")
    ).withColumn("day", F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double"))
    # Sums of squares and products about the product's own means, from one aggregation.
    per_product = daily.groupBy("product_id", "category").agg(
        F.count("*").alias("n"), F.regr_sxy("y", "day").alias("sxy"), F.regr_sxx("y", "day").alias("sxx"), F.max_by("y", "ds").alias("newest"))
    return per_product.groupBy("category").agg(
        F.count("*").alias("products"),
        F.sum("n").alias("product_days"),
        (F.sum(F.col("sxy") / F.col("newest")) / F.expr("nullif(sum(sxx), 0)") * 365.0).alias("annual_rate_estimate"),
    )
