"""Forecast jobs: fit each active product's daily price series and predict 30 days past its end.

The series is the forecast input of the catalogue model (active products with
enough positive-price observations, one row per day), as of the run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import catalogue, forecast, series
from shelfcast.plans.backfill import DEFAULT_RUN_TIME, DEFAULT_SEED, backfill_and_prepare
from shelfcast.plans.catalogue import DEFAULT_AS_OF, DEFAULT_PRODUCTS
from shelfcast.session import job_dir
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import write_version


def _forecast_input(spark: SparkSession, root: str, as_of) -> DataFrame:
    staged = catalogue.stage_products(read_table(spark, root, "product_history"))
    return series.forecast_input(series.positive_observations(staged), catalogue.sale_status(staged, as_of))


def _prices(forecasts: DataFrame) -> DataFrame:
    return forecasts.select("product_id", "date", "is_future", F.col("yhat").alias("forecasted_price"))


def price_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fitted price on every observed day and the 30 days after, for every active product."""
    return _prices(forecast.forecast(_forecast_input(spark, root, as_of), with_interval=False))


def kept_price_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """The price forecast from fits that are kept between runs: only products whose series changed are fitted."""
    target = job_dir(spark, "kept_price_forecast", root, work_dir)
    daily = write_version(spark, _forecast_input(spark, root, as_of), f"{target}/series")
    forecast.refresh_fits(daily, f"{target}/fits")
    return _prices(forecast.forecast_kept(daily, f"{target}/fits", with_interval=False))


def forecast_fit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fitted model parameters of every active product's series."""
    return forecast.fit_models(_forecast_input(spark, root, as_of))


def forecast_interval(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecast prices with their 80% prediction band."""
    forecasts = forecast.forecast(_forecast_input(spark, root, as_of), with_interval=True)
    return forecasts.select(
        "product_id", "date", "is_future", F.col("yhat").alias("forecasted_price"), "yhat_lower", "yhat_upper"
    )


def forecast_future(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Only the 30 future rows of each product's forecast."""
    forecasts = forecast.forecast(_forecast_input(spark, root, as_of), with_interval=False)
    return _prices(forecasts.where("is_future")).drop("is_future")


def forecast_lookup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 30-day forecast of each product named in a look-up request, one row per request and day.

    The series is narrowed to requested products before fitting, and each product
    is fitted once however often it is requested.
    """
    requests = read_table(spark, root, "lookup_requests").select("request_id", "product_id")
    wanted = _forecast_input(spark, root, as_of).join(
        requests.select("product_id").where(F.col("product_id").isNotNull()), "product_id", "left_semi"
    )
    future = _prices(forecast.forecast(wanted, with_interval=False).where("is_future")).drop("is_future")
    return requests.join(future, "product_id", "inner").select("request_id", "product_id", "date", "forecasted_price")


def forecast_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dates each product's forecast covers."""
    return forecast.forecast_dates(_forecast_input(spark, root, as_of))


def backfilled_price_forecast(
    spark: SparkSession, root: str, run_time: dt.datetime = DEFAULT_RUN_TIME, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Backfill a year from the snapshot, build its forecast input, and forecast every product."""
    series_input = backfill_and_prepare(spark, root, run_time=run_time, seed=seed)
    return _prices(forecast.forecast(series_input, with_interval=False))


FORECAST_DATES_SQL = """
WITH daily AS (
    SELECT id AS product_id, CAST(loaded_at AS DATE) AS ds, COUNT(*) AS n
    FROM product_history WHERE price > 0 GROUP BY id, CAST(loaded_at AS DATE)
), counted AS (SELECT *, SUM(n) OVER (PARTITION BY product_id) AS total FROM daily),
active AS (SELECT id AS product_id FROM product_history GROUP BY id
           HAVING MAX(loaded_at) >= TIMESTAMP '2025-12-01 00:00:00'),
series AS (SELECT product_id, ds FROM counted WHERE total >= 30 AND ds IS NOT NULL
           AND product_id IN (SELECT product_id FROM active)),
eligible AS (SELECT product_id, MAX(ds) AS last FROM series GROUP BY product_id HAVING COUNT(*) >= 2)
SELECT product_id, ds AS date, false AS is_future FROM series WHERE product_id IN (SELECT product_id FROM eligible)
UNION ALL
SELECT product_id, CAST(last + INTERVAL (k) DAY AS DATE) AS date, true AS is_future
FROM (SELECT product_id, last, UNNEST(range(1, 31)) AS k FROM eligible)
"""


def forecast_backtest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Held-out accuracy of the forecast: each active product's last 30 days predicted from the rest."""
    return forecast.backtest(_forecast_input(spark, root, as_of))


def unexpected_prices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each active product's newest daily price lies outside the band forecast from its earlier ones."""
    return forecast.unexpected_prices(_forecast_input(spark, root, as_of))


def forecast_products(
    spark: SparkSession, root: str, product_ids: tuple[int, ...] = DEFAULT_PRODUCTS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Forecast the named products; the view ``forecast_product_details`` shows what each of them is.

    Only the history of these products is read further. Products that are unknown, out of sale or too
    short to forecast give no rows.
    """
    staged = catalogue.stage_products(read_table(spark, root, "product_history")).where(F.col("product_id").isin(*product_ids))
    wanted = series.forecast_input(series.positive_observations(staged), catalogue.sale_status(staged, as_of))
    found = _prices(forecast.forecast(wanted, with_interval=False)).drop("is_future")
    eligible = forecast.forecast_dates(wanted).select("product_id").distinct()
    details = catalogue.latest_products(staged, as_of=as_of).join(eligible, "product_id", "left_semi")
    details.createOrReplaceTempView("forecast_product_details")
    return found
