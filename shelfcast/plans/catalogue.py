"""Catalogue jobs over the product history: staging, status, latest rows, series and audits.

Each job reads ``product_history`` (and ``lookup_requests`` where it answers
requests) from ``root``. Dates are parameters; the defaults pin the run date so a
rerun over the same history reproduces the same tables. The ``*_SQL`` constants
state the same results in plain SQL over tables registered under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import audits, catalogue, series, sketches
from shelfcast.session import job_dir
from shelfcast.sources import clustered
from shelfcast.sources.tables import Warehouse, read_table

# The run date the scheduled catalogue jobs report at unless told otherwise.
DEFAULT_AS_OF = dt.date(2025, 12, 31)
# The earlier date against which dropped products are compared.
DEFAULT_PREVIOUS = dt.date(2025, 11, 30)
# The product that is polled most.
DEFAULT_PRODUCTS = (4_700_021,)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.stage_products(read_table(spark, root, "product_history"))


def _requested(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The look-up requests, and the staged history of the products that they name."""
    requests = read_table(spark, root, "lookup_requests")
    return requests, _staged(spark, root).join(requests.select("product_id"), "product_id", "left_semi")


def _warehouse(spark: SparkSession, root: str, work_dir: str | None) -> Warehouse:
    return Warehouse(spark, job_dir(spark, "catalogue", root, work_dir))


def staged_products(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The history under the modelled names, published as a view recomputed on each read."""
    return _warehouse(spark, root, work_dir).view("staged_products", _staged(spark, root))


def product_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """Every product's last-seen time and sale status, stored as a fully rebuilt table."""
    status = catalogue.product_status(_staged(spark, root), as_of)
    return _warehouse(spark, root, work_dir).store("product_status", status)


def latest_products(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """The current catalogue, stored as a fully rebuilt table; returned ordered by product."""
    latest = catalogue.latest_products(_staged(spark, root), as_of=as_of)
    return _warehouse(spark, root, work_dir).store("latest_products", latest).orderBy("product_id")


def catalogue_refresh(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_forecast_input: bool = False, work_dir: str | None = None
) -> DataFrame:
    """The scheduled transform run, in dependency order.

    Staging is a view; status is stored once and is the one status both latest
    products and the forecast input read; latest products is stored; the forecast
    input is a view unless ``store_forecast_input``. Returns the latest products.
    """
    return publish_catalogue(spark, read_table(spark, root, "product_history"), job_dir(spark, "catalogue", root, work_dir), as_of,
                             store_forecast_input)


def publish_catalogue(spark: SparkSession, history: DataFrame, target: str, as_of, store_forecast_input: bool = False) -> DataFrame:
    """Publish staging, status, latest products and forecast input of a history below ``target``; returns the latest products."""
    wh = Warehouse(spark, target)
    staged = wh.view("staged_products", catalogue.stage_products(history))
    # One pass over the history gives each product's newest row; status and latest both read it.
    newest = catalogue.newest_rows(staged).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status = wh.store("product_status", catalogue.product_status(staged, as_of, newest=newest))
        latest = wh.store("latest_products", catalogue.latest_products(staged, status=status, newest=newest))
    finally:
        newest.unpersist()
    daily = series.forecast_input(series.positive_observations(staged), status)
    if store_forecast_input:
        wh.store("forecast_input", daily)
    else:
        wh.view("forecast_input", daily)
    return latest.orderBy("product_id")


def product_lookup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Answer each look-up request with the product's latest row and status."""
    requests, staged = _requested(spark, root)
    return catalogue.lookup_latest(requests, catalogue.latest_products(staged, as_of=as_of))


def newly_out_of_sale(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, previous=DEFAULT_PREVIOUS) -> DataFrame:
    """Products active at ``previous`` but out of sale at ``as_of``."""
    return catalogue.newly_out_of_sale(_staged(spark, root), as_of, previous)


def category_status_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active and out-of-sale counts per category of the latest rows."""
    latest = catalogue.newest_rows(_staged(spark, root), "category")
    return audits.category_status_summary(
        latest.withColumn("product_status", catalogue.classify_status(F.col("last_seen_date"), as_of)))


def positive_observations(spark: SparkSession, root: str) -> DataFrame:
    """Price observations: product, day and price, positive prices only."""
    return series.positive_observations(_staged(spark, root))


def forecast_input(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: bool = False, work_dir: str | None = None
) -> DataFrame:
    """Daily mean prices of active products with enough history; a view unless ``store``."""
    staged = _staged(spark, root)
    daily = series.forecast_input(series.positive_observations(staged), catalogue.sale_status(staged, as_of))
    wh = _warehouse(spark, root, work_dir)
    published = wh.store("forecast_input", daily) if store else wh.view("forecast_input", daily)
    return published.orderBy("product_id", "ds")


def observation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each product's positive-price observations and days, and whether it can be forecast."""
    return series.observation_counts(series.positive_observations(_staged(spark, root)))


def daily_mean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every product's daily mean price over the whole history, without filters."""
    return series.daily_mean_prices(series.positive_observations(_staged(spark, root)))


def thin_series_products(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecastable products whose observations cover fewer than 30 days."""
    staged = _staged(spark, root)
    counts = series.observation_counts(series.positive_observations(staged))
    return series.thin_series(counts, catalogue.sale_status(staged, as_of))


def series_lookup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The forecast-input series of each requested product, by request and day."""
    requests, staged = _requested(spark, root)
    daily = series.forecast_input(series.positive_observations(staged), catalogue.sale_status(staged, as_of))
    return series.series_for_requests(requests, daily)


def missing_forecast_reasons(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Why requested products get no forecast: never loaded, out of sale or too little history."""
    return series.missing_forecast_reasons(*_requested(spark, root), as_of)


def history_null_audit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Null counts of the history's required columns and of the status table's key columns."""
    history = read_table(spark, root, "product_history")
    status = catalogue.product_status(catalogue.stage_products(history), as_of)
    return audits.null_counts("product_history", history, ["id", "title", "price", "loaded_at"]).unionByName(
        audits.null_counts("product_status", status, ["product_id", "title", "product_status"])
    )


def status_value_audit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status values other than active and out_of_sale, with the number of products carrying each."""
    return audits.accepted_values(catalogue.sale_status(_staged(spark, root), as_of), "product_status")


def duplicate_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """History rows appended more than once, ignoring the sync time."""
    return audits.duplicate_rows(read_table(spark, root, "product_history"))


def non_positive_prices(spark: SparkSession, root: str) -> DataFrame:
    """Products with zero or negative prices, and how often."""
    return audits.non_positive_prices(read_table(spark, root, "product_history"))


def latest_ties(spark: SparkSession, root: str) -> DataFrame:
    """Products whose newest load has several disagreeing rows."""
    return audits.latest_ties(_staged(spark, root))


def sync_lag_summary(spark: SparkSession, root: str) -> DataFrame:
    """How late rows were appended after their load time, per load day."""
    return audits.sync_lag_summary(read_table(spark, root, "product_history"))


def daily_catalogue_size(spark: SparkSession, root: str) -> DataFrame:
    """Products, rows and loads per load day."""
    return audits.daily_catalogue_size(read_table(spark, root, "product_history"))


def category_daily_mean_price(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean price and products seen per category."""
    return audits.category_daily_mean_price(read_table(spark, root, "product_history"))


def approx_daily_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products per load day, with exact rows."""
    return sketches.approx_daily_distinct_products(read_table(spark, root, "product_history"))


def approx_daily_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median price per product and day."""
    return sketches.approx_daily_median_price(series.positive_observations(_staged(spark, root)))


def approx_category_price_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate price quartiles per category of the latest catalogue."""
    return sketches.approx_category_price_quantiles(catalogue.newest_rows(_staged(spark, root), "category"))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding a large share of the history's rows."""
    return sketches.heavy_hitter_products(read_table(spark, root, "product_history"))


def history_by_load_day(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Rewrite the history into a copy partitioned by load day and read it back.

    Each run writes a new complete version next to the earlier ones and reads the
    newest version that finished; a reader never sees a half-written copy. Null
    load days land in their own partition. Rows are rebalanced by load day before
    the write, so each day is written by as few tasks as its size needs (adaptive
    execution splits a heavy day and merges light ones) rather than by every input
    task.
    """
    from shelfcast.sources.versioned import write_version

    history = read_table(spark, root, "product_history")
    copy = history.withColumn("load_day", F.col("loaded_at").cast("date")).hint("rebalance", "load_day")
    base = job_dir(spark, "history_by_load_day", root, work_dir)
    return write_version(spark, copy, base, partition_by=["load_day"])


# The newest-row rule in SQL (newest load time, then larger product columns, nulls last).
_NEWEST_ROW_SQL = """
    SELECT id AS product_id, title, price, category, description, image, rating_rate, rating_count,
           MAX(loaded_at) OVER (PARTITION BY id) AS last_seen_date,
           ROW_NUMBER() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, title DESC NULLS LAST,
               price DESC NULLS LAST, category DESC NULLS LAST, description DESC NULLS LAST,
               image DESC NULLS LAST, rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST) AS rn
    FROM product_history
"""

PRODUCT_STATUS_SQL = f"""
SELECT product_id, title, last_seen_date,
       CASE WHEN last_seen_date >= TIMESTAMP '2025-12-01 00:00:00' THEN 'active' ELSE 'out_of_sale' END AS product_status
FROM ({_NEWEST_ROW_SQL}) WHERE rn = 1
"""

LATEST_PRODUCTS_SQL = f"""
SELECT product_id, title, price, category, description, image, rating_rate, rating_count, last_seen_date,
       CASE WHEN last_seen_date >= TIMESTAMP '2025-12-01 00:00:00' THEN 'active' ELSE 'out_of_sale' END AS product_status
FROM ({_NEWEST_ROW_SQL}) WHERE rn = 1
ORDER BY product_id
"""

STAGED_PRODUCTS_SQL = """
SELECT id AS product_id, title, price, category, description, image, rating_rate, rating_count, loaded_at
FROM product_history
"""

MISSING_FORECAST_REASONS_SQL = """
WITH asked AS (SELECT product_id, COUNT(*) AS requests FROM lookup_requests WHERE product_id IS NOT NULL GROUP BY product_id),
products AS (
    SELECT id, MAX(loaded_at) AS seen, COUNT(*) FILTER (price > 0) AS priced, COUNT(DISTINCT CAST(loaded_at AS DATE)) FILTER (price > 0) AS days
    FROM product_history GROUP BY id),
reasoned AS (
    SELECT product_id, requests, CASE WHEN id IS NULL THEN ['never_loaded'] ELSE LIST_FILTER([
        CASE WHEN seen >= TIMESTAMP '2025-12-01' THEN NULL ELSE 'out_of_sale' END,
        CASE WHEN days < 2 THEN 'too_few_days' END, CASE WHEN priced < 30 THEN 'too_few_prices' END], LAMBDA x: x IS NOT NULL) END AS reasons
    FROM asked LEFT JOIN products ON id = product_id)
SELECT * FROM reasoned WHERE LEN(reasons) > 0
"""

PRODUCT_LOOKUP_SQL = f"""
SELECT r.request_id, l.* FROM lookup_requests r JOIN ({LATEST_PRODUCTS_SQL}) l ON r.product_id = l.product_id
"""

NEWLY_OUT_OF_SALE_SQL = """
SELECT id AS product_id, MAX(loaded_at) AS last_seen_date FROM product_history GROUP BY id
HAVING MAX(loaded_at) >= TIMESTAMP '2025-10-31 00:00:00' AND MAX(loaded_at) < TIMESTAMP '2025-12-01 00:00:00'
"""

CATEGORY_STATUS_SUMMARY_SQL = f"""
SELECT category, COUNT(*) AS products, COUNT(*) FILTER (WHERE product_status = 'active') AS active,
       COUNT(*) FILTER (WHERE product_status = 'out_of_sale') AS out_of_sale
FROM ({LATEST_PRODUCTS_SQL}) GROUP BY category
"""

POSITIVE_OBSERVATIONS_SQL = """
SELECT id AS product_id, CAST(loaded_at AS DATE) AS ds, price AS y FROM product_history WHERE price > 0
"""

FORECAST_INPUT_SQL = """
WITH daily AS (
    SELECT id AS product_id, CAST(loaded_at AS DATE) AS ds, SUM(price)::DOUBLE / COUNT(*) AS y, COUNT(*) AS n
    FROM product_history WHERE price > 0 GROUP BY id, CAST(loaded_at AS DATE)
), counted AS (SELECT *, SUM(n) OVER (PARTITION BY product_id) AS total FROM daily),
active AS (SELECT id AS product_id FROM product_history GROUP BY id
           HAVING MAX(loaded_at) >= TIMESTAMP '2025-12-01 00:00:00')
SELECT product_id, ds, y FROM counted WHERE total >= 30 AND product_id IN (SELECT product_id FROM active)
ORDER BY product_id, ds
"""

OBSERVATION_COUNTS_SQL = """
SELECT id AS product_id, COUNT(*) AS observations, COUNT(DISTINCT CAST(loaded_at AS DATE)) AS days,
       COUNT(*) >= 30 AS eligible
FROM product_history WHERE price > 0 GROUP BY id
"""

DAILY_MEAN_PRICES_SQL = """
SELECT id AS product_id, CAST(loaded_at AS DATE) AS ds, COUNT(*) AS observations, SUM(price)::DOUBLE / COUNT(*) AS y
FROM product_history WHERE price > 0 AND loaded_at IS NOT NULL GROUP BY id, CAST(loaded_at AS DATE)
"""

THIN_SERIES_PRODUCTS_SQL = f"""
SELECT c.product_id, c.observations, c.days FROM ({OBSERVATION_COUNTS_SQL}) c
WHERE c.eligible AND c.days < 30 AND c.product_id IN (
    SELECT id FROM product_history GROUP BY id HAVING MAX(loaded_at) >= TIMESTAMP '2025-12-01 00:00:00')
"""

SERIES_LOOKUP_SQL = f"""
SELECT r.request_id, f.product_id, f.ds, f.y FROM lookup_requests r JOIN ({FORECAST_INPUT_SQL}) f
ON r.product_id = f.product_id ORDER BY r.request_id, f.ds
"""

HISTORY_NULL_AUDIT_SQL = f"""
SELECT 'product_history' AS relation, 'id' AS "column", COUNT(*) FILTER (WHERE id IS NULL) AS failures FROM product_history
UNION ALL SELECT 'product_history', 'title', COUNT(*) FILTER (WHERE title IS NULL) FROM product_history
UNION ALL SELECT 'product_history', 'price', COUNT(*) FILTER (WHERE price IS NULL) FROM product_history
UNION ALL SELECT 'product_history', 'loaded_at', COUNT(*) FILTER (WHERE loaded_at IS NULL) FROM product_history
UNION ALL SELECT 'product_status', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM ({PRODUCT_STATUS_SQL})
UNION ALL SELECT 'product_status', 'title', COUNT(*) FILTER (WHERE title IS NULL) FROM ({PRODUCT_STATUS_SQL})
UNION ALL SELECT 'product_status', 'product_status', COUNT(*) FILTER (WHERE product_status IS NULL) FROM ({PRODUCT_STATUS_SQL})
"""

STATUS_VALUE_AUDIT_SQL = f"""
SELECT product_status AS value, COUNT(*) AS failures FROM ({PRODUCT_STATUS_SQL})
WHERE product_status IS NOT NULL AND product_status NOT IN ('active', 'out_of_sale') GROUP BY product_status
"""

DUPLICATE_HISTORY_ROWS_SQL = """
SELECT id, title, price, category, description, image, rating_rate, rating_count, loaded_at,
       COUNT(*) AS copies, COUNT(DISTINCT _synched) AS syncs
FROM product_history GROUP BY ALL HAVING COUNT(*) >= 2
"""

NON_POSITIVE_PRICES_SQL = """
SELECT id AS product_id, COUNT(*) FILTER (WHERE price = 0) AS zero_rows, COUNT(*) FILTER (WHERE price < 0) AS negative_rows,
       COUNT(*) AS rows
FROM product_history GROUP BY id HAVING COUNT(*) FILTER (WHERE price <= 0) > 0
"""

LATEST_TIES_SQL = """
WITH newest AS (SELECT id, MAX(loaded_at) AS t FROM product_history GROUP BY id),
tied AS (SELECT h.* FROM product_history h JOIN newest n ON h.id = n.id AND h.loaded_at = n.t)
SELECT id AS product_id, loaded_at, COUNT(*) AS rows,
       COUNT(DISTINCT (title, price, category, description, image, rating_rate, rating_count)) AS variants
FROM tied GROUP BY id, loaded_at
HAVING COUNT(DISTINCT (title, price, category, description, image, rating_rate, rating_count)) > 1
"""

SYNC_LAG_SUMMARY_SQL = """
SELECT CAST(loaded_at AS DATE) AS ds, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date_diff('second', loaded_at, _synched) > 86400) AS late_rows,
       MAX(date_diff('second', loaded_at, _synched)) AS max_lag_seconds
FROM product_history WHERE loaded_at IS NOT NULL GROUP BY 1
"""

DAILY_CATALOGUE_SIZE_SQL = """
SELECT CAST(loaded_at AS DATE) AS ds, COUNT(*) AS rows, COUNT(DISTINCT id) AS products, COUNT(DISTINCT loaded_at) AS loads
FROM product_history WHERE loaded_at IS NOT NULL GROUP BY 1
"""

CATEGORY_DAILY_MEAN_PRICE_SQL = """
SELECT category, CAST(loaded_at AS DATE) AS ds, COUNT(*) AS rows, COUNT(DISTINCT id) AS products,
       SUM(price)::DOUBLE / COUNT(*) AS y
FROM product_history WHERE price > 0 AND loaded_at IS NOT NULL GROUP BY 1, 2
"""


def stream_daily_mean_prices(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Daily mean prices kept current by a stream over the history, drained and read back."""
    from shelfcast.streaming import catalogue_streams as cs

    target = job_dir(spark, "stream_daily_mean_prices", root, work_dir)
    cs.daily_mean_prices(spark, f"{root}/product_history.parquet", target)
    return cs.stored(spark, target, cs.DAILY_MEAN_SCHEMA)


def stream_forecast_input(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """The forecast input from daily sums that a stream over the history keeps, so a new load costs only its own rows."""
    from shelfcast.streaming import catalogue_streams as cs

    target = job_dir(spark, "stream_forecast_input", root, work_dir)
    cs.day_sums(spark, f"{root}/product_history.parquet", target)
    return series.forecast_input_of_sums(cs.stored(spark, target, cs.DAY_SUMS_SCHEMA), as_of).orderBy("product_id", "ds")


def product_price_history(
    spark: SparkSession, root: str, product_ids: tuple[int, ...] = DEFAULT_PRODUCTS, work_dir: str | None = None
) -> DataFrame:
    """All loaded prices of a few products, read from a copy of the history that is clustered by product.

    The copy takes in what was synched since its last batch, then only the parts that can hold the products are read.
    """
    target = job_dir(spark, "history_by_product", root, work_dir)
    clustered.add_new_rows(read_table(spark, root, "product_history"), target)
    rows = clustered.rows_of(spark, target, product_ids)
    return rows.select(F.col("id").alias("product_id"), "loaded_at", "title", "price").orderBy("product_id", "loaded_at", "price", "title")


PRODUCT_PRICE_HISTORY_SQL = """
SELECT id AS product_id, loaded_at, title, price FROM product_history WHERE id = 4700021 ORDER BY ALL
"""


def stream_product_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """Product status kept current by a stream over the history, drained and read back."""
    from shelfcast.streaming import catalogue_streams as cs

    target = job_dir(spark, "stream_product_status", root, work_dir)
    cs.product_status(spark, f"{root}/product_history.parquet", target)
    return cs.with_status(cs.stored(spark, target, cs.STATUS_SCHEMA), as_of)


def stream_latest_upsert(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """The latest-products table kept current by upserts from a stream over the history."""
    from shelfcast.streaming import catalogue_streams as cs

    target = job_dir(spark, "stream_latest_upsert", root, work_dir)
    cs.latest_products(spark, f"{root}/product_history.parquet", target)
    return cs.with_status(cs.stored(spark, target, cs.LATEST_SCHEMA), as_of)


def category_trend_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Each category's yearly relative price change as the history shows it, to check the trend rates."""
    return series.category_trend_estimate(_staged(spark, root))
