"""Jobs that report or repair how the history changes: prices, versions, growth and gaps.

The ``*_SQL`` constants state the same results in plain SQL over tables registered under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import changes, prices
from shelfcast.plans.catalogue import DEFAULT_AS_OF, publish_catalogue
from shelfcast.plans.feed import decided_responses
from shelfcast.session import job_dir
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import write_version


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a product's price between consecutive loads."""
    return changes.price_change_events(read_table(spark, root, "product_history"))


def product_versions(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of every product, to read the catalogue as it stood at any moment."""
    return changes.product_versions(read_table(spark, root, "product_history"))


def deduplicated_history(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Write a copy of the history that holds every loaded row once. The history itself stays as it is."""
    return write_version(spark, changes.deduplicated(read_table(spark, root, "product_history")),
                         job_dir(spark, "deduplicated_history", root, work_dir))


def snapshot_changes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What the checked snapshot would add to, drop from or reprice in the catalogue on sale."""
    return changes.snapshot_changes(
        read_table(spark, root, "product_history"), read_table(spark, root, "catalog_snapshot"), as_of)


def _stored_decisions(spark: SparkSession, root: str, job: str, work_dir: str | None) -> DataFrame:
    """The decision on each response, stored, as the reports read it several times and splitting the bodies is what costs."""
    decisions = decided_responses(spark, root).select("fetch_id", "endpoint", "fetched_at", "landed_at", "valid_records", "accepted")
    return write_version(spark, decisions, job_dir(spark, job, root, work_dir))


def stale_feed_endpoints(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per endpoint, the longest gap between accepted responses and the silence since the last one."""
    return changes.endpoint_gaps(_stored_decisions(spark, root, "stale_feed_endpoints", work_dir))


def history_growth(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """After each accepted response: the rows it appended and the rows that the history then holds."""
    existing = read_table(spark, root, "product_history").agg(F.count("*").alias("rows"))
    return changes.history_growth(_stored_decisions(spark, root, "history_growth", work_dir), existing)


def sale_periods(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each product was on sale."""
    return changes.sale_periods(read_table(spark, root, "product_history"))


def price_cut_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each price cut goes below all prices of the 30 days before, or only below a briefly raised one."""
    return prices.price_cuts(read_table(spark, root, "product_history"))


def category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """A monthly price index per category that compares each product only with itself."""
    return prices.category_price_index(read_table(spark, root, "product_history"))


#: Loads that are withdrawn unless told otherwise: from the first time on, before the second.
FAULTY_FROM, FAULTY_TO = dt.datetime(2025, 12, 30), dt.datetime(2025, 12, 31)


def withdraw_loads(spark: SparkSession, root: str, from_time: dt.datetime = FAULTY_FROM, to_time: dt.datetime = FAULTY_TO,
                   as_of=DEFAULT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """Take the loads of a time span out of a copy of the history and rebuild the catalogue over the rest.

    The history itself stays as it is. The remaining and the withdrawn rows are stored side by side, so that these can be put
    back. Returns what the withdrawal does to each affected product.
    """
    history = read_table(spark, root, "product_history")
    withdrawn = changes.in_loads(from_time, to_time)
    target = job_dir(spark, "withdraw_loads", root, work_dir)
    write_version(spark, history.where(withdrawn), f"{target}/withdrawn")
    publish_catalogue(spark, write_version(spark, history.where(~withdrawn), f"{target}/history"), f"{target}/catalogue", as_of)
    return changes.withdrawal_effects(history, withdrawn, as_of)


def load_and_transform(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """The regular run: load the landed responses, then rebuild the catalogue over the old and new history."""
    from shelfcast.streaming import feed_ingest

    target = job_dir(spark, "load_and_transform", root, work_dir)
    feed_ingest.ingest_responses(read_table(spark, root, "feed_responses"), target)
    grown = read_table(spark, root, "product_history").unionByName(feed_ingest.read_history(spark, target))
    return publish_catalogue(spark, grown, f"{target}/catalogue", as_of)


PRICE_CHANGE_EVENTS_SQL = """
WITH loads AS (
    SELECT id, loaded_at, price FROM product_history WHERE loaded_at IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY id, loaded_at ORDER BY _synched DESC, price DESC) = 1),
pairs AS (
    SELECT id AS product_id, LAG(loaded_at) OVER w AS old_loaded_at, loaded_at AS new_loaded_at,
           LAG(price) OVER w AS old_price, price AS new_price
    FROM loads WINDOW w AS (PARTITION BY id ORDER BY loaded_at))
SELECT * FROM pairs WHERE old_loaded_at IS NOT NULL AND old_price <> new_price
"""

DEDUPLICATED_HISTORY_SQL = """
SELECT id, title, price, category, description, image, rating_rate, rating_count, loaded_at, MIN(_synched) AS _synched
FROM product_history GROUP BY ALL
"""

PRODUCT_VERSIONS_SQL = """
WITH loads AS (
    SELECT id, loaded_at, price, title, category, description, image FROM product_history WHERE loaded_at IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY id, loaded_at ORDER BY _synched DESC, price DESC, title DESC,
        category DESC NULLS LAST, description DESC NULLS LAST, image DESC NULLS LAST) = 1),
marked AS (
    SELECT *, LAG(loaded_at) OVER w IS NULL OR price <> LAG(price) OVER w OR title <> LAG(title) OVER w
        OR category IS DISTINCT FROM LAG(category) OVER w OR description IS DISTINCT FROM LAG(description) OVER w
        OR image IS DISTINCT FROM LAG(image) OVER w AS first
    FROM loads WINDOW w AS (PARTITION BY id ORDER BY loaded_at))
SELECT id AS product_id, title, price, category, description, image, loaded_at AS valid_from,
       LEAD(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS valid_to
FROM marked WHERE first
"""

SNAPSHOT_CHANGES_SQL = """
WITH old AS (
    SELECT id, price FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY loaded_at DESC, _synched DESC, price DESC) AS n
        FROM product_history WHERE loaded_at IS NOT NULL)
    WHERE n = 1 AND loaded_at >= TIMESTAMP '2025-12-01 00:00:00')
SELECT COALESCE(o.id, s.id) AS product_id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN s.id IS NULL THEN 'dropped' ELSE 'repriced' END AS change,
       o.price AS old_price, s.price AS new_price
FROM old o FULL JOIN catalog_snapshot s ON o.id = s.id
WHERE o.id IS NULL OR s.id IS NULL OR o.price <> s.price
"""

SALE_PERIODS_SQL = """
WITH days AS (SELECT DISTINCT id, CAST(loaded_at AS DATE) AS day FROM product_history WHERE loaded_at IS NOT NULL),
marked AS (SELECT *, CASE WHEN day - LAG(day) OVER w <= 31 THEN 0 ELSE 1 END AS begins FROM days WINDOW w AS (PARTITION BY id ORDER BY day)),
runs AS (SELECT *, SUM(begins) OVER (PARTITION BY id ORDER BY day) AS run FROM marked)
SELECT id AS product_id, MIN(day) AS active_from, CAST(MAX(day) + INTERVAL 30 DAY AS DATE) AS active_until, COUNT(*) AS load_days
FROM runs GROUP BY id, run
"""

PRICE_CUT_CHECK_SQL = """
WITH loads AS (
    SELECT id, loaded_at, price FROM product_history WHERE loaded_at IS NOT NULL AND price > 0
    QUALIFY ROW_NUMBER() OVER (PARTITION BY id, loaded_at ORDER BY _synched DESC, price DESC) = 1),
seen AS (
    SELECT id AS product_id, loaded_at AS cut_at, LAG(price) OVER w AS old_price, price AS new_price,
           LEAST(LAST_VALUE(price) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 30 DAY PRECEDING),
                 MIN(price) OVER (w RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS lowest_price
    FROM loads WINDOW w AS (PARTITION BY id ORDER BY loaded_at))
SELECT *, new_price < lowest_price AS genuine FROM seen WHERE new_price < old_price
"""

CATEGORY_PRICE_INDEX_SQL = """
WITH means AS (
    SELECT TRANSLATE(TRIM(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS category, id,
           CAST(DATE_TRUNC('month', loaded_at) AS DATE) AS month, CAST(SUM(price) AS DOUBLE) / COUNT(*) AS mean
    FROM product_history WHERE price > 0 AND loaded_at IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT a.category, a.month, COUNT(*) AS matched, AVG(LN(a.mean / b.mean)) AS move
    FROM means a JOIN means b ON a.category IS NOT DISTINCT FROM b.category AND a.id = b.id AND b.month + INTERVAL 1 MONTH = a.month
    GROUP BY ALL),
months AS (
    SELECT category, CAST(UNNEST(GENERATE_SERIES(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM means GROUP BY category)
SELECT m.category, m.month, COALESCE(v.matched, 0) AS matched, EXP(v.move) AS ratio,
       100 * EXP(SUM(COALESCE(v.move, 0)) OVER (PARTITION BY m.category ORDER BY m.month)) AS price_index
FROM months m LEFT JOIN moves v ON m.category IS NOT DISTINCT FROM v.category AND m.month = v.month
"""

WITHDRAW_LOADS_SQL = """
WITH marked AS (
    SELECT id, loaded_at, COALESCE(loaded_at >= TIMESTAMP '2025-12-30' AND loaded_at < TIMESTAMP '2025-12-31', false) AS gone FROM product_history),
products AS (
    SELECT id AS product_id, COUNT(*) FILTER (gone) AS withdrawn, COUNT(*) FILTER (NOT gone) AS rest,
           MAX(loaded_at) AS last_seen_before, MAX(loaded_at) FILTER (NOT gone) AS last_seen_after
    FROM marked GROUP BY id)
SELECT product_id, withdrawn, last_seen_before, last_seen_after,
       CASE WHEN last_seen_before >= TIMESTAMP '2025-12-01' THEN 'active' ELSE 'out_of_sale' END AS status_before,
       CASE WHEN rest = 0 THEN NULL WHEN last_seen_after >= TIMESTAMP '2025-12-01' THEN 'active' ELSE 'out_of_sale' END AS status_after
FROM products WHERE withdrawn > 0
"""
