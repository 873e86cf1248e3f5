"""Backfill jobs over the catalogue snapshot (``catalog_snapshot``) and trend rates (``category_rates``).

The backfilled history is written to the job's own target, never to a live
history; each run writes a complete new version that then replaces the previous
one for readers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import backfill, catalogue, series
from shelfcast.schema import SNAPSHOT_COLUMNS
from shelfcast.session import job_dir
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import write_version

# The stamp of the catalogue snapshot the demonstration backfill starts from.
DEFAULT_RUN_TIME = dt.datetime(2025, 12, 31, 8, 0, 0)
DEFAULT_SEED = 42


def category_rate_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot product with the annual trend rate of its exact category."""
    snapshot = read_table(spark, root, "catalog_snapshot")
    return backfill.with_rates(snapshot, read_table(spark, root, "category_rates")).select(
        "id", "category", "annual_rate"
    )


def expand_snapshot_days(spark: SparkSession, root: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Every snapshot product once per day of the year before ``run_time``."""
    snapshot = read_table(spark, root, "catalog_snapshot")
    return backfill.expand_days(snapshot, run_time).select(
        "id", F.col("days_ago").cast("int"), "loaded_at", F.col("price").alias("base_price")
    )


def rate_category_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot categories that miss a trend rate only by case or spacing."""
    return backfill.rate_category_mismatches(
        read_table(spark, root, "catalog_snapshot"), read_table(spark, root, "category_rates")
    )


def write_backfill(
    spark: SparkSession, root: str, run_time: dt.datetime, seed: int, work_dir: str | None, job: str
) -> DataFrame:
    """Backfill the snapshot and write the result as the job's history, unless the snapshot breaks a rule; returns it."""
    snapshot, check = backfill.check_while_read(read_table(spark, root, "catalog_snapshot"))
    rows = backfill.backfill(snapshot, read_table(spark, root, "category_rates"), run_time, seed)
    history = rows.withColumn("_synched", F.localtimestamp())
    return write_version(spark, history, job_dir(spark, job, root, work_dir), accept=check)


def backfill_history(
    spark: SparkSession,
    root: str,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    seed: int = DEFAULT_SEED,
    work_dir: str | None = None,
) -> DataFrame:
    """A year of back-dated daily prices per snapshot product, written to a separate history."""
    return write_backfill(spark, root, run_time, seed, work_dir, "backfill_history").select(*SNAPSHOT_COLUMNS)


def backfill_and_prepare(
    spark: SparkSession,
    root: str,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    seed: int = DEFAULT_SEED,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill a year from the snapshot, then the forecast input over that history (as of the run day)."""
    history = write_backfill(spark, root, run_time, seed, work_dir, "backfill_and_prepare")
    staged = catalogue.stage_products(history)
    status = catalogue.sale_status(staged, run_time.date())
    return series.forecast_input(series.positive_observations(staged), status)


CATEGORY_RATE_LOOKUP_SQL = """
SELECT s.id, s.category, COALESCE(r.annual_rate, 0.0) AS annual_rate
FROM catalog_snapshot s LEFT JOIN category_rates r ON s.category = r.category
"""

EXPAND_SNAPSHOT_DAYS_SQL = """
WITH expanded AS (SELECT id, price, UNNEST(range(365)) AS days_ago FROM catalog_snapshot)
SELECT id, CAST(days_ago AS INTEGER) AS days_ago,
       TIMESTAMP '2025-12-31 08:00:00' - days_ago * INTERVAL 1 DAY AS loaded_at, price AS base_price
FROM expanded
"""

RATE_CATEGORY_MISMATCHES_SQL = """
WITH c AS (SELECT category, COUNT(*) AS products FROM catalog_snapshot WHERE category IS NOT NULL GROUP BY category)
SELECT c.category, r.category AS matches, c.products FROM c JOIN category_rates r
  ON lower(regexp_replace(c.category, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(r.category, '^\\s+|\\s+$', '', 'g'))
WHERE c.category NOT IN (SELECT category FROM category_rates)
"""
