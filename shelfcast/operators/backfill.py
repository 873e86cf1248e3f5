"""Price backfill: expand a catalogue snapshot into a year of back-dated daily prices.

Each snapshot row becomes one row per day back, ``d = 0 … days-1``, loaded at the
run time minus ``d`` days (same time of day). The price follows the category's
annual trend backwards from the snapshot price: ``base × (1 − rate × d / 365 + e)``
rounded to cents, with ``e`` uniform in ±0.005, drawn independently per product
and day from a seeded hash, so retries and any partitioning give the same
prices. Day 0 is the base price exactly. The expansion is a generator inside
each task: only the snapshot itself is shuffled, to find repeated ids, never the expanded rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import drift_price, price_jitter
from shelfcast.functions.time import ntz_literal, shift_days
from shelfcast.schema import BACKFILL_DAYS, SNAPSHOT_COLUMNS

# Rate tables larger than this are joined with a shuffle instead of being broadcast.
BROADCAST_RATE_ROWS = 100_000
NOISE_WIDTH = 0.005


class SnapshotRejected(ValueError):
    """The snapshot breaks a batch rule (repeated id, or a required field is null)."""


def _rules(snapshot: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The snapshot with ``_copies``, the rows of each id, and counts of the rows that break a rule."""
    counted = snapshot.withColumn("_copies", F.count("id").over(Window.partitionBy("id")))
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("id", "title", "price")]
    return counted, [*nulls, F.count_if(F.col("_copies") > 1).alias("repeated_ids")]


def _judge(broken: dict[str, int]) -> None:
    if problems := {k: n for k, n in broken.items() if n}:
        raise SnapshotRejected(f"snapshot rejected, rows that break a rule: {problems}")


def check_snapshot(snapshot: DataFrame) -> None:
    """Reject the whole snapshot if an id repeats or id, title or price is null."""
    counted, rules = _rules(snapshot)
    _judge(counted.agg(*rules).first().asDict())


def check_while_read(snapshot: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """The same check without a scan of its own.

    Returns the snapshot, to be used in one job, and a function that raises an error after that job if a rule was broken.
    """
    counted, rules = _rules(snapshot)
    broken = Observation()
    return counted.observe(broken, *rules).drop("_copies"), lambda: _judge(broken.get)


def rates_table(rates: DataFrame) -> DataFrame:
    """The rate table, broadcast when its size is checked to be small."""
    if rates.limit(BROADCAST_RATE_ROWS + 1).count() <= BROADCAST_RATE_ROWS:
        return F.broadcast(rates)
    return rates


def with_rates(snapshot: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach ``annual_rate``: exact category match, else 0 (also for a null category)."""
    joined = snapshot.join(rates_table(rates.select("category", "annual_rate")), "category", "left")
    return joined.withColumn("annual_rate", F.coalesce(F.col("annual_rate"), F.lit(0.0)))


def expand_days(snapshot: DataFrame, run_time: dt.datetime, days: int = BACKFILL_DAYS) -> DataFrame:
    """Every snapshot row repeated for ``days_ago`` = 0 … days-1 with its back-dated load time."""
    expanded = snapshot.withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    return expanded.withColumn("loaded_at", shift_days(ntz_literal(run_time), F.col("days_ago")))


def backfill(
    snapshot: DataFrame, rates: DataFrame, run_time: dt.datetime, seed: int, days: int = BACKFILL_DAYS
) -> DataFrame:
    """The back-dated history rows (snapshot columns) of a checked snapshot."""
    rated = with_rates(snapshot, rates)
    expanded = expand_days(rated.withColumnRenamed("price", "base_price"), run_time, days)
    noise = price_jitter(seed, F.col("id"), F.col("days_ago"), NOISE_WIDTH)
    price = drift_price(F.col("base_price"), F.col("annual_rate"), F.col("days_ago"), noise)
    return expanded.withColumn("price", price).select(*SNAPSHOT_COLUMNS)


def rate_category_mismatches(snapshot: DataFrame, rates: DataFrame) -> DataFrame:
    """Snapshot categories that miss a rate only by case or surrounding white space."""

    def norm(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    counts = snapshot.where(F.col("category").isNotNull()).groupBy("category").agg(F.count("*").alias("products"))
    exact = counts.join(rates_table(rates.select("category")), "category", "left_anti")
    keyed_rates = rates_table(rates.select(F.col("category").alias("matches"), norm(F.col("category")).alias("_k")))
    return exact.join(keyed_rates, norm(exact["category"]) == keyed_rates["_k"], "inner").select(
        "category", "matches", "products"
    )


