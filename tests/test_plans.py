"""Physical-plan properties the jobs rely on to stay fast on large histories."""

from __future__ import annotations

import datetime as dt

from shelfcast.operators import backfill, catalogue, feed, forecast, series
from shelfcast.plans import catalogue as jobs
from shelfcast.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_status_aggregates_partially_before_shuffling(spark, sf001):
    staged = catalogue.stage_products(read_table(spark, sf001, "product_history"))
    plan = _plan(catalogue.product_status(staged, "2025-12-31"))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_newest_rows_scan_the_history_once(spark, sf001):
    """Also where no table is small enough to broadcast; and the status reads no descriptions."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        staged = catalogue.stage_products(read_table(spark, sf001, "product_history"))
        latest, status = (_plan(f(staged, as_of="2025-12-31")) for f in (catalogue.latest_products, catalogue.product_status))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for plan in (latest, status):
        assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 1 and "partial_max" in plan
    assert "description" not in status and "description" in latest


def test_series_never_windows_raw_rows(spark, sf001):
    staged = catalogue.stage_products(read_table(spark, sf001, "product_history"))
    out = series.forecast_input(series.positive_observations(staged), catalogue.sale_status(staged, "2025-12-31"))
    plan = _plan(out)
    assert "partial_sum" in plan and "partial_count" in plan
    window_input = plan[plan.index("Window"):]
    assert "HashAggregate" in window_input


def test_filters_and_columns_reach_the_scan(spark, sf001):
    staged = catalogue.stage_products(read_table(spark, sf001, "product_history"))
    plan = _plan(series.positive_observations(staged))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,0.00)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "description" not in scan and "title" not in scan


def test_backfill_expansion_does_not_shuffle(spark, sf001):
    snapshot = read_table(spark, sf001, "catalog_snapshot")
    rates = read_table(spark, sf001, "category_rates")
    plan = _plan(backfill.backfill(snapshot, rates, dt.datetime(2025, 12, 31, 8), seed=1))
    assert _exchanges(plan) == 0
    assert "BroadcastHashJoin" in plan


def test_repeated_rows_are_found_by_fingerprint_first(spark, sf001):
    plan = _plan(jobs.duplicate_history_rows(spark, sf001))
    assert "xxhash64" in plan and "LeftSemi" in plan


def test_response_decisions_reuse_the_deduplication_partitioning(spark, sf001):
    responses = feed.unique_responses(read_table(spark, sf001, "feed_responses"))
    records = feed.assess_records(responses)
    assert _exchanges(_plan(feed.batch_acceptance(feed.decide_responses(records)))) == 1
    cached = records.persist()
    try:
        cached.count()
        lines = [line.strip(" +-:") for line in _plan(feed.accepted_rows(cached, feed.decide_responses(cached))).splitlines()]
        partial = [i for i, line in enumerate(lines) if line.startswith("ObjectHashAggregate")][-1]
        scan = next(i for i in range(partial, len(lines)) if lines[i].startswith("InMemoryTableScan"))
        assert not any(line.startswith("Exchange") for line in lines[partial:scan])
    finally:
        cached.unpersist()
