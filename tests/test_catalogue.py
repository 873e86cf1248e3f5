"""Catalogue model: staging, status, latest rows, series and audits.

Each job is compared with an equivalent SQL statement run in DuckDB over the same tables,
on the regular tables and on the small copy with nulls and repeated rows; the
edge cases run on small histories built here.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import catalogue as cat
from shelfcast.operators import series
from shelfcast.plans import catalogue as jobs
from shelfcast.schema import HISTORY_SCHEMA

from .conftest import assert_same_rows

TABLES = ["product_history", "lookup_requests"]

CASES = [
    ("staged_products", jobs.staged_products, jobs.STAGED_PRODUCTS_SQL),
    ("product_status", jobs.product_status, jobs.PRODUCT_STATUS_SQL),
    ("latest_products", jobs.latest_products, jobs.LATEST_PRODUCTS_SQL),
    ("catalogue_refresh", jobs.catalogue_refresh, jobs.LATEST_PRODUCTS_SQL),
    ("product_lookup", jobs.product_lookup, jobs.PRODUCT_LOOKUP_SQL),
    ("newly_out_of_sale", jobs.newly_out_of_sale, jobs.NEWLY_OUT_OF_SALE_SQL),
    ("category_status_summary", jobs.category_status_summary, jobs.CATEGORY_STATUS_SUMMARY_SQL),
    ("positive_observations", jobs.positive_observations, jobs.POSITIVE_OBSERVATIONS_SQL),
    ("forecast_input", jobs.forecast_input, jobs.FORECAST_INPUT_SQL),
    ("observation_counts", jobs.observation_counts, jobs.OBSERVATION_COUNTS_SQL),
    ("daily_mean_prices", jobs.daily_mean_prices, jobs.DAILY_MEAN_PRICES_SQL),
    ("thin_series_products", jobs.thin_series_products, jobs.THIN_SERIES_PRODUCTS_SQL),
    ("series_lookup", jobs.series_lookup, jobs.SERIES_LOOKUP_SQL),
    ("missing_forecast_reasons", jobs.missing_forecast_reasons, jobs.MISSING_FORECAST_REASONS_SQL),
    ("history_null_audit", jobs.history_null_audit, jobs.HISTORY_NULL_AUDIT_SQL),
    ("status_value_audit", jobs.status_value_audit, jobs.STATUS_VALUE_AUDIT_SQL),
    ("duplicate_history_rows", jobs.duplicate_history_rows, jobs.DUPLICATE_HISTORY_ROWS_SQL),
    ("non_positive_prices", jobs.non_positive_prices, jobs.NON_POSITIVE_PRICES_SQL),
    ("latest_ties", jobs.latest_ties, jobs.LATEST_TIES_SQL),
    ("sync_lag_summary", jobs.sync_lag_summary, jobs.SYNC_LAG_SUMMARY_SQL),
    ("daily_catalogue_size", jobs.daily_catalogue_size, jobs.DAILY_CATALOGUE_SIZE_SQL),
    ("category_daily_mean_price", jobs.category_daily_mean_price, jobs.CATEGORY_DAILY_MEAN_PRICE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_equivalent_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), root, sql, TABLES)


def _history(spark, rows):
    """An invented small history; each row is (id, title, price, loaded_at), defaults for the rest."""
    full = [
        (pid, title, Decimal(str(price)) if price is not None else None, "c", "d", "i", None, None, ts,
         ts or dt.datetime(2024, 3, 1))
        for pid, title, price, ts in rows
    ]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


AS_OF = dt.date(2024, 2, 29)
CUTOFF = dt.datetime(2024, 1, 30)


def test_status_cutoff_is_inclusive_midnight(spark):
    h = _history(spark, [
        (1, "at cutoff", 5, CUTOFF),
        (2, "one second early", 5, CUTOFF - dt.timedelta(seconds=1)),
        (3, "never timed", 5, None),
        (4, "after as_of", 5, dt.datetime(2024, 3, 5)),
    ])
    got = {r.product_id: (r.product_status, r.last_seen_date) for r in cat.product_status(cat.stage_products(h), AS_OF).collect()}
    assert got[1] == ("active", CUTOFF)
    assert got[2][0] == "out_of_sale"
    assert got[3] == ("out_of_sale", None)
    assert got[4][0] == "active"


def test_latest_row_is_taken_whole_and_ties_resolve_deterministically(spark):
    t = dt.datetime(2024, 2, 20, 8)
    h = _history(spark, [(1, "old", 1, t - dt.timedelta(days=1)), (1, "b", 2, t), (1, "a", 3, t), (1, "late null", 9, None)])
    staged = cat.stage_products(h)
    once = cat.latest_products(staged, as_of=AS_OF).collect()
    again = cat.latest_products(staged.repartition(3), as_of=AS_OF).collect()
    assert len(once) == 1
    assert (once[0].title, once[0].price) == ("b", Decimal("2.00"))
    assert once == again


def test_out_of_sale_product_stays_in_latest_but_not_in_forecast_input(spark):
    early = CUTOFF - dt.timedelta(seconds=1)
    h = _history(spark, [(1, "p", 10, early - dt.timedelta(days=d)) for d in range(40)])
    staged = cat.stage_products(h)
    status = cat.product_status(staged, AS_OF)
    assert cat.latest_products(staged, status=status).count() == 1
    assert series.forecast_input(series.positive_observations(staged), status).count() == 0


def test_minimum_counts_positive_rows_not_days(spark):
    day = dt.datetime(2024, 2, 20, 8)
    short = [(1, "p", 10, day - dt.timedelta(days=d)) for d in range(29)] + [(1, "p", 0, day)]
    one_day = [(2, "q", 10, day + dt.timedelta(minutes=m)) for m in range(30)]
    staged = cat.stage_products(_history(spark, short + one_day))
    status = cat.product_status(staged, AS_OF)
    rows = series.forecast_input(series.positive_observations(staged), status).collect()
    assert [(r.product_id, r.ds) for r in rows] == [(2, day.date())]


def test_daily_mean_is_exact_and_unrounded(spark):
    day = dt.datetime(2024, 2, 20, 8)
    prices = [10.00, 10.00, 10.01] + [20] * 27
    rows = [(1, "p", p, day if i < 3 else day - dt.timedelta(days=i)) for i, p in enumerate(prices)]
    staged = cat.stage_products(_history(spark, rows))
    out = series.forecast_input(series.positive_observations(staged), cat.product_status(staged, AS_OF))
    y = out.where(F.col("ds") == day.date()).first().y
    assert y == 30.01 / 3


def test_null_load_times_form_one_null_day(spark):
    day = dt.datetime(2024, 2, 20, 8)
    rows = [(1, "p", 10, day - dt.timedelta(days=d)) for d in range(28)] + [(1, "p", 12, None), (1, "p", 14, None)]
    staged = cat.stage_products(_history(spark, rows))
    out = series.forecast_input(series.positive_observations(staged), cat.product_status(staged, AS_OF))
    nulls = out.where(F.col("ds").isNull()).collect()
    assert len(nulls) == 1 and nulls[0].y == 13.0


def test_history_by_load_day_keeps_every_row(spark, sf001, tmp_path):
    copy = jobs.history_by_load_day(spark, sf001, work_dir=str(tmp_path))
    history = spark.read.parquet(f"{sf001}/product_history.parquet")
    expected = history.withColumn("load_day", F.col("loaded_at").cast("date"))
    assert copy.count() == history.count()
    assert copy.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(copy.select(*expected.columns)).count() == 0
    again = jobs.history_by_load_day(spark, sf001, work_dir=str(tmp_path))
    assert again.count() == history.count()


def test_refresh_publishes_each_relation_in_its_form(spark, sf001, tmp_path):
    latest = jobs.catalogue_refresh(spark, sf001, work_dir=str(tmp_path))
    views = {t.name: t.tableType for t in spark.catalog.listTables() if t.isTemporary}
    assert {"staged_products", "product_status", "latest_products", "forecast_input"} <= set(views)
    stored = {p.name for p in (tmp_path / "catalogue").glob("*/*")}
    assert {"product_status", "latest_products"} <= stored
    assert "forecast_input" not in stored and "staged_products" not in stored
    assert latest.count() == spark.table("product_status").count()
    jobs.catalogue_refresh(spark, sf001, store_forecast_input=True, work_dir=str(tmp_path))
    assert "forecast_input" in {p.name for p in (tmp_path / "catalogue").glob("*/*")}
    assert spark.table("forecast_input").count() == jobs.forecast_input(spark, sf001).count()


def test_accepted_values_counts_bad_ones(spark):
    from shelfcast.operators import audits

    rows = [(x,) for x in ("active", "Active", "active ", "active ", None, "out_of_sale")]
    found = audits.accepted_values(spark.createDataFrame(rows, "product_status string"), "product_status").collect()
    assert {x.value: x.failures for x in found} == {"Active": 1, "active ": 2}
