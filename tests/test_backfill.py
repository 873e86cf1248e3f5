"""Price backfill: rates by exact category, day expansion, drift bounds and repeatability."""

from __future__ import annotations

import decimal
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.numbers import drift_price
from shelfcast.operators import backfill
from shelfcast.plans import backfill as jobs
from shelfcast.schema import SNAPSHOT_SCHEMA
from shelfcast.session import job_dir
from shelfcast.sources.versioned import read_current

from .conftest import assert_same_rows

RUN = dt.datetime(2025, 12, 31, 8, 0, 0)


def _snapshot(spark, rows):
    full = [(i, f"p{i}", Decimal(p), c, "d", "img", None, None, RUN) for i, p, c in rows]
    return spark.createDataFrame(full, SNAPSHOT_SCHEMA)


def _rates(spark):
    return spark.createDataFrame([("electronics", -0.1), ("jewelry", 0.2)], "category string, annual_rate double")


def test_drift_without_noise(spark):
    df = spark.createDataFrame([(Decimal("100.00"), -0.1), (Decimal("100.00"), 0.2), (Decimal("100.00"), 0.0)],
                               "base decimal(10,2), rate double")
    out = df.select(drift_price(F.col("base"), F.col("rate"), F.lit(73), F.lit(0.0)).alias("p")).collect()
    assert [r.p for r in out] == [Decimal("102.00"), Decimal("96.00"), Decimal("100.00")]


def test_backfill_prices_within_bounds_and_repeatable(spark):
    snapshot = _snapshot(spark, [(1, "100.00", "electronics"), (2, "50.00", "Jewelry "), (3, "80.00", None),
                                 (4, "0.00", "jewelry"), (5, "-20.00", "jewelry")])
    rows = backfill.backfill(snapshot, _rates(spark), RUN, seed=7)
    again = backfill.backfill(snapshot.repartition(5), _rates(spark), RUN, seed=7)
    got = sorted(rows.collect())
    assert got == sorted(again.collect())
    assert len(got) == 5 * 365
    rates = {1: -0.1, 2: 0.0, 3: 0.0, 4: 0.2, 5: 0.2}
    base = {1: 100.0, 2: 50.0, 3: 80.0, 4: 0.0, 5: -20.0}
    for r in got:
        d = (RUN - r.loaded_at).days
        assert r.loaded_at.time() == RUN.time()
        if d == 0:
            assert float(r.price) == base[r.id]
            continue
        ends = [base[r.id] * (1 - rates[r.id] * d / 365 + e) for e in (-0.005, 0.005)]
        assert min(ends) - 0.01 <= float(r.price) <= max(ends) + 0.01
    noise = rows.where(F.col("id") == 3).select("price").distinct().count()
    assert noise > 50


def test_rejects_bad_snapshot(spark):
    with pytest.raises(backfill.SnapshotRejected):
        backfill.check_snapshot(_snapshot(spark, [(1, "1.00", "x"), (1, "2.00", "y")]))
    nulls = spark.createDataFrame([(1, None, Decimal("1"), None, None, None, None, None, RUN)], SNAPSHOT_SCHEMA)
    with pytest.raises(backfill.SnapshotRejected):
        backfill.check_snapshot(nulls)


def test_broken_snapshot_is_never_committed(spark, tmp_path):
    rows = [(1, "1.00", "x"), (2, "2.00", "y")]
    for name, snapshot in (("good", rows), ("bad", [*rows, (1, "3.00", "x")])):
        _snapshot(spark, snapshot).write.parquet(f"{tmp_path}/{name}/catalog_snapshot.parquet")
        spark.createDataFrame([("x", 0.1)], "category string, annual_rate double").write.parquet(f"{tmp_path}/{name}/category_rates.parquet")
    assert jobs.backfill_history(spark, f"{tmp_path}/good", work_dir=f"{tmp_path}/out").count() == 2 * 365
    with pytest.raises(backfill.SnapshotRejected, match="repeated_ids': 2"):
        jobs.backfill_history(spark, f"{tmp_path}/bad", work_dir=f"{tmp_path}/out")
    assert read_current(spark, job_dir(spark, "backfill_history", f"{tmp_path}/bad", f"{tmp_path}/out")) is None


CASES = [
    ("category_rate_lookup", jobs.category_rate_lookup, jobs.CATEGORY_RATE_LOOKUP_SQL),
    ("expand_snapshot_days", jobs.expand_snapshot_days, jobs.EXPAND_SNAPSHOT_DAYS_SQL),
    ("rate_category_mismatches", jobs.rate_category_mismatches, jobs.RATE_CATEGORY_MISMATCHES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_equivalent_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), root, sql, ["catalog_snapshot", "category_rates"])


def test_backfill_history_writes_its_own_target(spark, sf001, tmp_path):
    out = jobs.backfill_history(spark, sf001, work_dir=str(tmp_path))
    snapshot = spark.read.parquet(f"{sf001}/catalog_snapshot.parquet")
    assert out.count() == snapshot.count() * 365
    assert out.select("id", "loaded_at").distinct().count() == out.count()
    prepared = jobs.backfill_and_prepare(spark, sf001, work_dir=str(tmp_path))
    positive = snapshot.where(F.col("price") > 0).count()
    assert prepared.count() <= positive * 365
    assert prepared.where(F.col("y") <= 0).count() == 0


def test_trend_estimate_recovers_backfill_rates(spark):
    from shelfcast.operators import catalogue, series

    rows = [(i, "100.00", c) for i, c in enumerate(["electronics"] * 4 + ["jewelry"] * 4 + ["toys"] * 4)]
    history = backfill.backfill(_snapshot(spark, rows), _rates(spark), RUN, seed=3)
    got = {r.category: r.annual_rate_estimate for r in series.category_trend_estimate(
        catalogue.stage_products(history)).collect()}
    assert abs(got["electronics"] - (-0.1)) < 0.02
    assert abs(got["jewelry"] - 0.2) < 0.03
    assert abs(got["toys"]) < 0.01


def test_trend_estimate_of_products_that_come_and_go(spark):
    """Each product is seen in a month of its own; all rise by a fifth of their newest price a year."""
    from shelfcast.operators import series

    rows = []
    for product in range(12):
        for day in range(28):
            at = dt.datetime(2025, product + 1, 1) + dt.timedelta(days=day)
            rows.append((product, "c", at, decimal.Decimal(1000 * (1 + 0.2 * (day - 27) / 365)).quantize(decimal.Decimal("0.01"))))
    staged = spark.createDataFrame(rows, "product_id bigint, category string, loaded_at timestamp_ntz, price decimal(10,2)")
    assert abs(series.category_trend_estimate(staged).first().annual_rate_estimate - 0.2) < 0.002
