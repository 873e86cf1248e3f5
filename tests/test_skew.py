"""Results stay exact when one product holds a third of all history rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfcast.operators import catalogue, series
from shelfcast.schema import HISTORY_SCHEMA

AS_OF = dt.date(2024, 3, 31)


def _skewed_history(spark):
    """An invented history: product 0 is polled every few minutes, 150 others once a day."""
    start = dt.datetime(2024, 2, 1)
    rows = []
    for minute in range(0, 60 * 24 * 60, 16):
        ts = start + dt.timedelta(minutes=minute)
        rows.append((0, "hot", Decimal(100 + (minute % 7)) / 1, "c", None, None, None, None, ts, ts))
    for pid in range(1, 151):
        for day in range(0, 60, 1 + pid % 3):
            ts = start + dt.timedelta(days=day, hours=pid % 24)
            rows.append((pid, f"p{pid}", Decimal(pid), "c", None, None, None, None, ts, ts))
    return spark.createDataFrame(rows, HISTORY_SCHEMA).repartition(12)


def test_hot_product_results_are_exact(spark):
    history = _skewed_history(spark)
    staged = catalogue.stage_products(history)
    hot_share = history.where("id = 0").count() / history.count()
    assert hot_share > 0.3
    pdf = staged.toPandas()
    newest = pdf.sort_values("loaded_at").groupby("product_id").tail(1).set_index("product_id")
    latest = {r.product_id: r for r in catalogue.latest_products(staged, as_of=AS_OF).collect()}
    assert set(latest) == set(newest.index)
    for pid, row in newest.iterrows():
        assert latest[pid].last_seen_date == row.loaded_at.to_pydatetime()
        assert latest[pid].price == row.price
    pdf["ds"] = pdf.loaded_at.dt.date
    daily = pdf.groupby(["product_id", "ds"]).price.apply(lambda p: float(sum(p)) / len(p))
    got = series.forecast_input(series.positive_observations(staged), catalogue.sale_status(staged, AS_OF))
    mine = {(r.product_id, r.ds): r.y for r in got.collect()}
    expected = {k: v for k, v in daily.items() if pdf[pdf.product_id == k[0]].shape[0] >= 30}
    assert mine == expected


def test_hot_product_is_reduced_before_any_per_product_shuffle(spark):
    staged = catalogue.stage_products(_skewed_history(spark))
    out = series.forecast_input(series.positive_observations(staged), catalogue.sale_status(staged, AS_OF))
    lines = [line.strip(" +-:") for line in out._jdf.queryExecution().executedPlan().toString().splitlines()]
    keyed = [i for i, line in enumerate(lines) if line.startswith("Exchange hashpartitioning(product_id")]
    assert keyed
    for i in keyed:
        # Every shuffle keyed by product moves pre-aggregated rows, never the raw history.
        assert lines[i + 1].startswith("HashAggregate")
