"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shelfcast.plans import catalogue as jobs


def _history(root):
    return pq.read_table(f"{root}/product_history.parquet").to_pandas()


def _rank_ok(value, values, q):
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_products_per_day(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    h = _history(root).dropna(subset=["loaded_at"])
    h["ds"] = h.loaded_at.dt.date
    exact = h.groupby("ds").agg(products=("id", "nunique"), rows=("id", "size"))
    got = {r.ds: r for r in jobs.approx_daily_distinct_products(spark, root).collect()}
    assert set(got) == set(exact.index)
    for ds, row in exact.iterrows():
        assert got[ds].rows == row.rows
        assert abs(got[ds].products_estimate - row.products) <= 0.05 * row.products


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_median(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    h = _history(root).dropna(subset=["loaded_at"])
    h = h[h.price > 0]
    h["ds"] = h.loaded_at.dt.date
    groups = {k: list(g.price) for k, g in h.groupby(["id", "ds"])}
    got = jobs.approx_daily_median_price(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.product_id, r.ds)]
        assert r.observations == len(values)
        assert _rank_ok(r.median_estimate, values, 0.5)


def test_category_quartiles(spark, sf001):
    latest = jobs.latest_products(spark, sf001).toPandas()
    got = jobs.approx_category_price_quantiles(spark, sf001).collect()
    for r in got:
        group = latest[latest.category.isna()] if r.category is None else latest[latest.category == r.category]
        assert r.products == len(group)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(v, list(group.price), q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    h = _history(root)
    share = h.groupby("id").size() / len(h)
    got = {r.product_id: r.share_estimate for r in jobs.heavy_hitter_products(spark, root).collect()}
    for pid, s in share.items():
        if s >= 0.01:
            assert pid in got
        if s < 0.005:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - share[pid]) <= 0.001
