"""The forecast model recovers planted signals; the grouped jobs cover every eligible product."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelfcast.operators import forecast, forecast_model
from shelfcast.plans import forecasting as jobs

DAY0 = 19000.0  # a day number (days since 1970-01-01)


def test_recovers_a_line():
    days = DAY0 + np.arange(200)
    y = 50 + 0.1 * np.arange(200)
    params = forecast_model.fit(days, y)
    yhat, _, _ = forecast_model.predict(params, np.concatenate([days, days[-1] + np.arange(1, 31)]))
    assert np.max(np.abs(yhat[:200] - y)) < 0.05
    assert abs(yhat[-1] - (50 + 0.1 * 229)) < 0.2


def test_recovers_a_slope_change():
    n = 300
    t = np.arange(n)
    y = 100 + np.where(t < 150, 0.2 * t, 30 - 0.1 * (t - 150))
    params = forecast_model.fit(DAY0 + t, y)
    yhat, _, _ = forecast_model.predict(params, DAY0 + np.arange(n + 30))
    assert np.max(np.abs(yhat[:n] - y)) < 1.0
    assert abs(yhat[n + 29] - (30 - 0.1 * (n + 29 - 150) + 100)) < 2.0


def test_recovers_a_weekly_cycle():
    t = np.arange(140)
    cycle = 3 * np.sin(2 * np.pi * (DAY0 + t) / 7)
    y = 80 + cycle
    params = forecast_model.fit(DAY0 + t, y)
    assert params["seasonalities"] == [[7.0, 3.0]]
    future = DAY0 + np.arange(140, 154)
    yhat, _, _ = forecast_model.predict(params, future)
    expected = 80 + 3 * np.sin(2 * np.pi * future / 7)
    assert np.max(np.abs(yhat - expected)) < 0.3


def test_constant_series_and_short_series():
    days = DAY0 + np.arange(40)
    params = forecast_model.fit(days, np.full(40, 12.5))
    yhat, lower, upper = forecast_model.predict(params, DAY0 + np.arange(70), seed=1, with_interval=True)
    assert np.allclose(yhat, 12.5, atol=1e-6)
    assert np.all(lower <= yhat + 1e-9) and np.all(upper >= yhat - 1e-9)
    assert forecast_model.fit(np.array([DAY0]), np.array([3.0])) is None
    two = forecast_model.fit(np.array([DAY0, DAY0 + 5]), np.array([10.0, 20.0]))
    yhat2, _, _ = forecast_model.predict(two, np.array([DAY0, DAY0 + 5]))
    assert np.allclose(yhat2, [10.0, 20.0], atol=0.05)


def test_band_widens_into_the_future():
    rng = np.random.default_rng(0)
    t = np.arange(365)
    y = 100 + 0.05 * t + rng.normal(0, 1, t.size)
    params = forecast_model.fit(DAY0 + t, y)
    days = DAY0 + np.arange(365 + 30)
    yhat, lower, upper = forecast_model.predict(params, days, seed=3, with_interval=True)
    width = upper - lower
    assert 1.5 < np.median(width[:365]) < 4.0
    assert width[-1] > width[364]
    again = forecast_model.predict(params, days, seed=3, with_interval=True)
    assert np.array_equal(lower, again[1])


def test_grouped_forecast_matches_the_kernel(spark):
    rows = []
    start = dt.date(2025, 1, 1)
    for pid, slope in ((1, 0.1), (2, -0.05)):
        for d in range(60):
            rows.append((pid, start + dt.timedelta(days=d), 20 + slope * d))
    rows.append((3, start, 5.0))
    rows.append((4, None, 5.0))
    series = spark.createDataFrame(rows, "product_id bigint, ds date, y double")
    out = forecast.forecast(series).toPandas()
    assert set(out.product_id) == {1, 2}
    assert out.groupby("product_id").size().to_dict() == {1: 90, 2: 90}
    assert out.groupby("product_id").is_future.sum().to_dict() == {1: 30, 2: 30}
    days, y = np.array([((d - dt.date(1970, 1, 1)).days, y) for p, d, y in rows if p == 1]).T
    local = forecast_model.predict(forecast_model.fit(days, y), np.arange(days[0], days[-1] + 31))[0]
    mine = out[out.product_id == 1].sort_values("date")
    assert np.allclose(mine.yhat.to_numpy(), local)
    dates = forecast.forecast_dates(series).toPandas()
    assert len(dates) == 180 and set(dates.product_id) == {1, 2}
    fits = forecast.fit_models(series).collect()
    assert sorted(r.product_id for r in fits) == [1, 2]


def test_price_forecast_covers_every_eligible_product(spark, sf001):
    prices = jobs.price_forecast(spark, sf001)
    dates = jobs.forecast_dates(spark, sf001)
    assert prices.select("product_id", "date", "is_future").exceptAll(dates).count() == 0
    assert dates.exceptAll(prices.select("product_id", "date", "is_future")).count() == 0
    future = jobs.forecast_future(spark, sf001)
    per_product = future.groupBy("product_id").count().select(F.min("count"), F.max("count")).first()
    assert tuple(per_product) == (30, 30)


def test_backtest_scores_held_out_days(spark):
    start = dt.date(2025, 1, 1)
    rows = [(1, start + dt.timedelta(days=d), 50 + 0.1 * d) for d in range(120)]
    rows += [(2, start, 3.0), (2, start + dt.timedelta(days=40), 4.0)]
    # Sixty days, a gap of fifty, and eleven days more.
    rows += [(3, start + dt.timedelta(days=d), 20.0) for d in [*range(60), *range(110, 121)]]
    scores = {r.product_id: r for r in forecast.backtest(spark.createDataFrame(rows, "product_id bigint, ds date, y double")).collect()}
    assert set(scores) == {1, 3}
    assert (scores[3].train_days, scores[3].test_days) == (60, 11)
    assert (scores[1].train_days, scores[1].test_days) == (90, 30)
    assert scores[1].mape < 0.01


def test_fit_says_whether_it_converged(spark, monkeypatch):
    days, y = DAY0 + np.arange(90), 50 + np.random.default_rng(1).normal(0, 3, 90).cumsum()
    assert forecast_model.fit(days, 0 * y + 5)["converged"]
    monkeypatch.setattr(forecast_model, "MAX_ITERATIONS", 2)
    assert not forecast_model.fit(days, y)["converged"]
    fits = jobs.forecast.fit_models(spark.createDataFrame([(1, dt.date(2025, 1, d), 5.0) for d in (1, 2, 3)], "product_id bigint, ds date, y double"))
    assert "converged" in fits.columns and fits.count() == 1


def test_last_day_is_judged_by_the_others(spark):
    start = dt.date(2025, 1, 1)
    rows = [(p, start + dt.timedelta(days=d), 50.0 + d % 3) for p in (1, 2) for d in range(60)] + [(3, start, 1.0)]
    rows += [(1, start + dt.timedelta(days=60), 51.0), (2, start + dt.timedelta(days=60), 500.0)]
    found = forecast.unexpected_prices(spark.createDataFrame(rows, "product_id bigint, ds date, y double")).toPandas()
    assert dict(zip(found.product_id, found.unexpected)) == {1: False, 2: True}
    assert (found.yhat_lower <= found.yhat_upper).all()


def test_forecast_of_chosen_products(spark, sf001):
    every = jobs.price_forecast(spark, sf001).drop("is_future").toPandas()
    chosen = [int(x) for x in every.product_id.unique()[:2]]
    found = jobs.forecast_products(spark, sf001, (*chosen, chosen[0], -1)).toPandas()
    expected = every[every.product_id.isin(chosen)]
    order = ["product_id", "date"]
    pd.testing.assert_frame_equal(found.sort_values(order, ignore_index=True), expected.sort_values(order, ignore_index=True))
    assert {x.product_id for x in spark.table("forecast_product_details").collect()} == set(chosen)


def test_series_fitted_together_equal_those_fitted_alone():
    rng = np.random.default_rng(5)
    lengths = (1, 2, 3, 20, 20, 90, 365, 365, 800)
    many = [(DAY0 + np.sort(rng.choice(2 * n, n, replace=False)), 50 + rng.normal(0, 1, n).cumsum()) for n in lengths]
    together = forecast_model.fit_many([*many, (DAY0 + np.arange(30), np.zeros(30))])
    assert together[0] is None and together[-1]["sigma"] == forecast_model.NOISE_FLOOR
    for (days, y), params in list(zip(many, together))[1:]:
        alone = forecast_model.predict(forecast_model.fit(days, y), days)[0]
        assert np.allclose(forecast_model.predict(params, days)[0], alone, rtol=1e-6)


def test_only_changed_series_are_fitted_again(spark, tmp_path):
    target, start = str(tmp_path / "fits"), dt.date(2025, 1, 1)
    rows = [(p, start + dt.timedelta(days=d), 20.0 + p + d % 5) for p in (1, 2, 3) for d in range(40)] + [(4, start, 1.0), (5, None, 1.0)]
    changed = [*rows, (2, start + dt.timedelta(days=40), 90.0)]

    def run(rows):
        series = spark.createDataFrame(rows, "product_id bigint, ds date, y double")
        before = set(tmp_path.glob("fits/*/*"))
        forecast.refresh_fits(series, target)
        order = ["product_id", "date"]
        pd.testing.assert_frame_equal(forecast.forecast_kept(series, target).toPandas().sort_values(order, ignore_index=True),
                                      forecast.forecast(series).toPandas().sort_values(order, ignore_index=True))
        (new,) = set(tmp_path.glob("fits/*/*")) - before
        return sorted(x.product_id for x in spark.read.parquet(str(new)).collect())

    assert run(rows) == [1, 2, 3]
    assert run(rows) == []
    assert run(changed) == [2]


def test_kept_price_forecast_equals_a_full_one(spark, sf001, tmp_path):
    order = ["product_id", "date"]
    kept, full = (x.toPandas().sort_values(order, ignore_index=True) for x in (
        jobs.kept_price_forecast(spark, sf001, work_dir=str(tmp_path)), jobs.price_forecast(spark, sf001)))
    pd.testing.assert_frame_equal(kept, full)
