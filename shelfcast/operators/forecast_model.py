"""Additive trend and seasonality model for one daily price series, in NumPy.

The model follows Taylor and Letham, "Forecasting at Scale" (The American
Statistician, 2018) with its default settings:

- ``y(t) = trend(t) + seasonality(t) + noise``; ``y`` is scaled by its largest
  magnitude and time to [0, 1] over the history.
- The trend is continuous piecewise linear with up to 25 changepoints spread
  evenly by row over the first 80% of the history.
- Weekly seasonality (Fourier order 3) when the history spans at least two weeks
  with a gap under a week; yearly (order 10, period 365.25 days) when it spans
  at least two years.
- Priors: Normal(0, 5) on slope and offset, Laplace(0, 0.05) on slope changes,
  Normal(0, 10) on Fourier coefficients, half-Normal(0.5) on the noise scale.

The fit is the posterior mode. For a fixed noise scale that is least squares
with L2 and L1 penalties; it is solved by iteratively reweighted ridge steps
alternated with the closed-form noise update. The 80% band comes from simulated
future slope changes (as many, on average, as in the history, with the fitted
mean change size) plus observation noise, seeded per product; over the history,
where only the noise varies, it is the exact normal quantile.

This module depends only on NumPy and pandas so that it can be shipped to
Python workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
TREND_PRIOR = 5.0
NOISE_PRIOR = 0.5
WEEKLY = (7.0, 3)
YEARLY = (365.25, 10)
INTERVAL_WIDTH = 0.8
# The standard normal quantile at 0.9: an 80% band spans this many noise scales each side.
NORMAL_QUANTILE = 1.2815515655446004
UNCERTAINTY_SAMPLES = 1000
MAX_ITERATIONS = 200
TOLERANCE = 1e-7
NOISE_FLOOR = 1e-4
L1_SMOOTHING = 1e-6


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = 2.0 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.concatenate([np.sin(angles), np.cos(angles)], axis=1)


def _seasonalities(days: np.ndarray) -> list[tuple[float, int]]:
    span = days[-1] - days[0]
    chosen = []
    gaps = np.diff(days)
    if span >= 2 * 365:
        chosen.append(YEARLY)
    if span >= 14 and gaps.size and gaps.min() < 7:
        chosen.append(WEEKLY)
    return chosen


def _changepoints(t: np.ndarray) -> np.ndarray:
    """Times of rows evenly spread over the first part of the history, the first row left out."""
    last = int(t.size * CHANGEPOINT_RANGE) - 1
    count = min(N_CHANGEPOINTS, last)
    if count < 1:
        return np.zeros(0)
    rows = np.rint(np.arange(1, count + 1) * last / count)
    return t[rows.astype(int)]


def _design(t: np.ndarray, days: np.ndarray, changepoints: np.ndarray, seasons) -> np.ndarray:
    a = (t[:, None] >= changepoints[None, :]).astype(float)
    trend_changes = a * (t[:, None] - changepoints[None, :])
    blocks = [t[:, None], np.ones((t.size, 1)), trend_changes]
    blocks += [_fourier(days, period, order) for period, order in seasons]
    return np.concatenate(blocks, axis=1)


def fit(days: np.ndarray, y: np.ndarray) -> dict | None:
    """Fit one series given day offsets (ascending, distinct) and values; None if under two days."""
    return fit_many([(days, y)])[0]


def fit_many(series: list[tuple[np.ndarray, np.ndarray]]) -> list[dict | None]:
    """Fit many series at once. Those with equally many changepoints and the same seasons are solved together."""
    fits: list[dict | None] = [None] * len(series)
    alike: dict[tuple, list[int]] = {}
    sums = {}
    for i, (days, y) in enumerate(series):
        days, y = np.asarray(days, dtype=float), np.asarray(y, dtype=float)
        if days.size < 2:
            continue
        start, span = days[0], days[-1] - days[0]
        t, scale = (days - start) / span, float(np.max(np.abs(y))) or 1.0
        changepoints, seasons = _changepoints(t), _seasonalities(days)
        x, ys = _design(t, days, changepoints, seasons), y / scale
        sums[i] = x.T @ x, x.T @ ys, ys @ ys, days.size, ys[0], ys[-1] - ys[0]
        alike.setdefault((changepoints.size, tuple(seasons)), []).append(i)
        fits[i] = {"start_day": float(start), "span_days": float(span), "y_scale": scale, "changepoints": changepoints.tolist(),
                   "seasonalities": [[p, float(o)] for p, o in seasons], "n_points": int(days.size)}
    for (n_cp, _), members in alike.items():
        theta, sigma, converged = _solve(n_cp, *map(np.array, zip(*[sums[i] for i in members])))
        for i, row, noise, done in zip(members, theta, sigma, converged):
            fits[i] |= {"k": float(row[0]), "m": float(row[1]), "deltas": row[2:2 + n_cp].tolist(), "beta": row[2 + n_cp:].tolist(),
                        "sigma": float(noise), "converged": bool(done)}
    return fits


def _solve(n_cp: int, xtx, xty, yty, n, first_y, rise) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, noise scale and whether they converged, for a stack of series given by their sums of products.

    The residuals are never formed: their sum of squares follows from the same sums, so a step costs the same for
    long series as for short ones. Series that have converged leave the stack.
    """
    n_coef = xty.shape[1]
    slopes = slice(2, 2 + n_cp)
    ridge = np.full(n_coef, 1.0 / SEASONALITY_PRIOR**2)
    ridge[:2] = 1.0 / TREND_PRIOR**2
    diagonal = np.arange(n_coef)

    def squares(theta):
        left = yty - 2 * np.sum(theta * xty, axis=1) + np.sum(theta * (xtx @ theta[..., None])[..., 0], axis=1)
        return np.maximum(left, 0.0)

    theta = np.zeros((len(n), n_coef))
    theta[:, 0], theta[:, 1] = rise, first_y
    sigma = np.maximum(np.sqrt(squares(theta) / n), NOISE_FLOOR)
    converged = np.zeros(len(n), bool)
    live = np.arange(len(n))
    for step in range(MAX_ITERATIONS):
        old, s2 = theta[live], sigma[live, None] ** 2
        penalty = s2 * ridge
        # The first step treats slope changes with the ridge of equal variance (2 b^2 for
        # Laplace(0, b)); later steps reweight it into the L1 penalty.
        penalty[:, slopes] = s2 / (2.0 * CHANGEPOINT_PRIOR**2) if step == 0 else s2 / CHANGEPOINT_PRIOR / (np.abs(old[:, slopes]) + L1_SMOOTHING)
        system = xtx.copy()
        system[:, diagonal, diagonal] += penalty + 1e-12
        new = np.linalg.solve(system, xty[..., None])[..., 0]
        sse, p2 = squares(new), NOISE_PRIOR**2
        new_sigma = np.maximum(np.sqrt((-n + np.sqrt(n * n + 4.0 * sse / p2)) * p2 / 2.0), NOISE_FLOOR)
        done = (np.max(np.abs(new - old), axis=1) < TOLERANCE * (1.0 + np.max(np.abs(new), axis=1))) & (
            np.abs(new_sigma - sigma[live]) < TOLERANCE * sigma[live]) & (step > 0)
        theta[live], sigma[live], converged[live] = new, new_sigma, done
        if done.any():
            live, xtx, xty, yty, n = (x[~done] for x in (live, xtx, xty, yty, n))
        if not live.size:
            break
    theta[:, slopes] = np.where(np.abs(theta[:, slopes]) < 1e-6, 0.0, theta[:, slopes])
    return theta, sigma, converged


def predict(params: dict, days: np.ndarray, seed: int | None = None, with_interval: bool = False):
    """``yhat`` (and the 80% band) on the given day offsets."""
    days = np.asarray(days, dtype=float)
    t = (days - params["start_day"]) / params["span_days"]
    changepoints = np.asarray(params["changepoints"], dtype=float)
    seasons = [(p, int(o)) for p, o in params["seasonalities"]]
    x = _design(t, days, changepoints, seasons)
    theta = np.concatenate([[params["k"], params["m"]], params["deltas"], params["beta"]])
    trend_and_season = x @ theta
    yhat = trend_and_season * params["y_scale"]
    if not with_interval:
        return yhat, None, None
    rng = np.random.default_rng(seed)
    deltas = np.asarray(params["deltas"], dtype=float)
    mean_change = float(np.mean(np.abs(deltas))) + 1e-8 if deltas.size else 1e-8
    # Within the history only observation noise varies, so the band is the normal quantile.
    half_width = NORMAL_QUANTILE * params["sigma"] * params["y_scale"]
    lower, upper = yhat - half_width, yhat + half_width
    future = t > 1.0
    if future.any():
        tf = t[future]
        horizon = float(tf.max())
        counts = rng.poisson(changepoints.size * (horizon - 1.0), UNCERTAINTY_SAMPLES)
        trend_noise = np.zeros((UNCERTAINTY_SAMPLES, tf.size))
        total = int(counts.sum())
        if total:
            where = rng.uniform(1.0, horizon, total)
            sizes = rng.laplace(0.0, mean_change, total)
            contribution = sizes[:, None] * np.clip(tf[None, :] - where[:, None], 0.0, None)
            has_changes = counts > 0
            starts = np.concatenate([[0], np.cumsum(counts)[:-1]])[has_changes]
            trend_noise[has_changes] = np.add.reduceat(contribution, starts, axis=0)
        noise = rng.normal(0.0, params["sigma"], (UNCERTAINTY_SAMPLES, tf.size))
        samples = (trend_and_season[future][None, :] + trend_noise + noise) * params["y_scale"]
        lower[future] = np.quantile(samples, (1 - INTERVAL_WIDTH) / 2, axis=0)
        upper[future] = np.quantile(samples, 1 - (1 - INTERVAL_WIDTH) / 2, axis=0)
    return yhat, lower, upper


FIT_COLUMNS = ["product_id", "n_points", "start_day", "span_days", "y_scale", "k", "m", "sigma",
               "changepoints", "deltas", "seasonal_periods", "seasonal_orders", "beta", "converged"]
FORECAST_COLUMNS = ["product_id", "day", "is_future", "yhat", "yhat_lower", "yhat_upper"]
HELD_OUT_COLUMNS = ["product_id", "day", "train_days", "y", "yhat", "yhat_lower", "yhat_upper"]
#: Series that are fitted together; bounds a worker's memory.
STACKED = 512
#: What a fit depends on beside its series.
SETTINGS = repr((N_CHANGEPOINTS, CHANGEPOINT_RANGE, CHANGEPOINT_PRIOR, SEASONALITY_PRIOR, TREND_PRIOR, NOISE_PRIOR, WEEKLY, YEARLY,
                 MAX_ITERATIONS, TOLERANCE))


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for i in range(0, len(frame), STACKED):
            yield frame.iloc[i: i + STACKED]


def _table(columns: list[str], parts: list[tuple]) -> pd.DataFrame:
    """One frame from a tuple of equally long columns for each product."""
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))) if parts else [], columns=columns)


def fit_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of fitted parameters for rows of series: ``product_id``, ``days`` (since 1970-01-01, ascending) and ``ys``.

    Further columns are carried along.
    """
    for frame in _slices(frames):
        rest = [c for c in frame.columns if c not in ("product_id", "days", "ys")]
        rows = []
        for at, params in enumerate(fit_many(list(zip(frame["days"], frame["ys"])))):
            if params is not None:
                seasons = params["seasonalities"]
                rows.append(params | {"product_id": frame["product_id"].iloc[at], "start_day": int(params["start_day"]),
                                      "seasonal_periods": [p for p, _ in seasons], "seasonal_orders": [int(o) for _, o in seasons]}
                            | {c: frame[c].iloc[at] for c in rest})
        yield pd.DataFrame(rows, columns=[*FIT_COLUMNS, *rest])


def _forecast(product: int, days: np.ndarray, params: dict, horizon: int, with_interval: bool) -> tuple:
    days = np.asarray(days, dtype=float)
    all_days = np.concatenate([days, days[-1] + np.arange(1, horizon + 1, dtype=float)])
    yhat, lower, upper = predict(params, all_days, seed=product, with_interval=with_interval)
    none = np.full(all_days.size, np.nan)
    return (np.full(all_days.size, product), all_days.astype(np.int64), np.arange(all_days.size) >= days.size, yhat,
            none if lower is None else lower, none if upper is None else upper)


def forecast_rows(frames: Iterator[pd.DataFrame], horizon: int = 30, with_interval: bool = True) -> Iterator[pd.DataFrame]:
    """Every observed day plus ``horizon`` days after the last, with ``yhat`` and band, for rows of series."""
    for frame in _slices(frames):
        fits = fit_many(list(zip(frame["days"], frame["ys"])))
        yield _table(FORECAST_COLUMNS, [_forecast(int(p), days, params, horizon, with_interval)
                                        for p, days, params in zip(frame["product_id"], frame["days"], fits) if params is not None])


def predict_rows(frames: Iterator[pd.DataFrame], horizon: int = 30, with_interval: bool = True) -> Iterator[pd.DataFrame]:
    """As ``forecast_rows``, for rows of fitted parameters with their series' ``days``; nothing is fitted."""
    for frame in _slices(frames):
        parts = []
        for row in frame.to_dict("records"):
            params = row | {"seasonalities": list(zip(row["seasonal_periods"], row["seasonal_orders"]))}
            parts.append(_forecast(int(row["product_id"]), row["days"], params, horizon, with_interval))
        yield _table(FORECAST_COLUMNS, parts)


def held_out_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fit each series on the days that aren't ``held`` (an array of flags) and predict those that are."""
    for frame in _slices(frames):
        held = [np.asarray(x, dtype=bool) for x in frame["held"]]
        fits = fit_many([(days[~h], y[~h]) if h.any() else ([], []) for days, y, h in zip(frame["days"], frame["ys"], held)])
        parts = []
        for product, days, y, h, params in zip(frame["product_id"], frame["days"], frame["ys"], held, fits):
            if params is not None:
                yhat = predict(params, days[h], seed=int(product), with_interval=True)
                parts.append((np.full(h.sum(), product), days[h], np.full(h.sum(), (~h).sum()), y[h], *yhat))
        yield _table(HELD_OUT_COLUMNS, parts)
