"""Per-product price forecasting as grouped Spark jobs.

The series (one row per product and day) is shuffled by ``product_id`` and becomes one
row per product, with arrays of its days and values. Python workers take these rows
in Arrow batches and fit many at once. A row holds one value per observed day,
so its size is bounded by the history's length in days, never by how often a
product was polled. Filter the series to the wanted products before calling
these: filters do not pass through the Python step.

Fits can be kept: ``refresh_fits`` fits only what changed since the last run, and
``forecast_kept`` predicts from what is kept.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators import forecast_model
from shelfcast.schema import FORECAST_HORIZON_DAYS
from shelfcast.streaming.common import new_batch
from shelfcast.streaming.upsert import KEY, current, upsert

# The kernel travels with the task, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(forecast_model)

FIT_SCHEMA = (
    "product_id bigint, n_points int, start_day int, span_days double, y_scale double, k double, m double, "
    "sigma double, changepoints array<double>, deltas array<double>, seasonal_periods array<double>, "
    "seasonal_orders array<int>, beta array<double>, converged boolean"
)
FORECAST_SCHEMA = "product_id bigint, day int, is_future boolean, yhat double, yhat_lower double, yhat_upper double"
HELD_OUT_SCHEMA = "product_id bigint, day int, train_days bigint, y double, yhat double, yhat_lower double, yhat_upper double"
EPOCH_DAY = "1970-01-01"


# Fitting is CPU-bound while the series are small, so the grouped map gets this many
# tasks per core; an explicit partition count is kept as is by adaptive execution,
# which would otherwise merge the few megabytes of series into a handful of tasks.
TASKS_PER_CORE = 4


def _series(series: DataFrame, *flags: Column) -> DataFrame:
    """One row per product: ``product_id``, ``days`` in order, ``ys``, and an array for each further column."""
    day = F.datediff(F.col("ds"), F.lit(EPOCH_DAY).cast("date"))
    dated = series.where(F.col("ds").isNotNull()).select("product_id", day.alias("days"), F.col("y").cast("double").alias("ys"), *flags)
    points = F.sort_array(F.collect_list(F.struct(*dated.columns[1:]))).alias("_points")
    grouped = dated.repartition(_tasks(series), "product_id").groupBy("product_id").agg(points)
    return grouped.select("product_id", *[F.col(f"_points.{x}").alias(x) for x in dated.columns[1:]])


def _tasks(series: DataFrame) -> int:
    """Also enough where the cores are only added once there is work."""
    spark = series.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * TASKS_PER_CORE)


def fit_models(series: DataFrame) -> DataFrame:
    """One row of fitted model parameters per product with at least two observed days."""
    fitted = _series(series).mapInPandas(forecast_model.fit_rows, FIT_SCHEMA)
    start = F.date_add(F.lit(EPOCH_DAY).cast("date"), F.col("start_day")).alias("start_date")
    return fitted.select("product_id", "n_points", start, *[c for c in fitted.columns[3:]])


def _dated(predicted: DataFrame) -> DataFrame:
    date = F.date_add(F.lit(EPOCH_DAY).cast("date"), F.col("day")).alias("date")
    return predicted.select("product_id", date, "is_future", "yhat", "yhat_lower", "yhat_upper")


def forecast(series: DataFrame, horizon: int = FORECAST_HORIZON_DAYS, with_interval: bool = True) -> DataFrame:
    """Fitted values on every observed day plus ``horizon`` days after the last one.

    ``yhat_lower``/``yhat_upper`` are the 80% band when ``with_interval``; a series
    with fewer than two observed days gives no rows.
    """
    kernel = partial(forecast_model.forecast_rows, horizon=horizon, with_interval=with_interval)
    return _dated(_series(series).mapInPandas(kernel, FORECAST_SCHEMA))


def _with_digest(series: DataFrame) -> DataFrame:
    """Each product's series with a digest of all that its fit depends on."""
    return _series(series).withColumn("digest", F.xxhash64(F.lit(forecast_model.SETTINGS), "days", "ys"))


def _fit_table(series: DataFrame) -> T.StructType:
    """The schema of kept fits: one row per product."""
    fields = series.sparkSession.createDataFrame([], f"{FIT_SCHEMA}, digest bigint").schema.fields
    return T.StructType([T.StructField("product_id", T.LongType(), metadata=KEY), *fields[1:]])


def refresh_fits(series: DataFrame, target: str) -> None:
    """Fit the products whose series differ from those of the fits kept at ``target``, and keep the new fits there."""
    spark, schema = series.sparkSession, _fit_table(series)
    kept = current(spark, target, schema).select("product_id", "digest")
    changed = _with_digest(series).join(kept, ["product_id", "digest"], "left_anti")
    upsert(spark, changed.mapInPandas(forecast_model.fit_rows, schema), schema, target, new_batch())


def forecast_kept(series: DataFrame, target: str, horizon: int = FORECAST_HORIZON_DAYS, with_interval: bool = True) -> DataFrame:
    """As ``forecast``, from the fits kept at ``target``. Products that changed since the last refresh give no rows."""
    kept = current(series.sparkSession, target, _fit_table(series))
    fitted = _with_digest(series).drop("ys").join(kept, ["product_id", "digest"])
    kernel = partial(forecast_model.predict_rows, horizon=horizon, with_interval=with_interval)
    return _dated(fitted.mapInPandas(kernel, FORECAST_SCHEMA))


def forecast_dates(series: DataFrame, horizon: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """The dates a forecast covers: observed days, then ``horizon`` consecutive days after the last.

    Computed without fitting, from one aggregation per product.
    """
    days = series.where(F.col("ds").isNotNull()).select("product_id", "ds").distinct()
    eligible = days.groupBy("product_id").agg(F.count("*").alias("n"), F.max("ds").alias("last"))
    eligible = eligible.where(F.col("n") >= 2)
    history = days.join(eligible.select("product_id"), "product_id", "left_semi").select(
        "product_id", F.col("ds").alias("date"), F.lit(False).alias("is_future")
    )
    future = eligible.select(
        "product_id",
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("date"),
        F.lit(True).alias("is_future"),
    )
    return history.unionByName(future)


def predict_held_out(series: DataFrame, held: Column) -> DataFrame:
    """Predict each product's days where ``held`` (over ``ds`` and ``last``, the product's last day) from its other days.

    One row per held day: ``product_id``, ``ds``, ``train_days``, ``y``, ``yhat`` and the 80% band. Products
    with fewer than two other days give none.
    """
    dated = series.where(F.col("ds").isNotNull()).select("product_id", "ds", F.col("y").cast("double").alias("y"))
    last = dated.groupBy("product_id").agg(F.max("ds").alias("last"))
    found = _series(dated.join(last, "product_id"), held.alias("held")).mapInPandas(forecast_model.held_out_rows, HELD_OUT_SCHEMA)
    return found.select("product_id", F.date_add(F.lit(EPOCH_DAY).cast("date"), F.col("day")).alias("ds"), *found.columns[2:])


def backtest(series: DataFrame, holdout_days: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """Held-out accuracy per product: fit on all but the last ``holdout_days`` days, score those that were observed.

    Products need at least two training days and one held-out day. Reports the
    training and test sizes, mean absolute error and mean absolute percentage error.
    """
    scored = predict_held_out(series, F.col("ds") > F.date_sub("last", holdout_days))
    error = F.abs(F.col("yhat") - F.col("y"))
    return scored.groupBy("product_id").agg(
        F.first("train_days").alias("train_days"), F.count("*").alias("test_days"), F.avg(error).alias("mae"),
        F.avg(error / F.abs("y")).alias("mape"))


def unexpected_prices(series: DataFrame) -> DataFrame:
    """Each product's last day against the band that its earlier days forecast for it."""
    found = predict_held_out(series, F.col("ds") == F.col("last"))
    outside = (F.col("y") < F.col("yhat_lower")) | (F.col("y") > F.col("yhat_upper"))
    return found.select("product_id", "ds", "y", "yhat_lower", "yhat_upper", outside.alias("unexpected"))
