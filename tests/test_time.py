"""Time expressions give the same wall-clock answers in any session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import time as T


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_zone_free_arithmetic(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00.5' AS ts, timestamp_ntz'2025-03-08 02:30:01.7' AS a")
        row = df.select(
            T.epoch_seconds(F.col("ts")).alias("epoch"),
            T.seconds_between(F.col("a"), F.col("ts")).alias("lag"),
            T.seconds_between(F.col("ts"), F.col("a")).alias("back"),
            T.truncate_to_second(F.col("ts")).alias("sec"),
            T.truncate_to_hour(F.col("ts")).alias("hour"),
            T.shift_days(F.col("ts"), F.lit(1)).alias("prev"),
            T.ntz_literal(dt.datetime(2025, 3, 9, 2, 30)).alias("lit"),
            T.recency_cutoff("2025-03-31", 30).alias("cutoff"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.epoch == 1741487400
    assert (row.lag, row.back) == (86398, -86398)
    assert row.sec == dt.datetime(2025, 3, 9, 2, 30)
    assert row.hour == dt.datetime(2025, 3, 9, 2, 0)
    assert row.prev == dt.datetime(2025, 3, 8, 2, 30, 0, 500000)
    assert row.lit == dt.datetime(2025, 3, 9, 2, 30)
    assert row.cutoff == dt.datetime(2025, 3, 1)
