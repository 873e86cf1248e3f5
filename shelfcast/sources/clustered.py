"""A copy of the history for reading single products.

Each batch of rows is sorted by product before it is written, so a file, a row group and a page hold a narrow range of
products. Their statistics, and Bloom filters for ids within a range, let a reader skip nearly all of them.
A product with very many rows spreads over several files. Rows are copied once, by the time they were synched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schema import HISTORY_SCHEMA
from shelfcast.sources.versioned import committed_versions, next_version


def add_new_rows(history: DataFrame, target: str) -> None:
    """Copy the rows synched after all that the copy at ``target`` has, or all rows into a new copy.

    Rows without a sync time are copied only with the first batch. One writer at a time.
    """
    spark = history.sparkSession
    newest = _read(spark, target).agg(F.max("_synched")).first()[0]
    if newest is not None:
        history = history.where(F.col("_synched") > F.lit(newest).cast("timestamp_ntz"))
        if history.isEmpty():
            return
    dealt = history.repartitionByRange("id", "loaded_at").sortWithinPartitions("id", "loaded_at")
    bloom = {"parquet.bloom.filter.enabled#id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    dealt.write.options(**bloom).parquet(next_version(spark, target))


def _read(spark: SparkSession, target: str) -> DataFrame:
    """All finished batches."""
    batches = [f"{target}/version={v}" for v in committed_versions(spark, target)]
    return spark.read.schema(HISTORY_SCHEMA).parquet(*batches) if batches else spark.createDataFrame([], HISTORY_SCHEMA)


def rows_of(spark: SparkSession, target: str, product_ids: tuple[int, ...]) -> DataFrame:
    """The copied rows of a few products."""
    return _read(spark, target).where(F.col("id").isin(*product_ids))
