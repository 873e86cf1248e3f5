"""Intermediate tables, written once to the shared folder and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shelfcast.session import work_root


def new_folder(df_or_spark, name: str) -> str:
    """A fresh folder of this run below the shared folder of the session."""
    spark = df_or_spark.sparkSession if isinstance(df_or_spark, DataFrame) else df_or_spark
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    This cuts the lineage at files that every executor can read again, and gives
    the optimizer the table's true size, so that it broadcasts only small ones.
    """
    path = new_folder(df, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
