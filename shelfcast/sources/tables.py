"""Table access by name under a root folder, and publication of derived tables.

Tables are Parquet folders or files named ``<root>/<name>.parquet`` (or
``<root>/<name>``). Reads always apply the declared schema, so a drifted file
fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` when present, else ``name``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a catalogue table with its declared schema (other tables as stored)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Warehouse:
    """Publishes derived relations in the two forms the catalogue model uses.

    ``view`` registers a relation that is recomputed on every read; ``store``
    fully rebuilds a Parquet table and registers the stored copy under the same
    name, so later steps read the stored rows rather than recomputing them. A
    rebuild is written as a new version that becomes current once committed, so
    readers keep the previous table until the new one is whole.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def view(self, name: str, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def store(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        from shelfcast.sources.versioned import write_version

        write_version(self.spark, df, self.path(name), partition_by=partition_by).createOrReplaceTempView(name)
        return self.spark.table(name)
