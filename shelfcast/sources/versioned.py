"""Replace-after-complete publication of a rewritten table.

A rewrite goes to a new ``version=<n>`` folder beside the earlier ones; readers
take the newest version whose write committed (it carries Spark's ``_SUCCESS``
marker). The previous copy therefore stays readable until the new one is whole.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"
_PREFIX = "version="
#: Tasks put their files in place themselves. Otherwise the driver would do it in the end, one folder after another. Where readers
#: ignore what isn't finished, as they do here, no one sees the files too early.
PLACED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, hpath = _filesystem(spark, path)
    return fs.exists(hpath)


def committed_versions(spark: SparkSession, base: str, after: int = -1) -> list[int]:
    """Version numbers above ``after`` under ``base`` whose write committed, ascending."""
    fs, hbase = _filesystem(spark, base)
    if not fs.exists(hbase):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hbase):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and int(name[len(_PREFIX):]) > after and status.isDirectory():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def read_current(
    spark: SparkSession, base: str, schema=None, fmt: str = "parquet", options: dict | None = None
) -> DataFrame | None:
    """The newest committed version under ``base``, or None when there is none."""
    versions = committed_versions(spark, base)
    if not versions:
        return None
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{base}/{_PREFIX}{versions[-1]}")


def next_version(spark: SparkSession, base: str) -> str:
    """The folder for a version newer than all under ``base``."""
    versions = committed_versions(spark, base)
    return f"{base}/{_PREFIX}{max(time.time_ns() // 1000, (versions[-1] + 1) if versions else 0)}"


def save_version(spark: SparkSession, df: DataFrame, base: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                 options: dict | None = None, accept: Callable[[], None] | None = None) -> None:
    """Write ``df`` as a new version under ``base``.

    ``accept`` is called once the rows are written. If it raises an error, the version is never committed.
    """
    path = next_version(spark, base)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.options(**PLACED_BY_TASKS).partitionBy(*partition_by)
    if accept:
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").save(path)
        accept()
        fs, marker = _filesystem(spark, f"{path}/{_MARKER}")
        fs.create(marker).close()
    else:
        writer.save(path)


def write_version(
    spark: SparkSession,
    df: DataFrame,
    base: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    accept: Callable[[], None] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version under ``base`` as ``save_version`` does, and return the newest committed version."""
    save_version(spark, df, base, partition_by, fmt, options, accept)
    return read_current(spark, base, schema=df.schema, fmt=fmt, options=options)
