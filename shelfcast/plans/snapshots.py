"""Snapshot-file jobs over the landed snapshot lines (``snapshot_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import snapshots
from shelfcast.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from shelfcast.session import job_dir
from shelfcast.sources.snapshot_csv import CSV_OPTIONS
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import read_current, write_version


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_rows")


def coerce_snapshot_types(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line converted to the stored types, with the fields that fail."""
    return snapshots.coerced_lines(snapshots.convert_lines(_lines(spark, root)))


def snapshot_batch_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: whether it may be loaded, and why not."""
    return snapshots.file_acceptance(snapshots.convert_lines(_lines(spark, root)))


def batch_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids occurring on more than one line of one file."""
    return snapshots.duplicate_ids(_lines(spark, root))


def batch_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per file and required column, the lines missing that field."""
    return snapshots.null_violations(_lines(spark, root))


def redelivered_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed more than once with identical content."""
    return snapshots.redelivered_files(_lines(spark, root))


def load_snapshot_batches(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load every landed file once into the job's history; rejected files load nothing.

    Returns the rows appended to the history (nine columns). The per-file counts
    of lines read and rows loaded are kept beside the history in ``load_log``.
    """
    from shelfcast.streaming import snapshot_load

    target = job_dir(spark, "load_snapshot_batches", root, work_dir)
    snapshot_load.load_lines(_lines(spark, root), target)
    return snapshot_load.read_history(spark, target).select(*SNAPSHOT_COLUMNS)


def stream_load_snapshots(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The continuous snapshot load, drained over everything that has landed."""
    from shelfcast.streaming import snapshot_load

    target = job_dir(spark, "stream_load_snapshots", root, work_dir)
    snapshot_load.load_snapshots(spark, f"{root}/snapshot_rows.parquet", target)
    return snapshot_load.read_history(spark, target).select(*SNAPSHOT_COLUMNS)


def snapshot_csv_export(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Export the newest accepted file as one CSV with a header and read the export back.

    Each export is a new version beside the previous one, which it replaces for
    readers once complete. With no accepted file nothing is written, and the
    previous export (if any) stays current.
    """
    converted = snapshots.convert_lines(_lines(spark, root))
    acceptance = snapshots.file_acceptance(converted)
    newest = snapshots.newest_accepted_file(acceptance).collect()
    base = job_dir(spark, "snapshot_csv_export", root, work_dir)
    if newest:
        rows = converted.where(converted.load_id == newest[0].load_id).select(*SNAPSHOT_COLUMNS)
        write_version(spark, rows.repartition(1), base, fmt="csv", options=CSV_OPTIONS)
    current = read_current(spark, base, schema=SNAPSHOT_SCHEMA, fmt="csv", options={**CSV_OPTIONS, "mode": "FAILFAST"})
    if current is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return current
