"""Load landed snapshot files into a history, each file checked whole before any of it is written.

Each batch of lines leaves out every file (``load_id``) that the load log has, converts the others, decides
per file, appends the lines of accepted files to ``<target>/history`` with ``_synched`` set at
insertion, and last appends per-file counts and reasons to ``<target>/load_log``. Readers count
only batches that the log has. All lines of a landed file lie in one source file, so a file is
always decided within one batch. Rejected files are not loaded at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators import snapshots
from shelfcast.schema import HISTORY_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_ROWS_SCHEMA
from shelfcast.streaming.common import (
    BATCH_COLUMN,
    RANGE_COLUMN,
    check_unchanged,
    ensure_table,
    logged_batches,
    new_batch,
    not_logged,
    read_stream,
    run,
    write_batch,
    write_log,
)

LOG_SCHEMA = "load_id bigint, batch_epoch bigint, lines bigint, accepted boolean, reasons array<string>, loaded bigint"


def load_lines(lines: DataFrame, target: str) -> None:
    """Load the files among ``lines`` that the log at ``target`` doesn't have yet."""
    spark = lines.sparkSession
    ensure_table(spark, f"{target}/history", HISTORY_SCHEMA)
    ensure_table(spark, f"{target}/load_log", LOG_SCHEMA)
    batch = new_batch()
    new = not_logged(lines, "load_id", target).dropDuplicates(["load_id", "row_no"])
    converted = snapshots.convert_lines(new).persist()
    acceptance = snapshots.file_acceptance(converted).persist()
    try:
        rows = snapshots.accepted_lines(converted, acceptance).select(*SNAPSHOT_COLUMNS)
        write_batch(rows.withColumn("_synched", F.localtimestamp()), f"{target}/history", batch)
        loaded = F.when(F.col("accepted"), F.col("lines")).otherwise(F.lit(0)).cast("bigint")
        write_log(acceptance.withColumn("loaded", loaded), "load_id", target, batch)
    finally:
        acceptance.unpersist()
        converted.unpersist()


def load_snapshots(
    spark: SparkSession, source: str, target: str, trigger: str | None = "available_now", max_files: int | None = None
):
    """Load snapshot lines from ``source`` as their files land; returns the query."""
    check_unchanged(spark, source, target)
    lines = read_stream(spark, source, SNAPSHOT_ROWS_SCHEMA, max_files)
    builder = lines.writeStream.foreachBatch(lambda batch, _: load_lines(batch, target)).option(
        "checkpointLocation", f"{target}/_checkpoint"
    )
    return run(builder, trigger)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType([*HISTORY_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    history = spark.read.schema(schema).parquet(f"{target}/history")
    return logged_batches(spark, history, target).select(*SNAPSHOT_COLUMNS, "_synched")


def read_load_log(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/load_log").drop(RANGE_COLUMN)


def load_snapshot_file(spark: SparkSession, path: str, target: str, load_id: int) -> DataFrame:
    """Check one landed snapshot CSV file whole and append it to ``<target>/history`` if accepted.

    Loading the same ``load_id`` again adds nothing.
    Returns the file's acceptance row.
    """
    from shelfcast.sources.snapshot_csv import read_snapshot_lines

    lines = read_snapshot_lines(spark, path, load_id).persist()
    try:
        load_lines(lines, target)
        return snapshots.file_acceptance(snapshots.convert_lines(lines)).select(
            "load_id", "lines", "accepted", "reasons"
        ).collect()[0]
    finally:
        lines.unpersist()
