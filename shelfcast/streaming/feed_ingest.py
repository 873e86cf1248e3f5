"""Ingest landed API responses: validate, quarantine, and append accepted records to a history.

Each batch of responses leaves out every ``fetch_id`` that the load log has, and

- appends the rows of accepted responses to ``<target>/history`` with ``_synched``
  set at insertion;
- appends every invalid or unreadable record, with all its reasons, to
  ``<target>/quarantine`` as JSON lines with their ``batch_epoch``. They have no
  folder for each epoch, as nearly every response would need its own;
- last, appends per-response counts (fetched, valid, loaded) and the outcome to
  ``<target>/load_log``.

Readers count only batches that the log has. A batch that stopped half way is therefore
done again without loading anything twice. One ingest at a time may write to a target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators import feed
from shelfcast.schema import FEED_RESPONSES_SCHEMA, HISTORY_SCHEMA, SNAPSHOT_COLUMNS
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

RECOVERED_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType()), *HISTORY_SCHEMA.fields])
LOG_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz, fetched bigint, valid bigint, loaded bigint, outcome string"


def ingest_responses(responses: DataFrame, target: str) -> None:
    """Load the responses that the log at ``target`` doesn't have yet."""
    spark = responses.sparkSession
    ensure_table(spark, f"{target}/history", HISTORY_SCHEMA)
    ensure_table(spark, f"{target}/load_log", LOG_SCHEMA)
    batch = new_batch()
    records = feed.assess_records(feed.unique_responses(not_logged(responses, "fetch_id", target))).persist()
    decisions = feed.decide_responses(records).persist()
    try:
        rows = feed.accepted_rows(records, decisions).withColumn("_synched", F.localtimestamp())
        write_batch(rows, f"{target}/history", batch)
        write_batch(feed.quarantine_records(records), f"{target}/quarantine", batch, (), "json")
        loaded = F.when(F.col("accepted"), F.col("valid_records")).otherwise(F.lit(0)).cast("bigint")
        log = decisions.select("fetch_id", "fetched_at", "fetched", F.col("valid_records").alias("valid"), loaded.alias("loaded"), "outcome")
        write_log(log, "fetch_id", target, batch)
    finally:
        decisions.unpersist()
        records.unpersist()


def recover_rejected(responses: DataFrame, target: str) -> None:
    """Load what is usable from responses that were rejected whole, each once.

    Records at fault go to ``<target>/quarantine`` with their text and reasons; the others are appended to ``<target>/history``,
    with ``_synched`` set at insertion and the ``fetch_id`` that they came with. The log is written last, as by the ingest.
    """
    spark = responses.sparkSession
    ensure_table(spark, f"{target}/history", RECOVERED_SCHEMA)
    ensure_table(spark, f"{target}/load_log", "fetch_id bigint")
    batch = new_batch()
    records = feed.assess_records(feed.unique_responses(not_logged(responses, "fetch_id", target)))
    rejected = feed.rejected_records(records, feed.decide_responses(records)).persist()
    try:
        write_batch(feed.recovered_rows(rejected).withColumn("_synched", F.localtimestamp()), f"{target}/history", batch)
        faulty = rejected.where(F.size("reasons") > 0).select("fetch_id", "position", "record", "reasons")
        write_batch(faulty, f"{target}/quarantine", batch, (), "json")
        write_log(rejected.select("fetch_id").distinct(), "fetch_id", target, batch)
    finally:
        rejected.unpersist()


def read_recovered(spark: SparkSession, target: str) -> DataFrame:
    """The rows appended by recoveries at ``target``, with their ``fetch_id``."""
    schema = T.StructType([*RECOVERED_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return logged_batches(spark, spark.read.schema(schema).parquet(f"{target}/history"), target).drop(BATCH_COLUMN)


def ingest_feed(
    spark: SparkSession,
    source: str,
    target: str,
    trigger: str | None = "available_now",
    max_files: int | None = None,
):
    """Ingest responses from ``source`` as their files land; returns the query."""
    check_unchanged(spark, source, target)
    responses = read_stream(spark, source, FEED_RESPONSES_SCHEMA, max_files)
    builder = (
        responses.writeStream.foreachBatch(lambda batch, _: ingest_responses(batch, target))
        .option("checkpointLocation", f"{target}/_checkpoint")
    )
    return run(builder, trigger)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The history appended by the ingest at ``target`` (ten columns)."""
    schema = T.StructType([*HISTORY_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    history = spark.read.schema(schema).parquet(f"{target}/history")
    return logged_batches(spark, history, target).select(*SNAPSHOT_COLUMNS, "_synched")


def read_load_log(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/load_log").drop(RANGE_COLUMN)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined records of finished batches. Older batches may have a folder for each ``batch_epoch`` instead of the column."""
    schema = "fetch_id bigint, position int, record string, errors array<string>, batch_epoch bigint"
    rows = spark.read.schema(schema).option("recursiveFileLookup", True).json(f"{target}/quarantine")

    def folder(name: str) -> Column:
        return F.regexp_extract("_metadata.file_path", f"/{name}=(-?[0-9]+)/", 1).try_cast("bigint")

    epoch = F.coalesce("batch_epoch", folder("batch_epoch")).alias("batch_epoch")
    return logged_batches(spark, rows.select("fetch_id", "position", "record", "errors", epoch, folder(BATCH_COLUMN).alias(BATCH_COLUMN)), target)
