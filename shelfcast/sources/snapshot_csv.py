"""Snapshot CSV files: written with a header in declared column order, read back typed.

Quoting doubles embedded quotes and keeps commas, newlines and leading or trailing
spaces inside quoted fields; missing values are empty unquoted fields and read
back as null. Reads use the declared schema and multi-line records and fail on
the first malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": WALL_CLOCK,
    "multiLine": "true",
}


def write_snapshot_csv(df: DataFrame, path: str, mode: str = "errorifexists"):
    """Write the nine snapshot columns as one CSV file with a header under ``path``."""
    df.select(*SNAPSHOT_COLUMNS).repartition(1).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot CSV with the declared schema; any malformed line fails the read."""
    return spark.read.schema(SNAPSHOT_SCHEMA).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


SNAPSHOT_TEXT_SCHEMA = ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS)


def read_snapshot_lines(spark: SparkSession, path: str, load_id: int) -> DataFrame:
    """One landed snapshot CSV file as text lines, in the shape of the landed-lines table.

    The nine fields are read by position with a declared all-text schema (never
    inferred); an empty field is the empty string; a malformed line fails the read.
    A multi-line CSV file is read by one task, so line numbers follow file order.
    ``batch_epoch`` is the epoch second of the file's stamp (its ``loaded_at`` text).
    """
    from pyspark.sql import functions as F

    from shelfcast.functions.time import epoch_seconds, parse_wall_clock

    text = (
        spark.read.schema(SNAPSHOT_TEXT_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )
    lines = text.select(
        F.lit(load_id).cast("bigint").alias("load_id"),
        (F.monotonically_increasing_id() + 1).cast("int").alias("row_no"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in SNAPSHOT_COLUMNS],
    )
    stamp = lines.select(F.max(epoch_seconds(parse_wall_clock(F.col("loaded_at"))))).scalar()
    return lines.select("load_id", stamp.alias("batch_epoch"), "row_no", *SNAPSHOT_COLUMNS)
