"""Landed snapshot files (one row per data line, all fields as text): convert, check, load.

Conversion: an empty field is missing (null) in every column; ``id`` is integer
text; ``price`` and ``rating_rate`` are decimal text rounded half away from zero
to cents and fail at 10^8 and 1000 in magnitude; ``rating_count`` is integer text
where a zero fraction such as ``120.0`` is allowed; ``loaded_at`` is
``YYYY-MM-DD HH:MM:SS``. Other text is kept exactly. A non-empty field that does
not convert fails. A file is rejected whole if a field fails, a required field
(id, title, price) is empty, or an id occurs on two lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import numbers as N
from shelfcast.functions.json_rules import code_list
from shelfcast.functions.time import parse_wall_clock
from shelfcast.schema import PRICE_LIMIT, RATE_LIMIT, SNAPSHOT_COLUMNS

REQUIRED = ("id", "title", "price")
TEXT_COLUMNS = ("title", "category", "description", "image")
# File rejection reasons.
BAD_VALUE = "bad_value"
NULL_REQUIRED = "null_required"
DUPLICATE_ID = "duplicate_id"


def _converted(column: str):
    text = F.col(column)
    if column == "id":
        return N.integer_text(text)
    if column == "price":
        return N.cents_within(N.decimal_text(text), PRICE_LIMIT, 10)
    if column == "rating_rate":
        return N.cents_within(N.decimal_text(text), RATE_LIMIT, 5)
    if column == "rating_count":
        return N.integer_text(text, allow_zero_fraction=True, kind="int")
    if column == "loaded_at":
        return parse_wall_clock(text)
    return text


def convert_lines(lines: DataFrame) -> DataFrame:
    """Each line with its nine converted columns and ``bad_fields``, the ascending list of
    columns whose non-empty text fails to convert. Also keeps the raw required-field text
    emptiness as ``_missing`` for the file checks."""
    converted = {c: F.when(F.col(c) != "", _converted(c)) for c in SNAPSHOT_COLUMNS}
    failures = [((F.col(c) != "") & converted[c].isNull(), c) for c in SNAPSHOT_COLUMNS if c not in TEXT_COLUMNS]
    missing = F.array_compact(F.array(*[F.when(F.col(c) == "", F.lit(c)) for c in REQUIRED]))
    return lines.select(
        "load_id",
        "batch_epoch",
        "row_no",
        *[converted[c].alias(c) for c in SNAPSHOT_COLUMNS],
        code_list(*failures).alias("bad_fields"),
        missing.alias("_missing"),
    )


def coerced_lines(converted: DataFrame) -> DataFrame:
    """The public form of the conversion: key, nine columns, ``bad_fields``."""
    return converted.select("load_id", "row_no", *SNAPSHOT_COLUMNS, "bad_fields")


def file_acceptance(converted: DataFrame) -> DataFrame:
    """Per file: batch epoch, lines, accepted and the ascending list of reasons.

    Lines are reduced per (file, id) first, which both finds repeated ids and
    carries the per-line failure counts, then per file.
    """
    per_id = converted.groupBy("load_id", "batch_epoch", "id").agg(
        F.count("*").alias("n"),
        F.count_if(F.size("bad_fields") > 0).alias("bad"),
        F.count_if(F.size("_missing") > 0).alias("missing"),
    )
    per_file = per_id.groupBy("load_id", "batch_epoch").agg(
        F.sum("n").alias("lines"),
        F.sum("bad").alias("bad"),
        F.sum("missing").alias("missing"),
        F.max(F.when(F.col("id").isNotNull(), F.col("n"))).alias("max_per_id"),
    )
    reasons = code_list(
        (F.col("bad") > 0, BAD_VALUE),
        (F.col("missing") > 0, NULL_REQUIRED),
        (F.coalesce(F.col("max_per_id") > 1, F.lit(False)), DUPLICATE_ID),
    )
    return per_file.select(
        "load_id", "batch_epoch", F.col("lines").cast("bigint").alias("lines"),
        (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons"),
    )


def accepted_lines(converted: DataFrame, acceptance: DataFrame) -> DataFrame:
    """The converted lines of accepted files, with their file id."""
    ok = acceptance.where("accepted").select("load_id")
    return converted.join(ok, "load_id", "left_semi").select("load_id", *SNAPSHOT_COLUMNS)


def duplicate_ids(lines: DataFrame) -> DataFrame:
    """Per file, the integer ids that occur on two or more lines."""
    ids = lines.select("load_id", N.integer_text(F.col("id")).alias("id")).where(F.col("id").isNotNull())
    return ids.groupBy("load_id", "id").agg(F.count("*").alias("occurrences")).where(F.col("occurrences") >= 2)


def null_violations(lines: DataFrame) -> DataFrame:
    """Per (file, required column): lines whose field is the empty string, when any."""
    counts = lines.groupBy("load_id").agg(*[F.count_if(F.col(c) == "").alias(c) for c in REQUIRED])
    long = counts.unpivot(["load_id"], list(REQUIRED), "column", "missing")
    return long.where(F.col("missing") > 0).select("load_id", "column", F.col("missing").cast("bigint"))


def _line_hash(seed: str):
    marked = [F.coalesce(F.col(c), F.lit("\u0000")) for c in SNAPSHOT_COLUMNS]
    flags = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in SNAPSHOT_COLUMNS])
    return F.xxhash64(F.lit(seed), F.col("row_no"), flags, *marked).cast("decimal(20,0)")


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Sets of files with the same batch epoch and the same lines (row number and all text).

    Files are grouped by a content signature (line count and two independent sums
    of line hashes), then every member is compared line by line with the group's
    first file, so the reported sets are exact.
    """
    signature = lines.groupBy("load_id", "batch_epoch").agg(
        F.count("*").alias("lines"), F.sum(_line_hash("a")).alias("s1"), F.sum(_line_hash("b")).alias("s2")
    )
    key = ["batch_epoch", "lines", "s1", "s2"]
    groups = signature.groupBy(*key).agg(F.min("load_id").alias("first_load_id"), F.count("*").alias("n"))
    members = signature.join(groups.where(F.col("n") >= 2), key).select("load_id", "first_load_id", "batch_epoch")
    member_lines = lines.join(members.select("load_id", "first_load_id"), "load_id")
    first_lines = lines.select(
        F.col("load_id").alias("first_load_id"), "row_no", *[F.col(c).alias(f"_f_{c}") for c in SNAPSHOT_COLUMNS]
    )
    same = F.lit(True)
    for c in SNAPSHOT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_f_{c}"))
    compared = member_lines.join(first_lines, ["first_load_id", "row_no"], "left").select(
        "load_id", "first_load_id", "batch_epoch", F.coalesce(same, F.lit(False)).alias("same")
    )
    confirmed = compared.groupBy("load_id", "first_load_id", "batch_epoch").agg(F.bool_and("same").alias("same"))
    sets = confirmed.where("same").groupBy("first_load_id", "batch_epoch").agg(F.count("*").alias("copies"))
    return sets.where(F.col("copies") >= 2)


def newest_accepted_file(acceptance: DataFrame) -> DataFrame:
    """The one accepted file with the largest batch epoch, then the largest load id (or none)."""
    newest = acceptance.where("accepted").agg(F.max(F.struct("batch_epoch", "load_id")).alias("f"))
    return newest.select(F.col("f.load_id").alias("load_id")).where(F.col("load_id").isNotNull())
