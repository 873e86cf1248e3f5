"""Landed API responses: split into records, check every record, decide per response.

Re-delivered responses are first collapsed to one per ``fetch_id`` (the one
shuffle). Each response is then split into one row per record, where every
rule is a plain column expression, and the per-response decision is a partial
aggregation over those rows. Both keep the ``fetch_id`` partitioning of the
de-duplication, so neither shuffles again.

Record rules: a record is a JSON object with no key twice; ``id`` an integer
(``3.0`` counts), ``title`` a string and ``price`` a number are required;
``description``, ``image`` and ``category`` are optional strings; ``rating`` is an
optional object with an optional number ``rate`` and integer ``count``. A present
key may not be null; extra keys pass. A response holding valid records fails
whole when two of them share an id, a title is the empty string, or a price or
rate rounded to cents reaches its stored limit, or a count is too large to store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import json_rules as J
from shelfcast.functions.time import epoch_seconds, to_day, truncate_to_second
from shelfcast.schema import PRICE_LIMIT, RATE_LIMIT, SNAPSHOT_COLUMNS

OK_STATUS = 200
LATE_LANDING_SECONDS = 3600

# Record error codes.
UNREADABLE = "unreadable"
NOT_OBJECT = "not_object"
DUPLICATE_KEY = "duplicate_key"
# Response rejection reasons.
DUPLICATE_ID = "duplicate_id"
EMPTY_TITLE = "empty_title"
PRICE_OVERFLOW = "price_overflow"
RATE_OVERFLOW = "rate_overflow"
COUNT_OVERFLOW = "count_overflow"


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per ``fetch_id``: re-delivered copies are identical, so any copy stands for all."""
    return responses.dropDuplicates(["fetch_id"])


_FIELDS = ("id", "title", "price", "description", "image", "category", "rating")
_RESPONSE_COLUMNS = ["fetch_id", "endpoint", "fetched_at", "landed_at", "status_code"]


#: A JSON string with its quotes.
_STRING = r'(?s)"(?:[^"\\]++|\\.)*+"'
#: Put before the text of every string, and in place of a bare NaN, as JSON text and as read.
_TEXT_MARK, _TEXT_MARK_READ = "\\u0001", "\x01"
_NAN_MARK, _NAN_MARK_READ = '"\\u0002NaN"', "\x02NaN"
_PLAIN_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _element_texts(framed: Column) -> Column:
    """The elements' texts of the only array in a framed body, with marks that tell strings and bare NaNs apart."""
    outside = F.transform(F.split(framed, _STRING, -1), lambda x: F.replace(x, F.lit("NaN"), F.lit(_NAN_MARK)))
    strings = F.transform(F.regexp_extract_all(framed, F.lit(_STRING), F.lit(0)), lambda x: F.concat(F.lit('"' + _TEXT_MARK), F.substring(x, 2, 1 << 30)))
    marked = F.array_join(F.flatten(F.zip_with(outside, strings, lambda x, y: F.array(x, F.coalesce(y, F.lit(""))))), "")
    split = F.from_json(marked, "array<array<string>>", _PLAIN_JSON)
    return F.when(F.size(split) == 1, F.get(split, F.lit(0)))


def _plain_text(text: Column, nan: str) -> Column:
    """An element's JSON text without marks, with ``nan`` for a bare NaN."""
    string = F.to_json(F.array(F.substring(text, 2, 1 << 30)))
    return (
        F.when(text.startswith(_TEXT_MARK_READ), F.substring(string, F.lit(2), F.length(string) - 2))
        .when(text == _NAN_MARK_READ, F.lit(nan))
        .otherwise(F.replace(F.replace(text, F.lit(_NAN_MARK), F.lit(nan)), F.lit('"' + _TEXT_MARK), F.lit('"')))
    )


def _split(responses: DataFrame) -> DataFrame:
    """One row per record, and one empty marker row for a response with no records.

    The body is parsed as the only element of an array around it, so text or a second
    array after it makes it unreadable; so do a truncated body, a non-array and a non-200 status.
    A body is parsed once, as a VARIANT array. Only one that this refuses (a key given twice, a
    bare NaN) is split into element texts, each parsed on its own, so that one bad element cannot
    hide the others. There a bare NaN counts as a boolean, a type that no field may have.
    """
    body = F.col("body")
    framed = F.concat(F.lit("["), body, F.lit("]"))
    looks_right = (F.col("status_code") == OK_STATUS) & F.startswith(F.ltrim(body, F.lit(" \t\r\n")), F.lit("["))
    whole = F.try_variant_get(F.try_parse_json(F.when(looks_right, framed)), "$", "array<variant>")
    strict = F.when(F.size(whole) == 1, F.try_variant_get(F.get(whole, F.lit(0)), "$", "array<variant>"))
    parsed = responses.select(*_RESPONSE_COLUMNS, "body", looks_right.alias("_looks_right"), strict.alias("_strict"))
    texts = F.when(F.col("_looks_right") & F.col("_strict").isNull(), _element_texts(framed))
    framed_rows = parsed.select(*_RESPONSE_COLUMNS, "body", "_strict", texts.alias("_texts"))
    count = F.coalesce(F.size(F.col("_strict")), F.size(F.col("_texts")), F.lit(1))
    readable = F.col("_strict").isNotNull() | F.col("_texts").isNotNull()
    indexes = F.when(count > 0, F.sequence(F.lit(0), count - 1))
    exploded = framed_rows.select("*", readable.alias("readable"), F.explode_outer(indexes).alias("_i"))
    value = F.get(F.col("_strict"), F.col("_i"))
    text = F.get(F.col("_texts"), F.col("_i"))
    readable_row = F.col("readable") & F.col("_i").isNotNull()
    return exploded.select(
        *_RESPONSE_COLUMNS,
        "readable",
        F.col("_i").isNotNull().alias("present"),
        F.when(F.col("readable"), F.col("_i")).cast("int").alias("position"),
        F.when(readable_row, F.coalesce(F.to_json(value), _plain_text(text, "NaN"))).otherwise(body).alias("element"),
        F.when(readable_row, F.coalesce(value, F.try_parse_json(_plain_text(text, "false")))).alias("v"),
        F.startswith(text, F.lit("{")).alias("_object_text"),
    )


def assess_records(responses: DataFrame) -> DataFrame:
    """Every record of every response with its error codes and extracted fields.

    Columns: the response columns, ``readable``, ``present`` (false only on the
    marker row of a response without records), ``position``, ``record`` (JSON
    text, or the whole body when unreadable), ``errors`` and the typed fields.
    All checks are plain column expressions on the exploded rows.
    """
    rows = _split(responses)
    v = F.col("v")
    t = {f: J.json_type(v, f"$.{f}") for f in _FIELDS}
    rating = F.when(J.is_object(t["rating"]), F.try_variant_get(v, "$.rating", "variant"))
    rate_t, count_t = J.json_type(rating, "$.rate"), J.json_type(rating, "$.count")
    rating_obj = J.is_object(t["rating"])
    id_value = F.try_variant_get(v, "$.id", "bigint")
    object_errors = J.code_list(
        (t["id"].isNull(), "missing_id"),
        (t["id"].isNotNull() & (~J.is_integer(t["id"], F.try_variant_get(v, "$.id", "double")) | id_value.isNull()), "id_type"),
        (t["title"].isNull(), "missing_title"),
        (t["title"].isNotNull() & ~J.is_string(t["title"]), "title_type"),
        (t["price"].isNull(), "missing_price"),
        (t["price"].isNotNull() & ~J.is_number(t["price"]), "price_type"),
        (t["description"].isNotNull() & ~J.is_string(t["description"]), "description_type"),
        (t["image"].isNotNull() & ~J.is_string(t["image"]), "image_type"),
        (t["category"].isNotNull() & ~J.is_string(t["category"]), "category_type"),
        (t["rating"].isNotNull() & ~rating_obj, "rating_type"),
        (rating_obj & rate_t.isNotNull() & ~J.is_number(rate_t), "rate_type"),
        (rating_obj & count_t.isNotNull() & ~J.is_integer(count_t, F.try_variant_get(rating, "$.count", "double")), "count_type"),
    )
    duplicate_key = v.isNull() & F.coalesce(F.col("_object_text"), F.lit(False))
    errors = (
        F.when(~F.col("readable"), F.array(F.lit(UNREADABLE)))
        .when(duplicate_key, F.array(F.lit(DUPLICATE_KEY)))
        .when(~F.coalesce(J.is_object(F.schema_of_variant(v)), F.lit(False)), F.array(F.lit(NOT_OBJECT)))
        .otherwise(object_errors)
    )
    return rows.select(
        *_RESPONSE_COLUMNS,
        "readable",
        "present",
        "position",
        F.coalesce(F.col("element"), F.lit("null")).alias("record"),
        F.when(F.col("present"), errors).alias("errors"),
        id_value.alias("id"),
        F.try_variant_get(v, "$.title", "string").alias("title"),
        F.try_variant_get(v, "$.price", "double").alias("price"),
        F.round(F.try_variant_get(v, "$.price", "decimal(38,28)"), 2).alias("price_cents"),
        F.try_variant_get(v, "$.description", "string").alias("description"),
        F.try_variant_get(v, "$.image", "string").alias("image"),
        F.try_variant_get(v, "$.category", "string").alias("category"),
        F.try_variant_get(rating, "$.rate", "double").alias("rating_rate"),
        F.round(F.try_variant_get(rating, "$.rate", "decimal(38,28)"), 2).alias("rate_cents"),
        F.try_variant_get(rating, "$.count", "bigint").alias("rating_count"),
        count_t.isNotNull().alias("has_count"),
    )


def _is_valid() -> Column:
    return F.col("present") & (F.size("errors") == 0)


def _own_faults() -> list[tuple[Column, str]]:
    """What in a valid record rejects its whole response, besides an id that another one has."""
    return [
        (F.col("has_count") & F.col("rating_count").try_cast("int").isNull(), COUNT_OVERFLOW),
        (F.col("title") == "", EMPTY_TITLE),
        (F.coalesce(F.abs(F.col("price_cents")) >= PRICE_LIMIT, F.lit(True)), PRICE_OVERFLOW),
        (F.col("rating_rate").isNotNull() & F.coalesce(F.abs(F.col("rate_cents")) >= RATE_LIMIT, F.lit(True)), RATE_OVERFLOW),
    ]


def decide_responses(records: DataFrame) -> DataFrame:
    """Per response: records fetched, valid records, rejection reasons, acceptance and outcome.

    A partial aggregation per response; after the de-duplication shuffle the
    records are already partitioned by ``fetch_id``, so it needs no shuffle of its own.
    """
    valid, faults = _is_valid(), _own_faults()
    per_response = records.groupBy(*_RESPONSE_COLUMNS, "readable").agg(
        F.count_if(F.col("present")).alias("fetched"),
        F.count_if(valid).alias("valid_records"),
        F.size(F.collect_set(F.when(valid, F.col("id")))).alias("_ids"),
        *[F.bool_or(valid & condition).alias(f"_{code}") for condition, code in faults],
    )
    reasons = J.code_list((F.col("_ids") < F.col("valid_records"), DUPLICATE_ID), *[(F.col(f"_{code}"), code) for _, code in faults])
    accepted = (F.col("valid_records") > 0) & (F.size("reasons") == 0)
    outcome = (
        F.when(F.col("status_code") != OK_STATUS, F.lit("http_error"))
        .when(~F.col("readable"), F.lit("unreadable"))
        .when(F.col("fetched") == 0, F.lit("empty"))
        .when(F.col("valid_records") == 0, F.lit("no_valid"))
        .when(~F.col("accepted"), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    return (
        per_response.withColumn("reasons", reasons)
        .withColumn("accepted", accepted)
        .withColumn("outcome", outcome)
        .drop("_ids", *[f"_{code}" for _, code in faults])
    )


def _present(records: DataFrame) -> DataFrame:
    return records.where(F.col("present"))


def _records_where(records: DataFrame, condition: Column, *columns: str) -> DataFrame:
    """The named columns of the records meeting ``condition``.

    The condition is evaluated inside an explode of at most one element and the
    emptiness test is on the explode's output: a plain filter on ``errors`` would
    be pushed below the projection with the whole record computation copied into it.
    """
    kept = F.explode_outer(F.when(F.col("present") & condition, F.array(F.struct(*columns))))
    return records.select(kept.alias("_kept")).where(F.col("_kept").isNotNull()).select("_kept.*")


def payload_records(records: DataFrame) -> DataFrame:
    """Each response split into records with their position; an unsplittable one stays whole."""
    return _present(records).select("fetch_id", "position", "fetched_at", "readable", "record")


def record_validation(records: DataFrame) -> DataFrame:
    """Every record with its validity and the ascending list of rules it breaks."""
    return _present(records).select("fetch_id", "position", (F.size("errors") == 0).alias("valid"), "errors")


def valid_records(records: DataFrame) -> DataFrame:
    """The valid side: each valid record flattened and stamped with its fetch time."""
    rows = _records_where(
        records, F.size("errors") == 0, "fetch_id", "position", "id", "title", "price", "description", "image",
        "category", "rating_rate", "rating_count", "fetched_at",
    )
    return rows.withColumn("loaded_at", truncate_to_second(F.col("fetched_at"))).drop("fetched_at")


def quarantine_records(records: DataFrame) -> DataFrame:
    """The rejected side, unchanged, with every reason, filed under the fetch's epoch second."""
    rows = _records_where(records, F.size("errors") > 0, "fetch_id", "position", "fetched_at", "record", "errors")
    return rows.select(
        "fetch_id", "position", epoch_seconds(F.col("fetched_at")).alias("batch_epoch"), "record", "errors"
    )


def quarantine_reason_counts(records: DataFrame) -> DataFrame:
    """Invalid records per fetch day and broken rule; a record with two codes counts under both."""
    rows = _records_where(records, F.size("errors") > 0, "fetched_at", "errors")
    codes = rows.select(to_day(F.col("fetched_at")).alias("ds"), F.explode("errors").alias("code"))
    return codes.groupBy("ds", "code").agg(F.count("*").alias("records"))


def batch_acceptance(decisions: DataFrame) -> DataFrame:
    """Per response with valid records: their count, the decision and its reasons."""
    return decisions.where(F.col("valid_records") > 0).select("fetch_id", "valid_records", "accepted", "reasons")


def load_counts(decisions: DataFrame) -> DataFrame:
    """Per response: records fetched, records valid and rows loaded."""
    loaded = F.when(F.col("accepted"), F.col("valid_records")).otherwise(F.lit(0)).cast("bigint")
    return decisions.select("fetch_id", "fetched", F.col("valid_records").alias("valid"), loaded.alias("loaded"))


def fetch_outcomes(decisions: DataFrame) -> DataFrame:
    """Per response: what ingestion makes of it, and whether it landed more than an hour late."""
    late = F.col("landed_at") > F.timestamp_add("SECOND", F.lit(LATE_LANDING_SECONDS), F.col("fetched_at"))
    return decisions.select("fetch_id", "endpoint", "fetched_at", "status_code", late.alias("landed_late"), "outcome")


def accepted_rows(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """The history rows of accepted responses: typed, cents-rounded, empty strings as null."""
    accepted = decisions.where("accepted").select("fetch_id")
    rows = _records_where(records, F.size("errors") == 0, *_HISTORY_FIELDS).join(accepted, "fetch_id", "left_semi")
    return _history_rows(rows).select(*SNAPSHOT_COLUMNS)


_HISTORY_FIELDS = ["fetch_id", "fetched_at", "id", "title", "price_cents", "category", "description", "image",
                   "rate_cents", "rating_count"]


def _history_rows(rows: DataFrame) -> DataFrame:
    """Valid records as history rows, with their ``fetch_id``."""

    def text(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    return rows.select(
        "fetch_id",
        "id",
        text("title").alias("title"),
        F.col("price_cents").cast("decimal(10,2)").alias("price"),
        text("category").alias("category"),
        text("description").alias("description"),
        text("image").alias("image"),
        F.col("rate_cents").cast("decimal(5,2)").alias("rating_rate"),
        F.col("rating_count").cast("int").alias("rating_count"),
        truncate_to_second(F.col("fetched_at")).alias("loaded_at"),
    )


def rejected_records(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """The valid records of responses that were rejected whole, with the ``reasons`` that each of them gives itself."""
    rejected = decisions.where((F.col("valid_records") > 0) & ~F.col("accepted")).select("fetch_id")
    faulty = _own_faults()
    fields = list(dict.fromkeys([*_HISTORY_FIELDS, "position", "record", "price", "rating_rate", "has_count"]))
    rows = _records_where(records, F.size("errors") == 0, *fields).join(rejected, "fetch_id", "left_semi")
    same_id = F.count("*").over(Window.partitionBy("fetch_id", "id")) > 1
    return rows.withColumn("_same_id", same_id).withColumn("reasons", J.code_list((F.col("_same_id"), DUPLICATE_ID), *faulty)).drop("_same_id")


def recovered_rows(rejected: DataFrame) -> DataFrame:
    """History rows, with their ``fetch_id``, of the rejected records that are not at fault."""
    return _history_rows(rejected.where(F.size("reasons") == 0))
