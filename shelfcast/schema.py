"""Declared schemas and fixed vocabulary of the catalogue model.

Nothing is ever inferred: every reader applies one of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight product attributes carried by every history row, in stored order.
PRODUCT_COLUMNS = [
    "title",
    "price",
    "category",
    "description",
    "image",
    "rating_rate",
    "rating_count",
]

# Snapshot columns in declared (CSV) order.
SNAPSHOT_COLUMNS = ["id", *PRODUCT_COLUMNS, "loaded_at"]

PRICE_TYPE = T.DecimalType(10, 2)
RATE_TYPE = T.DecimalType(5, 2)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("rating_rate", RATE_TYPE),
        T.StructField("rating_count", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

HISTORY_SCHEMA = T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField("_synched", T.TimestampNTZType())])

FEED_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SNAPSHOT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("batch_epoch", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in SNAPSHOT_COLUMNS],
    ]
)

LOOKUP_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

CATEGORY_RATES_SCHEMA = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("annual_rate", T.DoubleType())]
)

TABLE_SCHEMAS = {
    "product_history": HISTORY_SCHEMA,
    "catalog_snapshot": SNAPSHOT_SCHEMA,
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "snapshot_rows": SNAPSHOT_ROWS_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
    "category_rates": CATEGORY_RATES_SCHEMA,
}

# Sale status values of the product status model.
ACTIVE = "active"
OUT_OF_SALE = "out_of_sale"
STATUS_VALUES = (ACTIVE, OUT_OF_SALE)

# Model thresholds: a product is active when seen within this many days of the
# run date, and needs this many positive-price observations to be forecast.
ACTIVITY_DAYS = 30
MIN_OBSERVATIONS = 30
FORECAST_HORIZON_DAYS = 30
BACKFILL_DAYS = 365

# Stored-type limits: DECIMAL(10,2) prices and DECIMAL(5,2) ratings overflow at these magnitudes.
PRICE_LIMIT = 10**8
RATE_LIMIT = 1000

# Category trend rates used when no rate table is given: yearly relative price change.
DEFAULT_CATEGORY_RATES = {
    "electronics": -0.1,
    "men's clothing": 0.1,
    "women's clothing": 0.1,
    "jewelry": 0.2,
}
