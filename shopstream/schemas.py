"""Schemas of the message envelope, the event payload and every stored table."""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of one message as a stream source hands it over.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The fixed 14-field event payload.  Absent fields read as null and unknown
# fields are ignored.
PAYLOAD_FIELDS = [
    ("event_type", T.StringType()),
    ("event_id", T.StringType()),
    ("user_id", T.StringType()),
    ("timestamp", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("session_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", T.DoubleType()),
    ("order_id", T.StringType()),
    ("total_amount", T.DoubleType()),
    ("payment_method", T.StringType()),
    ("status", T.StringType()),
]
PAYLOAD_NAMES = [name for name, _ in PAYLOAD_FIELDS]

# Text fields sent by newer app versions; declared only when a job widens the
# payload schema.
APP_FIELDS = [("app_version", T.StringType()), ("coupon", T.StringType())]


def payload_schema(extra_fields=()) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in [*PAYLOAD_FIELDS, *extra_fields]])


BROKER_COLUMNS = ["kafka_timestamp", "partition", "offset"]
BRONZE_COLUMNS = PAYLOAD_NAMES + BROKER_COLUMNS + ["event_timestamp", "ingested_at"]


def bronze_schema(extra_fields=()) -> T.StructType:
    """The 19 Bronze columns, plus any declared extra payload fields at the end."""
    return T.StructType([
        *payload_schema().fields,
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        *[T.StructField(n, t) for n, t in extra_fields],
    ])


REQUIRED_FIELDS = ["event_id", "user_id", "event_type", "event_timestamp"]

PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
ORDER_PLACED = "order_placed"
ROUTED_TYPES = [PAGE_VIEW, ADD_TO_CART, ORDER_PLACED]

PAGE_VIEWS_COLUMNS = [
    "event_id", "user_id", "session_id", "product_id", "product_name", "category",
    "event_timestamp", "kafka_timestamp", "ingested_at", "processed_at",
]
CART_EVENTS_COLUMNS = [
    "event_id", "user_id", "product_id", "product_name", "category", "quantity",
    "price", "line_total", "event_timestamp", "kafka_timestamp", "ingested_at",
    "processed_at",
]
ORDERS_COLUMNS = [
    "event_id", "order_id", "user_id", "product_id", "product_name", "category",
    "quantity", "price", "total_amount", "payment_method", "status", "is_failed",
    "event_timestamp", "kafka_timestamp", "ingested_at", "processed_at",
]
SILVER_TABLES = {
    "page_views": PAGE_VIEWS_COLUMNS,
    "cart_events": CART_EVENTS_COLUMNS,
    "orders": ORDERS_COLUMNS,
}
# Silver columns that record when a row was handled, not what it says.
AUDIT_COLUMNS = ["ingested_at", "processed_at"]

GOLD_TABLES = ["fct_orders", "fct_conversion_funnel", "dim_product_performance"]
