"""Encode Silver events back into JSON messages for replay.

Each event becomes one UTF-8 JSON object with the fields its type carries;
null fields are left out.  Event time is written as UTC text with six fraction
digits, so parsing the message again reproduces the exact timestamp.  The
result has the ``value`` column a message sink (Kafka or files) expects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
REPLAY_TOPIC = "shop_events"
COMMON_FIELDS = ["event_id", "user_id", "product_id", "product_name", "category"]
TYPE_FIELDS = {
    "page_views": ("page_view", ["session_id"]),
    "cart_events": ("add_to_cart", ["quantity", "price"]),
    "orders": ("order_placed", ["order_id", "quantity", "price", "total_amount",
                                "payment_method", "status"]),
}


def encode_events(df: DataFrame, event_type: str, fields: list[str]) -> DataFrame:
    payload = F.struct(
        F.lit(event_type).alias("event_type"),
        *[F.col(c) for c in COMMON_FIELDS[:2]],
        F.date_format("event_timestamp", EVENT_TIME_FORMAT).alias("timestamp"),
        *[F.col(c) for c in COMMON_FIELDS[2:]],
        *[F.col(c) for c in fields],
    )
    return df.select("event_id", F.lit(event_type).alias("event_type"),
                     F.encode(F.to_json(payload), "UTF-8").alias("value"))


def encode_silver_events(silver: dict[str, DataFrame]) -> DataFrame:
    parts = [encode_events(silver[name], etype, fields)
             for name, (etype, fields) in TYPE_FIELDS.items()]
    return reduce(DataFrame.unionByName, parts)


def write_messages(events: DataFrame, path: str, topic: str | None = None,
                   bootstrap_servers: str | None = None) -> None:
    """Write encoded events to a Kafka topic, or as Parquet messages to ``path``.

    Stored messages have the whole broker envelope, numbered by partition, so they
    can be read and ingested like any others.
    """
    if bootstrap_servers:
        (events.select(F.col("event_id").cast("binary").alias("key"), "value").write
         .format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        place = F.monotonically_increasing_id()  # the partition, and the row in it in the lower 33 bits
        (events.select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit(topic or REPLAY_TOPIC).alias("topic"),
            F.shiftright(place, 33).cast("int").alias("partition"), place.bitwiseAND((1 << 33) - 1).alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
         .write.mode("errorifexists").parquet(path))
