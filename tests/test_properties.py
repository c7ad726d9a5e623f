"""Laws that hold for any delivery order and partitioning."""

from decimal import Decimal

from pyspark.sql import functions as F
from shopstream.plans.layers import Layers, table_path
from shopstream.sources.messages import read_messages

FIXED = ["event_id", "event_type", "user_id", "timestamp", "quantity", "price", "total_amount",
         "status", "kafka_timestamp", "partition", "offset", "event_timestamp"]


def _cleaned(messages):
    return sorted((tuple(r) for r in Layers(messages).cleaned.select(*FIXED).collect()), key=repr)


def test_cleaning_ignores_order_and_partitioning(spark, data_root):
    messages = read_messages(spark, table_path(f"{data_root}/sf0.001", "shop_messages"))
    base = _cleaned(messages)
    shuffled = messages.orderBy(F.rand(5)).repartition(7)
    by_offset = messages.repartition(3, "offset").sortWithinPartitions(F.col("offset").desc())
    assert _cleaned(shuffled) == base
    assert _cleaned(by_offset) == base
