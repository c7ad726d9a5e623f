"""Cart adds and the orders that answer them within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def answered_carts(stg_cart_events: DataFrame, stg_orders: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Each cart add with the user's earliest order of that product from then on.

    An order counts up to ``within_seconds`` later, both ends included; of several at one
    time the least event id is taken.  A cart add without a product has no order.  The
    next order is carried back in time along each user's events of a product, so a user
    with many cart adds and orders of one product doesn't multiply them.
    """
    carts = stg_cart_events.select("event_id", "user_id", "product_id", "added_at", F.col("added_at").alias("at"))
    orders = stg_orders.where(F.col("product_id").isNotNull()).select(
        "user_id", "product_id", F.col("ordered_at").alias("at"), F.struct("ordered_at", "event_id").alias("order"))
    # backwards, and by value: an order of the same moment counts wherever it was sorted
    later = (Window.partitionBy("user_id", "product_id").orderBy(F.unix_micros("at").desc())
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (carts.where(F.col("product_id").isNotNull()).unionByName(orders, allowMissingColumns=True)
               .withColumn("next", F.min("order").over(later))
               .where(F.col("event_id").isNotNull()))
    seconds = (F.unix_micros("next.ordered_at") - F.unix_micros("added_at")) / 1_000_000
    in_time = seconds <= within_seconds
    whole = matched.select("event_id", "user_id", "product_id", "added_at",
                           F.when(in_time, F.col("next.event_id")).alias("order_event_id"),
                           F.when(in_time, seconds).alias("seconds_to_order"))
    return whole.unionByName(carts.where(F.col("product_id").isNull()).drop("at"), allowMissingColumns=True)
