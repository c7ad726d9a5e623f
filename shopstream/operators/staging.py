"""Staging relations: thin, unstored renames of the Silver tables.

Each drops the audit timestamps, renames the event time and adds its UTC day.
They are exposed by name for SQL as temporary views and never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import day_of


def stg_page_views(page_views: DataFrame) -> DataFrame:
    return page_views.select(
        "event_id", "user_id", "session_id", "product_id", "product_name", "category",
        F.col("event_timestamp").alias("viewed_at"),
        day_of("event_timestamp").alias("view_date"),
    )


def stg_cart_events(cart_events: DataFrame) -> DataFrame:
    return cart_events.select(
        "event_id", "user_id", "product_id", "product_name", "category", "quantity",
        "price", "line_total",
        F.col("event_timestamp").alias("added_at"),
        day_of("event_timestamp").alias("cart_date"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "event_id", "order_id", "user_id", "product_id", "product_name", "category",
        "quantity", "price", "total_amount", "payment_method", "status", "is_failed",
        F.col("event_timestamp").alias("ordered_at"),
        day_of("event_timestamp").alias("order_date"),
    )


STAGING = {
    "stg_page_views": ("page_views", stg_page_views),
    "stg_cart_events": ("cart_events", stg_cart_events),
    "stg_orders": ("orders", stg_orders),
}


def staging_relations(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three staging relations over a dict of Silver tables."""
    return {name: build(silver[table]) for name, (table, build) in STAGING.items()}


def register_staging_views(spark: SparkSession, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish the staging relations as temporary views, queryable by name."""
    relations = staging_relations(silver)
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return {name: spark.table(name) for name in relations}
