"""Gold marts: the order fact, the daily conversion funnel and product performance.

Each mart aggregates its inputs before joining them, so joins see one row per
day or per product instead of one per event.  The stage aggregates are small
(days, products); the adaptive planner picks broadcast or sort-merge joins
for them from runtime sizes, and nothing is broadcast by force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import (conversion_rate, money_sum, order_revenue,
                                  success_flag, zero_fill)


def fct_orders(stg_orders: DataFrame) -> DataFrame:
    """One row per staged order; revenue excludes failed payments."""
    return stg_orders.select(
        "order_id", "user_id", "product_id", "product_name", "category", "quantity",
        "price", "total_amount", "payment_method", "status", "is_failed",
        order_revenue("is_failed", "total_amount").alias("revenue"),
        success_flag("is_failed").alias("successful_order_flag"),
        "ordered_at", "order_date",
    )


# Daily stage aggregates ------------------------------------------------------

def daily_viewers(stg_page_views: DataFrame) -> DataFrame:
    return (stg_page_views.groupBy(F.col("view_date").alias("event_date"))
            .agg(F.count_distinct("user_id").alias("users_who_viewed")))


def daily_carters(stg_cart_events: DataFrame) -> DataFrame:
    return (stg_cart_events.groupBy(F.col("cart_date").alias("event_date"))
            .agg(F.count_distinct("user_id").alias("users_who_carted")))


def daily_orders(fct: DataFrame) -> DataFrame:
    """Ordering users (failed included), order rows and revenue per day."""
    return (fct.groupBy(F.col("order_date").alias("event_date"))
            .agg(F.count_distinct("user_id").alias("users_who_ordered"),
                 F.count(F.lit(1)).alias("total_orders"),
                 money_sum("revenue").alias("total_revenue")))


def join_funnel_stages(viewers: DataFrame, carters: DataFrame, orders: DataFrame) -> DataFrame:
    """Days with views, left-joined to the cart and order stages."""
    return viewers.join(carters, "event_date", "left").join(orders, "event_date", "left")


def conversion_funnel(stg_page_views: DataFrame, stg_cart_events: DataFrame,
                      fct: DataFrame) -> DataFrame:
    """Daily funnel: stages counted independently, so rates may exceed 100."""
    joined = join_funnel_stages(daily_viewers(stg_page_views), daily_carters(stg_cart_events),
                                daily_orders(fct))
    carted = zero_fill("users_who_carted")
    ordered = zero_fill("users_who_ordered")
    return joined.select(
        "event_date", "users_who_viewed",
        carted.alias("users_who_carted"),
        ordered.alias("users_who_ordered"),
        zero_fill("total_orders").alias("total_orders"),
        zero_fill("total_revenue", 0.0).alias("total_revenue"),
        conversion_rate(carted, F.col("users_who_viewed")).alias("view_to_cart_rate"),
        conversion_rate(ordered, F.col("users_who_viewed")).alias("view_to_order_rate"),
    )


def funnel_latest_first(funnel: DataFrame) -> DataFrame:
    return funnel.orderBy(F.col("event_date").desc())


# Product stage aggregates ----------------------------------------------------

def product_views(stg_page_views: DataFrame) -> DataFrame:
    """Views and viewers per (id, name, category); a renamed product has several rows."""
    return (stg_page_views.groupBy("product_id", "product_name", "category")
            .agg(F.count(F.lit(1)).alias("total_views"),
                 F.count_distinct("user_id").alias("unique_viewers")))


def product_carts(stg_cart_events: DataFrame) -> DataFrame:
    return (stg_cart_events.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("total_cart_adds"),
                 F.sum(F.col("quantity").cast("long")).alias("total_units_carted")))


def product_orders(fct: DataFrame) -> DataFrame:
    """Orders, units, revenue and mean order amount per product (failed included)."""
    return (fct.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 zero_fill(F.sum(F.col("quantity").cast("long"))).alias("total_units_sold"),
                 money_sum("revenue").alias("total_revenue"),
                 (money_sum("total_amount") / F.count("total_amount")).alias("avg_order_value")))


def join_product_stages(views: DataFrame, carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Viewed products left-joined to cart and order figures on product_id alone."""
    return views.join(carts, "product_id", "left").join(orders, "product_id", "left")


def product_performance(stg_page_views: DataFrame, stg_cart_events: DataFrame,
                        fct: DataFrame) -> DataFrame:
    joined = join_product_stages(product_views(stg_page_views), product_carts(stg_cart_events),
                                 product_orders(fct))
    orders = zero_fill("total_orders")
    return joined.select(
        "product_id", "product_name", "category", "total_views", "unique_viewers",
        zero_fill("total_cart_adds").alias("total_cart_adds"),
        orders.alias("total_orders"),
        zero_fill("total_units_sold").alias("total_units_sold"),
        zero_fill("total_revenue", 0.0).alias("total_revenue"),
        zero_fill("avg_order_value", 0.0).alias("avg_order_value"),
        conversion_rate(orders, F.col("total_views")).alias("product_conversion_rate"),
    )


def products_by_revenue(products: DataFrame) -> DataFrame:
    """Highest revenue first; ties broken by the key so the order is stable."""
    return products.orderBy(F.col("total_revenue").desc(), "product_id", "product_name",
                            "category")


def gold_marts(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three marts from the staging relations."""
    fct = fct_orders(staging["stg_orders"])
    return {
        "fct_orders": fct,
        "fct_conversion_funnel": conversion_funnel(staging["stg_page_views"],
                                                   staging["stg_cart_events"], fct),
        "dim_product_performance": product_performance(staging["stg_page_views"],
                                                       staging["stg_cart_events"], fct),
    }
