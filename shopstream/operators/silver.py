"""Silver routing: cleaned events into three typed tables keyed by event_id.

Only the exact type texts ``page_view``, ``add_to_cart`` and ``order_placed``
are routed; other spellings stay in the cleaned events and reach no table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import is_failed, line_total, processed_at
from shopstream.schemas import (ADD_TO_CART, CART_EVENTS_COLUMNS, ORDER_PLACED,
                                ORDERS_COLUMNS, PAGE_VIEW, PAGE_VIEWS_COLUMNS)


def route_page_views(cleaned: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    return (cleaned.where(F.col("event_type") == PAGE_VIEW)
            .withColumn("processed_at", processed_at(run_time))
            .select(*PAGE_VIEWS_COLUMNS))


def route_cart_events(cleaned: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    """Cart adds with a quantity and a price, plus their exact line total."""
    return (cleaned.where((F.col("event_type") == ADD_TO_CART)
                          & F.col("quantity").isNotNull() & F.col("price").isNotNull())
            .withColumn("line_total", line_total("quantity", "price"))
            .withColumn("processed_at", processed_at(run_time))
            .select(*CART_EVENTS_COLUMNS))


def route_orders(cleaned: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    """Orders with an order id and an amount, flagged when payment failed."""
    return (cleaned.where((F.col("event_type") == ORDER_PLACED)
                          & F.col("order_id").isNotNull() & F.col("total_amount").isNotNull())
            .withColumn("is_failed", is_failed("status"))
            .withColumn("processed_at", processed_at(run_time))
            .select(*ORDERS_COLUMNS))


def route_all(cleaned: DataFrame, run_time: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """The three Silver update batches of one refresh, sharing one run time."""
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return {
        "page_views": route_page_views(cleaned, run_time),
        "cart_events": route_cart_events(cleaned, run_time),
        "orders": route_orders(cleaned, run_time),
    }
