"""Column expressions shared by every layer; all are built-in Spark functions."""

from shopstream.functions.expressions import (
    cents,
    conversion_rate,
    day_of,
    event_time,
    is_failed,
    line_total,
    money,
    money_sum,
    order_revenue,
    processed_at,
    round_money,
    success_flag,
    zero_fill,
)

__all__ = [
    "cents", "conversion_rate", "day_of", "event_time", "is_failed", "line_total", "money",
    "money_sum", "order_revenue", "processed_at", "round_money", "success_flag",
    "zero_fill",
]
