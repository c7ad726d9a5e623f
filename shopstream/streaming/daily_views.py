"""Results that follow the stream day by day, late and corrected events included.

``live.run_silver_stream`` upserts every micro-batch into a table of events and tells the
views below which days have changed.  A view derives these days anew from the stored
events, so it has no state that grows with the stream, no event is too late for it, and
the way the input was cut into batches doesn't show in its result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import sessions
from shopstream.operators.cart_answers import HOUR, answered_carts
from shopstream.operators.silver import route_all
from shopstream.operators.staging import staging_relations
from shopstream.sources.daily_tables import DAY, read_days, replace_days
from shopstream.streaming.live import run_silver_stream

SESSION_PARTS = ("user_id string, part_start timestamp, part_end timestamp, n_events bigint, "
                 "n_views bigint, n_cart_adds bigint, n_orders bigint")
CART_ANSWERS = ("event_id string, user_id string, product_id string, added_at timestamp, "
                "order_event_id string, seconds_to_order double")
ONE_DAY = _dt.timedelta(days=1)


def staged(events: DataFrame, days) -> dict[str, DataFrame]:
    """The staging relations over some days of stored events."""
    return staging_relations(route_all(events.where(F.col(DAY).isin(sorted(days)))))


# Sessions -------------------------------------------------------------------------------

def run_live_sessions(spark: SparkSession, bronze_path: str, root: str, available_now: bool = True,
                      processing_time: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep every user's sessions current under ``root``; read them with ``read_live_sessions``."""
    def follow(events: DataFrame, days: list[_dt.date]) -> None:
        parts = sessions.session_parts(staged(events, days)).withColumnRenamed("day", DAY)
        replace_days(f"{root}/session_parts", parts, days)

    return run_silver_stream(spark, bronze_path, f"{root}/events", f"{root}/checkpoint", available_now,
                             processing_time, max_files_per_trigger, follow)


def read_live_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All sessions so far; those with ``is_open`` false have ended, unless a late event extends them."""
    return sessions.join_parts(read_days(spark, f"{root}/session_parts", SESSION_PARTS).drop(DAY))


# Cart adds and their orders -----------------------------------------------------------------

def run_cart_answers(spark: SparkSession, bronze_path: str, root: str, available_now: bool = True,
                     processing_time: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep cart adds matched with the orders of the hour after them, under ``root``.

    An order just after midnight answers a cart add of the day before, so the day before
    each changed day is matched anew as well.
    """
    def follow(events: DataFrame, days: list[_dt.date]) -> None:
        matched = {*days, *(day - ONE_DAY for day in days)}
        relations = staged(events, matched | {day + ONE_DAY for day in matched})
        carts = relations["stg_cart_events"].where(F.col("cart_date").isin(sorted(matched)))
        answers = answered_carts(carts, relations["stg_orders"])
        replace_days(f"{root}/cart_answers", answers.withColumn(DAY, F.to_date("added_at")), sorted(matched))

    return run_silver_stream(spark, bronze_path, f"{root}/events", f"{root}/checkpoint", available_now,
                             processing_time, max_files_per_trigger, follow)


def read_cart_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every cart add so far, with its order if there is one."""
    return read_days(spark, f"{root}/cart_answers", CART_ANSWERS).drop(DAY)


def carts_to_remind(answers: DataFrame, now: _dt.datetime, hours: int = 24) -> DataFrame:
    """Cart adds whose hour has passed without an order, but no more than ``hours`` ago."""
    waited = F.unix_seconds(F.lit(now.isoformat()).cast("timestamp")) - F.unix_seconds("added_at")
    return answers.where(F.col("order_event_id").isNull() & (waited > HOUR) & (waited <= hours * 3600))
