"""Audience sizes and overlaps over any period, from small stored summaries of single days.

For each date and audience (viewers, cart users, buyers) one theta sketch of bounded size
is stored.  Sketches of several days merge into the sketch of their distinct users, and
two audiences intersect the same way, so any period is answered without reading events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_BITS = 15  # 32,768 users are kept of each set: at most 256 KB, and exact below that
AUDIENCES = {"viewers": ("stg_page_views", "view_date"), "carters": ("stg_cart_events", "cart_date"),
             "buyers": ("stg_orders", "order_date")}


def daily_summaries(staging: dict[str, DataFrame]) -> DataFrame:
    """(day, audience, users): a sketch of the distinct users of each date and audience."""
    rows = reduce(DataFrame.unionByName, (
        staging[table].select(F.col(day).alias("day"), F.lit(name).alias("audience"), "user_id")
        for name, (table, day) in AUDIENCES.items()))
    user = F.concat(F.lit("u"), "user_id")  # sketches leave out empty text
    return (rows.where("day is not null and user_id is not null")
            .groupBy("day", "audience").agg(F.theta_sketch_agg(user, SKETCH_BITS).alias("users")))


def store_days(summaries: DataFrame, path: str) -> None:
    """Add or renew the summaries of the given dates; the files of all others stay as they are."""
    (summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("audience string, users binary, day date").parquet(path)


def weekly_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated sizes and overlaps of the audiences of each week, which starts on a Monday.

    ``returning_viewers`` also viewed in the week before.
    """
    week = F.date_trunc("week", "day").cast("date")
    merged = (summaries.groupBy(week.alias("week_start"), "audience").agg(F.theta_union_agg("users", SKETCH_BITS).alias("users"))
              .groupBy("week_start").pivot("audience", list(AUDIENCES)).agg(F.first("users")))
    before = merged.select(F.date_add("week_start", 7).alias("week_start"), F.col("viewers").alias("earlier"))
    size = lambda users: F.coalesce(F.theta_sketch_estimate(users), F.lit(0)).cast("long")
    both = lambda a, b: size(F.theta_intersection(a, b))
    return merged.join(before, "week_start", "left").select(
        "week_start", *(size(name).alias(name) for name in AUDIENCES),
        both("viewers", "carters").alias("viewers_and_carters"), both("viewers", "buyers").alias("viewers_and_buyers"),
        both("carters", "buyers").alias("carters_and_buyers"), both("viewers", "earlier").alias("returning_viewers"))
