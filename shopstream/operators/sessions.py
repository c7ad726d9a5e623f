"""Gap-based sessions that stay balanced when one user sends a large share of events.

A window partitioned by user alone would put all events of a hot user (a
crawler can send a tenth of all traffic) into one task.  Events are instead
partitioned by (user, time bucket):

1. inside a bucket, the previous event comes from ``lag``; for the first event
   of a bucket it is the last event of the user's previous active bucket,
   taken from a per-(user, bucket) summary that is small and ordered per user;
2. an event starts a session when the gap to the previous event exceeds the
   limit (a gap of exactly the limit stays in the session);
3. session starts only increase with time, so an event's session start is the
   running maximum of starts inside its bucket, else the latest start of the
   user's earlier buckets, carried through the same summary;
4. sessions are aggregated per (user, session start) with map-side partial
   counts, so even a session spanning days is combined in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def staged_events(staging: dict[str, DataFrame]) -> DataFrame:
    return (staging["stg_page_views"].select("user_id", F.col("viewed_at").alias("ts"),
                                             F.lit("v").alias("kind"))
            .unionByName(staging["stg_cart_events"].select(
                "user_id", F.col("added_at").alias("ts"), F.lit("c").alias("kind")))
            .unionByName(staging["stg_orders"].select(
                "user_id", F.col("ordered_at").alias("ts"), F.lit("o").alias("kind"))))


def sessionize(events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 900) -> DataFrame:
    """Add ``session_start`` to events with ``user_id`` and ``ts`` columns.

    Three shuffles in all: events by (user, bucket), the per-bucket summary by
    user (one row per active bucket), and the final grouping by session.
    """
    gap = gap_seconds * 1_000_000
    e = events.withColumn("_us", F.unix_micros("ts")).withColumn(
        "_b", F.floor(F.col("_us") / (bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy("user_id", "_b").orderBy("_us")
    e = (e.withColumn("_prev", F.lag("_us").over(in_bucket))
         .withColumn("_inner", F.when(F.col("_us") - F.col("_prev") > gap, F.col("_us"))))

    per_user = Window.partitionBy("user_id").orderBy("_b")
    summary = (e.groupBy("user_id", "_b")
               .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"),
                    F.max("_inner").alias("_inner_last"))
               .withColumn("_prev_last", F.lag("_last").over(per_user))
               .withColumn("_first_start",
                           F.when(F.col("_prev_last").isNull()
                                  | (F.col("_first") - F.col("_prev_last") > gap), F.col("_first")))
               .withColumn("_carried", F.max(F.greatest("_inner_last", "_first_start")).over(
                   per_user.rowsBetween(Window.unboundedPreceding, -1)))
               .select("user_id", "_b", "_first_start", "_carried"))
    e = e.join(summary, ["user_id", "_b"])
    own_start = F.when(F.col("_prev").isNull(), F.col("_first_start")).otherwise(F.col("_inner"))
    # by value, not by row: events of one instant may come in another order than above
    running = in_bucket.rangeBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("_start_here", F.max(own_start).over(running))
    start = F.coalesce(F.col("_start_here"), F.col("_carried"))
    return (e.withColumn("session_start", F.timestamp_micros(start))
            .drop("_us", "_b", "_prev", "_inner", "_first_start", "_carried", "_start_here"))


def user_sessions(staging: dict[str, DataFrame], gap_seconds: int = 1800) -> DataFrame:
    """One row per session of each user across views, cart adds and orders."""
    tagged = sessionize(staged_events(staging).where(F.col("ts").isNotNull()), gap_seconds)
    return (tagged.groupBy("user_id", "session_start").agg(F.max("ts").alias("session_end"), *_event_counts())
            .select("user_id", "session_start", "session_end", *COUNTS))


COUNTS = ["n_events", "n_views", "n_cart_adds", "n_orders"]


def _event_counts():
    return [F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("kind") == "v").alias("n_views"),
            F.count_if(F.col("kind") == "c").alias("n_cart_adds"),
            F.count_if(F.col("kind") == "o").alias("n_orders")]


# Sessions kept as one part for each day -------------------------------------------------

def session_parts(staging: dict[str, DataFrame], gap_seconds: int = 1800) -> DataFrame:
    """The parts into which midnight cuts sessions, each from the events of its ``day`` alone."""
    tagged = sessionize(staged_events(staging).where(F.col("ts").isNotNull()), gap_seconds)
    return (tagged.groupBy("user_id", "session_start", F.to_date("ts").alias("day"))
            .agg(F.min("ts").alias("part_start"), F.max("ts").alias("part_end"), *_event_counts())
            .drop("session_start"))


def join_parts(parts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Whole sessions from their parts, and whether each may still grow.

    ``is_open`` is true while no more than the gap has passed since the session's end, by
    the latest event time of any user.  A user has at most one part for each gap's length
    of a day, so that even a user who never pauses makes a small group.
    """
    gap = gap_seconds * 1_000_000
    latest = parts.agg(F.max(F.unix_micros("part_end"))).first()[0]
    in_order = Window.partitionBy("user_id").orderBy("part_start")
    pause = F.unix_micros("part_start") - F.unix_micros(F.lag("part_end").over(in_order))
    numbered = (parts.withColumn("_begins", F.coalesce(pause > gap, F.lit(True)).cast("int"))
                .withColumn("_session", F.sum("_begins").over(in_order)))
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min("part_start").alias("session_start"), F.max("part_end").alias("session_end"),
                 *[F.sum(c).alias(c) for c in COUNTS])
            .withColumn("is_open", F.unix_micros("session_end") >= F.lit(latest) - gap)
            .drop("_session"))
