"""Cleaning: required fields, one survivor per event id, and what was refused.

The survivor of a repeated ``event_id`` is the copy with the latest broker
time, then the highest partition, then the highest offset.  Copies with the
same partition and offset are byte-identical; of these the one ingested first
stays, so the choice is deterministic.
Deduplication follows the required-field filter and spans all event types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.bronze import is_json_object
from shopstream.schemas import REQUIRED_FIELDS


def survivor_order():
    """Latest broker time first, then highest partition and offset, then earliest ingest."""
    return [F.col("kafka_timestamp").desc(), F.col("partition").desc(), F.col("offset").desc(), F.col("ingested_at")]


def has_required_fields():
    """True when event id, user id, event type and parsed event time are all present."""
    cond = F.lit(True)
    for name in REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def filter_required_fields(bronze: DataFrame) -> DataFrame:
    """Rows whose event id, user id, type and event time are all present."""
    return bronze.where(has_required_fields())


def dedup_events(valid: DataFrame) -> DataFrame:
    """One row per event_id: the latest delivered copy.

    A top-1 ``row_number`` lets Spark insert a partial group limit before the
    shuffle on ``event_id``, so repeated copies are dropped map-side.
    """
    w = Window.partitionBy("event_id").orderBy(*survivor_order())
    return (valid.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def clean_events(bronze: DataFrame) -> DataFrame:
    return dedup_events(filter_required_fields(bronze))


def cleaning_audit(bronze: DataFrame) -> DataFrame:
    """Rows before cleaning, rows after, and how many were dropped (one pass)."""
    kept = F.count_distinct(F.when(has_required_fields(), F.col("event_id")))
    return (bronze.agg(F.count(F.lit(1)).alias("total_bronze"), kept.alias("total_cleaned"))
            .withColumn("dropped", F.col("total_bronze") - F.col("total_cleaned")))


def quarantine_reason(bronze_with_raw: DataFrame) -> DataFrame:
    """Bronze rows the required-field filter drops, with the first reason.

    Needs Bronze parsed with ``keep_raw=True``.  The reasons, in order:
    ``unparseable_payload`` (null, empty, not JSON or not an object),
    ``missing_required`` (event id, user id or type null) and
    ``bad_event_time`` (event time null or unparseable).
    """
    raw = F.col("raw_json")
    missing = (F.col("event_id").isNull() | F.col("user_id").isNull()
               | F.col("event_type").isNull())
    reason = (F.when(~is_json_object(raw), F.lit("unparseable_payload"))
              .when(missing, F.lit("missing_required"))
              .when(F.col("event_timestamp").isNull(), F.lit("bad_event_time")))
    return (bronze_with_raw.where(~has_required_fields())
            .select("partition", "offset", "kafka_timestamp", reason.alias("reason"),
                    raw.alias("raw_value")))
