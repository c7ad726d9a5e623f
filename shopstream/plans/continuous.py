"""One continuous job from messages to marts, so that dashboards follow within minutes.

Under the lake's folder lie ``bronze``, the surviving copy of each event in ``events``,
the Silver tables, the Gold marts and the latest data checks.  A micro-batch derives anew
only the days that hold an old or new copy of one of its events; product performance,
which has no day, is rebuilt from the stored Silver tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.marts import gold_marts
from shopstream.operators.quality import check_suite
from shopstream.operators.silver import route_all
from shopstream.operators.staging import staging_relations
from shopstream.schemas import AUDIT_COLUMNS, bronze_schema
from shopstream.sources.daily_tables import DAY, read_days, replace_days
from shopstream.sources.tables import read_table, write_table
from shopstream.streaming.ingest import start_bronze_ingest
from shopstream.streaming.live import run_silver_stream

MARTS_BY_DAY = {"fct_orders": "order_date", "fct_conversion_funnel": "event_date"}
PRODUCTS = "dim_product_performance"


def _read_silver_days(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    shape = route_all(spark.createDataFrame([], bronze_schema()))
    return {name: read_days(spark, f"{lake}/silver/{name}", table.schema) for name, table in shape.items()}


def read_silver(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    return {name: table.drop(DAY) for name, table in _read_silver_days(spark, lake).items()}


def read_gold(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    """The stored marts; before the first event they are empty."""
    shape = gold_marts(staging_relations(read_silver(spark, lake)))
    marts = {name: read_days(spark, f"{lake}/gold/{name}", shape[name].schema).drop(DAY) for name in MARTS_BY_DAY}
    empty = marts["fct_orders"].isEmpty() and marts["fct_conversion_funnel"].isEmpty()
    return marts | {PRODUCTS: shape[PRODUCTS].limit(0) if empty else read_table(spark, f"{lake}/gold/{PRODUCTS}")}


def _differing_days(stored: DataFrame, fresh: DataFrame) -> list[_dt.date]:
    """Days on which the rows differ in more than their processing times."""
    def digests(rows: DataFrame, name: str) -> DataFrame:
        said = [c for c in rows.columns if c not in AUDIT_COLUMNS]
        # each column's nulls are marked, as a hash skips them
        row = F.xxhash64(*said, *[F.col(c).isNull() for c in said])
        return rows.groupBy(DAY).agg(F.struct(F.count(F.lit(1)), F.bit_xor(row)).alias(name))

    both = digests(stored, "old").join(digests(fresh, "new"), DAY, "full")
    return [row[DAY] for row in both.where(~F.col("old").eqNullSafe(F.col("new"))).select(DAY).collect()]


def refresh_days(lake: str, events: DataFrame, days: list[_dt.date]) -> None:
    """Bring Silver, Gold and the data checks in line with the events of ``days``.

    Silver days whose rows stay the same are left alone.  Failed checks are stored and
    issued as a warning, and hold nothing back.
    """
    spark = events.sparkSession
    on_days = F.col(DAY).isin(days)
    stored = _read_silver_days(spark, lake)
    for name, table in route_all(events.where(on_days)).items():
        fresh = table.withColumn(DAY, F.to_date("event_timestamp"))
        differing = _differing_days(stored[name].where(on_days), fresh)
        if differing:
            replace_days(f"{lake}/silver/{name}", fresh.where(F.col(DAY).isin(differing)), differing, read_by_day=True)
    stored = _read_silver_days(spark, lake)
    changed = gold_marts(staging_relations({name: table.where(on_days) for name, table in stored.items()}))
    for name, day in MARTS_BY_DAY.items():
        replace_days(f"{lake}/gold/{name}", changed[name].withColumn(DAY, F.col(day)), days)
    staging = staging_relations(stored)
    write_table(gold_marts(staging)[PRODUCTS], f"{lake}/gold/{PRODUCTS}")
    write_table(check_suite(spark, staging, on_failure="warn").coalesce(1), f"{lake}/checks")


def run_continuous_refresh(spark: SparkSession, source: str | DataFrame, lake: str, available_now: bool = False,
                           processing_time: str = "1 minute",
                           max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Carry messages through Bronze, Silver and Gold under ``lake`` until stopped.

    ``source`` is a landing folder or a stream of messages.  With ``available_now`` all
    that is there is processed first.  Both steps resume from their checkpoints, and a
    batch that is repeated after a failure changes nothing but processing times.
    """
    bronze = f"{lake}/bronze"
    ingest = start_bronze_ingest(spark, source, bronze, available_now=available_now, processing_time=processing_time,
                                 max_files_per_trigger=max_files_per_trigger)
    if available_now:
        ingest.awaitTermination()
    follower = run_silver_stream(spark, bronze, f"{lake}/events", f"{lake}/events_checkpoint", available_now,
                                 processing_time, max_files_per_trigger,
                                 follow=lambda events, days: refresh_days(lake, events, days))
    return [ingest, follower]
