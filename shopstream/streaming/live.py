"""Live views over the Bronze stream.

Each job reads the Bronze folder as a file stream (the file sink's log makes
only committed files visible) and keeps a result table current through
``foreachBatch``.  ``max_files_per_trigger`` splits a large backlog into
bounded micro-batches, also when a run processes everything available.  Applying a
micro-batch again gives the same result, so neither a replay after a failure nor a
new checkpoint over existing results loses or doubles anything.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.approx import distinct_estimate
from shopstream.operators.cleaning import clean_events, filter_required_fields
from shopstream.operators.silver import route_all
from shopstream.schemas import ADD_TO_CART, ORDER_PLACED, PAGE_VIEW, bronze_schema
from shopstream.session import configure
from shopstream.sources.daily_tables import DAY, read_days, upsert_days
from shopstream.sources.tables import upsert_table


def bronze_as_stream(spark: SparkSession, bronze_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The Bronze table as an unbounded stream, in arrival (commit) order."""
    configure(spark)
    reader = spark.readStream.schema(bronze_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(bronze_path)


def _run(writer, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


# Hourly event counts -------------------------------------------------------------

def hourly_event_counts(bronze: DataFrame) -> DataFrame:
    """Events per UTC hour and exact type text; no watermark, so no row is too late."""
    counted = bronze.where(F.col("event_type").isNotNull() & F.col("event_timestamp").isNotNull())
    return (counted.groupBy(F.window("event_timestamp", "1 hour"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_events"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "event_type", "n_events"))


def run_hourly_event_counts(spark: SparkSession, bronze_path: str, result_path: str,
                            checkpoint: str, available_now: bool = True,
                            processing_time: str = "1 minute",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a table of hourly counts current; late rows update their hour.

    Update mode emits only the hours a batch changed, with their new totals,
    which are upserted into the result table on (window_start, event_type).
    The per-hour state is one counter per hour and type.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_table(batch.sparkSession, result_path, batch, ["window_start", "event_type"])

    stream = bronze_as_stream(spark, bronze_path, max_files_per_trigger)
    writer = (hourly_event_counts(stream).writeStream
              .outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(apply))
    return _run(writer, available_now, processing_time)


# Silver kept current from the stream ---------------------------------------------------

def run_silver_stream(spark: SparkSession, bronze_path: str, events_path: str,
                      checkpoint: str, available_now: bool = True,
                      processing_time: str = "1 minute",
                      max_files_per_trigger: int | None = None,
                      follow: Callable[[DataFrame, list[_dt.date]], None] | None = None) -> StreamingQuery:
    """Upsert each micro-batch's valid events by event id into the table at ``events_path``.

    Only the days that hold an old or new copy of an event in the batch are written.  Of
    several copies the same one survives as in a scheduled refresh, whatever the order of
    deliveries, so a batch that is applied twice changes nothing.  ``follow`` keeps derived
    tables current, see ``upsert_days``; ``streaming.daily_views`` has some.
    """
    def survivors(stored: DataFrame, new: DataFrame) -> DataFrame:
        return clean_events(stored.unionByName(new))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_days(events_path, filter_required_fields(batch), "event_id", "event_timestamp", survivors, follow)

    writer = (bronze_as_stream(spark, bronze_path, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    return _run(writer, available_now, processing_time)


def read_live_silver(spark: SparkSession, events_path: str,
                     run_time: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """The three Silver tables over all events streamed so far, equal to those of a scheduled refresh."""
    return route_all(read_days(spark, events_path, bronze_schema()).drop(DAY), run_time)


# Redelivery dropped on the stream ---------------------------------------------------------

def dedup_within_watermark(bronze: DataFrame, delay: str = "1 day") -> DataFrame:
    """Valid events with redelivered event ids dropped, remembering ids for ``delay``.

    The watermark follows broker time, which rises with delivery: an event that
    happened long ago but arrives only now is new and kept, and an event dated far
    ahead can't push others out.  An id is forgotten once the watermark has passed
    it, so memory stays bounded; a copy delivered later than that is kept again.
    """
    valid = bronze.where(F.col("event_id").isNotNull() & F.col("user_id").isNotNull()
                         & F.col("event_type").isNotNull()
                         & F.col("event_timestamp").isNotNull())
    return (valid.withWatermark("kafka_timestamp", delay)
            .dropDuplicatesWithinWatermark(["event_id"]))


def run_dedup_stream(spark: SparkSession, bronze_path: str, output_path: str,
                     checkpoint: str, delay: str = "1 day", available_now: bool = True,
                     processing_time: str = "1 minute",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = bronze_as_stream(spark, bronze_path, max_files_per_trigger)
    writer = (dedup_within_watermark(stream, delay).writeStream
              .format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", output_path))
    return _run(writer, available_now, processing_time)


# Approximate live funnel -----------------------------------------------------------------

def approx_daily_funnel(bronze: DataFrame) -> DataFrame:
    """Per UTC day, estimated distinct viewers, carters and buyers.

    The streaming state per day is three fixed-size HyperLogLog sketches.
    """
    base = (F.col("event_id").isNotNull() & F.col("user_id").isNotNull()
            & F.col("event_timestamp").isNotNull())
    view = base & (F.col("event_type") == PAGE_VIEW)
    cart = (base & (F.col("event_type") == ADD_TO_CART) & F.col("quantity").isNotNull()
            & F.col("price").isNotNull())
    order = (base & (F.col("event_type") == ORDER_PLACED) & F.col("order_id").isNotNull()
             & F.col("total_amount").isNotNull())
    rows = bronze.where(view | cart | order)
    return (rows.groupBy(F.to_date("event_timestamp").alias("event_date"))
            .agg(distinct_estimate(F.when(view, F.col("user_id"))).alias("est_viewers"),
                 distinct_estimate(F.when(cart, F.col("user_id"))).alias("est_carters"),
                 distinct_estimate(F.when(order, F.col("user_id"))).alias("est_buyers")))


def run_approx_daily_funnel(spark: SparkSession, bronze_path: str, result_path: str,
                            checkpoint: str, available_now: bool = True,
                            processing_time: str = "1 minute",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_table(batch.sparkSession, result_path, batch, "event_date")

    stream = bronze_as_stream(spark, bronze_path, max_files_per_trigger)
    writer = (approx_daily_funnel(stream).writeStream
              .outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(apply))
    return _run(writer, available_now, processing_time)
