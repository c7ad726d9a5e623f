"""Continuous Bronze ingest: messages in, parsed rows appended to Bronze.

The query is stateless: each micro-batch is decoded, parsed and stamped with
its own ingest time, then appended by the file sink.  The checkpoint (offsets
and commits) lives beside the Bronze folder; the sink's own log makes every
batch's files visible atomically, so a restart resumes after the last
committed batch and neither loses nor repeats a message.

Offline the source is a landing folder of Parquet message files; online it
is a Kafka topic with the same columns (``sources.messages.kafka_stream``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.bronze import parse_messages
from shopstream.session import configure
from shopstream.sources import bronze_files
from shopstream.sources.messages import ENVELOPE_COLUMNS, message_stream


def default_checkpoint(bronze_path: str) -> str:
    """The checkpoint folder kept beside a Bronze folder."""
    return f"{bronze_path.rstrip('/')}_checkpoint"


def bronze_stream(messages: DataFrame, extra_fields=()) -> DataFrame:
    """Streaming messages to Bronze rows; ``ingested_at`` is the batch time."""
    return parse_messages(messages, extra_fields=extra_fields)


def start_bronze_ingest(spark: SparkSession, source: str | DataFrame, bronze_path: str,
                        checkpoint: str | None = None, extra_fields=(),
                        available_now: bool = False, processing_time: str = "10 seconds",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending parsed messages to Bronze.

    ``source`` is a landing folder (or glob) of message files, or an already
    opened streaming DataFrame such as a Kafka source.  With
    ``available_now`` the query processes everything present and stops;
    otherwise it runs until stopped, one micro-batch per ``processing_time``.
    ``extra_fields`` widens the payload schema; the sink then appends wider
    files, which readers merge (``read_bronze``).
    """
    configure(spark)
    messages = (message_stream(spark, source, max_files_per_trigger)
                if isinstance(source, str) else source)
    writer = (bronze_stream(messages, extra_fields).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint or default_checkpoint(bronze_path)))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start(bronze_path)


def run_bronze_ingest(spark: SparkSession, source: str | DataFrame, bronze_path: str,
                      checkpoint: str | None = None, extra_fields=(),
                      max_files_per_trigger: int | None = None) -> None:
    """Process all available input and wait for it (scheduled or test runs).

    ``max_files_per_trigger`` splits a large backlog into bounded micro-batches.
    """
    query = start_bronze_ingest(spark, source, bronze_path, checkpoint, extra_fields,
                                available_now=True,
                                max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def backfill_missing(retained: DataFrame, bronze_path: str, landing: str) -> None:
    """Hand messages that Bronze lacks to its ingest once more.

    ``retained`` are the topic's messages; partition and offset tell them apart.  The
    missing ones are added to the ``landing`` folder that the ingest reads, so the next
    run appends them under its own checkpoint, and a second backfill finds none.
    """
    known = read_bronze(retained.sparkSession, bronze_path).select("partition", "offset").distinct()
    missing = retained.join(known, ["partition", "offset"], "left_anti").dropDuplicates(["partition", "offset"])
    missing.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(landing)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """All committed Bronze rows but those of erased users; widened files are merged by name."""
    return bronze_files.read_current(spark, bronze_path)
