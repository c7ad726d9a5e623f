"""Reading the shop message topic, as a batch or as a stream.

Messages carry the usual broker envelope (``key, value, topic, partition,
offset, timestamp, timestampType``).  Offline, a topic is a folder of Parquet
files with exactly those columns, which a file stream source reads
incrementally; online, the Kafka source hands over the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import ENVELOPE

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """All messages stored at ``path`` (a Parquet file, folder or glob)."""
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def read_message_tables(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several stored deliveries of one topic, as one batch."""
    frames = [read_messages(spark, p) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def message_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landing in a folder (or matching a glob) as an unbounded stream.

    The schema is declared, never inferred, so a new file cannot change it.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """Messages of one Kafka topic as a stream.

    Needs the Kafka connector on the classpath.  ``latest`` skips messages sent
    before the first start; later starts resume from the checkpoint.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())
