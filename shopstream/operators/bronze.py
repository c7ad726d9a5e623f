"""Bronze: decode and parse every message, keeping bad rows.

One Bronze row per message: the 14 payload fields, the broker time, partition
and offset, the parsed event time and the ingest time.  A null, empty or
malformed payload gives a row whose payload fields are all null; nothing is
dropped or deduplicated here.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions import event_time
from shopstream.schemas import PAYLOAD_NAMES, payload_schema


END_OF_TEXT = "end of the message text"


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Payload as UTF-8 text beside the broker time, partition and offset."""
    return messages.select(
        F.col("value").cast("string").alias("raw_json"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition"),
        F.col("offset"),
    )


def parse_object(text, schema) -> Column:
    """JSON text as a struct; null unless it is one JSON object and nothing else.

    The parser alone would not check what follows the object.  So the text is read as the
    first element of an array whose second one is known: it is found there only if the
    object ends where the text ends.  ``NaN`` and ``Infinity`` are not numbers.
    ``schema`` must have an ``event_id``.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"event_id":"{END_OF_TEXT}"}}]')), T.ArrayType(schema),
                           {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    # inside the lambda the parsed array has a name, so each use does not parse again
    whole = lambda parsed: (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["event_id"] == END_OF_TEXT)
    return F.transform(F.array(elements), lambda parsed: F.when(whole(parsed), F.get(parsed, F.lit(0))))[0]


def is_json_object(text) -> Column:
    """True when the text is one JSON object; false for null."""
    return parse_object(text, T.StructType([T.StructField("event_id", T.StringType())])).isNotNull()


def parse_event_json(decoded: DataFrame, extra_fields=()) -> DataFrame:
    """Parse the payload against the declared schema (permissive mode).

    A field of the wrong JSON type is null on its own; a payload that is not a
    JSON object nulls every field.
    """
    schema = payload_schema(extra_fields)
    return decoded.select(
        parse_object(F.col("raw_json"), schema).alias("data"),
        "raw_json", "kafka_timestamp", "partition", "offset",
    )


def flatten_event(parsed: DataFrame, extra_fields=(), keep_raw: bool = False) -> DataFrame:
    names = PAYLOAD_NAMES + [n for n, _ in extra_fields]
    cols = [F.col(f"data.{n}").alias(n) for n in names]
    cols += [F.col("kafka_timestamp"), F.col("partition"), F.col("offset")]
    if keep_raw:
        cols.append(F.col("raw_json"))
    return parsed.select(*cols)


def stamp_ingested_at(df: DataFrame, ingest_time: _dt.datetime | None = None) -> DataFrame:
    """Ingest time: the given instant, else the processing time of the batch."""
    stamp = F.lit(ingest_time).cast("timestamp") if ingest_time else F.current_timestamp()
    return df.withColumn("ingested_at", stamp)


def parse_messages(messages: DataFrame, extra_fields=(), keep_raw: bool = False,
                   ingest_time: _dt.datetime | None = None) -> DataFrame:
    """Messages to Bronze rows (19 columns, plus any declared extra fields).

    Works unchanged on a batch or a streaming DataFrame.  ``extra_fields`` widens
    the payload schema; the new columns follow the 19 standard ones.
    """
    flat = flatten_event(parse_event_json(decode_envelope(messages), extra_fields),
                         extra_fields, keep_raw)
    bronze = flat.withColumn("event_timestamp", event_time("timestamp"))
    bronze = stamp_ingested_at(bronze, ingest_time)
    order = PAYLOAD_NAMES + ["kafka_timestamp", "partition", "offset",
                             "event_timestamp", "ingested_at"]
    order += [n for n, _ in extra_fields]
    if keep_raw:
        order.append("raw_json")
    return bronze.select(*order)
