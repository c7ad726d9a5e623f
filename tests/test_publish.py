"""Replay encoding round-trips: parsing an encoded event gives back the Silver row."""

from pyspark.sql import functions as F

from shopstream.operators.bronze import parse_messages
from shopstream.operators.cleaning import clean_events
from shopstream.operators.silver import route_all
from shopstream.plans.layers import Layers
from shopstream.sources.messages import read_messages
from shopstream.sources.publish import TYPE_FIELDS, encode_silver_events, write_messages
from tests.messages import GOLDEN, messages_df


def test_encoded_events_parse_back_to_silver(spark, sf001):
    silver = Layers.from_folder(spark, sf001).silver
    encoded = encode_silver_events(silver)
    as_messages = encoded.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("replay").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    parsed = parse_messages(as_messages)
    for name, (etype, fields) in TYPE_FIELDS.items():
        cols = ["event_id", "user_id", "product_id", "product_name", "category", *fields,
                "event_timestamp"]
        back = parsed.where(F.col("event_type") == etype).select(*cols)
        original = silver[name].select(*cols)
        assert back.exceptAll(original).count() == 0
        assert original.exceptAll(back).count() == 0
    assert encoded.count() == sum(df.count() for df in silver.values())
    sample = encoded.where("event_type = 'page_view'").first()["value"].decode("utf-8")
    assert "quantity" not in sample and "session_id" in sample


def test_written_messages_can_be_ingested(spark, workdir):
    silver = route_all(clean_events(parse_messages(messages_df(spark, GOLDEN))))
    write_messages(encode_silver_events(silver), f"{workdir}/topic")
    messages = read_messages(spark, f"{workdir}/topic")
    assert messages.select("partition", "offset").distinct().count() == messages.count()
    again = route_all(clean_events(parse_messages(messages)))
    assert {n: df.count() for n, df in again.items()} == {n: df.count() for n, df in silver.items()}
