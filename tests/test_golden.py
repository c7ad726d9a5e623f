"""End-to-end over hand-built messages that pin the cleaning and mart rules."""

import datetime as dt

import pytest

from shopstream.operators import cleaning
from shopstream.plans.layers import Layers
from tests.messages import GOLDEN, messages_df

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(messages_df(spark, GOLDEN), run_time=dt.datetime(2024, 2, 1, 12, 0))


def test_bronze_keeps_every_message(layers):
    bronze = layers.bronze
    assert bronze.count() == 19
    broken = bronze.where("offset = 14").first()
    assert all(broken[c] is None for c in ("event_type", "event_id", "user_id", "timestamp"))
    bad_time = bronze.where("offset = 13").first()
    assert bad_time["timestamp"] == "bad" and bad_time["event_timestamp"] is None
    e2 = bronze.where("offset = 1").first()
    assert e2["event_timestamp"] == dt.datetime(2024, 1, 1, 10, 1, 0, 123456)


def test_cleaning_counts_and_survivor(layers):
    audit_row = cleaning.cleaning_audit(layers.bronze).first()
    assert (audit_row["total_bronze"], audit_row["total_cleaned"], audit_row["dropped"]) == (19, 12, 7)
    cleaned = layers.cleaned
    assert cleaned.count() == 12
    assert cleaned.where("event_id = 'e4'").first()["quantity"] == 2


def test_silver_routing(layers):
    silver = {k: v.collect() for k, v in layers.silver.items()}
    assert sorted(r["event_id"] for r in silver["page_views"]) == ["e1", "e2", "e3", "e7"]
    carts = silver["cart_events"]
    assert [(r["event_id"], r["line_total"]) for r in carts] == [("e4", 39.98)]
    orders = {r["event_id"]: r["is_failed"] for r in silver["orders"]}
    assert orders == {"e5": False, "e6": True, "e8": False, "e9": False}
    assert {r["processed_at"] for r in silver["page_views"]} == {"2024-02-01T12:00:00"}


def test_conversion_funnel(layers):
    rows = layers.marts["fct_conversion_funnel"].orderBy("event_date").collect()
    assert [tuple(r) for r in rows] == [
        (D1, 2, 1, 1, 1, 59.97, 50.0, 50.0),
        (D2, 1, 0, 2, 2, 19.99, 0.0, 200.0),
    ]


def test_product_performance(layers):
    rows = layers.marts["dim_product_performance"].orderBy("product_id", "product_name").collect()
    assert [tuple(r) for r in rows] == [
        ("A", "Lamp", "Home", 2, 1, 1, 2, 4, 79.96, 39.98, 100.0),
        ("A", "Lamp v2", "Home", 1, 1, 1, 2, 4, 79.96, 39.98, 200.0),
        ("B", "Kettle", "Kitchen", 1, 1, 0, 1, 1, 0.0, 40.0, 100.0),
    ]


def test_quarantine_reasons(layers):
    reasons = {r["offset"]: r["reason"]
               for r in cleaning.quarantine_reason(layers.bronze_with_raw).collect()}
    assert reasons == {11: "missing_required", 12: "missing_required", 13: "bad_event_time",
                       14: "unparseable_payload", 18: "missing_required"}
