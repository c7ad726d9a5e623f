"""Stored-table refreshes over hand-built deliveries: reruns, gating and late data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.operators.bronze import parse_messages
from shopstream.operators.marts import gold_marts
from shopstream.operators.staging import staging_relations
from shopstream.plans import refresh
from shopstream.plans.jobs import restated_days
from shopstream.plans.layers import Layers
from shopstream.sources.tables import read_table
from tests.messages import GOLDEN, event, messages_df

RUN1, RUN2 = dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 2, 1, 11)


def _lake(workdir):
    return f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/gold"


def _append(spark, bronze, payloads, start):
    parse_messages(messages_df(spark, payloads, start)).write.mode("append").parquet(bronze)


def _silver_rows(spark, silver):
    return {name: sorted((tuple(r) for r in df.drop("processed_at").collect()), key=repr)
            for name, df in refresh.read_silver(spark, silver).items()}


def test_rerun_changes_only_processed_at(spark, workdir):
    bronze, silver, _ = _lake(workdir)
    _append(spark, bronze, GOLDEN, 0)
    refresh.silver_refresh(spark, spark.read.parquet(bronze), silver, RUN1)
    first = _silver_rows(spark, silver)
    counts = {r[0]: r[1] for r in refresh.silver_refresh(
        spark, spark.read.parquet(bronze), silver, RUN2).collect()}
    assert counts == {"page_views": 4, "cart_events": 1, "orders": 4}
    assert _silver_rows(spark, silver) == first
    stamps = refresh.read_silver(spark, silver)["orders"].select("processed_at").distinct().collect()
    assert [r[0] for r in stamps] == [RUN2.isoformat()]


def test_missing_bronze_stops_the_refresh(spark, workdir):
    bronze, silver, gold = _lake(workdir)
    with pytest.raises(FileNotFoundError):
        refresh.hourly_refresh(spark, bronze, silver, gold, "r1", RUN1)


def test_late_event_restates_its_day(spark, workdir):
    bronze, silver, gold = _lake(workdir)
    _append(spark, bronze, GOLDEN, 0)
    refresh.silver_refresh(spark, spark.read.parquet(bronze), silver, RUN1)
    refresh.gold_build(spark, silver, gold)
    before = refresh.read_gold(spark, gold)["fct_conversion_funnel"]
    before_rows = before.collect()
    late = event("page_view", "e20", "u1", "2024-01-03T09:00:00", "C")
    _append(spark, bronze, [late], 200)
    refresh.silver_refresh(spark, spark.read.parquet(bronze), silver, RUN2)
    refresh.gold_build(spark, silver, gold)
    gold_now = refresh.read_gold(spark, gold)
    jan3 = gold_now["fct_conversion_funnel"].where(F.col("event_date") == dt.date(2024, 1, 3)).first()
    assert (jan3["users_who_viewed"], jan3["total_orders"], jan3["total_revenue"]) == (1, 1, 10.0)
    assert gold_now["dim_product_performance"].where("product_id = 'C'").count() == 1
    before_df = before.sparkSession.createDataFrame(before_rows, before.schema)
    restated = restated_days(before_df, gold_now["fct_conversion_funnel"]).collect()
    assert [(r["event_date"], r["users_who_viewed_before"], r["total_revenue_after"])
            for r in restated] == [(dt.date(2024, 1, 3), None, 10.0)]


def test_incremental_days_equal_full_rebuild(spark, workdir):
    bronze, silver, gold = _lake(workdir)
    _append(spark, bronze, GOLDEN, 0)
    refresh.silver_refresh(spark, spark.read.parquet(bronze), silver, RUN1)
    refresh.gold_build(spark, silver, gold)
    old = refresh.read_silver(spark, silver)
    late = [event("page_view", "e20", "u1", "2024-01-03T09:00:00", "C"),
            event("order_placed", "e5", "u1", "2024-01-01T10:03:00", "A", 3, 19.99, "o1", 59.97,
                  "failed")]
    _append(spark, bronze, late, 300)
    batches = Layers.from_bronze(spark.read.parquet(bronze), RUN2).silver
    days = None
    for name in old:
        d = refresh.changed_days(old[name], batches[name])
        days = d if days is None else days.unionByName(d)
    touched = sorted(r[0] for r in days.distinct().collect())
    assert touched == [dt.date(2024, 1, 1), dt.date(2024, 1, 3)]
    refresh.silver_refresh(spark, spark.read.parquet(bronze), silver, RUN2)
    staging = staging_relations(refresh.read_silver(spark, silver))
    funnel = read_table(spark, f"{gold}/fct_conversion_funnel")
    updated = refresh.refresh_funnel_days(funnel, staging, days.distinct())
    full = gold_marts(staging)["fct_conversion_funnel"]
    assert sorted(tuple(r) for r in updated.collect()) == sorted(tuple(r) for r in full.collect())


def test_merge_metrics_counts(spark):
    target = spark.createDataFrame(
        [("a", 1, "t0", "p0"), ("b", 2, "t0", "p0"), ("c", None, "t0", "p0")],
        "event_id string, v int, ingested_at string, processed_at string")
    batch = spark.createDataFrame(
        [("a", 1, "t1", "p1"), ("b", 3, "t1", "p1"), ("c", None, "t1", "p1"), ("d", 4, "t1", "p1")],
        "event_id string, v int, ingested_at string, processed_at string")
    row = refresh.merge_metrics(target, batch).first()
    assert tuple(row) == (1, 1, 2, 4)


def test_rows_a_run_leaves_alone_are_not_among_its_upserted_ones(spark, workdir):
    bronze, silver, _ = _lake(workdir)
    _append(spark, bronze, GOLDEN, 0)
    refresh.silver_refresh(spark, spark.read.parquet(bronze), silver, RUN1)
    before = refresh.read_silver(spark, silver)
    # e5 comes again as a page view, so its old order stays without a new delivery
    _append(spark, bronze, [event("page_view", "e5", "u1", "2024-01-01T10:03:00", "A")], 400)
    refresh.silver_refresh(spark, spark.read.parquet(bronze), silver, RUN2)
    upserted = refresh.upserted_rows(spark, silver, RUN2)
    counts = {name: tuple(refresh.merge_metrics(before[name], upserted[name]).first()) for name in before}
    assert counts == {"page_views": (1, 0, 4, 5), "cart_events": (0, 0, 1, 1), "orders": (0, 0, 3, 4)}


def test_orders_with_repeated_ids_wait_in_quarantine(spark, workdir):
    silver, gold, quarantine = f"{workdir}/silver", f"{workdir}/gold", f"{workdir}/quarantine"
    # made-up second order under an id that is taken
    again = event("order_placed", "e30", "u3", "2024-01-04T08:00:00", "C", 1, 5.0, "o1", 5.0, "success")
    refresh.silver_refresh(spark, parse_messages(messages_df(spark, [*GOLDEN, again])), silver)
    stored = refresh.read_silver(spark, silver)["orders"]
    for _ in range(2):
        refresh.quarantine_refresh(spark, silver, gold, quarantine)
        held = read_table(spark, quarantine)
        assert held.columns == stored.columns and {r["event_id"] for r in held.collect()} == {"e5", "e30"}
        assert {r["order_id"] for r in refresh.read_gold(spark, gold)["fct_orders"].collect()} == {"o2", "o3", "o4"}
        assert {r["event_date"].day: r["total_orders"] for r in refresh.read_gold(spark, gold)["fct_conversion_funnel"].collect()} == {1: 0, 2: 2}
    assert refresh.read_silver(spark, silver)["orders"].count() == 5


def test_erasure_needs_no_bronze_copy_of_each_event(spark, workdir):
    bronze, silver, gold = _lake(workdir)
    views = [event("page_view", f"e{i}", user, "2024-01-01T10:00:00", "A") for i, user in enumerate(["u1", "u1", "u2"])]
    _append(spark, f"{workdir}/all", views, 0)
    refresh.silver_refresh(spark, spark.read.parquet(f"{workdir}/all"), silver, RUN1)
    refresh.gold_build(spark, silver, gold)
    _append(spark, bronze, views[1:], 1)  # the first message is no longer kept
    refresh.erase_user(spark, bronze, silver, gold, "u1")
    assert [r["event_id"] for r in refresh.read_silver(spark, silver)["page_views"].collect()] == ["e2"]
