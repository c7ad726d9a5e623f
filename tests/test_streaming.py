"""Streaming Bronze ingest and live views over small hand-built deliveries."""

import json

from pyspark.sql import functions as F

from shopstream.operators.bronze import parse_messages
from shopstream.operators.cleaning import clean_events, filter_required_fields
from shopstream.operators.silver import route_all
from shopstream.schemas import APP_FIELDS, BRONZE_COLUMNS
from shopstream.sources.tables import read_table
from shopstream.streaming import ingest, live
from tests.messages import GOLDEN, event, messages_df

COMPARED = [c for c in BRONZE_COLUMNS if c != "ingested_at"]


def _land(spark, landing, payloads, start_offset, name):
    messages_df(spark, payloads, start_offset).coalesce(1).write.parquet(f"{landing}/{name}")


def _rows(df):
    return sorted((tuple(r) for r in df.select(*COMPARED).collect()), key=repr)


def test_restart_resumes_without_loss_or_repeats(spark, workdir):
    landing, bronze = f"{workdir}/landing", f"{workdir}/bronze"
    _land(spark, landing, GOLDEN[:9], 0, "part1")
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze)
    first = ingest.read_bronze(spark, bronze)
    assert first.count() == 9
    _land(spark, landing, GOLDEN[9:], 9, "part2")
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze)
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze)
    result = ingest.read_bronze(spark, bronze)
    expected = parse_messages(messages_df(spark, GOLDEN))
    assert _rows(result) == _rows(expected)
    stamps = {r["offset"]: r["ingested_at"] for r in result.collect()}
    assert min(stamps[o] for o in range(9, 19)) > max(stamps[o] for o in range(9))


def test_backfill_appends_only_what_bronze_lacks(spark, workdir):
    landing, bronze = f"{workdir}/landing", f"{workdir}/bronze"
    retained = messages_df(spark, [*GOLDEN, None, ""])
    retained = retained.unionByName(retained.where("offset = 3"))
    retained.where("offset >= 9").coalesce(1).write.parquet(landing)
    ingest.run_bronze_ingest(spark, landing, bronze)
    for _ in range(2):  # the second backfill finds nothing missing
        ingest.backfill_missing(retained, bronze, landing)
        ingest.run_bronze_ingest(spark, landing, bronze)
        assert _rows(ingest.read_bronze(spark, bronze)) == _rows(parse_messages(messages_df(spark, [*GOLDEN, None, ""])))
    stamps = {r["offset"]: r["ingested_at"] for r in ingest.read_bronze(spark, bronze).collect()}
    assert min(stamps[o] for o in range(9)) > stamps[9]


def test_schema_widening_mid_stream(spark, workdir):
    landing, bronze = f"{workdir}/landing", f"{workdir}/bronze"
    _land(spark, landing, GOLDEN[:3], 0, "part1")
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze)
    # made-up payload from a newer app version
    newer = json.loads(event("page_view", "n1", "u9", "2024-01-04T10:00:00", "A"))
    newer.update(app_version="2.1.0", coupon="SAVE10")
    _land(spark, landing, [json.dumps(newer), "{broken"], 100, "part2")
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze, extra_fields=APP_FIELDS)
    rows = {r["offset"]: r for r in ingest.read_bronze(spark, bronze).collect()}
    assert len(rows) == 5
    assert (rows[0]["app_version"], rows[0]["coupon"]) == (None, None)
    assert (rows[100]["app_version"], rows[100]["coupon"]) == ("2.1.0", "SAVE10")
    assert rows[101]["app_version"] is None


def test_live_views_follow_late_rows(spark, workdir):
    landing, bronze = f"{workdir}/landing", f"{workdir}/bronze"
    counts, events = f"{workdir}/counts", f"{workdir}/silver_events"
    _land(spark, landing, GOLDEN, 0, "part1")
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze)
    live.run_hourly_event_counts(spark, bronze, counts, f"{workdir}/ck_counts")
    live.run_silver_stream(spark, bronze, events, f"{workdir}/ck_silver")
    late = [event("page_view", "late1", "u1", "2024-01-01T10:30:00", "A"),
            event("order_placed", "e5", "u1", "2024-01-01T10:03:00", "A", 3, 19.99, "o1", 59.97,
                  "failed")]
    _land(spark, landing, late, 50, "part2")
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze)
    live.run_hourly_event_counts(spark, bronze, counts, f"{workdir}/ck_counts")
    live.run_silver_stream(spark, bronze, events, f"{workdir}/ck_silver")
    hour = (read_table(spark, counts)
            .where((F.col("event_type") == "page_view") & (F.hour("window_start") == 10)
                   & (F.to_date("window_start") == F.lit("2024-01-01")))).first()
    assert hour["n_events"] == 4  # e1, e2, the exact repeat of e1 and the late view
    orders = {r["event_id"]: r["is_failed"] for r in live.read_live_silver(spark, events)["orders"].collect()}
    assert orders["e5"] is True and len(orders) == 4
    # a rerun with nothing new changes nothing
    live.run_silver_stream(spark, bronze, events, f"{workdir}/ck_silver")
    assert live.read_live_silver(spark, events)["orders"].count() == 4


def test_dedup_within_watermark_drops_redelivery(spark, workdir):
    landing, bronze, out = f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/dedup"
    _land(spark, landing, GOLDEN, 0, "part1")
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze)
    live.run_dedup_stream(spark, bronze, out, f"{workdir}/ck")
    ids = [r["event_id"] for r in spark.read.parquet(out).collect()]
    assert sorted(ids) == sorted(set(ids)) and len(ids) == 12


def test_backlog_in_bounded_batches_equals_one_batch(spark, workdir):
    landing, bronze, counts = f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/counts"
    for i in range(0, 19, 5):
        _land(spark, landing, GOLDEN[i:i + 5], i, f"part{i:02d}")
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze, max_files_per_trigger=1)
    assert _rows(ingest.read_bronze(spark, bronze)) == _rows(parse_messages(messages_df(spark, GOLDEN)))
    live.run_hourly_event_counts(spark, bronze, counts, f"{workdir}/ck", max_files_per_trigger=1)
    total = read_table(spark, counts).agg(F.sum("n_events")).first()[0]
    assert total == ingest.read_bronze(spark, bronze).where(
        "event_type IS NOT NULL AND event_timestamp IS NOT NULL").count()


def test_dedup_keeps_late_first_deliveries(spark, workdir, sf001):
    """Every valid id of both deliveries comes out once, however old the event is."""
    landing, bronze, out = f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/dedup"
    for table in ("shop_messages", "late_messages"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{landing}/{table}")
        ingest.run_bronze_ingest(spark, f"{landing}/*", bronze)
        live.run_dedup_stream(spark, bronze, out, f"{workdir}/ck")
    ids = [r["event_id"] for r in spark.read.parquet(out).select("event_id").collect()]
    expected = {r["event_id"] for r in filter_required_fields(ingest.read_bronze(spark, bronze)).select("event_id").collect()}
    assert len(ids) == len(set(ids)) and set(ids) == expected


def test_new_checkpoints_and_replays_change_nothing(spark, workdir):
    landing, bronze = f"{workdir}/landing", f"{workdir}/bronze"
    counts, events = f"{workdir}/counts", f"{workdir}/silver_events"
    seen = lambda: (_rows_of(read_table(spark, counts)), _rows_of(live.read_live_silver(spark, events)["orders"].drop("processed_at")))
    _land(spark, landing, GOLDEN[:9], 0, "part1")
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze)
    live.run_hourly_event_counts(spark, bronze, counts, f"{workdir}/ck1")
    live.run_silver_stream(spark, bronze, events, f"{workdir}/ck2")
    _land(spark, landing, GOLDEN[9:], 9, "part2")
    ingest.run_bronze_ingest(spark, f"{landing}/*", bronze)
    results = []
    for attempt in range(2):  # each with checkpoints that know of no batch
        live.run_hourly_event_counts(spark, bronze, counts, f"{workdir}/ck3{attempt}")
        live.run_silver_stream(spark, bronze, events, f"{workdir}/ck4{attempt}")
        results.append(seen())
    assert results[0] == results[1]
    batch = clean_events(ingest.read_bronze(spark, bronze))
    assert results[0][1] == _rows_of(route_all(batch)["orders"].drop("processed_at"))


def _rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)
