"""The continuous job ends with the same tables as a full build, however its input arrives."""

from shopstream.operators.cleaning import clean_events
from shopstream.operators.marts import gold_marts
from shopstream.operators.silver import route_all
from shopstream.operators.staging import staging_relations
from shopstream.plans import continuous
from shopstream.sources.tables import read_table
from shopstream.streaming.ingest import read_bronze
from tests.messages import GOLDEN, event, messages_df


def rows(df):
    return sorted(map(tuple, df.drop("processed_at", "ingested_at").collect()), key=repr)


def files(spark, lake, table):
    return set(continuous.read_silver(spark, lake)[table].inputFiles())


def test_late_and_changed_events_correct_their_days(spark, workdir):
    landing, lake = f"{workdir}/landing", f"{workdir}/lake"

    def deliver(payloads, offset):
        messages_df(spark, payloads, offset).coalesce(1).write.mode("append").parquet(landing)
        continuous.run_continuous_refresh(spark, landing, lake, available_now=True)
        silver = route_all(clean_events(read_bronze(spark, f"{lake}/bronze")))
        for name, table in continuous.read_silver(spark, lake).items():
            assert rows(table) == rows(silver[name]), name
        for name, mart in gold_marts(staging_relations(silver)).items():
            assert rows(continuous.read_gold(spark, lake)[name]) == rows(mart), name

    deliver(GOLDEN, 0)
    before = files(spark, lake, "page_views"), files(spark, lake, "orders")
    # made-up redelivery: an order turns into an event that no table takes; another repeats an order id
    deliver([event("order_refunded", "e9", "u1", "2024-01-03T08:00:00", "C"),
             event("order_placed", "e20", "u1", "2024-01-03T09:00:00", "C", 1, 5.0, "o1", 5.0, "success")], 50)
    assert files(spark, lake, "page_views") == before[0]
    assert len(before[1] - files(spark, lake, "orders")) == 1
    failed = read_table(spark, f"{lake}/checks").where("should_error").collect()
    assert [(r["column_name"], r["check_name"]) for r in failed] == [("order_id", "unique")]


def test_before_the_first_event_all_marts_are_empty(spark, workdir):
    assert all(mart.isEmpty() for mart in continuous.read_gold(spark, workdir).values())
