"""Bronze files replaced by merging and by erasing a user, beside a running ingest."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.operators.cleaning import clean_events
from shopstream.operators.silver import route_all
from shopstream.plans import refresh
from shopstream.plans.jobs import Lake
from shopstream.sources import bronze_files
from shopstream.sources.tables import read_table
from shopstream.streaming.ingest import read_bronze, run_bronze_ingest


def land(spark, folder, table, data, files=4):
    spark.read.parquet(f"{data}/{table}.parquet").repartition(files).write.mode("append").parquet(folder)


def contents(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture
def streamed(spark, workdir, sf001):
    """A Bronze table of several small files, and the folder its ingest reads."""
    land(spark, f"{workdir}/landing", "shop_messages", sf001)
    run_bronze_ingest(spark, f"{workdir}/landing", f"{workdir}/bronze", max_files_per_trigger=1)
    return f"{workdir}/bronze", f"{workdir}/landing"


def test_compaction_keeps_rows_and_the_ingest_goes_on(spark, streamed, sf001):
    bronze, landing = streamed
    before, files = contents(read_bronze(spark, bronze)), bronze_files.data_files(spark, bronze)
    assert len(bronze_files.compact(spark, bronze)) == len(files)
    assert len(bronze_files.data_files(spark, bronze)) < len(files)
    assert contents(read_bronze(spark, bronze)) == before
    assert bronze_files.compact(spark, bronze) == []
    land(spark, landing, "late_messages", sf001)
    run_bronze_ingest(spark, landing, bronze)
    late = spark.read.parquet(f"{sf001}/late_messages.parquet").count()
    assert read_bronze(spark, bronze).count() == len(before) + late
    bronze_files.compact(spark, bronze)
    assert read_bronze(spark, bronze).count() == len(before) + late


def test_a_failed_compaction_changes_nothing(spark, streamed):
    bronze, _ = streamed
    before, files = contents(read_bronze(spark, bronze)), bronze_files.data_files(spark, bronze)
    broken = bronze_files.read_files(spark, files).withColumn("offset", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        bronze_files.replace_files(spark, bronze, files, broken)
    assert contents(read_bronze(spark, bronze)) == before
    bronze_files.compact(spark, bronze)
    assert contents(read_bronze(spark, bronze)) == before


def test_erasure_leaves_what_a_refresh_without_the_user_makes(spark, sf001):
    lake = Lake(spark)
    lake.load_bronze(sf001, "shop_messages")
    lake.refresh_silver()
    refresh.gold_build(spark, lake.silver, lake.gold)
    bronze = read_bronze(spark, lake.bronze)
    user = bronze.where("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count")).first()["user_id"]
    # a copy of one of the user's events that another user sent earlier, made up for the test
    stolen = bronze.where((F.col("user_id") == user) & F.col("event_timestamp").isNotNull() & (F.col("event_type") == "page_view")).limit(1)
    event = stolen.first()["event_id"]
    (stolen.withColumns({"user_id": F.lit("other"), "kafka_timestamp": F.lit("2020-01-01").cast("timestamp")})
     .write.mode("append").parquet(lake.bronze))
    others = read_bronze(spark, lake.bronze).where(~F.col("user_id").eqNullSafe(user))
    expected = spark.createDataFrame(others.collect(), bronze.schema)

    erasure = refresh.erase_user(spark, lake.bronze, lake.silver, lake.gold, user)
    lake.remove_own(erasure.superseded)
    counts = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in erasure.counts.collect()}
    assert counts["bronze"][1] == expected.count() < counts["bronze"][0]
    for name, batch in route_all(clean_events(expected)).items():
        stored = read_table(spark, f"{lake.silver}/{name}")
        assert contents(stored.drop("processed_at")) == contents(batch.drop("processed_at"))
    assert read_table(spark, f"{lake.silver}/page_views").where(F.col("event_id") == event).first()["user_id"] == "other"
    held = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").schema("user_id string").parquet(lake.root)
    assert held.where(F.col("user_id") == user).isEmpty()

    lake.load_bronze(sf001, "shop_messages")  # all messages arrive again
    lake.refresh_silver()
    assert all(t.where(F.col("user_id") == user).isEmpty() for t in refresh.read_silver(spark, lake.silver).values())
    again = refresh.erase_user(spark, lake.bronze, lake.silver, lake.gold, "nobody").counts.collect()
    assert all(r["rows_before"] == r["rows_after"] for r in again)


def test_a_lake_removes_only_its_own_files(spark, workdir):
    with pytest.raises(ValueError, match="not part"):
        Lake(spark).remove_own([workdir])


def test_archiving_keeps_every_row_once_and_silver_as_it_is(spark, streamed, sf001, workdir):
    bronze, landing = streamed
    silver, cutoff = f"{workdir}/silver", dt.datetime(2025, 2, 17)
    everything = read_bronze(spark, bronze)
    before = contents(everything)
    expected_old = everything.where("kafka_timestamp < '2025-02-17'").count()
    refresh.silver_refresh(spark, read_bronze(spark, bronze), silver)
    rows = lambda: {n: contents(t.drop("processed_at")) for n, t in refresh.read_silver(spark, silver).items()}
    stored = rows()
    assert bronze_files.archive_before(spark, bronze, cutoff)
    archive = bronze_files.read_archive(spark, bronze)
    assert archive.count() == expected_old > 0
    assert contents(archive.unionByName(read_bronze(spark, bronze))) == before
    assert bronze_files.archive_before(spark, bronze, cutoff) == []
    refresh.silver_refresh(spark, read_bronze(spark, bronze), silver)
    assert rows() == stored
    run_bronze_ingest(spark, landing, bronze)  # resumes, and has nothing to do
    refresh.gold_build(spark, silver, f"{workdir}/gold")
    user = archive.where("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count")).first()["user_id"]
    refresh.erase_user(spark, bronze, silver, f"{workdir}/gold", user)
    left = bronze_files.read_files(spark, bronze_files.archived_files(spark, bronze))
    assert left.count() == archive.where(~F.col("user_id").eqNullSafe(user)).count() < expected_old
