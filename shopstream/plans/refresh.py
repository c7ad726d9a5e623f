"""Stored-table refreshes: Bronze batch load, Silver upsert, Gold rebuild, hourly run.

Layout under a lake root (any Hadoop-compatible URI):

* ``bronze/``             append-only Parquet (a stream sink or batch appends)
* ``silver/<table>/``     versioned tables, upserted on ``event_id``
* ``gold/<mart>/``        versioned tables, rebuilt in full

Silver and Gold writes go to a new version that becomes current only once
fully committed (``sources.tables``), so a failed run leaves the previous
contents readable.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions import processed_at
from shopstream.operators import dashboard
from shopstream.operators.audit import bronze_availability
from shopstream.operators.bronze import parse_messages
from shopstream.operators.cleaning import clean_events
from shopstream.operators.marts import conversion_funnel, fct_orders, gold_marts
from shopstream.operators.quality import assert_checks_pass, run_checks
from shopstream.operators.silver import route_all
from shopstream.operators.staging import register_staging_views, staging_relations
from shopstream.schemas import AUDIT_COLUMNS, GOLD_TABLES, SILVER_TABLES
from shopstream.session import stored
from shopstream.sources import bronze_files
from shopstream.sources.publish import encode_silver_events, write_messages
from shopstream.sources.tables import read_table, superseded_versions, upsert_table, validate_keys, write_table
from shopstream.streaming.ingest import read_bronze, run_bronze_ingest


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def append_bronze(messages: DataFrame, bronze_path: str) -> None:
    """Parse a batch of messages and append it to Bronze."""
    parse_messages(messages).write.mode("append").parquet(bronze_path)


def read_silver(spark: SparkSession, silver_root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, f"{silver_root}/{name}") for name in SILVER_TABLES}


def read_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, f"{gold_root}/{name}") for name in GOLD_TABLES}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows) for a dict of tables, one count job per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def silver_refresh(spark: SparkSession, bronze: DataFrame, silver_root: str,
                   run_time: _dt.datetime | None = None) -> DataFrame:
    """Clean and deduplicate all of Bronze, then upsert the three Silver tables.

    The cleaned rows are persisted once and routed three ways, so Bronze is
    parsed, filtered and deduplicated a single time per run.  They are already
    hash-partitioned by ``event_id`` from the deduplication, so the key check
    aggregates them in place without another shuffle.  Returns the row count
    of each Silver table after the run (computed lazily from the new versions).
    """
    cleaned = clean_events(bronze).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # every batch is a subset of the cleaned rows, so one check covers all three
        validate_keys(cleaned, "event_id")
        for name, batch in route_all(cleaned, run_time or _now()).items():
            upsert_table(spark, f"{silver_root}/{name}", batch, "event_id", validate=False)
    finally:
        cleaned.unpersist()
    return table_counts(read_silver(spark, silver_root))


def gold_build(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Rebuild the three marts from current Silver; staging stays unstored.

    Each mart is written completely as a new version before it replaces the
    previous one.  Returns each mart's row count after the build.
    """
    return _publish_marts(spark, register_staging_views(spark, read_silver(spark, silver_root)), gold_root)


def _publish_marts(spark: SparkSession, staging: dict[str, DataFrame], gold_root: str) -> DataFrame:
    for name, df in gold_marts(staging).items():
        write_table(df, f"{gold_root}/{name}")
    return table_counts(read_gold(spark, gold_root))


def quarantine_refresh(spark: SparkSession, silver_root: str, gold_root: str, quarantine: str) -> DataFrame:
    """Rebuild Gold without the orders whose order id stands on more than one Silver order.

    None of these is picked as the right one: all go, with all their columns, into the
    table ``quarantine`` for review, and Silver keeps them.  The data checks run on what is
    left, and a failure raises ``DataCheckError`` before Gold is touched.
    """
    silver = read_silver(spark, silver_root)
    orders = silver["orders"]
    repeated = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    write_table(orders.join(repeated, "order_id", "left_semi").select(*orders.columns), quarantine)
    silver["orders"] = orders.join(read_table(spark, quarantine), "event_id", "left_anti").select(*orders.columns)
    staging = staging_relations(silver)
    assert_checks_pass(run_checks(staging))
    return _publish_marts(spark, staging, gold_root)


# Stored dashboard tables, each with the columns of its chart's labels and values.
CHARTS = {
    "dash_total_revenue": ("order_date", "revenue"),
    "dash_revenue_by_category": ("category", "revenue"),
    "dash_funnel_stages": ("stage", "users"),
    "dash_product_ranking": ("product_id", "total_revenue"),
}


def publish_dashboards(spark: SparkSession, gold_root: str, dashboard_root: str) -> DataFrame:
    """Rebuild the four dashboard tables from stored Gold alone.

    Each replaces its predecessor once it is complete.  Returns their points as
    (chart, label, value), read from the stored tables.
    """
    gold = read_gold(spark, gold_root)
    tables = {
        "dash_total_revenue": dashboard.total_revenue_trend(gold["fct_orders"]),
        "dash_revenue_by_category": dashboard.revenue_by_category(gold["fct_orders"]),
        "dash_funnel_stages": dashboard.funnel_stages(gold["fct_conversion_funnel"]),
        "dash_product_ranking": dashboard.product_ranking(gold["dim_product_performance"]),
    }
    for name, df in tables.items():
        write_table(df, f"{dashboard_root}/{name}")
    points = [read_table(spark, f"{dashboard_root}/{name}").select(
        F.lit(name).alias("chart"), F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value"))
        for name, (label, value) in CHARTS.items()]
    return reduce(DataFrame.unionByName, points)


def replay_silver(spark: SparkSession, saved_silver: str, topic_path: str, bronze_path: str, silver_root: str) -> None:
    """Rebuild Silver at ``silver_root`` from a saved one, by way of messages.

    Every saved event is stored as a message at ``topic_path`` and ingested into
    Bronze as a stream, from which Silver is refreshed like after any delivery.
    """
    write_messages(encode_silver_events(read_silver(spark, saved_silver)), topic_path)
    run_bronze_ingest(spark, topic_path, bronze_path)
    silver_refresh(spark, read_bronze(spark, bronze_path), silver_root)


class Erasure(NamedTuple):
    counts: DataFrame  # table_name, rows_before, rows_after
    superseded: list[str]  # files and folders that still hold the user


def erase_user(spark: SparkSession, bronze_path: str, silver_root: str, gold_root: str, user_id: str) -> Erasure:
    """Take all events of a user out of Bronze, its archive, Silver and Gold.

    Only Bronze files with rows of the user are written anew.  Silver loses the user's
    events; where another user's copy of such an event is left in Bronze, that copy takes
    its place, as in a refresh from nothing.  Such events are few, however many the user
    had, so Silver is filtered without a shuffle.  Gold is rebuilt.  The user is listed first,
    so that no later refresh brings the events back.

    The old files are named in the result and no longer read, but hold the user until
    they are removed, which is left to the owner of the storage.
    """
    def tables() -> dict[str, DataFrame]:
        return {"bronze": read_bronze(spark, bronze_path), **read_silver(spark, silver_root), **read_gold(spark, gold_root)}

    before = {row["table_name"]: row["n_rows"] for row in table_counts(tables()).collect()}
    current = bronze_files.files_of_user(spark, bronze_files.data_files(spark, bronze_path), user_id)
    archived = bronze_files.files_of_user(spark, bronze_files.archived_files(spark, bronze_path), user_id)
    files = current + archived
    bronze_files.list_erased_user(spark, bronze_path, user_id)
    if files:
        held = bronze_files.read_files(spark, files)
        of_user = F.col("user_id").eqNullSafe(user_id)
        erased = held.where(of_user & F.col("event_id").isNotNull()).select("event_id").distinct()
        others = [bronze_files.read_files(spark, part).where(~of_user) if part else None for part in (current, archived)]
        bronze_files.replace_files(spark, bronze_path, files, held.limit(0) if others[0] is None else others[0], others[1])
        delivered = read_bronze(spark, bronze_path).unionByName(bronze_files.read_archive(spark, bronze_path), allowMissingColumns=True)
        shared = stored(delivered.select("event_id").join(erased, "event_id", "left_semi").distinct(), "shared-events")
        copies = clean_events(delivered.join(shared, "event_id", "left_semi").select(*held.columns))
        batches = route_all(copies, _now())
        for name, table in read_silver(spark, silver_root).items():
            kept = table.where(~of_user).join(shared, "event_id", "left_anti").select(*table.columns)
            write_table(kept.unionByName(batches[name]), f"{silver_root}/{name}")
        gold_build(spark, silver_root, gold_root)
    rows = [(row["table_name"], before[row["table_name"]], row["n_rows"]) for row in table_counts(tables()).collect()]
    paths = [f"{silver_root}/{name}" for name in SILVER_TABLES] + [f"{gold_root}/{name}" for name in GOLD_TABLES]
    old = [folder for path in paths for folder in superseded_versions(spark, path)]
    return Erasure(spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint"), files + old)


def run_data_checks(spark: SparkSession, silver_root: str) -> DataFrame:
    return run_checks(staging_relations(read_silver(spark, silver_root)))


def hourly_refresh(spark: SparkSession, bronze_path: str, silver_root: str, gold_root: str,
                   run_id: str, run_time: _dt.datetime) -> DataFrame:
    """One scheduled refresh; stops at the first failing step.

    1. Bronze must exist and hold data files (else an error);
    2. Silver is upserted from all of Bronze, stamped with ``run_time``;
    3. the declared checks run on the new staging data, and any failure raises
       ``DataCheckError`` before Gold is touched;
    4. Gold is rebuilt and published.

    Returns one row per table written, with ``run_id`` and ``run_time``.
    """
    bronze_availability(spark, bronze_path).collect()
    silver_refresh(spark, read_bronze(spark, bronze_path), silver_root, run_time)
    assert_checks_pass(run_data_checks(spark, silver_root))
    gold_build(spark, silver_root, gold_root)
    tables = {**read_silver(spark, silver_root), **read_gold(spark, gold_root)}
    counts = table_counts(tables).collect()
    rows = [(run_id, run_time, r["table_name"], r["n_rows"]) for r in counts]
    return spark.createDataFrame(
        rows, "run_id string, run_time timestamp, table_name string, n_rows bigint")


# Change tracking between Silver versions ---------------------------------------

def upserted_rows(spark: SparkSession, silver_root: str, run_time: _dt.datetime) -> dict[str, DataFrame]:
    """The rows that the refresh stamped with ``run_time`` put into current Silver.

    Read from the stored tables, so that comparing a run with earlier versions
    doesn't clean Bronze again.
    """
    return {name: df.where(F.col("processed_at") == processed_at(run_time))
            for name, df in read_silver(spark, silver_root).items()}


def _row_digest(df: DataFrame, key: str, *extra) -> DataFrame:
    """Key plus a digest of every non-audit column (nulls encoded distinctly)."""
    cols = [c for c in df.columns if c not in AUDIT_COLUMNS and c != key]
    # timestamps as exact microseconds: JSON text would cut them to milliseconds
    exact = [F.unix_micros(c).alias(c) if isinstance(df.schema[c].dataType, T.TimestampType)
             else F.col(c) for c in cols]
    packed = F.to_json(F.struct(*exact), {"ignoreNullFields": "false"})
    return df.select(key, F.sha2(packed, 256).alias("_digest"), *extra)


def merge_metrics(target: DataFrame, batch: DataFrame, key: str = "event_id") -> DataFrame:
    """How an upsert of ``batch`` into ``target`` changes it: one row of counts.

    Rows are compared by a digest of their non-audit columns, so the join
    carries fixed-size values; null equals null.
    """
    t = _row_digest(target, key).withColumnRenamed("_digest", "_old")
    b = _row_digest(batch, key).withColumnRenamed("_digest", "_new")
    j = b.join(t, key, "full_outer")
    matched = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    return j.agg(F.count_if(F.col("_old").isNull()).alias("n_inserted"),
                 F.count_if(matched & (F.col("_old") != F.col("_new"))).alias("n_updated"),
                 F.count_if(matched & (F.col("_old") == F.col("_new"))).alias("n_unchanged"),
                 F.count(F.lit(1)).alias("n_rows_after"))


def changed_days(target: DataFrame, batch: DataFrame, key: str = "event_id",
                 candidates: DataFrame | None = None) -> DataFrame:
    """UTC days holding a row that the upsert inserts or changes, before or after.

    ``candidates`` (keys of the newly delivered rows) limits the comparison:
    only a key with a new delivery can be inserted or changed, so both sides
    are semi-joined to those keys first and the rest of history is not compared.
    """
    if candidates is not None:
        keys = candidates.select(key).distinct()
        target = target.join(keys, key, "left_semi")
        batch = batch.join(keys, key, "left_semi")
    t = _row_digest(target, key, F.to_date("event_timestamp").alias("_day_old"))
    b = _row_digest(batch, key, F.to_date("event_timestamp").alias("_day_new"))
    j = b.join(t.withColumnRenamed("_digest", "_old"), key, "left")
    touched = j.where(F.col("_old").isNull() | (F.col("_old") != F.col("_digest")))
    return (touched.select(F.explode(F.array("_day_new", "_day_old")).alias("event_date"))
            .where(F.col("event_date").isNotNull()).distinct())


def refresh_funnel_days(funnel: DataFrame, staging: dict[str, DataFrame],
                        days: DataFrame) -> DataFrame:
    """Recompute the funnel only for ``days`` and keep every other day's row.

    The staging inputs are semi-joined to the touched days before aggregating,
    so untouched history is neither scanned into aggregates nor shuffled.
    """
    def only(df: DataFrame, day_col: str) -> DataFrame:
        return df.join(days.withColumnRenamed("event_date", day_col), day_col, "left_semi")

    fct = fct_orders(only(staging["stg_orders"], "order_date"))
    fresh = conversion_funnel(only(staging["stg_page_views"], "view_date"),
                              only(staging["stg_cart_events"], "cart_date"), fct)
    kept = funnel.join(days, "event_date", "left_anti")
    return kept.unionByName(fresh)
