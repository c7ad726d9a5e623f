"""The names each product has had, with validity times, kept correct as late events arrive.

A product's rows in time order form runs of equal names; each run is a version.  Runs are
first found within single hours, so that a best-selling product's rows are spread over
many tasks, and are stored.  Joining the hours' runs in order gives the history.  A late
event changes the runs of its hour alone; from these and the stored ones the history of
the products concerned is joined again, whether versions split, merge or move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.sources.tables import read_table, write_table

HOUR = ["product_id", "hour"]


def named_events(silver: dict[str, DataFrame]) -> DataFrame:
    """(product_id, hour, event_timestamp, event_id, product_name) of all Silver rows that name a product."""
    rows = reduce(DataFrame.unionByName, (
        df.select("product_id", "event_timestamp", "event_id", "product_name") for df in silver.values()))
    return (rows.where("product_id is not null and product_name is not null")
            .withColumn("hour", F.date_trunc("hour", "event_timestamp")))


def _runs(rows: DataFrame, within: list[str], order: list[str], number: str) -> DataFrame:
    """``rows`` with the number, from 1, of each row's unbroken run of equal names."""
    window = Window.partitionBy(*within).orderBy(*order)
    before = F.lag("product_name").over(window)
    starts = rows.withColumn("_starts", (before.isNull() | (before != F.col("product_name"))).cast("int"))
    return starts.withColumn(number, F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))


def hourly_runs(events: DataFrame) -> DataFrame:
    """(product_id, hour, run, product_name, first_at, n_events) of the runs within each hour."""
    numbered = _runs(events, HOUR, ["event_timestamp", "event_id", "product_name"], "run")
    return numbered.groupBy(*HOUR, "run").agg(
        F.first("product_name").alias("product_name"), F.min("event_timestamp").alias("first_at"), F.count(F.lit(1)).alias("n_events"))


def versions(runs: DataFrame) -> DataFrame:
    """The history that follows from hourly runs: one row for each unbroken run of a name."""
    numbered = _runs(runs, ["product_id"], ["hour", "run"], "version_no")
    joined = numbered.groupBy("product_id", "version_no").agg(
        F.first("product_name").alias("product_name"), F.min("first_at").alias("valid_from"), F.sum("n_events").alias("n_events"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("version_no"))
    return joined.select("product_id", "version_no", "product_name", "valid_from", following.alias("valid_to"), "n_events")


def build_history(silver: dict[str, DataFrame], root: str) -> None:
    """Store the history of all Silver rows, and the runs it is made of, under ``root``."""
    spark = next(iter(silver.values())).sparkSession
    write_table(hourly_runs(named_events(silver)), f"{root}/runs")
    write_table(versions(read_table(spark, f"{root}/runs")), f"{root}/history")


def update_history(before: dict[str, DataFrame], after: dict[str, DataFrame], delivered: DataFrame, root: str) -> None:
    """Bring the stored history up to date with Silver as it is ``after`` an upsert.

    ``delivered`` (event_id) are the events that have arrived since the last update.  Only
    the hours that held or hold one of them are read again, and only the history of
    their products is joined anew.
    """
    spark = delivered.sparkSession
    ids = delivered.select("event_id").distinct()
    touched = reduce(DataFrame.unionByName, (
        named_events(silver).join(ids, "event_id", "left_semi").select(*HOUR) for silver in (before, after))).distinct()
    write_table(touched, f"{root}/touched_hours")
    touched = read_table(spark, f"{root}/touched_hours")
    runs = read_table(spark, f"{root}/runs")
    fresh = hourly_runs(named_events(after).join(touched, HOUR, "left_semi"))
    write_table(runs.join(touched, HOUR, "left_anti").select(*runs.columns).unionByName(fresh), f"{root}/runs")
    products = touched.select("product_id").distinct()
    history = read_table(spark, f"{root}/history")
    renewed = versions(read_table(spark, f"{root}/runs").join(products, "product_id", "left_semi"))
    write_table(history.join(products, "product_id", "left_anti").select(*history.columns).unionByName(renewed), f"{root}/history")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, f"{root}/history")


def name_at(history: DataFrame, product_id: Column | str, at: Column | str) -> Column:
    """Condition that a history row holds for ``product_id`` at a time; versions without duration never do."""
    return ((history["product_id"] == product_id) & (history["valid_from"] <= at)
            & (history["valid_to"].isNull() | (history["valid_to"] > at)))
