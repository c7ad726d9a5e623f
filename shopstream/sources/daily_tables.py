"""Keyed tables stored by day, so that an upsert writes only the days it changes.

Every write adds a folder of its own with the new files of some days.  A small versioned
table beside these folders names the current folder of each day, and its next version
makes all of a write visible at once.  So readers never see a half-written table, a
failed write changes nothing, and the files of other days stay as they are.  Files of
earlier versions are kept for readers that still hold them; expire them by the storage's
own rules.  One writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.session import stored
from shopstream.sources.tables import list_children, merge_by_key, read_table, table_exists, write_table

DAY = "stored_day"
WRITE = "stored_write"
BROADCAST_KEYS = 1 << 18

Folders = dict[_dt.date, str]


def _current(spark: SparkSession, path: str) -> Folders:
    """The write that holds each day's rows."""
    if not table_exists(spark, f"{path}/days"):
        return {}
    return {row[DAY]: row[WRITE] for row in read_table(spark, f"{path}/days").collect()}


def _read(spark: SparkSession, path: str, current: Folders, schema: StructType) -> DataFrame:
    columns = [field for field in schema.fields if field.name != DAY]
    schema = StructType(columns).add(WRITE, "string").add(DAY, "date")
    if not current:
        return spark.createDataFrame([], schema).drop(WRITE).limit(0)  # the limit lets Spark drop joins with it
    folders = [f"{path}/rows/{WRITE}={write}/{DAY}={day}" for day, write in current.items()]
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders).drop(WRITE)


def _by_day(rows: DataFrame) -> DataFrame:
    """Rows shuffled so that few tasks hold rows of each day, and so write few files."""
    return rows.hint("rebalance", DAY)


def _write(rows: DataFrame, path: str) -> Folders:
    """Store rows by day in a folder of their own, not yet visible to readers."""
    write = f"w{uuid.uuid4().hex}"
    folder = f"{path}/rows/{WRITE}={write}"
    rows.write.partitionBy(DAY).parquet(folder)
    names = [name for name, _ in list_children(rows.sparkSession, folder) if name.startswith(f"{DAY}=")]
    return {_dt.date.fromisoformat(name.split("=")[1]): write for name in names}


def _publish(spark: SparkSession, path: str, current: Folders) -> None:
    write_table(spark.createDataFrame(sorted(current.items()), f"{DAY} date, {WRITE} string").coalesce(1), f"{path}/days")


def read_days(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows, with their day as ``stored_day``; a table that was never written is empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _read(spark, path, _current(spark, path), schema)


def replace_days(path: str, rows: DataFrame, days: list[_dt.date], read_by_day: bool = False) -> None:
    """Let ``rows``, which name their day as ``stored_day``, be all there is of ``days``.

    ``read_by_day`` says that they come from a table stored by the same days without a
    shuffle since.  Their tasks then hold few days each, and write them as they are.
    """
    spark = rows.sparkSession
    kept = {day: write for day, write in _current(spark, path).items() if day not in days}
    _publish(spark, path, kept | _write(rows if read_by_day else _by_day(rows), path))


def upsert_days(path: str, updates: DataFrame, key: str, time_column: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                follow: Callable[[DataFrame, list[_dt.date]], None] | None = None) -> list[_dt.date]:
    """Merge ``updates`` into the table by ``key`` and return the days that were written.

    These are the days of the updates and those that hold an old copy of one of their keys.
    ``merge`` gets the stored rows with a key of the updates, and the updates, and returns the
    rows to keep; by default an update replaces the row with its key.  Finding old copies
    reads the keys and days of the table, not its other columns, and all other rows of these
    days are copied without a shuffle, unless very many have new copies.  ``updates`` is read
    twice.

    ``follow`` keeps tables that are derived from this one.  It is called with all rows as
    they are about to stand and the days that change.  As the change is published only
    afterwards, repeating an upsert that failed finds the same days again.
    """
    spark = updates.sparkSession
    merge = merge or (lambda old, new: merge_by_key(old, new, key))
    current = _current(spark, path)
    table = _read(spark, path, current, updates.schema)
    held = stored(table.join(updates.select(key).distinct(), key, "left_semi").select(key, DAY), "held-keys")
    days = updates.select(F.to_date(time_column).alias(DAY)).unionByName(held.select(DAY)).distinct()
    touched = sorted(row[DAY] for row in days.collect())
    if not touched:
        return []
    old, keys = table.where(F.col(DAY).isin(touched)), held.select(key)
    few = held.count() <= BROADCAST_KEYS
    if few:
        keys = F.broadcast(keys)
    merged = merge(old.join(keys, key, "left_semi").select(*updates.columns), updates).withColumn(DAY, F.to_date(time_column))
    kept = old.join(keys, key, "left_anti")
    written = _write(kept.unionByName(_by_day(merged)) if few else _by_day(kept.unionByName(merged)), path)
    current = {day: write for day, write in current.items() if day not in touched} | written
    if follow:
        follow(_read(spark, path, current, updates.schema), touched)
    _publish(spark, path, current)
    return touched
