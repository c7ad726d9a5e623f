"""Versioned Parquet tables with an all-or-nothing publish, and upsert by key.

A table is a folder of immutable versions ``v00000001``, ``v00000002``, ...
Each version is a complete Parquet data set written by one Spark job; Spark's
output committer writes ``_SUCCESS`` only after every task committed.  The
current version is the newest one holding ``_SUCCESS``, so readers never see a
half-written table and a failed write leaves the previous version readable.
Writers never modify or delete existing versions.  One writer per table at a
time.

The upsert is a pure DataFrame function (anti-join on the key plus union), so a
deployment with a transactional table format can swap in its native merge.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PATTERN = re.compile(r"^v(\d{8})$")
SUCCESS_MARKER = "_SUCCESS"


class TableNotFoundError(FileNotFoundError):
    """The table folder does not exist."""


class TableEmptyError(RuntimeError):
    """The table folder exists but holds no committed data files."""


class KeyViolationError(ValueError):
    """An update batch holds null or repeated keys."""


# Hadoop FileSystem access, so the same code works on HDFS, object stores and
# local disks ---------------------------------------------------------------

def filesystem_path(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path for ``path`` (any supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries of a folder; empty if it is missing."""
    fs, p = filesystem_path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    out = []
    for name, is_dir in list_children(spark, table_path):
        m = VERSION_PATTERN.match(name)
        if m and is_dir:
            out.append(int(m.group(1)))
    return sorted(out)


def current_version_path(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest committed version, or None if there is none."""
    for version in reversed(_versions(spark, table_path)):
        candidate = f"{table_path}/v{version:08d}"
        if path_exists(spark, f"{candidate}/{SUCCESS_MARKER}"):
            return candidate
    return None


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Folder names of all complete versions, oldest first."""
    names = [f"v{version:08d}" for version in _versions(spark, table_path)]
    return [name for name in names if path_exists(spark, f"{table_path}/{name}/{SUCCESS_MARKER}")]


def superseded_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of all versions but the current one."""
    current = current_version_path(spark, table_path)
    folders = [f"{table_path}/v{version:08d}" for version in _versions(spark, table_path)]
    return [folder for folder in folders if folder != current]


def next_version(spark: SparkSession, table_path: str) -> str:
    """Folder name for a new version; names of failed writes are not used again."""
    versions = _versions(spark, table_path)
    return f"v{(versions[-1] + 1 if versions else 1):08d}"


def table_exists(spark: SparkSession, table_path: str) -> bool:
    return current_version_path(spark, table_path) is not None


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current contents of a table; superseded versions are never read."""
    current = current_version_path(spark, table_path)
    if current is None:
        if not path_exists(spark, table_path):
            raise TableNotFoundError(f"no table at {table_path}")
        raise TableEmptyError(f"table {table_path} has no committed version")
    return spark.read.parquet(current)


def write_table(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as the next version and return its folder.

    The new version becomes current only once Spark has committed all of it.
    """
    target = f"{table_path}/{next_version(df.sparkSession, table_path)}"
    df.write.mode("errorifexists").parquet(target)
    return target


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def validate_keys(updates: DataFrame, key: str | list[str]) -> None:
    """Reject an update batch with a null or repeated key (one aggregation)."""
    keys = _keys(key)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    stats = (updates.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count_if(any_null).alias("null_keys"),
                  F.count_if(F.col("n") > 1).alias("repeated_keys"))
             .first())
    if stats["null_keys"] or stats["repeated_keys"]:
        raise KeyViolationError(
            f"update batch has {stats['null_keys']} null and "
            f"{stats['repeated_keys']} repeated values of {key}")


def merge_by_key(target: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``updates`` replace target rows with the same key; the rest are
    inserted; no target row is deleted."""
    keys = _keys(key)
    kept = target.join(updates.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(updates.select(*target.columns))


def upsert_table(spark: SparkSession, table_path: str, updates: DataFrame, key: str | list[str],
                 validate: bool = True) -> str:
    """Create the table from ``updates`` when absent, else merge them in by key.

    The merged result is written as a new version, so the previous contents stay
    readable until the write has fully committed.
    """
    if validate:
        validate_keys(updates, key)
    if not table_exists(spark, table_path):
        return write_table(updates, table_path)
    target = read_table(spark, table_path)
    updates = updates.select(*target.columns)
    return write_table(merge_by_key(target, updates, key), table_path)
