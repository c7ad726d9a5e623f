"""Replacing files of a Bronze table that a stream keeps appending to.

The stream's sink owns the Bronze folder and its log of files, so a job that merges or
filters files leaves that folder as it is.  Each replacement is a pair of small versioned
tables beside it: the names of the files that are replaced, written first, and the rows
that stand for them.  A replacement counts once its rows are complete, so a failed job
changes nothing, and a reader sees either the old files or the new ones.  The ingest goes
on with its checkpoint and adds files as before.

Old rows can move to an archive, a third table beside Bronze.  A replacement may bring
archived rows with it, which count from the same moment as its other rows, so that no row
is ever lost or in both places.

Users whose events were erased are listed beside Bronze by a digest of their id, and
their rows are left out of every later read, also if a message arrives again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.schemas import bronze_schema
from shopstream.sources.tables import committed_versions, next_version, read_table, table_exists, write_table

FILE_BYTES = 256 << 20


def _beside(bronze_path: str, name: str) -> str:
    return f"{bronze_path.rstrip('/')}_{name}"


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def _files(spark: SparkSession, folder: str) -> list[str]:
    return spark.read.schema(bronze_schema()).parquet(folder).inputFiles()


def _not_replaced(spark: SparkSession, bronze_path: str, files: list[str], versions: list[str]) -> list[str]:
    names = [f"{_beside(bronze_path, 'replaced')}/{version}" for version in versions]
    replaced = {row["name"] for row in spark.read.parquet(*names).collect()} if names else set()
    return sorted(f for f in files if f.rsplit("/", 1)[-1] not in replaced)


def data_files(spark: SparkSession, bronze_path: str) -> list[str]:
    """The files that make up the table now; their names are unique."""
    versions = committed_versions(spark, _beside(bronze_path, "replacements"))
    files = _files(spark, bronze_path)
    for version in versions:
        files += _files(spark, f"{_beside(bronze_path, 'replacements')}/{version}")
    return _not_replaced(spark, bronze_path, files, versions)


def archived_files(spark: SparkSession, bronze_path: str) -> list[str]:
    """The files that hold archived rows now."""
    versions = committed_versions(spark, _beside(bronze_path, "replacements"))
    archive = _beside(bronze_path, "archive")
    files = [f for version in committed_versions(spark, archive) if version in versions
             for f in _files(spark, f"{archive}/{version}")]
    return _not_replaced(spark, bronze_path, files, versions)


def read_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Rows of some of the table's files; those of a widened schema are merged by name."""
    if not files:
        return spark.createDataFrame([], bronze_schema())
    return spark.read.option("mergeSchema", "true").parquet(*files)


def stored_rows(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The rows of all files that make up the table now."""
    if committed_versions(spark, _beside(bronze_path, "replacements")):
        return read_files(spark, data_files(spark, bronze_path))
    return spark.read.option("mergeSchema", "true").parquet(bronze_path)


def _without_erased(spark: SparkSession, bronze_path: str, rows: DataFrame) -> DataFrame:
    erased = _beside(bronze_path, "erased_users")
    if table_exists(spark, erased):
        rows = rows.join(read_table(spark, erased), user_digest("user_id") == F.col("digest"), "left_anti")
    return rows


def read_current(spark: SparkSession, bronze_path: str) -> DataFrame:
    """All Bronze rows, without archived ones and those of erased users."""
    return _without_erased(spark, bronze_path, stored_rows(spark, bronze_path))


def read_archive(spark: SparkSession, bronze_path: str) -> DataFrame:
    """All archived rows, without those of erased users; a replay reads them beside Bronze."""
    return _without_erased(spark, bronze_path, read_files(spark, archived_files(spark, bronze_path)))


def user_digest(user_id: Column | str) -> Column:
    return F.sha2(user_id, 256)


def list_erased_user(spark: SparkSession, bronze_path: str, user_id: str) -> None:
    """Keep a user's rows out of all later reads."""
    path = _beside(bronze_path, "erased_users")
    listed = spark.range(1).select(user_digest(F.lit(user_id)).alias("digest"))
    if table_exists(spark, path):
        listed = listed.unionByName(read_table(spark, path)).distinct()
    write_table(listed.coalesce(1), path)


def replace_files(spark: SparkSession, bronze_path: str, files: list[str], rows: DataFrame,
                  archived: DataFrame | None = None) -> None:
    """Let ``rows``, and ``archived`` in the archive, stand for ``files`` from now on.

    The files themselves stay where they are.
    """
    names = spark.createDataFrame([(f.rsplit("/", 1)[-1],) for f in files], "name string").coalesce(1)
    version = next_version(spark, _beside(bronze_path, "replaced"))
    names.write.parquet(f"{_beside(bronze_path, 'replaced')}/{version}")
    if archived is not None:
        archived.write.parquet(f"{_beside(bronze_path, 'archive')}/{version}")
    rows.write.parquet(f"{_beside(bronze_path, 'replacements')}/{version}")


def archive_before(spark: SparkSession, bronze_path: str, cutoff: _dt.datetime) -> list[str]:
    """Move rows that the broker received before ``cutoff`` (UTC) to the archive, valid or not.

    Refreshes then read only what is left in Bronze.  Silver stays right: the latest copy
    of an event is the one that counts, and it never moves before an earlier copy.
    Returns the files that are no longer needed and still hold the moved rows.
    """
    is_old = F.coalesce(F.col("kafka_timestamp") < F.lit(cutoff.isoformat()).cast("timestamp"), F.lit(False))
    files = _files_with(spark, data_files(spark, bronze_path), is_old)
    if files:
        held = read_files(spark, files)
        replace_files(spark, bronze_path, files, held.where(~is_old), held.where(is_old))
    return files


def compact(spark: SparkSession, bronze_path: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge files of less than half of ``file_bytes`` into such of about that size.

    Rows keep all their values, ``ingested_at`` included.  Tasks read whole files one
    after the other, without a shuffle.  Returns the files that are no longer needed; a
    storage rule may remove them once no reader or stream uses them.
    """
    files = data_files(spark, bronze_path)
    sizes = (read_files(spark, files).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
             .distinct().where(F.col("size") < file_bytes / 2))
    small = {row["path"].rsplit("/", 1)[-1]: row["size"] for row in sizes.collect()}
    merged = [f for f in files if f.rsplit("/", 1)[-1] in small]
    wanted = max(1, -(-sum(small.values()) // file_bytes))
    if wanted >= len(merged):
        return []
    replace_files(spark, bronze_path, merged, read_files(spark, merged).coalesce(wanted))
    return merged


def _files_with(spark: SparkSession, files: list[str], condition: Column) -> list[str]:
    if not files:
        return []
    held = read_files(spark, files).where(condition).select(file_name("_metadata.file_path").alias("name")).distinct()
    names = {row["name"] for row in held.collect()}
    return [f for f in files if f.rsplit("/", 1)[-1] in names]


def files_of_user(spark: SparkSession, files: list[str], user_id: str) -> list[str]:
    """Those of some files that hold rows of a user, compared as exact text."""
    return _files_with(spark, files, F.col("user_id") == user_id)
