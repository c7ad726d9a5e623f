"""Session settings and the shared working folder.

All event times are UTC text without a zone, and day buckets are UTC days, so
every job pins the session time zone to UTC.  Adaptive query execution stays on
so that shuffle partition counts, join strategies and skewed partitions are
re-planned from runtime statistics.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Batch jobs run unattended, so the web UI stays off unless a caller enables it.
BUILD_DEFAULTS = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}


def build_session(app_name: str = "shopstream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BUILD_DEFAULTS, **SESSION_SETTINGS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder) and registered for ``DataFrame.checkpoint`` when only the setting
    is present.  Only a local-mode session with neither gets a private
    temporary folder, registered as the context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    in_context = _context_checkpoint_dir(spark)
    if configured and not in_context:
        spark.sparkContext.setCheckpointDir(configured)
    root = configured or in_context
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopstream-"))
    return _context_checkpoint_dir(spark).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    It cuts the lineage at a point that survives lost executors, and lets a
    result that several steps read be computed once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
