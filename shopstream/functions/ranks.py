"""Exact order statistics over large groups without holding a group in memory.

``percentile_disc`` keeps a map of every distinct value per group, which is
unbounded when one group (one day, one hot user) holds a large share of the
data.  The lower median here is found by a two-level radix select instead:

1. count rows per (group, coarse bucket) and locate the bucket holding the
   wanted rank with a running sum over the bucket histogram;
2. count rows per (group, exact value) only inside that bucket and locate the
   exact value the same way.

Both steps are plain aggregations with map-side partial counts, and the
windows run over histograms, whose size is bounded by the bucket range rather
than by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import new_work_dir


def lower_median(df: DataFrame, keys: list[str], value: str, bucket_width: int) -> DataFrame:
    """Per group, the value at rank ceil(n / 2) in ascending order.

    ``value`` must be an integral column (for example microseconds), and
    ``bucket_width`` the width of a coarse bucket in the same unit.  Returns
    ``keys`` plus ``median`` (long).  Rows with a null value are ignored.
    """
    rows = df.select(*keys, F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    bucketed = rows.withColumn("_b", F.floor(F.col("_v") / bucket_width))
    hist = bucketed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_b")
    hist = (hist.withColumn("_upto", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys))))
    target = F.ceil(F.col("_total") / 2)
    chosen = (hist.where((F.col("_upto") >= target) & (F.col("_upto") - F.col("_n") < target))
              .select(*keys, "_b", (target - (F.col("_upto") - F.col("_n"))).alias("_rank")))
    inside = bucketed.join(chosen.select(*keys, "_b"), [*keys, "_b"])
    fine = inside.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    w2 = Window.partitionBy(*keys).orderBy("_v")
    fine = fine.withColumn("_upto", F.sum("_n").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    picked = (fine.join(chosen.select(*keys, "_rank"), keys)
              .where((F.col("_upto") >= F.col("_rank"))
                     & (F.col("_upto") - F.col("_n") < F.col("_rank"))))
    return picked.select(*keys, F.col("_v").alias("median"))


def numbered(df: DataFrame, column: str, order: list) -> DataFrame:
    """``df`` with each row's place in a full sort by ``order``, from 1.

    Spark sorts by ranges of values, so a row's place is its place within its task's
    range plus the sizes of the ranges before; only these sizes reach the driver.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "numbered")
    (df.orderBy(*order).withColumns({"_range": F.spark_partition_id(), "_within": F.monotonically_increasing_id()})
     .write.parquet(path))
    rows = spark.read.parquet(path)
    sizes = {r["_range"]: r["count"] for r in rows.groupBy("_range").count().collect()}
    before, total = [], 0
    for part in sorted(sizes):
        before.append((part, total + 1))
        total += sizes[part]
    starts = spark.createDataFrame(before, "_range int, _start long")
    within = F.col("_within").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(starts), "_range").withColumn(column, F.col("_start") + within).drop("_range", "_within", "_start")
