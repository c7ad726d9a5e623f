"""Estimates in bounded memory: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches (Spark's DataSketches ``hll_sketch_agg``),
whose size is fixed by ``lg_config_k``; the sketch travels as one compact binary
buffer per group.  Quantiles use Spark's mergeable quantile summaries
(``percentile_approx``).  Both merge map-side partial sketches, so a hot group
costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog size: 2^14 registers, at most 16 KB per group, about 0.8%
# relative standard error, so every group stays well inside 5%.
LG_CONFIG_K = 14
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column, lg_config_k: int = LG_CONFIG_K):
    """Estimated number of distinct non-null values, from a bounded HLL sketch."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)),
                      F.lit(0)).cast("long")


def approx_daily_viewers(stg_page_views: DataFrame) -> DataFrame:
    return (stg_page_views.groupBy(F.col("view_date").alias("event_date"))
            .agg(distinct_estimate(F.col("user_id")).alias("est_viewers")))


def approx_product_unique_viewers(stg_page_views: DataFrame) -> DataFrame:
    return (stg_page_views.groupBy("product_id")
            .agg(distinct_estimate(F.col("user_id")).alias("est_viewers")))


def approx_order_value_quantiles(fct: DataFrame) -> DataFrame:
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (fct.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
            .select("category", "n_orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_viewed_products(stg_page_views: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed products with their view counts.

    Per-product counts are combined map-side, so state is one counter per
    product; the top ``k`` is then taken with a bounded per-partition heap.
    Counts are exact, which is within any error bound.
    """
    counts = (stg_page_views.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("est_views")))
    return counts.orderBy(F.col("est_views").desc(), "product_id").limit(k)
