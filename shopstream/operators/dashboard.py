"""Result tables behind the four dashboard charts.

Revenue charts read the order fact rather than the funnel or the product mart,
so that orders on days without views, or of products never viewed, still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import cents, money, money_sum

RANK_BANDS = 100  # for each factor e of revenue


def total_revenue_trend(fct: DataFrame) -> DataFrame:
    """Daily revenue of successful orders, with the grand total on every row.

    The total is a window over the daily result, which has one row per day.
    """
    daily = fct.groupBy("order_date").agg(F.sum(money("revenue")).alias("_rev"))
    everything = Window.partitionBy()
    return daily.select("order_date", cents("_rev").alias("revenue"),
                        cents(F.sum("_rev").over(everything)).alias("total_revenue"))


def revenue_by_category(fct: DataFrame) -> DataFrame:
    """Revenue per exact category text (null is one), highest first."""
    return (fct.groupBy("category").agg(money_sum("revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last()))


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """View, cart and order stages summed over the funnel's days (user-days)."""
    sums = funnel.agg(F.sum("users_who_viewed").alias("v"), F.sum("users_who_carted").alias("c"),
                      F.sum("users_who_ordered").alias("o"))
    v, c, o = (F.coalesce(x, F.lit(0)).cast("long") for x in ("v", "c", "o"))

    def stage(order: int, name: str, users, drop_off):
        return F.struct(F.lit(order).alias("stage_order"), F.lit(name).alias("stage"),
                        users.alias("users"), drop_off.cast("long").alias("drop_off"))

    stages = sums.select(F.inline(F.array(stage(1, "view", v, F.lit(None)),
                                          stage(2, "cart", c, v - c),
                                          stage(3, "order", o, c - o))))
    return stages.select(F.col("stage_order").cast("int"), "stage", "users", "drop_off")


def product_ranking(products: DataFrame) -> DataFrame:
    """Every product-mart row with its revenue rank (ties share a rank).

    No task ranks all products: revenues are counted by value and put into bands of
    similar size, of which there are a few thousand at most.  A value's rank is the
    number of products in higher bands and above it in its own band, plus one.
    """
    revenue = F.col("total_revenue")
    band = F.floor(F.log(F.greatest(revenue, F.lit(0.0)) + 1) * RANK_BANDS).cast("int")
    values = products.groupBy("total_revenue").agg(F.count(F.lit(1)).alias("n")).withColumn("band", F.coalesce(band, F.lit(-1)))
    higher = Window.orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = (values.groupBy("band").agg(F.sum("n").alias("n"))
             .select("band", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above")))
    own = Window.partitionBy("band").orderBy(revenue.desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (values.withColumn("before", F.coalesce(F.sum("n").over(own), F.lit(0))).join(above, "band")
             .select(revenue.alias("value"), (F.col("above") + F.col("before") + 1).alias("rank")))
    return products.join(ranks, revenue.eqNullSafe(F.col("value"))).select(
        "product_id", "product_name", "category", "total_revenue", "total_views",
        "total_orders", "total_units_sold", "product_conversion_rate",
        F.col("rank").cast("int").alias("revenue_rank"))
