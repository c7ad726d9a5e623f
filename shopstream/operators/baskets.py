"""Sets of products that users often put in the cart on the same day."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import stored

LEAST_SHARE, LEAST_BASKETS = 1000, 3  # one basket in so many, and never fewer than these


def daily_baskets(stg_cart_events: DataFrame) -> DataFrame:
    """(items): the distinct products of each user and date."""
    return (stg_cart_events.where("product_id is not null").groupBy("user_id", "cart_date")
            .agg(F.collect_set("product_id").alias("items")).select("items"))


def frequent_baskets(stg_cart_events: DataFrame, least_share: int = LEAST_SHARE) -> DataFrame:
    """(products, n_products, n_baskets, support) of every set of two or more products in enough baskets.

    Sets are found by pattern growth: baskets are dealt out by their products, and each
    task grows the frequent sets of its own, so no set of products is counted that can't
    be frequent.
    """
    baskets = stored(daily_baskets(stg_cart_events), "daily-baskets")
    total = baskets.count()
    least = max(LEAST_BASKETS, -(-total // least_share))
    # half a basket less, as the share is turned into a number of baskets again and rounded up
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(total, 1)), itemsCol="items").fit(baskets)
    return (model.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= least))
            .select(F.array_sort("items").alias("products"), F.size("items").alias("n_products"),
                    F.col("freq").alias("n_baskets"), (F.col("freq") / F.lit(total)).alias("support")))
