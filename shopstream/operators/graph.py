"""Product co-view clusters: products linked by shared same-day viewers.

Two products are linked when at least ``min_users`` distinct users each viewed
both on one day.  Counting that for all pairs inside every (user, day) group is
quadratic in the largest group: a crawler viewing the whole catalog daily would
produce catalog-squared pairs in one task.  Clusters need far fewer pairs:

* first only pairs with a hub are counted, a hub being one of the most viewed
  products of a (user, day) group.  That is a few pairs for each view, and joins
  nearly all linked products into clusters;
* a link that is still missing lies between two clusters.  So the second step
  counts only pairs of products from different clusters, and of these none inside
  the largest one.  Products with too few viewers for any link are left out before.

Both steps count all viewers alike, so the clusters are exact whatever the sizes
of the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.components import connected_components
from shopstream.session import shared_dir

HUBS = 4  # for each user and day


def _memberships(stg_page_views: DataFrame, min_users: int) -> DataFrame:
    """Distinct (user, day, product) with the product's number of viewers, if it has enough for a link."""
    views = (stg_page_views.where(F.col("product_id").isNotNull())
             .select("user_id", F.col("view_date").alias("d"), F.col("product_id").alias("p"))
             .distinct())
    viewers = (views.select("p", "user_id").distinct().groupBy("p").agg(F.count(F.lit(1)).alias("viewers"))
               .where(F.col("viewers") >= min_users))
    return views.join(viewers, "p")


def _shared(left: DataFrame, right: DataFrame, wanted: Column, min_users: int) -> DataFrame:
    """Pairs (a, b), a < b, of ``wanted`` products that enough users viewed on one day."""
    return (left.join(right, ["user_id", "d"]).where(wanted)
            .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"), "user_id").distinct()
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_users).select("a", "b"))


def hub_links(views: DataFrame, min_users: int = 3) -> DataFrame:
    """Links (a, b) between products and the hubs they were viewed with."""
    popular = Window.partitionBy("user_id", "d").orderBy(F.col("viewers").desc(), "p")
    hubs = (views.withColumn("place", F.row_number().over(popular)).where(F.col("place") <= HUBS)
            .select("user_id", "d", F.col("p").alias("q")))
    return _shared(views, hubs, F.col("p") != F.col("q"), min_users)


def cross_links(views: DataFrame, clusters: DataFrame, min_users: int = 3) -> DataFrame:
    """All links (a, b) between products of different ``clusters`` (node, component)."""
    largest = (clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), "component").first())
    known = (views.join(clusters.withColumnRenamed("node", "p"), "p", "left")
             .select("user_id", "d", "p", F.coalesce("component", "p").alias("c")))
    inside = F.col("c") == F.lit(largest["component"] if largest else None)
    outside = known.where(~F.coalesce(inside, F.lit(False))).select("user_id", "d", F.col("p").alias("q"), F.col("c").alias("e"))
    return _shared(known, outside, F.col("c") != F.col("e"), min_users)


def product_coview_components(stg_page_views: DataFrame, min_users: int = 3) -> DataFrame:
    """One row per linked product: its component (least product id) and size."""
    shared_dir(stg_page_views.sparkSession)  # makes sure a checkpoint folder is set
    views = _memberships(stg_page_views, min_users).checkpoint()
    links = hub_links(views, min_users).checkpoint()
    comps = connected_components(links)
    missing = cross_links(views, comps, min_users).checkpoint()
    if not missing.isEmpty():
        comps = connected_components(links.unionByName(missing))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"),
        "component_size")
