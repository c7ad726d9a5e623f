"""Business analytics over the staging relations and the order fact.

Each report aggregates before it joins, and every money sum is exact at two
decimals.  Grouping by a hot key (the crawler user, a best-selling product) is
safe: counts and sums are combined map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import cents, conversion_rate, money, money_sum, zero_fill


def category_daily_revenue(fct: DataFrame) -> DataFrame:
    return (fct.groupBy("order_date", "category")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count_if(F.col("is_failed")).alias("n_failed"),
                 money_sum("revenue").alias("revenue")))


def product_daily_sales(fct: DataFrame) -> DataFrame:
    units = F.when(~F.col("is_failed"), F.col("quantity").cast("long"))
    return (fct.groupBy("order_date", "product_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count_if(F.col("is_failed")).alias("n_failed"),
                 zero_fill(F.sum(units)).alias("units_sold"),
                 money_sum("revenue").alias("revenue")))


def top_products_per_category(fct: DataFrame, top_n: int = 3) -> DataFrame:
    """Products ranked by revenue within their category; ties share a rank.

    The window is partitioned by category over per-product sums, never over
    orders, and Spark's partial rank limit keeps only each map partition's top
    ``top_n`` (ties included) per category before the shuffle, so a category
    holding a large share of the products still sends only a few rows.
    """
    per_product = (fct.groupBy("category", "product_id")
                   .agg(F.round(F.sum(money("revenue")), 2).alias("_rev")))  # equal cents are ties
    w = Window.partitionBy("category").orderBy(F.col("_rev").desc())
    return (per_product.withColumn("revenue_rank", F.rank().over(w).cast("int"))
            .where(F.col("revenue_rank") <= top_n)
            .select("category", "product_id", cents("_rev").alias("revenue"),
                    "revenue_rank"))


def revenue_running_total(fct: DataFrame) -> DataFrame:
    """Daily revenue and its cumulative sum.

    The running sum orders one row per day; the daily aggregate is computed
    in parallel first, so the single ordered partition holds days, not orders.
    """
    daily = fct.groupBy("order_date").agg(F.sum(money("revenue")).alias("_rev"))
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("order_date", cents("_rev").alias("daily_revenue"),
                        cents(F.sum("_rev").over(w)).alias("cumulative_revenue"))


def _active_user_days(staging: dict[str, DataFrame]) -> DataFrame:
    parts = [staging["stg_page_views"].select("user_id", F.col("view_date").alias("event_date")),
             staging["stg_cart_events"].select("user_id", F.col("cart_date").alias("event_date")),
             staging["stg_orders"].select("user_id", F.col("order_date").alias("event_date"))]
    return reduce(DataFrame.unionByName, parts).distinct()


def rolling_7day_active_users(staging: dict[str, DataFrame], days: int = 7) -> DataFrame:
    """Distinct users active that day and over the trailing ``days`` days.

    Each active (user, day) is spread to the ``days`` dates whose window covers
    it, deduplicated, then counted; counts are partial-aggregated per date.
    """
    active = _active_user_days(staging)
    spread = (active.select("user_id", "event_date",
                            F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"))
              .select("user_id", F.date_add("event_date", F.col("_k")).alias("event_date"),
                      (F.col("_k") == 0).alias("_same_day")))
    per_user = spread.groupBy("event_date", "user_id").agg(F.max("_same_day").alias("_today"))
    counts = (per_user.groupBy("event_date")
              .agg(F.count_if(F.col("_today")).alias("active_users_1d"),
                   F.count(F.lit(1)).alias("active_users_7d")))
    return counts.where(F.col("active_users_1d") > 0)


def hourly_traffic_profile(cleaned: DataFrame) -> DataFrame:
    return (cleaned.groupBy(F.hour("event_timestamp").alias("hour_of_day"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("user_id").alias("n_users")))


def payment_method_outcomes(fct: DataFrame) -> DataFrame:
    agg = (fct.groupBy("payment_method")
           .agg(F.count(F.lit(1)).alias("n_orders"),
                F.count_if(F.col("is_failed")).alias("n_failed"),
                money_sum("revenue").alias("revenue")))
    return agg.select("payment_method", "n_orders", "n_failed",
                      conversion_rate(F.col("n_failed"), F.col("n_orders")).alias("failure_rate"),
                      "revenue")


def repeat_customer_stats(fct: DataFrame) -> DataFrame:
    agg = (fct.groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("n_orders"),
                F.count_if(~F.col("is_failed")).alias("n_successful"),
                F.min("ordered_at").alias("first_order_at"),
                F.max("ordered_at").alias("last_order_at"),
                money_sum("revenue").alias("revenue")))
    return agg.withColumn("is_repeat", F.col("n_successful") >= 2)


def user_daily_activity(staging: dict[str, DataFrame], fct: DataFrame) -> DataFrame:
    """Views, cart adds, orders and revenue per (user, day), in one aggregation.

    The three inputs are unioned with indicator columns instead of being
    full-outer-joined, so there is a single shuffle on (user, day).
    """
    zero = F.lit(0)
    views = staging["stg_page_views"].select(
        "user_id", F.col("view_date").alias("event_date"), F.lit(1).alias("v"),
        zero.alias("c"), zero.alias("o"), F.lit(None).cast("double").alias("r"))
    carts = staging["stg_cart_events"].select(
        "user_id", F.col("cart_date").alias("event_date"), zero.alias("v"), F.lit(1).alias("c"),
        zero.alias("o"), F.lit(None).cast("double").alias("r"))
    orders = fct.select(
        "user_id", F.col("order_date").alias("event_date"), zero.alias("v"), zero.alias("c"),
        F.lit(1).alias("o"), F.col("revenue").alias("r"))
    rows = views.unionByName(carts).unionByName(orders)
    return (rows.groupBy("user_id", "event_date")
            .agg(F.sum("v").cast("long").alias("n_views"),
                 F.sum("c").cast("long").alias("n_cart_adds"),
                 F.sum("o").cast("long").alias("n_orders"),
                 F.coalesce(money_sum("r"), F.lit(0.0)).alias("revenue")))


def funnel_by_category(stg_page_views: DataFrame, stg_cart_events: DataFrame,
                       fct: DataFrame) -> DataFrame:
    """The daily funnel split by exact category text (null is one category).

    Null categories must match each other, so the stage joins use null-safe
    equality on the category.
    """
    views = (stg_page_views.groupBy(F.col("view_date").alias("event_date"), "category")
             .agg(F.count_distinct("user_id").alias("users_who_viewed")))
    carts = (stg_cart_events.groupBy(F.col("cart_date").alias("event_date"),
                                     F.col("category").alias("_cat"))
             .agg(F.count_distinct("user_id").alias("users_who_carted"))
             .withColumnRenamed("event_date", "_cdate"))
    orders = (fct.groupBy(F.col("order_date").alias("_odate"), F.col("category").alias("_ocat"))
              .agg(F.count_distinct("user_id").alias("users_who_ordered"),
                   money_sum("revenue").alias("total_revenue")))
    j = views.join(carts, (views.event_date == carts._cdate)
                   & views.category.eqNullSafe(carts._cat), "left")
    j = j.join(orders, (j.event_date == orders._odate) & j.category.eqNullSafe(orders._ocat),
               "left")
    ordered = zero_fill("users_who_ordered")
    return j.select("event_date", "category", "users_who_viewed",
                    zero_fill("users_who_carted").alias("users_who_carted"),
                    ordered.alias("users_who_ordered"),
                    zero_fill("total_revenue", 0.0).alias("total_revenue"),
                    conversion_rate(ordered, F.col("users_who_viewed")).alias("view_to_order_rate"))


def user_sequential_funnel(stg_page_views: DataFrame, stg_cart_events: DataFrame,
                           fct: DataFrame) -> DataFrame:
    """Daily funnel counting a user only for view -> cart -> order of one product.

    Per (user, day, product): the first view; the first cart add at or after it;
    any order at or after that cart add.  The three stages are unioned and
    aggregated per (user, day, product) in two aggregations, with no per-event
    join and no pairing of events.
    """
    keys = ["user_id", "event_date", "product_id"]
    views = stg_page_views.select("user_id", F.col("view_date").alias("event_date"),
                                  "product_id", F.col("viewed_at").alias("ts"),
                                  F.lit("v").alias("kind"))
    carts = stg_cart_events.select("user_id", F.col("cart_date").alias("event_date"),
                                   "product_id", F.col("added_at").alias("ts"),
                                   F.lit("c").alias("kind"))
    orders = fct.select("user_id", F.col("order_date").alias("event_date"), "product_id",
                        F.col("ordered_at").alias("ts"), F.lit("o").alias("kind"))
    events = views.unionByName(carts).unionByName(orders).where(F.col("product_id").isNotNull())
    first_view = (events.where(F.col("kind") == "v").groupBy(*keys)
                  .agg(F.min("ts").alias("first_view")))
    staged = events.where(F.col("kind") != "v").join(first_view, keys)
    # first cart add at or after the first view, and the latest order time
    per_product = (staged.groupBy(*keys)
                   .agg(F.min(F.when((F.col("kind") == "c") & (F.col("ts") >= F.col("first_view")),
                                     F.col("ts"))).alias("cart_after_view"),
                        F.max(F.when(F.col("kind") == "o", F.col("ts"))).alias("last_order")))
    flags = per_product.select(
        "user_id", "event_date",
        F.col("cart_after_view").isNotNull().alias("carted"),
        (F.col("last_order") >= F.col("cart_after_view")).alias("ordered"))
    per_user = (flags.groupBy("user_id", "event_date")
                .agg(F.max("carted").alias("carted"),
                     F.max(F.coalesce("ordered", F.lit(False))).alias("ordered")))
    viewers = (stg_page_views.groupBy(F.col("view_date").alias("event_date"))
               .agg(F.count_distinct("user_id").alias("viewers")))
    staged_counts = (per_user.groupBy("event_date")
                     .agg(F.count_if("carted").alias("viewed_then_carted"),
                          F.count_if("ordered").alias("carted_then_ordered")))
    return viewers.join(staged_counts, "event_date", "left").select(
        "event_date", "viewers",
        zero_fill("viewed_then_carted").alias("viewed_then_carted"),
        zero_fill("carted_then_ordered").alias("carted_then_ordered"))


def product_performance_full_catalog(catalog: DataFrame, stg_page_views: DataFrame,
                                     stg_cart_events: DataFrame, fct: DataFrame) -> DataFrame:
    """Activity for every catalog product, zero-filled; unknown ids are ignored."""
    views = (stg_page_views.groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("total_views"),
                  F.count_distinct("user_id").alias("unique_viewers")))
    carts = stg_cart_events.groupBy("product_id").agg(F.count(F.lit(1)).alias("total_cart_adds"))
    orders = (fct.groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("total_orders"),
                   money_sum("revenue").alias("total_revenue")))
    j = (catalog.select("product_id", "product_name", "category")
         .join(views, "product_id", "left").join(carts, "product_id", "left")
         .join(orders, "product_id", "left"))
    return j.select("product_id", "product_name", "category",
                    zero_fill("total_views").alias("total_views"),
                    zero_fill("unique_viewers").alias("unique_viewers"),
                    zero_fill("total_cart_adds").alias("total_cart_adds"),
                    zero_fill("total_orders").alias("total_orders"),
                    zero_fill("total_revenue", 0.0).alias("total_revenue"))


def abandoned_carts(staging: dict[str, DataFrame]) -> DataFrame:
    """Cart adds that no order of the same user and product followed.

    Only the latest order of a user and product matters, so the join sees one row
    for each of them however often a product was ordered.
    """
    last = (staging["stg_orders"].groupBy("user_id", "product_id")
            .agg(F.max("ordered_at").alias("_last_order")))
    return (staging["stg_cart_events"].join(last, ["user_id", "product_id"], "left")
            .where(F.col("_last_order").isNull() | (F.col("_last_order") < F.col("added_at")))
            .select("event_id", "user_id", "product_id", "product_name", "quantity", "line_total", "added_at"))


def order_journeys(staging: dict[str, DataFrame]) -> DataFrame:
    """Each order with the latest view and cart add of its product by its user.

    An as-of search in two steps, so that no sort holds more than one day of a user
    and product: a window finds the latest step of the order's own day, and one row
    for each day carries the latest step of the days before.
    """
    key = ["user_id", "product_id"]

    def steps(name: str, at: str, step: str) -> DataFrame:
        return (staging[name].where(F.col("product_id").isNotNull())
                .select(*key, F.col(at).alias("at"), F.struct(F.col(at).alias("at"), "event_id").alias(step)))

    orders = staging["stg_orders"].select(*key, F.col("ordered_at").alias("at"), "event_id", "order_id")
    rows = (steps("stg_page_views", "viewed_at", "view")
            .unionByName(steps("stg_cart_events", "added_at", "cart"), allowMissingColumns=True)
            .unionByName(orders, allowMissingColumns=True)
            .withColumn("day", F.to_date("at")))
    so_far = (Window.partitionBy(*key, "day").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*key, "day").agg(F.max("view").alias("view"), F.max("cart").alias("cart"))
              .select(*key, "day", F.max("view").over(earlier).alias("view_before"),
                      F.max("cart").over(earlier).alias("cart_before")))
    found = (rows.withColumn("view", F.max("view").over(so_far)).withColumn("cart", F.max("cart").over(so_far))
             .where(F.col("event_id").isNotNull()).join(before, [*key, "day"], "left")
             .withColumn("view", F.coalesce("view", "view_before"))
             .withColumn("cart", F.coalesce("cart", "cart_before")))
    seconds = lambda step: (F.unix_micros("at") - F.unix_micros(f"{step}.at")) / 1e6
    return found.select("event_id", "order_id", "user_id", "product_id", F.col("at").alias("ordered_at"),
                        F.col("view.event_id").alias("view_event_id"), F.col("cart.event_id").alias("cart_event_id"),
                        seconds("view").alias("seconds_from_view"), seconds("cart").alias("seconds_from_cart"))


def weekly_cohort_retention(staging: dict[str, DataFrame]) -> DataFrame:
    """How many users of each first week are active in that and later weeks.

    Activity shrinks to one row for each user and week before users are compared.
    """
    dates = [staging[name].select("user_id", F.trunc(day, "week").alias("week"))
             for name, day in (("stg_page_views", "view_date"), ("stg_cart_events", "cart_date"),
                               ("stg_orders", "order_date"))]
    weeks = reduce(DataFrame.unionByName, dates).distinct()
    active = (weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
              .withColumn("weeks_since", (F.date_diff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("active_users")))
    first = F.when(F.col("weeks_since") == 0, F.col("active_users"))
    return (active.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_week")))
            .select("cohort_week", "weeks_since", "cohort_size", "active_users",
                    conversion_rate("active_users", "cohort_size").alias("retention_rate")))
