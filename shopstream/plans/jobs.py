"""Ready-to-run jobs over a data folder holding the shop's message tables.

Every job takes ``(spark, data_dir)``, reads ``shop_messages`` (and, where
needed, ``late_messages`` or ``product_catalog``) from that folder and returns
a DataFrame.  Jobs that maintain stored tables write them to a fresh folder
under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import money_sum
from shopstream.operators import (analytics, approx, attribution, audiences, audit, baskets, change_points, cleaning,
                                  dashboard, graph, marts, models, name_history, recommendations, sessions)
from shopstream.operators.quality import check_suite
from shopstream.operators.staging import register_staging_views
from shopstream.plans import refresh
from shopstream.plans.layers import (LATE_MESSAGES, SHOP_MESSAGES, Layers, read_catalog,
                                     table_path)
from shopstream.session import configure, new_work_dir
from shopstream.sources.messages import read_messages
from shopstream.sources.publish import TYPE_FIELDS, encode_silver_events
from shopstream.sources.tables import filesystem_path
from shopstream.streaming.ingest import read_bronze


def _layers(spark: SparkSession, data_dir: str, late: bool = False,
            share: bool | tuple[str, ...] = False) -> Layers:
    """The layers over a folder; ``share`` for reports reading several Silver tables, with the columns they need."""
    tables = (SHOP_MESSAGES, LATE_MESSAGES) if late else (SHOP_MESSAGES,)
    return Layers.from_folder(spark, data_dir, tables, share=share)


# Bronze and cleaning ------------------------------------------------------------

def bronze_batch_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded and parsed into the 19 Bronze columns, bad rows kept."""
    return _layers(spark, data_dir).bronze


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with all required fields, one latest-delivered copy per event id."""
    return _layers(spark, data_dir).cleaned


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many Bronze rows the required-field filter and deduplication remove."""
    return cleaning.cleaning_audit(_layers(spark, data_dir).bronze)


def malformed_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused messages with their reason, written to their own table and read back."""
    lake = Lake(spark, "quarantine")
    rows = cleaning.quarantine_reason(_layers(spark, data_dir).bronze_with_raw)
    path = f"{lake.root}/quarantine"
    refresh.write_table(rows, path)
    return refresh.read_table(spark, path)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, and whether the copies differ."""
    return audit.duplicate_delivery_report(_layers(spark, data_dir).bronze_with_raw)


def message_fate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered message by broker day and what became of it."""
    return audit.message_fates(_layers(spark, data_dir).bronze)


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset gaps and repeated rows per topic partition: nothing lost or doubled."""
    configure(spark)
    messages = read_messages(spark, table_path(data_dir, SHOP_MESSAGES))
    return audit.partition_offset_audit(messages)


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between event time and broker time per broker day, with late and future rows."""
    return audit.ingest_lag_profile(_layers(spark, data_dir).bronze)


def schema_drift_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields outside the declared schema, over both deliveries."""
    return audit.schema_drift_fields(_layers(spark, data_dir, late=True).messages)


def unrouted_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned event types that reach no Silver table, such as misspelled types."""
    return audit.unrouted_event_types(_layers(spark, data_dir).cleaned)


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per UTC hour of day and event type, for capacity planning."""
    return analytics.hourly_traffic_profile(_layers(spark, data_dir).cleaned)


# Silver ---------------------------------------------------------------------------

def silver_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver page-view rows of one refresh."""
    return _layers(spark, data_dir).silver["page_views"]


def silver_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver cart rows of one refresh, with exact line totals."""
    return _layers(spark, data_dir).silver["cart_events"]


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver order rows of one refresh, with the payment-failure flag."""
    return _layers(spark, data_dir).silver["orders"]


def silver_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each Silver table receives in one refresh."""
    return audit.silver_row_counts(_layers(spark, data_dir, share=()).silver)


def order_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful and failed Silver orders."""
    return audit.order_outcome_counts(_layers(spark, data_dir).silver["orders"])


def revenue_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue of non-failed orders, rounded to cents."""
    return audit.revenue_snapshot(_layers(spark, data_dir).silver["orders"])


def order_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose amount differs from quantity times price."""
    return audit.order_total_mismatch(_layers(spark, data_dir).silver["orders"])


def product_attribute_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids seen with several names or categories (renames, bad data)."""
    return audit.product_attribute_variants(_layers(spark, data_dir, share=("product_id", "product_name", "category")).silver)


def unknown_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed events whose product is missing or unknown to the catalog."""
    layers = _layers(spark, data_dir, share=("product_id",))
    return audit.unknown_product_events(layers.silver, read_catalog(spark, data_dir))


def catalog_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged prices that differ from catalog list prices, per product."""
    layers = _layers(spark, data_dir, share=("product_id",))
    return audit.catalog_price_deviation(layers.silver, read_catalog(spark, data_dir))


def event_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events encoded back into JSON messages for replay."""
    return encode_silver_events(_layers(spark, data_dir, share=True).silver)


# Staging and Gold ------------------------------------------------------------------

def stg_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged page views, registered as a view named stg_page_views."""
    layers = _layers(spark, data_dir)
    return register_staging_views(spark, layers.silver)["stg_page_views"]


def stg_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged cart events, registered as a view named stg_cart_events."""
    layers = _layers(spark, data_dir)
    return register_staging_views(spark, layers.silver)["stg_cart_events"]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders, registered as a view named stg_orders."""
    layers = _layers(spark, data_dir)
    return register_staging_views(spark, layers.silver)["stg_orders"]


def _stored_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build one mart in full, store it as a new table version and read it back."""
    lake = Lake(spark, name)
    path = f"{lake.gold}/{name}"
    share = name != "fct_orders"  # the funnel and product marts read all three tables
    refresh.write_table(_layers(spark, data_dir, share=share).marts[name], path)
    return refresh.read_table(spark, path)


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order fact: one row per order, revenue excluding failed payments."""
    return _stored_mart(spark, data_dir, "fct_orders")


def fct_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored funnel, served newest day first."""
    return marts.funnel_latest_first(_stored_mart(spark, data_dir, "fct_conversion_funnel"))


def dim_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored product mart, served by revenue, highest first."""
    return marts.products_by_revenue(_stored_mart(spark, data_dir, "dim_product_performance"))


def daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewing users per day."""
    return marts.daily_viewers(_layers(spark, data_dir).staging["stg_page_views"])


def daily_carters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users adding to cart per day."""
    return marts.daily_carters(_layers(spark, data_dir).staging["stg_cart_events"])


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering users, orders and revenue per day."""
    return marts.daily_orders(_layers(spark, data_dir).fct_orders)


def product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct viewers per product id, name and category."""
    return marts.product_views(_layers(spark, data_dir).staging["stg_page_views"])


def product_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart adds and units per product id."""
    return marts.product_carts(_layers(spark, data_dir).staging["stg_cart_events"])


def product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue and mean order amount per product id."""
    return marts.product_orders(_layers(spark, data_dir).fct_orders)


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids found on more than one staged order."""
    from shopstream.operators.quality import check_unique
    return check_unique(_layers(spark, data_dir).staging["stg_orders"], "order_id")


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight check results, every check reported; failures also raise a
    ``DataCheckWarning`` so the caller is told without losing the report."""
    return check_suite(spark, _layers(spark, data_dir, share=()).staging, on_failure="warn")


# Dashboards -------------------------------------------------------------------------

def dash_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with the grand total, for the revenue chart."""
    return dashboard.total_revenue_trend(_layers(spark, data_dir).fct_orders)


def dash_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category, for the category chart."""
    return dashboard.revenue_by_category(_layers(spark, data_dir).fct_orders)


def dash_funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users at each funnel stage with drop-off, for the funnel chart."""
    layers = _layers(spark, data_dir, share=())
    return dashboard.funnel_stages(layers.marts["fct_conversion_funnel"])


def dash_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows ranked by revenue, for the product table."""
    layers = _layers(spark, data_dir, share=True)
    return dashboard.product_ranking(layers.marts["dim_product_performance"])


# Analytics ---------------------------------------------------------------------------

def category_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, failed orders and revenue per day and category."""
    return analytics.category_daily_revenue(_layers(spark, data_dir).fct_orders)


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units sold and revenue per product and day."""
    return analytics.product_daily_sales(_layers(spark, data_dir).fct_orders)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-earning products of each category, ties kept."""
    return analytics.top_products_per_category(_layers(spark, data_dir).fct_orders)


def revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and its running total."""
    return analytics.revenue_running_total(_layers(spark, data_dir).fct_orders)


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per day and over the trailing week."""
    return analytics.rolling_7day_active_users(_layers(spark, data_dir, share=()).staging)


def payment_method_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, failure rate and revenue per payment method."""
    return analytics.payment_method_outcomes(_layers(spark, data_dir).fct_orders)


def repeat_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer order history and repeat-buyer flag."""
    return analytics.repeat_customer_stats(_layers(spark, data_dir).fct_orders)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart adds without a later order, with their value, for reminders."""
    return analytics.abandoned_carts(_layers(spark, data_dir, share=("product_id", "product_name")).staging)


def order_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the view and the cart add that led to it."""
    return analytics.order_journeys(_layers(spark, data_dir, share=("product_id",)).staging)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each weekly cohort come back in later weeks."""
    return analytics.weekly_cohort_retention(_layers(spark, data_dir, share=()).staging)


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, cart adds, orders and revenue per user and day."""
    layers = _layers(spark, data_dir, share=())
    return analytics.user_daily_activity(layers.staging, layers.fct_orders)


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily conversion funnel split by category."""
    layers = _layers(spark, data_dir, share=("category",))
    return analytics.funnel_by_category(layers.staging["stg_page_views"],
                                        layers.staging["stg_cart_events"], layers.fct_orders)


def user_sequential_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel counting only view, then cart, then order of one product."""
    layers = _layers(spark, data_dir, share=("product_id",))
    return analytics.user_sequential_funnel(layers.staging["stg_page_views"],
                                            layers.staging["stg_cart_events"],
                                            layers.fct_orders)


def product_performance_full_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity for every catalog product, zero-filled."""
    layers = _layers(spark, data_dir, share=("product_id",))
    return analytics.product_performance_full_catalog(
        read_catalog(spark, data_dir), layers.staging["stg_page_views"],
        layers.staging["stg_cart_events"], layers.fct_orders)


def product_coview_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of products linked by shared same-day viewers."""
    return graph.product_coview_components(_layers(spark, data_dir).staging["stg_page_views"])


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user, split at gaps over 30 minutes."""
    return sessions.user_sessions(_layers(spark, data_dir, share=()).staging)


# Estimates ---------------------------------------------------------------------------

def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per day, in bounded memory."""
    return approx.approx_daily_viewers(_layers(spark, data_dir).staging["stg_page_views"])


def approx_product_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per product, in bounded memory."""
    return approx.approx_product_unique_viewers(_layers(spark, data_dir).staging["stg_page_views"])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 order amount per category."""
    return approx.approx_order_value_quantiles(_layers(spark, data_dir).fct_orders)


def approx_top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most viewed products with their view counts."""
    return approx.approx_top_viewed_products(_layers(spark, data_dir).staging["stg_page_views"])


# Models ----------------------------------------------------------------------------------

# Orders before this day train the payment-failure model; later orders are scored.
FAILURE_CUTOFF = _dt.date(2025, 2, 24)


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability for orders from the cutoff on, by a model trained on earlier ones."""
    layers = _layers(spark, data_dir)
    model_path = new_work_dir(spark, "payment_failure_model")
    return models.failure_model_job(layers.staging["stg_orders"], FAILURE_CUTOFF, model_path)


def purchase_propensity_model(spark: SparkSession, data_dir: str,
                              scored_days: int = 7) -> DataFrame:
    """Train on all but the last ``scored_days`` view days, score those days; no views give no scores."""
    layers = _layers(spark, data_dir, share=())
    last = layers.staging["stg_page_views"].agg(F.max("view_date")).first()[0] or _dt.date.today()
    cutoff = last - _dt.timedelta(days=scored_days - 1)
    model_path = new_work_dir(spark, "purchase_propensity_model")
    return models.propensity_job(layers.staging, layers.fct_orders, cutoff, model_path)


# Views and orders before this day train the recommendations.
RECOMMENDATION_CUTOFF = _dt.date(2025, 2, 24)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each user to look at next, by a model that is stored for later use."""
    staging = _layers(spark, data_dir, share=("product_id",)).staging
    path = new_work_dir(spark, "recommendation_model")
    recommendations.train(staging["stg_page_views"].where(F.col("view_date") < RECOMMENDATION_CUTOFF), path)
    return recommendations.recommend(spark, path, staging["stg_orders"].where(F.col("order_date") < RECOMMENDATION_CUTOFF))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per category forecast for the next seven days."""
    return models.category_demand_forecast(_layers(spark, data_dir).fct_orders)


def crawler_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity profile with a crawler flag, so funnels can drop bots."""
    return models.crawler_traffic_detection(_layers(spark, data_dir).cleaned)


def shopper_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily conversion funnel with detected crawler users left out."""
    layers = _layers(spark, data_dir, share=True)
    crawlers = (models.crawler_traffic_detection(layers.cleaned)
                .where(F.col("is_crawler")).select("user_id"))
    shoppers = {name: models.exclude_users(df, crawlers) for name, df in layers.staging.items()}
    return marts.funnel_latest_first(marts.conversion_funnel(
        shoppers["stg_page_views"], shoppers["stg_cart_events"],
        marts.fct_orders(shoppers["stg_orders"])))


# Stored-table refreshes ---------------------------------------------------------------

class Lake:
    """A fresh lake (Bronze, Silver, Gold) under the session's shared folder."""

    def __init__(self, spark: SparkSession, name: str = "lake"):
        configure(spark)
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self.bronze = f"{self.root}/bronze"
        self.silver = f"{self.root}/silver"
        self.gold = f"{self.root}/gold"

    def load_bronze(self, data_dir: str, table: str) -> None:
        refresh.append_bronze(read_messages(self.spark, table_path(data_dir, table)),
                              self.bronze)

    def refresh_silver(self, run_time: _dt.datetime | None = None) -> DataFrame:
        return refresh.silver_refresh(self.spark, read_bronze(self.spark, self.bronze),
                                      self.silver, run_time)

    def remove_own(self, paths: list[str]) -> None:
        """Delete files and folders of this lake, which this object has made itself."""
        for path in paths:
            fs, p = filesystem_path(self.spark, path)
            own = fs.makeQualified(filesystem_path(self.spark, self.root)[1]).toString()
            if not fs.makeQualified(p).toString().startswith(f"{own}/"):
                raise ValueError(f"{path} is not part of this lake")
            fs.delete(p, True)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full Silver refresh over a fresh Bronze; returns the table sizes."""
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    return lake.refresh_silver()


def silver_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders after a second delivery is upserted by event id."""
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    lake.load_bronze(data_dir, LATE_MESSAGES)
    lake.refresh_silver()
    return refresh.read_silver(spark, lake.silver)["orders"]


def silver_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what a second upsert (after the late backlog) changes per table, stored with the run."""
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    before = refresh.read_silver(spark, lake.silver)
    lake.load_bronze(data_dir, LATE_MESSAGES)
    run_time = refresh._now()
    lake.refresh_silver(run_time)
    batches = refresh.upserted_rows(spark, lake.silver, run_time)
    # the versions from before the upsert stay readable
    parts = [refresh.merge_metrics(before[name], batches[name])
             .select(F.lit(name).alias("table_name"), "*") for name in before]
    metrics = f"{lake.root}/merge_metrics"
    refresh.write_table(reduce(DataFrame.unionByName, parts), metrics)
    return refresh.read_table(spark, metrics)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver refresh, then all three marts rebuilt and stored; returns their sizes."""
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    return refresh.gold_build(spark, lake.silver, lake.gold)


def user_erasure(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Rows of each stored table before and after a user's events are erased.

    By default it is the user with the most events.  The files that held the user are deleted.
    """
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    refresh.gold_build(spark, lake.silver, lake.gold)
    if user_id is None:
        busiest = (cleaning.clean_events(read_bronze(spark, lake.bronze)).groupBy("user_id").count()
                   .orderBy(F.desc("count"), "user_id").first())
        user_id = busiest["user_id"] if busiest else ""
    erasure = refresh.erase_user(spark, lake.bronze, lake.silver, lake.gold, user_id)
    lake.remove_own(erasure.superseded)
    return erasure.counts


def quarantine_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact, published although some order ids repeat; those orders wait in quarantine."""
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    refresh.quarantine_refresh(spark, lake.silver, lake.gold, f"{lake.root}/quarantine")
    return refresh.read_gold(spark, lake.gold)["fct_orders"]


def product_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each product's name, stored, then corrected after the late backlog."""
    lake = Lake(spark)
    root = f"{lake.root}/product_names"
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    before = refresh.read_silver(spark, lake.silver)
    name_history.build_history(before, root)
    lake.load_bronze(data_dir, LATE_MESSAGES)
    lake.refresh_silver()
    delivered = Layers.from_folder(spark, data_dir, (LATE_MESSAGES,)).bronze.where("event_id is not null")
    name_history.update_history(before, refresh.read_silver(spark, lake.silver), delivered, root)
    return name_history.read_history(spark, root)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly audience sizes and overlaps, estimated from stored summaries of single days."""
    path = new_work_dir(spark, "audience-days")
    audiences.store_days(audiences.daily_summaries(_layers(spark, data_dir, share=()).staging), path)
    return audiences.weekly_overlap(audiences.read_days(spark, path))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that at least one daily basket in a thousand holds."""
    return baskets.frequent_baskets(_layers(spark, data_dir).staging["stg_cart_events"])


def revenue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady daily revenue in each category."""
    return change_points.revenue_change_points(_layers(spark, data_dir, share=("category",)).fct_orders)


def journey_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share in bringing sessions to an order."""
    return attribution.journey_attribution(_layers(spark, data_dir, share=("category",)).staging)


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of the four dashboard tables, stored from the Gold marts."""
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    refresh.gold_build(spark, lake.silver, lake.gold)
    return refresh.publish_dashboards(spark, lake.gold, f"{lake.root}/dashboards")


def stepwise_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue of the marts after each of two Gold steps.

    Silver and Gold run as steps of their own.  The late backlog reaches Bronze before
    the first Gold step, which reads stored Silver and so doesn't show it yet.
    """
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    lake.load_bronze(data_dir, LATE_MESSAGES)
    parts = []
    for step in (1, 2):
        if step == 2:
            lake.refresh_silver()
        refresh.gold_build(spark, lake.silver, lake.gold)
        for name, df in refresh.read_gold(spark, lake.gold).items():
            revenue = money_sum("revenue" if name == "fct_orders" else "total_revenue")
            parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(revenue, F.lit(0.0)).alias("total_revenue"))
                         .select(F.lit(step).alias("gold_step"), F.lit(name).alias("table_name"), "n_rows", "total_revenue"))
    return reduce(DataFrame.unionByName, parts)


def silver_replay_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of Silver tables rebuilt from messages made of saved ones."""
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    rebuilt = Lake(spark, "rebuilt-lake")
    refresh.replay_silver(spark, lake.silver, f"{rebuilt.root}/topic", rebuilt.bronze, rebuilt.silver)
    tables = refresh.read_silver(spark, rebuilt.silver)
    events = [df.withColumn("event_type", F.lit(TYPE_FIELDS[name][0])) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events).select(
        "event_type", "event_id", "user_id", "session_id", "product_id", "product_name", "category", "quantity", "price",
        "line_total", "order_id", "total_amount", "payment_method", "status", "is_failed", "event_timestamp")


def hourly_refresh(spark: SparkSession, data_dir: str, run_id: str = "hourly",
                   run_time: _dt.datetime | None = None) -> DataFrame:
    """One scheduled refresh over a fresh lake.

    When a data check fails, the run publishes no Gold and raises ``DataCheckError``.
    """
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    run_time = run_time or refresh._now()
    return refresh.hourly_refresh(spark, lake.bronze, lake.silver, lake.gold, run_id, run_time)


def _funnel_before_after(spark: SparkSession, data_dir: str):
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    refresh.gold_build(spark, lake.silver, lake.gold)
    before = refresh.read_gold(spark, lake.gold)["fct_conversion_funnel"]
    lake.load_bronze(data_dir, LATE_MESSAGES)
    lake.refresh_silver()
    refresh.gold_build(spark, lake.silver, lake.gold)
    after = refresh.read_gold(spark, lake.gold)["fct_conversion_funnel"]
    return before, after


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel days a late backlog changes once Silver and Gold are refreshed."""
    before, after = _funnel_before_after(spark, data_dir)
    return restated_days(before, after)


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Funnel days that are new, gone, or differ in any metric between two builds."""
    metrics = [c for c in before.columns if c != "event_date"]
    b = before.select("event_date", F.struct(*metrics).alias("_b"))
    a = after.select("event_date", F.struct(*metrics).alias("_a"))
    j = b.join(a, "event_date", "full_outer").where(~F.col("_b").eqNullSafe(F.col("_a")))
    return j.select("event_date",
                    F.col("_b.users_who_viewed").alias("users_who_viewed_before"),
                    F.col("_a.users_who_viewed").alias("users_who_viewed_after"),
                    F.col("_b.total_orders").alias("total_orders_before"),
                    F.col("_a.total_orders").alias("total_orders_after"),
                    F.col("_b.total_revenue").alias("total_revenue_before"),
                    F.col("_a.total_revenue").alias("total_revenue_after"))


def incremental_gold_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel refreshed only for the days the late backlog touched."""
    lake = Lake(spark)
    lake.load_bronze(data_dir, SHOP_MESSAGES)
    lake.refresh_silver()
    refresh.gold_build(spark, lake.silver, lake.gold)
    funnel_path = f"{lake.gold}/fct_conversion_funnel"
    before = refresh.read_silver(spark, lake.silver)
    lake.load_bronze(data_dir, LATE_MESSAGES)
    run_time = refresh._now()
    lake.refresh_silver(run_time)
    batches = refresh.upserted_rows(spark, lake.silver, run_time)
    new_ids = (Layers.from_folder(spark, data_dir, (LATE_MESSAGES,)).bronze
               .where(F.col("event_id").isNotNull()).select("event_id"))
    days = None
    for name in before:
        d = refresh.changed_days(before[name], batches[name], candidates=new_ids)
        days = d if days is None else days.unionByName(d)
    touched_path = f"{lake.root}/touched_days"
    days.distinct().write.parquet(touched_path)
    staging = register_staging_views(spark, refresh.read_silver(spark, lake.silver))
    funnel = refresh.read_table(spark, funnel_path)
    updated = refresh.refresh_funnel_days(funnel, staging, spark.read.parquet(touched_path))
    refresh.write_table(updated, funnel_path)
    return marts.funnel_latest_first(refresh.read_table(spark, funnel_path))
