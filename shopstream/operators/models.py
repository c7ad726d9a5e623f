"""Learned and statistical models: payment failure, purchase propensity,
category demand forecast and crawler detection.

Features are built with DataFrame aggregations; models are Spark ML
pipelines trained and applied on executors and saved so that later runs can
score without retraining.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Payment failure ---------------------------------------------------------------

FAILURE_NUMERIC = ["log_amount", "log_price", "quantity_f", "amount_mismatch", "big_order",
                   "hour_sin", "hour_cos", "missing_price"]


def order_features(stg_orders: DataFrame) -> DataFrame:
    """Failure features from an order's own columns and time (never its status)."""
    hour = F.hour("ordered_at") + F.minute("ordered_at") / 60.0
    expected = F.col("price") * F.col("quantity")
    return stg_orders.select(
        "event_id", "order_date", "status", "is_failed",
        F.coalesce(F.lower(F.trim("payment_method")), F.lit("unknown")).alias("method"),
        F.log1p(F.greatest(F.col("total_amount"), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.log1p(F.greatest(F.col("price"), F.lit(0.0))), F.lit(0.0)).alias("log_price"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(1.0)).alias("quantity_f"),
        F.coalesce((F.abs(F.col("total_amount") - expected) > 0.005).cast("double"),
                   F.lit(0.0)).alias("amount_mismatch"),
        (F.col("total_amount") > 250).cast("double").alias("big_order"),
        F.sin(hour * 3.141592653589793 / 12).alias("hour_sin"),
        F.cos(hour * 3.141592653589793 / 12).alias("hour_cos"),
        F.col("price").isNull().cast("double").alias("missing_price"),
    )


def failure_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="method", outputCol="method_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["method_idx"], outputCols=["method_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["method_vec", *FAILURE_NUMERIC], outputCol="features",
                        handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           elasticNetParam=0.0, maxIter=50),
    ])


def train_failure_model(stg_orders: DataFrame, cutoff: _dt.date) -> PipelineModel:
    """Fit on orders with a definite outcome (exactly success or failed) before ``cutoff``."""
    labelled = (order_features(stg_orders)
                .where(F.col("status").isin("success", "failed")
                       & (F.col("order_date") < F.lit(cutoff)))
                .withColumn("label", F.col("is_failed").cast("double")))
    return failure_pipeline().fit(labelled)


def score_failures(model: PipelineModel, stg_orders: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Failure probability for every order on or after ``cutoff``, labelled or not."""
    rows = order_features(stg_orders).where(F.col("order_date") >= F.lit(cutoff))
    scored = model.transform(rows)
    return scored.select("event_id", vector_to_array("probability")[1].alias("p_failed"))


def failure_model_job(stg_orders: DataFrame, cutoff: _dt.date, model_path: str) -> DataFrame:
    """Train, save, reload and score: the saved model serves later scoring runs."""
    train_failure_model(stg_orders, cutoff).write().save(model_path)
    return score_failures(PipelineModel.load(model_path), stg_orders, cutoff)


# Purchase propensity -----------------------------------------------------------

PROPENSITY_NUMERIC = ["early_views", "early_cart_adds", "early_orders", "prior_views", "prior_cart_adds",
                      "prior_orders", "prior_active_days"]
REMINDER_MINUTES = 10


def propensity_frame(staging: dict[str, DataFrame], fct: DataFrame) -> DataFrame:
    """One row per (user, view day) with features and the label.

    The prediction is made ten minutes after the day's first view, when a reminder
    could go out: will the user order within the next 24 hours?  Features count only
    events up to that moment, on the day and on days before, so nothing that happens
    later can reach them.  The label is found from order times of the same and the
    next day.
    """
    actions = (staging["stg_page_views"].select("user_id", F.col("view_date").alias("d"), F.col("viewed_at").alias("at"), F.lit("view").alias("kind"))
               .unionByName(staging["stg_cart_events"].select("user_id", F.col("cart_date").alias("d"), F.col("added_at").alias("at"), F.lit("cart").alias("kind")))
               .unionByName(fct.select("user_id", F.col("order_date").alias("d"), F.col("ordered_at").alias("at"), F.lit("order").alias("kind"))))
    moments = (staging["stg_page_views"].groupBy("user_id", F.col("view_date").alias("d"))
               .agg((F.min("viewed_at") + F.expr(f"INTERVAL {REMINDER_MINUTES} MINUTES")).alias("moment")))
    kind, at = F.col("kind"), F.col("at")
    early = at <= F.col("moment")
    kinds = {"views": "view", "cart_adds": "cart", "orders": "order"}
    days = (actions.join(moments, ["user_id", "d"], "left").groupBy("user_id", "d").agg(
        F.max("moment").alias("moment"),
        *(F.count_if(kind == k).alias(name) for name, k in kinds.items()),
        *(F.count_if((kind == k) & early).cast("double").alias(f"early_{name}") for name, k in kinds.items()),
        F.min(F.when(kind == "order", at)).alias("first_order"), F.max(F.when(kind == "order", at)).alias("last_order")))
    by_day = Window.partitionBy("user_id").orderBy("d")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    next_day = F.lead(F.struct("d", "first_order", "last_order")).over(by_day)
    moment, after = F.col("moment"), F.col("next_day")
    label = ((F.col("last_order") > moment)
             | ((after["d"] == F.date_add("d", 1)) & (after["last_order"] > moment)
                & (after["first_order"] <= moment + F.expr("INTERVAL 24 HOURS"))))
    prior = {f"prior_{name}": F.log1p(F.coalesce(F.sum(name).over(earlier), F.lit(0)).cast("double")) for name in kinds}
    return (days.withColumns({"next_day": next_day, **prior, "prior_active_days": F.count(F.lit(1)).over(earlier).cast("double")})
            .where(moment.isNotNull())
            .select("user_id", F.col("d").alias("event_date"), *PROPENSITY_NUMERIC,
                    F.coalesce(label, F.lit(False)).cast("double").alias("label")))


def propensity_job(staging: dict[str, DataFrame], fct: DataFrame, cutoff: _dt.date,
                   model_path: str) -> DataFrame:
    """Train on view days before ``cutoff``; score view days from ``cutoff`` on.

    Without any earlier day there is nothing to learn from, and no scores.
    """
    frame = propensity_frame(staging, fct)
    if frame.where(F.col("event_date") < F.lit(cutoff)).isEmpty():
        return frame.select("user_id", "event_date", F.lit(0.0).alias("p_order"),
                            F.col("label").cast("boolean").alias("ordered_within_day")).limit(0)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROPENSITY_NUMERIC, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    pipeline.fit(frame.where(F.col("event_date") < F.lit(cutoff))).write().save(model_path)
    scored = PipelineModel.load(model_path).transform(
        frame.where(F.col("event_date") >= F.lit(cutoff)))
    return scored.select("user_id", "event_date",
                         vector_to_array("probability")[1].alias("p_order"),
                         F.col("label").cast("boolean").alias("ordered_within_day"))


# Category demand forecast ---------------------------------------------------------

def category_demand_forecast(fct: DataFrame, horizon_days: int = 7,
                             history_weeks: int = 4,
                             as_of: _dt.date | None = None) -> DataFrame:
    """Units sold per category for each of the next ``horizon_days`` days.

    Seasonal mean: the forecast for a day is the average of the units sold on
    the same weekday over the last ``history_weeks`` weeks up to the last
    order day, or up to ``as_of`` for a backtest (days without sales count as
    zero).  Built from a per-(category, weekday) aggregate joined to the
    forecast dates on the weekday.
    """
    sold = (fct.where(~F.col("is_failed") & F.col("quantity").isNotNull())
            .groupBy("category", "order_date")
            .agg(F.sum(F.col("quantity").cast("long")).alias("units")))
    if as_of is not None:
        sold = sold.where(F.col("order_date") <= F.lit(as_of))
    last_day = sold.agg(F.max("order_date")).first()[0]
    if last_day is None:
        return sold.select("category", F.col("order_date").alias("forecast_date"),
                           F.lit(0.0).alias("units_forecast")).where(F.lit(False))
    window_days = 7 * history_weeks
    recent = (sold.where(F.col("order_date") > F.date_sub(F.lit(last_day), window_days))
              .withColumn("dow", F.dayofweek("order_date")))
    per_dow = (recent.groupBy("category", "dow")
               .agg((F.sum("units") / history_weeks).alias("units_forecast")))
    first, end = last_day + _dt.timedelta(days=1), last_day + _dt.timedelta(days=horizon_days)
    # every category gets every forecast day; a weekday without sales forecasts 0
    grid = (sold.select("category").distinct()
            .select("category", F.explode(F.sequence(F.lit(first), F.lit(end)))
                    .alias("forecast_date"))
            .withColumn("dow", F.dayofweek("forecast_date")))
    out = grid.join(per_dow.withColumnRenamed("category", "_cat"),
                    grid.category.eqNullSafe(F.col("_cat")) & (grid.dow == per_dow.dow), "left")
    return out.select("category", "forecast_date",
                      F.round(F.coalesce("units_forecast", F.lit(0.0)), 2).alias("units_forecast"))


# Crawler detection ------------------------------------------------------------------

def crawler_traffic_detection(cleaned: DataFrame, volume_factor: float = 20.0,
                              browse_share: float = 0.95) -> DataFrame:
    """Per user: activity profile and whether it looks like an automated crawler.

    A crawler sends far more events than a typical user (more than
    ``volume_factor`` times the median events per user), almost only page views
    and searches (at least ``browse_share``), and never buys.  The median comes
    from a bounded quantile sketch over per-user counts.
    """
    per_user = (cleaned.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_events"),
                     F.count_if(F.col("event_type") == "page_view").alias("n_views"),
                     F.count_if(F.col("event_type") == "search").alias("n_searches"),
                     F.count_if(F.col("event_type") == "add_to_cart").alias("n_cart_adds"),
                     F.count_if(F.col("event_type") == "order_placed").alias("n_orders"),
                     F.count_distinct(F.date_trunc("hour", "event_timestamp"))
                     .alias("active_hours")))
    median = per_user.agg(F.percentile_approx("n_events", 0.5, 10_000)).first()[0] or 0
    share = (F.col("n_views") + F.col("n_searches")) / F.col("n_events")
    flagged = per_user.select(
        "user_id", "n_events", "n_views", "n_searches", "n_cart_adds", "n_orders",
        (F.col("n_events") / F.col("active_hours")).alias("events_per_active_hour"),
        ((F.col("n_events") > F.lit(median * volume_factor))
         & (share >= browse_share) & (F.col("n_orders") == 0)).alias("is_crawler"))
    return flagged


def exclude_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Drop the events of the given users (for example detected crawlers)."""
    return events.join(users.select("user_id"), "user_id", "left_anti")
