"""Bounded-memory estimates and models, checked against exact answers."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstream.operators import approx, marts, models
from shopstream.plans import jobs
from shopstream.plans.layers import Layers


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return Layers.from_folder(spark, sf001)


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_estimates_within_bounds(layers):
    views = layers.staging["stg_page_views"]
    exact = {r[0]: r[1] for r in marts.daily_viewers(views).collect()}
    est = {r[0]: r[1] for r in approx.approx_daily_viewers(views).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[d], exact[d]) for d in exact)
    exact_p = {r["product_id"]: r["n"] for r in views.groupBy("product_id")
               .agg(F.count_distinct("user_id").alias("n")).collect()}
    est_p = {r[0]: r[1] for r in approx.approx_product_unique_viewers(views).collect()}
    assert est_p.keys() == exact_p.keys()
    assert all(_within(est_p[p], exact_p[p]) for p in exact_p)


def test_quantiles_are_values_of_the_right_rank(layers):
    fct = layers.fct_orders.select("category", "total_amount").toPandas()
    got = approx.approx_order_value_quantiles(layers.fct_orders).toPandas()
    for _, row in got.iterrows():
        cat = row["category"]
        values = sorted(fct[fct["category"].isna()]["total_amount"] if cat is None
                        else fct[fct["category"] == cat]["total_amount"])
        n = len(values)
        assert row["n_orders"] == n
        slack = max(1, 0.01 * n)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_top_viewed_products(layers):
    views = layers.staging["stg_page_views"].where(F.col("product_id").isNotNull())
    counts = {r[0]: r[1] for r in views.groupBy("product_id").count().collect()}
    top = {r[0]: r[1] for r in approx.approx_top_viewed_products(
        layers.staging["stg_page_views"]).collect()}
    ordered = sorted(counts.values(), reverse=True)
    t = ordered[min(19, len(ordered) - 1)]
    assert len(top) == min(20, len(counts))
    assert all(counts[p] >= 0.95 * t and abs(top[p] - counts[p]) <= 0.01 * counts[p] for p in top)
    assert all(p in top for p, c in counts.items() if c > 1.05 * t)


def _auc(scores, labels):
    df = pd.DataFrame({"s": scores, "y": labels})
    df["r"] = df["s"].rank()
    pos = df["y"].sum()
    neg = len(df) - pos
    return (df.loc[df["y"] == 1, "r"].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_payment_failure_model_beats_chance_on_later_orders(spark, data_root):
    sf = f"{data_root}/sf0.1"
    scored = jobs.payment_failure_model(spark, sf)
    orders = Layers.from_folder(spark, sf).staging["stg_orders"]
    joined = (scored.join(orders.select("event_id", "status", "is_failed", "order_date"), "event_id")
              .toPandas())
    assert joined["p_failed"].between(0, 1).all()
    assert (joined["order_date"].astype(str) >= "2025-02-24").all()
    assert len(joined) == orders.where("order_date >= date'2025-02-24'").count()
    labelled = joined[joined["status"].isin(["success", "failed"])]
    assert len(labelled) >= 300 and labelled["is_failed"].sum() >= 50
    assert _auc(labelled["p_failed"], labelled["is_failed"].astype(int)) >= 0.60


def test_purchase_propensity_ranks_buyers_first(spark, sf001):
    scored = jobs.purchase_propensity_model(spark, sf001).toPandas()
    assert scored["p_order"].between(0, 1).all()
    assert _auc(scored["p_order"], scored["ordered_within_day"].astype(int)) >= 0.6


def test_later_events_do_not_reach_the_propensity_features(spark):
    # made-up activity of one shopper: two views, then after the reminder a cart add and an order
    at = lambda minutes: dt.datetime(2025, 2, 3, 12) + dt.timedelta(minutes=minutes)

    def features(carted, ordered):
        table = lambda times, time, day: spark.createDataFrame([("u", t, t.date()) for t in times], f"user_id string, {time} timestamp, {day} date")
        staging = {"stg_page_views": table([at(0), at(5)], "viewed_at", "view_date"), "stg_cart_events": table(carted, "added_at", "cart_date")}
        return models.propensity_frame(staging, table(ordered, "ordered_at", "order_date")).first().asDict()

    before, after = features([at(3)], []), features([at(3), at(20)], [at(30)])
    assert (before.pop("label"), after.pop("label")) == (0.0, 1.0)
    assert before == after and before["early_cart_adds"] == 1
    assert features([], [at(9)])["label"] == 0.0
    assert features([], [at(10 + 24 * 60)])["label"] == 1.0
    assert features([], [at(11 + 24 * 60)])["label"] == 0.0


def test_demand_forecast_is_the_weekday_mean(spark, layers):
    fc = models.category_demand_forecast(layers.fct_orders).toPandas()
    sold = (layers.fct_orders.where(~F.col("is_failed") & F.col("quantity").isNotNull())
            .select("category", "order_date", "quantity").toPandas())
    last = sold["order_date"].max()
    assert sorted(fc["forecast_date"].unique()) == [last + pd.Timedelta(days=k).to_pytimedelta()
                                                    for k in range(1, 8)]
    cat = sold["category"].dropna().value_counts().index[0]
    for _, row in fc[fc["category"] == cat].iterrows():
        weekday_days = [row["forecast_date"] - pd.Timedelta(days=7 * w).to_pytimedelta()
                        for w in range(1, 5)]
        units = sold[(sold["category"] == cat) & sold["order_date"].isin(weekday_days)]["quantity"]
        assert row["units_forecast"] == pytest.approx(round(units.sum() / 4, 2))


def test_crawler_is_flagged_and_shoppers_are_not(spark, layers):
    flagged = models.crawler_traffic_detection(layers.cleaned).toPandas()
    top = flagged.sort_values("n_events", ascending=False).iloc[0]
    assert bool(top["is_crawler"])
    assert (flagged[flagged["is_crawler"]]["n_orders"] == 0).all()
    assert flagged["is_crawler"].sum() <= 3


def test_shopper_funnel_drops_only_crawler_users(spark, sf001):
    from shopstream.operators.marts import conversion_funnel, fct_orders
    layers = Layers.from_folder(spark, sf001)
    crawlers = [r["user_id"] for r in models.crawler_traffic_detection(layers.cleaned)
                .where("is_crawler").collect()]
    assert crawlers
    keep = {k: v.where(~F.col("user_id").isin(crawlers)) for k, v in layers.staging.items()}
    expected = conversion_funnel(keep["stg_page_views"], keep["stg_cart_events"],
                                 fct_orders(keep["stg_orders"]))
    got = jobs.shopper_conversion_funnel(spark, sf001)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_demand_forecast_beats_zero_on_the_held_out_week(spark, data_root):
    import datetime as dt
    fct = Layers.from_folder(spark, f"{data_root}/sf0.1").fct_orders
    sold = (fct.where(~F.col("is_failed") & F.col("quantity").isNotNull())
            .groupBy("category", "order_date").agg(F.sum("quantity").alias("units")).toPandas())
    last = sold["order_date"].max()
    as_of = last - dt.timedelta(days=7)
    fc = models.category_demand_forecast(fct, as_of=as_of).toPandas()
    actual = sold[sold["order_date"] > as_of].rename(columns={"order_date": "forecast_date"})
    merged = fc.merge(actual, on=["category", "forecast_date"], how="left").fillna({"units": 0})
    error = (merged["units_forecast"] - merged["units"]).abs().mean()
    assert error < merged["units"].abs().mean()
