"""Frequent baskets, revenue levels and credit for orders, each against plain Python on a real table."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from shopstream.operators import change_points
from shopstream.operators.sessions import user_sessions
from shopstream.plans import jobs
from shopstream.plans.layers import Layers


@pytest.fixture(scope="module")
def staging(spark, sf001):
    return Layers.from_folder(spark, sf001).staging


def test_baskets_match_counting_all_subsets(spark, sf001, staging):
    baskets = defaultdict(set)
    for r in staging["stg_cart_events"].where("product_id is not null").collect():
        baskets[r["user_id"], r["cart_date"]].add(r["product_id"])
    counts = Counter(c for b in baskets.values() for n in range(2, len(b) + 1) for c in combinations(sorted(b), n))
    least = max(3, len(baskets) / 1000)
    found = {tuple(r["products"]): (r["n_products"], r["n_baskets"], r["support"]) for r in jobs.frequent_baskets(spark, sf001).collect()}
    assert found == {c: (len(c), n, n / len(baskets)) for c, n in counts.items() if n >= least}


def test_shifts_are_found_and_steady_series_left_whole():
    pick = np.random.default_rng(3)
    days = np.arange(84) % 7
    steady = 100 + 20.0 * (days > 4) + pick.normal(0, 3, 84)
    assert list(change_points.level_periods(steady, days)) == [(0, 83)]
    assert list(change_points.level_periods(steady + 50 * (np.arange(84) >= 40), days)) == [(0, 39), (40, 83)]
    assert list(change_points.level_periods(np.zeros(30), days[:30])) == [(0, 29)]


def test_periods_cover_all_dates(spark, sf001):
    orders = Layers.from_folder(spark, sf001).fct_orders.select("category", "order_date", "revenue").collect()
    first, last = min(r["order_date"] for r in orders), max(r["order_date"] for r in orders)
    periods = defaultdict(list)
    for r in jobs.revenue_change_points(spark, sf001).collect():
        periods[r["category"]].append(tuple(r)[1:])
    assert periods.keys() == {r["category"] for r in orders}
    for category, own in periods.items():
        own.sort()
        assert (own[0][0], own[-1][1]) == (first, last)
        assert all(b[0] - a[1] == dt.timedelta(days=1) for a, b in pairwise(own))
        revenue = sum(r["revenue"] for r in orders if r["category"] == category)
        assert sum(((b - a).days + 1) * mean for a, b, mean in own) == pytest.approx(revenue, abs=0.01)


def test_credit_matches_walking_the_steps(spark, sf001, staging):
    views = defaultdict(list)
    for r in staging["stg_page_views"].collect():
        views[r["user_id"]].append((r["viewed_at"], r["event_id"], r["category"]))
    steps = defaultdict(Counter)
    for s in user_sessions(staging).collect():
        path = [("view", c) for at, _, c in sorted(views[s["user_id"]], key=lambda v: v[:2]) if s["session_start"] <= at <= s["session_end"]]
        if path:
            for a, b in pairwise(["start", *path, "order" if s["n_orders"] else "exit"]):
                steps[a][b] += 1

    def chance(without=None):
        at, reached = {"start": 1.0}, 0.0
        for _ in range(3000):
            following = defaultdict(float)
            for a, p in at.items():
                for b, n in steps[a].items():
                    if b == "order":
                        reached += p * n / steps[a].total()
                    elif b != "exit" and b != without:
                        following[b] += p * n / steps[a].total()
            at = following
            if sum(at.values()) < 1e-12:
                break
        return reached

    everything = chance()
    effects = {s[1]: 1 - chance(s) / everything for s in list(steps) if s != "start"}
    found = {r["category"]: (r["removal_effect"], r["share"]) for r in jobs.journey_attribution(spark, sf001).collect()}
    assert found.keys() == effects.keys()
    for category, effect in effects.items():
        assert found[category] == pytest.approx((effect, effect / sum(effects.values())), abs=2e-6)


def test_no_messages(spark, workdir, sf001):
    spark.read.parquet(f"{sf001}/shop_messages.parquet").limit(0).write.parquet(f"{workdir}/shop_messages.parquet")
    for job in (jobs.frequent_baskets, jobs.revenue_change_points, jobs.journey_attribution):
        assert job(spark, workdir).collect() == []
