"""Credit for orders, shared among the product categories that users viewed on the way.

Sessions are walks over categories that end in an order or an exit.  A category's credit
is the share of orders that would be lost if every step into it led to an exit.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.sessions import sessionize

START, VIEW, ORDER, EXIT = "start", "view", "order", "exit"
SESSION = ["user_id", "session_start"]


def category_steps(staging: dict[str, DataFrame]) -> DataFrame:
    """(from, to, n): how often sessions with a view step from one state to the next.

    States are (kind, category).  Steps are first found within single hours and then
    between a session's hours, so that a very long session doesn't fill one task.
    """
    times = {"stg_page_views": "viewed_at", "stg_cart_events": "added_at", "stg_orders": "ordered_at"}
    events = reduce(DataFrame.unionByName, (
        staging[name].select("user_id", "event_id", "category", F.col(at).alias("ts"), F.lit(name).alias("table")) for name, at in times.items()))
    tagged = sessionize(events.where("ts is not null"))
    state = lambda kind, category=None: F.struct(F.lit(kind).alias("kind"), (F.lit(None).cast("string") if category is None else F.col(category)).alias("category"))
    views = tagged.where(F.col("table") == "stg_page_views").select(*SESSION, F.date_trunc("hour", "ts").alias("hour"), "ts", "event_id", state(VIEW, "category").alias("state"))
    within = F.lead("state").over(Window.partitionBy(*SESSION, "hour").orderBy("ts", "event_id"))
    inner = views.select(F.col("state").alias("from"), within.alias("to")).where("to is not null")
    order = F.struct("ts", "event_id")
    hours = views.groupBy(*SESSION, "hour").agg(F.min_by("state", order).alias("first"), F.max_by("state", order).alias("last"))
    ordered = tagged.groupBy(*SESSION).agg(F.max(F.col("table") == "stg_orders").alias("ordered"))
    by_hour = Window.partitionBy(*SESSION).orderBy("hour")
    ends = F.when(F.col("ordered"), state(ORDER)).otherwise(state(EXIT))
    outer = (hours.join(ordered, SESSION)
             .select("first", "last", ends.alias("end"), F.lag("last").over(by_hour).alias("before"), F.lead("first").over(by_hour).alias("after"))
             .select(F.explode(F.array(F.struct(F.coalesce("before", state(START)).alias("from"), F.col("first").alias("to")),
                                       F.when(F.col("after").isNull(), F.struct(F.col("last").alias("from"), F.col("end").alias("to"))))).alias("step"))
             .where("step is not null").select("step.*"))
    return inner.unionByName(outer).groupBy("from", "to").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(steps: dict[tuple, int]) -> dict[str | None, float]:
    """The share of orders lost without each category, from the numbers of steps (from, to); none without orders."""
    states = sorted({a for a, _ in steps} | {b for _, b in steps if b[0] == VIEW}, key=repr)
    place = {s: k for k, s in enumerate(states)}
    moves, orders, total = np.zeros((len(states), len(states))), np.zeros(len(states)), np.zeros(len(states))
    for (a, b), n in steps.items():
        if b[0] == VIEW:
            moves[place[a], place[b]] += n
        orders[place[a]] += n * (b[0] == ORDER)
        total[place[a]] += n
    moves, orders = moves / total[:, None], orders / total

    def chance(without: int | None = None) -> float:
        kept = moves.copy()
        if without is not None:
            kept[:, without] = 0
        return np.linalg.solve(np.eye(len(states)) - kept, orders)[place[START, None]]

    if not orders.any():
        return {}
    return {s[1]: 1 - chance(k) / chance() for k, s in enumerate(states) if s[0] == VIEW}


def journey_attribution(staging: dict[str, DataFrame]) -> DataFrame:
    """(category, removal_effect, share), the shares adding up to one.

    Only the numbers of steps between categories reach the driver.
    """
    spark = staging["stg_orders"].sparkSession
    effects = removal_effects({(tuple(r["from"]), tuple(r["to"])): r["n"] for r in category_steps(staging).collect()})
    total = sum(effects.values())
    rows = [(category, round(float(e), 6), round(float(e / total), 6)) for category, e in effects.items()]
    return spark.createDataFrame(rows, "category string, removal_effect double, share double")
