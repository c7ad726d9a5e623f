"""Sessions against a plain per-user scan, including bucket edges and a hot user."""

import datetime as dt
import random

import pandas as pd

from shopstream.operators.sessions import user_sessions


def _staging(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, ts timestamp, kind string")
    return {
        "stg_page_views": df.where("kind = 'v'").selectExpr("user_id", "ts AS viewed_at"),
        "stg_cart_events": df.where("kind = 'c'").selectExpr("user_id", "ts AS added_at"),
        "stg_orders": df.where("kind = 'o'").selectExpr("user_id", "ts AS ordered_at"),
    }


def _expected(rows, gap=dt.timedelta(minutes=30)):
    out = []
    df = pd.DataFrame(rows, columns=["user_id", "ts", "kind"]).sort_values(["user_id", "ts"])
    for user, grp in df.groupby("user_id"):
        current = None
        for ts, kind in zip(grp["ts"], grp["kind"]):
            if current is None or ts - current["end"] > gap:
                current = {"start": ts, "end": ts, "n": 0, "v": 0, "c": 0, "o": 0}
                out.append((user, current))
            current["end"] = ts
            current["n"] += 1
            current[kind] += 1
    return sorted((u, s["start"].to_pydatetime(), s["end"].to_pydatetime(), s["n"], s["v"], s["c"],
                   s["o"]) for u, s in out)


def test_sessions_match_a_plain_scan(spark):
    # made-up activity: a hot user active every few minutes, sparse users, exact 30-minute gaps
    base = dt.datetime(2025, 2, 3, 0, 0)
    rng = random.Random(3)
    rows = [("hot", base + dt.timedelta(minutes=7 * i), rng.choice("vco")) for i in range(400)]
    rows += [("hot", base + dt.timedelta(days=3, seconds=s), "v") for s in (0, 1800, 3601)]
    for u in range(30):
        t = base + dt.timedelta(minutes=rng.randint(0, 600))
        for _ in range(rng.randint(1, 12)):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 45, 120, 900]),
                              microseconds=rng.choice([0, 1]))
            rows.append((f"u{u}", t, rng.choice("vco")))
    rows.append(("u0", rows[-1][1], "v"))
    got = sorted(tuple(r) for r in user_sessions(_staging(spark, rows)).collect())
    assert got == _expected(rows)


def test_equal_times_give_whole_sessions_when_windows_spill(spark):
    # made-up activity with many events at one instant
    base, rng = dt.datetime(2025, 2, 3), random.Random(8)
    rows = [(f"u{u}", base + dt.timedelta(minutes=40 * (i // 20)), rng.choice("vco")) for u in range(20) for i in range(120)]
    spill = {"spark.shuffle.spill.numElementsForceSpillThreshold": "50", "spark.sql.windowExec.buffer.in.memory.threshold": "100000"}
    for key, value in spill.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    try:
        got = sorted(tuple(r) for r in user_sessions(_staging(spark, rows)).collect())
    finally:
        for key in spill:
            if spark.conf.isModifiable(key):
                spark.conf.unset(key)
    assert got == _expected(rows)
