"""Delivery audits on made-up messages, and the exact median helper."""

import datetime as dt
import json
import random

from shopstream.functions.ranks import lower_median
from shopstream.operators import analytics
from shopstream.plans import jobs
from shopstream.schemas import ENVELOPE


def test_lower_median_matches_sorting(spark):
    rng = random.Random(11)
    rows = []
    for g in range(5):
        n = rng.randint(1, 400)
        rows += [(g, rng.choice([rng.randint(-5_000_000, 5_000_000), 999_999, 1_000_000, -1]))
                 for _ in range(n)]
    got = {r["g"]: r["median"] for r in lower_median(
        spark.createDataFrame(rows, "g int, v long"), ["g"], "v", 1_000_000).collect()}
    for g in {r[0] for r in rows}:
        values = sorted(v for k, v in rows if k == g)
        assert got[g] == values[(len(values) + 1) // 2 - 1]


def _msg(partition, offset, payload, seconds):
    value = None if payload is None else json.dumps(payload).encode()
    return (None, value, "shop_events", partition, offset,
            dt.datetime(2025, 2, 3) + dt.timedelta(seconds=seconds), 0)


def test_models_and_ranks_on_few_rows(spark, workdir):
    def orders(*rows):
        return spark.createDataFrame(rows, "category string, product_id string, revenue double")

    # sums that differ by less than a cent are ties
    top = analytics.top_products_per_category(orders(("c", "a", 10.001), ("c", "b", 10.004), ("c", "d", 9.0)))
    assert {r["product_id"]: r["revenue_rank"] for r in top.collect()} == {"a": 1, "b": 1, "d": 3}
    spark.createDataFrame([], ENVELOPE).write.parquet(f"{workdir}/shop_messages.parquet")
    assert jobs.purchase_propensity_model(spark, workdir).collect() == []
