import datetime as dt
import random
from itertools import groupby

from shopstream.operators import name_history

SCHEMA = "event_id string, product_id string, product_name string, event_timestamp timestamp"


def plain_history(rows):
    """{(product, version): (name, from, to, events)} by sorting all rows."""
    result = {}
    named = sorted((p, t, e, n) for e, p, n, t in rows if p is not None and n is not None)
    for product, own in groupby(named, key=lambda r: r[0]):
        runs = [(name, list(run)) for name, run in groupby(own, key=lambda r: r[3])]
        for k, (name, run) in enumerate(runs):
            until = runs[k + 1][1][0][1] if k + 1 < len(runs) else None
            result[product, k + 1] = name, run[0][1], until, len(run)
    return result


def stored(spark, root):
    return {(r["product_id"], r["version_no"]): tuple(r)[2:] for r in name_history.read_history(spark, root).collect()}


def made_up_rows(seed, n, prefix):
    pick = random.Random(seed)
    start = dt.datetime(2025, 2, 3)
    return [(f"{prefix}{i}", pick.choice(["P1", "P1", "P1", "p1", "P2", None]), pick.choice(["Mug", "Mug", "Mug", "mug", "Cup", "Ünì", None]),
             start + dt.timedelta(minutes=20 * pick.randint(0, 60))) for i in range(n)]


def test_updated_history_equals_one_built_afresh(spark, workdir):
    first, late = made_up_rows(1, 120, "a"), made_up_rows(2, 40, "b")
    # some events arrive again with another name or time
    changed = [(e, p, "New", t + dt.timedelta(hours=5)) for e, p, _, t in first[:10]]
    tables = lambda rows: {"page_views": spark.createDataFrame(rows[::2], SCHEMA), "orders": spark.createDataFrame(rows[1::2], SCHEMA)}
    before, final = tables(first), first[10:] + changed + late
    name_history.build_history(before, workdir)
    assert stored(spark, workdir) == plain_history(first)
    delivered = spark.createDataFrame(changed + late, SCHEMA)
    name_history.update_history(before, tables(final), delivered, workdir)
    assert stored(spark, workdir) == plain_history(final)
    name_history.update_history(tables(final), tables(final), delivered, workdir)
    assert stored(spark, workdir) == plain_history(final)


def test_no_events(spark, workdir):
    none = {"orders": spark.createDataFrame([], SCHEMA)}
    name_history.build_history(none, workdir)
    assert stored(spark, workdir) == {}


def test_name_of_the_day(spark):
    history = spark.createDataFrame([("P1", 1, "Mug", dt.datetime(2025, 2, 3), dt.datetime(2025, 2, 5), 2), ("P1", 2, "Cup", dt.datetime(2025, 2, 5), None, 1)],
                                    "product_id string, version_no int, product_name string, valid_from timestamp, valid_to timestamp, n_events long")
    sales = spark.createDataFrame([("P1", dt.datetime(2025, 2, 4)), ("P1", dt.datetime(2025, 2, 5))], "id string, at timestamp")
    found = sales.join(history, name_history.name_at(history, sales["id"], sales["at"])).select("at", "product_name").collect()
    assert {r["at"].day: r["product_name"] for r in found} == {4: "Mug", 5: "Cup"}
