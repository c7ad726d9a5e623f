"""Co-view clusters against brute-force pair counting and union-find."""

import datetime as dt
import itertools
import random

import pandas as pd

from shopstream.operators.graph import _memberships, hub_links, product_coview_components
from shopstream.plans.layers import Layers


def brute_force(views: pd.DataFrame, min_users: int):
    users = {}
    for (u, d), grp in views.dropna(subset=["product_id"]).groupby(["user_id", "view_date"]):
        for a, b in itertools.combinations(sorted(set(grp["product_id"])), 2):
            users.setdefault((a, b), set()).add(u)
    links = {k for k, v in users.items() if len(v) >= min_users}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for node in {n for pair in links for n in pair}:
        comps.setdefault(find(node), []).append(node)
    return links, {n: (min(m), len(m)) for m in comps.values() for n in m}


def _views(spark, rows):
    return spark.createDataFrame(rows, "user_id string, view_date date, product_id string")


def test_small_groups_and_heavy_users_agree_with_brute_force(spark):
    # made-up viewers: many small day-sets plus five heavy users with large ones
    rng = random.Random(7)
    products = [f"P{i:03d}" for i in range(40)]
    days = [dt.date(2025, 2, d) for d in (3, 4, 5)]
    rows = []
    for u in range(60):
        for d in days:
            for p in rng.sample(products, rng.randint(0, 4)):
                rows.append((f"u{u}", d, p))
    for h in range(5):
        for d in days:
            for p in rng.sample(products, 25):
                rows.append((f"heavy{h}", d, p))
    rows.append(("u1", days[0], None))
    views = _views(spark, rows)
    pdf = pd.DataFrame(rows, columns=["user_id", "view_date", "product_id"])
    want_links, want = brute_force(pdf, 3)
    got_links = {(r["a"], r["b"]) for r in hub_links(_memberships(views, 3), 3).collect()}
    assert got_links and got_links <= want_links
    got = {r["product_id"]: (r["component_id"], r["component_size"])
           for r in product_coview_components(views, 3).collect()}
    assert got == want


def test_chain_needs_many_hops(spark):
    # made-up chain P00-P01-...-P29, each link seen by three users
    rows = [(f"u{i}-{k}", dt.date(2025, 2, 3), p)
            for i in range(29) for k in range(3) for p in (f"P{i:02d}", f"P{i + 1:02d}")]
    got = {r["product_id"]: (r["component_id"], r["component_size"])
           for r in product_coview_components(_views(spark, rows)).collect()}
    assert got == {f"P{i:02d}": ("P00", 30) for i in range(30)}


def test_links_without_a_hub_are_found(spark):
    # made-up viewers of one popular group each, who share pairs of rare products
    day, popular = dt.date(2025, 2, 3), [f"H{i}" for i in range(12)]
    rows = [(f"fan{i}", day, p) for i in range(30) for p in popular]
    for pair in range(3):
        for u in range(3):
            own = popular[4 * u:4 * u + 4]  # other hubs for each viewer, so no hub links the pair
            rows += [(f"u{pair}-{u}", day, p) for p in [*own, f"R{pair}a", f"R{pair}b"]]
    pdf = pd.DataFrame(rows, columns=["user_id", "view_date", "product_id"])
    _, want = brute_force(pdf, 3)
    assert want["R0b"] == ("R0a", 2)
    got = {r["product_id"]: (r["component_id"], r["component_size"])
           for r in product_coview_components(_views(spark, rows), 3).collect()}
    assert got == want


def test_matches_brute_force_on_the_data(spark, data_root):
    views = Layers.from_folder(spark, f"{data_root}/sf0.1").staging["stg_page_views"]
    pdf = views.select("user_id", "view_date", "product_id").toPandas()
    _, want = brute_force(pdf, 3)
    got = {r["product_id"]: (r["component_id"], r["component_size"])
           for r in product_coview_components(views).collect()}
    assert got == want
