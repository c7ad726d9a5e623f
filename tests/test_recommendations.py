from collections import Counter, defaultdict

from shopstream.operators import recommendations
from shopstream.plans import jobs
from shopstream.plans.layers import Layers


def by_user(rows):
    found = defaultdict(dict)
    for user, rank, product in rows:
        found[user][rank] = product
    return found


def test_recommendations_reach_nearly_as_many_users_as_the_most_viewed_products(spark, data_root):
    staging = Layers.from_folder(spark, f"{data_root}/sf0.1").staging
    views = [tuple(r) for r in staging["stg_page_views"].select("user_id", "product_id", "view_date").collect()]
    orders = [tuple(r) for r in staging["stg_orders"].select("user_id", "product_id", "order_date").collect()]
    cutoff = jobs.RECOMMENDATION_CUTOFF
    popular = Counter(p for _, p, d in views if p is not None and d < cutoff)
    ranking = sorted(popular, key=lambda p: (-popular[p], p))
    bought, later = defaultdict(set), defaultdict(set)
    for user, product, day in orders:
        if day < cutoff:
            bought[user].add(product)
    users = {u for u, _, d in views if d < cutoff}
    for user, product, day in views:
        if day >= cutoff and user in users:
            later[user].add(product)

    found = by_user(jobs.product_recommendations(spark, f"{data_root}/sf0.1").collect())
    assert found.keys() == users
    for user, own in found.items():
        assert sorted(own) == list(range(1, 11)) and len(set(own.values())) == 10
        assert not set(own.values()) & bought[user] and set(own.values()) <= popular.keys()
    hits = sum(bool(set(found[u].values()) & later[u]) for u in later)
    plain = sum(bool(set([p for p in ranking if p not in bought[u]][:10]) & later[u]) for u in later)
    assert len(later) >= 500 and hits >= 0.9 * plain


def test_few_products_and_similar_users(spark, workdir):
    views = [(f"u{i}", p) for i in range(20) for p in (("A", "B") if i % 2 else ("C", "D"))] + [("new", "A"), ("idle", None)]
    recommendations.train(spark.createDataFrame(views, "user_id string, product_id string"), f"{workdir}/model")
    orders = spark.createDataFrame([("new", "A"), ("u1", "A"), ("u1", "B"), ("u1", "X"), ("u1", None)], "user_id string, product_id string")
    found = by_user(recommendations.recommend(spark, f"{workdir}/model", orders).collect())
    assert found["new"][1] == "B"  # as users of A view it
    assert set(found["new"].values()) == {"B", "C", "D"}
    assert set(found["u1"].values()) == {"C", "D"}
    assert sorted(found["idle"].values()) == ["A", "B", "C", "D"]


def test_no_views(spark, workdir):
    none = spark.createDataFrame([], "user_id string, product_id string")
    recommendations.train(none, f"{workdir}/model")
    assert recommendations.recommend(spark, f"{workdir}/model", none).collect() == []
