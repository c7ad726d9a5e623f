import random

import pytest

from shopstream.operators import components


def plain_components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


def found(spark, edges, kind="long"):
    result = components.connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}")).collect()
    assert len(result) == len({r["node"] for r in result})
    return {r["node"]: r["component"] for r in result}


def test_random_graphs_match_a_plain_search(spark):
    pick = random.Random(6)
    for n, m in ((40, 30), (200, 150), (100, 400)):
        edges = [(pick.randint(0, n), pick.randint(0, n)) for _ in range(m)] + [(None, 1), (3, 3)]
        assert found(spark, edges) == plain_components(edges)
    assert found(spark, [("b", "a"), ("b", "c"), ("y", "x")], "string") == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert found(spark, []) == {}


@pytest.mark.parametrize("shuffled", [True, False])
def test_long_chains_take_few_rounds(spark, monkeypatch, shuffled):
    numbers = list(range(10_000))
    if shuffled:
        random.Random(7).shuffle(numbers)
    rounds = []
    monkeypatch.setattr(components, "stored", lambda df, name, keep=components.stored: rounds.append(name) or keep(df, name))
    assert set(found(spark, list(zip(numbers, numbers[1:]))).values()) == {0}
    assert len(rounds) <= 30
