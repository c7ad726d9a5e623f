from itertools import islice

import pytest
from pyspark.sql import functions as F

from shopstream.llm import mixing
from tests.llm import rows


@pytest.mark.parametrize("weights", [
    {"a": 1}, {"a": 5, "b": 3, "c": 2}, {"a": 997, "b": 1, "c": 1, "d": 1}, {f"s{i}": i + 1 for i in range(40)},
    {"a": 19, **{f"s{i}": 2 for i in range(19)}}, {"a": 999, **{f"s{i}": 2 for i in range(999)}}, {"a": 10**6, "b": 1, "c": 3**0.5}])
def test_every_prefix_is_less_than_one_block_off(weights):
    total, slots = sum(weights.values()), 6000
    done, schedule = dict.fromkeys(weights, 0), mixing.block_schedule(weights, dict.fromkeys(weights, slots))
    for slot, (source, block, on_target) in enumerate(islice(schedule, slots), 1):
        assert on_target and block == done[source]
        done[source] += 1
        if slot % 7 == 0 or len(weights) < 50:
            assert all(abs(done[s] - slot * w / total) < 1 for s, w in weights.items())


def test_every_block_has_a_slot():
    blocks = {"a": 3, "b": 50, "c": 2, "d": 1}
    schedule = list(mixing.block_schedule({"a": 1e9, "b": 1, "c": 0, "d": 0}, blocks))
    assert sorted(x[:2] for x in schedule) == [(s, k) for s, n in blocks.items() for k in range(n)]
    assert [x[2] for x in schedule] == [True] * 3 + [False] * 53
    assert {x[0] for x in schedule[-3:]} == {"c", "d"}


def test_documents_follow_the_weights(spark):
    sizes, weights = {"a": 4000, "b": 1500, "c": 700}, {"a": 0.5, "b": 0.3, "c": 0.2}
    table = [(i, None, None, s, 0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mixed = mixing.mix_sources(spark.createDataFrame(table, rows.SCHEMA), weights, block_rows=10)
    order = sorted(mixed.select("source", "mix.*").collect(), key=lambda r: (r["slot"], r["place"]))
    assert len(order) == len(table) == len({(r["slot"], r["place"]) for r in order})
    done = dict.fromkeys(sizes, 0)
    on_target = [r for r in order if r["on_target"]]
    assert len(on_target) > 3000 and order[:len(on_target)] == on_target
    for i, r in enumerate(on_target, 1):
        done[r["source"]] += 1
        assert all(abs(done[s] - i * w) <= 10 for s, w in weights.items())  # a block


def test_odd_rows(spark):
    docs = rows.awkward(rows.documents(spark))
    mixed = mixing.mix_sources(docs)
    assert mixed.drop("mix").exceptAll(docs).count() == 0 and mixed.count() == docs.count()
    assert mixed.select("mix.slot", "mix.place").distinct().count() == docs.count()
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_columns_named_like_the_workings_stay(spark):
    docs = rows.documents(spark).withColumns({c: F.lit("x") for c in ("mix", "_begin", "_plan", "doc", "at", "first", "planned")})
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == docs.count() and set(mixed.columns) == set(docs.columns)
    assert mixed.select("mix.slot", "_begin", "_plan", "doc", "at", "first", "planned").where("doc <> 'x' or _plan <> 'x'").isEmpty()


def test_rows_without_an_id_are_spread(spark):
    docs = spark.range(5000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a").alias("source"), F.concat(F.lit("text "), "id").alias("text"))
    mixed = mixing.mix_sources(docs).select("mix.*")
    assert mixed.distinct().count() == 5000
