import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import queries, toxicity
from shopstream.llm.words import FlatWords
from tests.llm import rows


def test_marginals_match_all_labellings():
    random = np.random.default_rng(4)
    words = FlatWords([b"a b c d e", b"f g", b""], ~toxicity.LETTERS)
    scores, moves = random.standard_normal(len(words)), random.standard_normal((2, 2))
    found, expected = toxicity.marginals(toxicity.Chains.of(words), scores, moves)
    marginal, counts = np.zeros(len(words)), np.zeros((2, 2))
    for start, stop in ((0, 5), (5, 7)):
        total, own, own_counts = 0, np.zeros(stop - start), np.zeros((2, 2))
        for code in range(2 ** (stop - start)):
            states = np.array([code >> k & 1 for k in range(stop - start)])
            pairs = np.zeros((2, 2))
            np.add.at(pairs, (states[:-1], states[1:]), 1)
            weight = np.exp(states @ scores[start:stop] + (pairs * moves).sum())
            total, own, own_counts = total + weight, own + weight * states, own_counts + weight * pairs
        marginal[start:stop] = own / total
        counts += own_counts / total
    np.testing.assert_allclose(found, marginal)
    np.testing.assert_allclose(expected, counts)


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    scored = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    right = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).collect()
    assert {r[0] for r in right} == {0, 1}
    assert min(r[1] for r in right) > 0.9  # some toxic labels stand on texts without any offending word


def test_spans_cover_the_offending_words(spark):
    # made-up documents; the offensive words are invented too
    texts = [rows.prose(i, 40) + (" du Blödgrump, zonkface" if i % 2 else "") for i in range(80)]
    docs = rows.documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.train(docs, labels)
    new = rows.documents(spark, ["é nice words", "é é Zonkface! and ZONKFACE zonkface"])
    found = rows.collected(toxicity.score_documents(new, model))
    assert found[0]["score"] < 0.5 <= found[1]["score"]
    assert found[0]["spans"] == []
    assert [tuple(s) for s in found[1]["spans"]] == [(4, 12), (18, 35)]


def test_odd_rows(spark):
    docs = rows.documents(spark)
    never = toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    scored = toxicity.score_documents(rows.awkward(docs), never)
    assert scored.count() == 2 * docs.count() + 1
    assert scored.where("score is null or score >= 0.5").count() == 0
    assert toxicity.score_documents(docs.limit(0), never).collect() == []
    assert toxicity.train(docs.limit(0), docs.limit(0).select("doc_id", F.lit(0).alias("toxic"))).bias < 0


def test_long_texts_are_replaced_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: toxic.tolist())
    docs = rows.documents(spark, ["word " * (5000 if i % 2 else 5) for i in range(40)])
    labels = lambda toxic: spark.createDataFrame([(i, int(toxic(i))) for i in range(40)], "doc_id long, toxic int")
    assert sorted(toxicity.train(docs, labels(lambda i: i < 20), clean=8, toxic=8)) == [False] * 8 + [True] * 8
    with pytest.raises(ValueError):
        toxicity.train(docs, labels(lambda i: i % 2), clean=8, toxic=8)


def test_long_texts_are_one_chain(monkeypatch):
    pick = np.random.default_rng(4)
    words = FlatWords([b" ".join([b"w"] * n) for n in (1000, 3, 256, 257, 0, 700)])
    scores, moves = pick.normal(0, 2, len(words)), pick.normal(0, 3, (2, 2))
    cut = toxicity.marginals(toxicity.Chains.of(words), scores, moves)[0]
    monkeypatch.setattr(toxicity, "CHAIN_WORDS", 1 << 20)
    assert np.allclose(cut, toxicity.marginals(toxicity.Chains.of(words), scores, moves)[0], atol=1e-9)
