import random
import re

import numpy as np
import pyarrow as pa

from shopstream.llm import substrings
from tests.llm import rows


def plain_removal(texts, window=13):
    """{id: (words, removed, kept text)} with a dictionary of all windows."""
    words = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    result = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        result[i] = len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)
    return result


def removed(docs):
    return {i: tuple(r)[1:] for i, r in rows.collected(substrings.remove_repeats(docs)).items()}


def test_odd_texts_match_a_plain_search(spark):
    texts = dict(enumerate(rows.odd_texts()))
    assert removed(rows.documents(spark)) == plain_removal(texts)


def test_shared_passages_match_a_plain_search(spark):
    pick = random.Random(3)
    passages = [rows.prose(1000 + i, pick.randint(5, 40)) for i in range(25)]
    texts = [" ".join(pick.choices(passages, k=pick.randint(0, 8))) + " " + rows.prose(i, pick.randint(0, 9)) for i in range(150)]
    got, expected = removed(rows.documents(spark, texts)), plain_removal(dict(enumerate(texts)))
    assert got == expected
    assert sum(r[1] for r in got.values()) > 1000


def test_table_matches_a_plain_search(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert removed(docs) == plain_removal({r["doc_id"]: r["text"] for r in docs.collect()})


def test_odd_rows(spark):
    docs = rows.documents(spark)
    once, twice = substrings.remove_repeats(docs), substrings.remove_repeats(rows.awkward(docs))
    assert set(once.collect()) == set(twice.where("doc_id is not null").collect())
    [unnamed] = twice.where("doc_id is null").collect()
    assert unnamed["n_removed"] == 0
    assert substrings.remove_repeats(docs.limit(0)).collect() == []


def test_a_passage_in_every_document_waits_once():
    same, place = np.arange(1, 101, dtype=np.uint64), np.arange(100, dtype=np.int32)
    held, n_found = (same[:0], np.zeros(0, np.int64), place[:0]), 0
    for first in range(5000, 0, -50):  # later documents come first
        ids = np.repeat(np.arange(first, first + 50), 100)
        windows = [np.concatenate(pair) for pair in zip(held, (np.tile(same, 50), ids, np.tile(place, 50)))]
        found, waiting = substrings.split_repeats(*windows)
        held = tuple(column[waiting] for column in windows)
        n_found += len(found)
        assert len(waiting) == 100 and set(held[1]) == {first}
    assert n_found == 100 * 5000 - 100


def test_windows_settled_in_steps_match_a_plain_search(monkeypatch):
    monkeypatch.setattr(substrings, "HELD_WINDOWS", 50)
    shared = [rows.prose(i, 30) for i in range(6)]
    pick = random.Random(5)
    texts = {i: " ".join(pick.choices(shared, k=3)) + " " + rows.prose(100 + i, 20) for i in range(60)}
    order = pick.sample(sorted(texts), len(texts))
    documents = [pa.record_batch({"id": pa.array([i], pa.int64()), "text": pa.array([texts[i].encode()])}) for i in order]
    packed = substrings._packer(13, 5, 1)(iter(documents))
    found = [(r["id"], r["run"]) for batch in substrings._matched(packed) for r in batch.to_pylist()]
    words, first = {i: t.split() for i, t in texts.items()}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    windows = {(i, tuple(words[i][k:k + 13])) for i, run in found for k in range(run >> 8, (run >> 8) + (run & 255))}
    assert windows == {(i, w) for i in words for k in range(len(words[i]) - 12) if first[w := tuple(words[i][k:k + 13])] < i}
