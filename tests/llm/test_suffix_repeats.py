import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream.llm import suffix_repeats
from tests.llm import rows


def plain_removal(texts, length=100):
    """{id: (bytes, removed, runs removed, kept bytes)} with a set of all strings seen so far."""
    seen, result = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone, until = bytearray(len(text)), 0
        for k in range(len(text) - length + 1):
            string = text[k:k + length]
            if string in seen:
                gone[max(k, until):k + length] = b"\x01" * (k + length - max(k, until))
                until = k + length
            seen.add(string)
        result[i] = len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(text, gone) if not g)
    return result


def removed(docs, **options):
    return {i: (*tuple(r)[1:4], bytes(r["kept"])) for i, r in rows.collected(suffix_repeats.remove_repeats(docs, **options)).items()}


@settings(max_examples=200, deadline=None)
@given(st.text("ab", min_size=1, max_size=80), st.integers(1, 20))
def test_repeats_are_the_previous_factors_of_a_length(text, length):
    starts = np.arange(max(0, len(text) - length + 1))
    found = suffix_repeats.repeats(np.frombuffer(text.encode(), np.uint8), starts, np.zeros(len(starts)), starts, length)
    assert found.tolist() == [text.find(text[k:k + length]) < k for k in starts]


def test_a_run_of_starts_is_sorted_once(monkeypatch):
    order, places = suffix_repeats.suffix_order, []
    monkeypatch.setattr(suffix_repeats, "suffix_order", lambda text, at, length: places.append(len(at)) or order(text, at, length))
    passage = rows.prose(5, 500).encode()
    deal = suffix_repeats._dealer(100, 4, np.zeros(1 << suffix_repeats.SLOT_BITS, np.uint8))
    dealt = pa.Table.from_batches(deal(iter([pa.record_batch({"id": [1, 2], "text": [passage, passage]})])))
    assert set(dealt["known"].to_pylist()) == {False, True}
    assert 0 < sum(places) < len(passage) / 5


def test_odd_texts_match_a_plain_search(spark):
    texts = [t if t is None or len(t) < 200_000 else t[:200_000] for t in rows.odd_texts()]
    assert removed(rows.documents(spark, texts)) == plain_removal(dict(enumerate(texts)))


def test_shared_passages_match_a_plain_search(spark):
    pick = random.Random(4)
    passages = [rows.prose(2000 + i, pick.randint(10, 60)) for i in range(25)]
    texts = [" ".join(pick.choices(passages, k=pick.randint(0, 8))) + rows.prose(i, pick.randint(0, 9)) for i in range(200)]
    for length in (100, 40):
        got = removed(rows.documents(spark, texts), length=length)
        assert got == plain_removal(dict(enumerate(texts)), length)
        assert sum(r[1] for r in got.values()) > 10_000


def test_a_text_longer_than_a_piece_keeps_all_its_places(monkeypatch):
    monkeypatch.setattr(suffix_repeats, "PIECE_BYTES", 1000)
    batch = pa.record_batch({"id": [2, 1], "text": [b"x" * 2500, b"y" * 50]})
    parts = [(p.tolist(), s.tolist()) for _, _, p, s in suffix_repeats._stretches(batch, 100)]
    starts = [k for places, sizes in parts for p, s in zip(places, sizes) for k in range(p, p + s - 99)]
    assert sorted(starts) == list(range(2401))


def test_a_very_long_text(spark):
    passage = rows.prose(7, 300)
    text = passage + rows.prose(8, 250_000) + passage
    assert len(text.encode()) > suffix_repeats.PIECE_BYTES
    [row] = suffix_repeats.remove_repeats(rows.documents(spark, [text])).collect()
    assert row["n_removed"] == len(passage.encode()) and row["n_spans"] == 1


def test_table_matches_a_plain_search(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert removed(docs) == plain_removal({r["doc_id"]: r["text"] for r in docs.collect()})


def test_odd_rows(spark):
    docs = rows.documents(spark)
    once, twice = suffix_repeats.remove_repeats(docs), suffix_repeats.remove_repeats(rows.awkward(docs))
    assert {tuple(r) for r in once.collect()} == {tuple(r) for r in twice.where("doc_id is not null").collect()}
    [unnamed] = twice.where("doc_id is null").collect()
    assert unnamed["n_removed"] == 0
    assert suffix_repeats.remove_repeats(docs.limit(0)).collect() == []
