import random

import numpy as np
import pytest
import xxhash

from shopstream.llm import simhash
from tests.llm import rows


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\r\x0b\x0c" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, linked):
    """{id: least id reachable} by comparing all pairs."""
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if label[a] > label[b] and linked(values[a], values[b]):
                    label[a], changed = label[b], True
    return label


def test_fingerprints_and_groups_match_a_plain_comparison(spark):
    texts = [*rows.odd_texts(), "Two Words", "ONE"]
    found = rows.collected(simhash.near_duplicates(rows.documents(spark, texts)))
    expected = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2 ** 64 for i, r in found.items()} == expected
    groups = plain_components(expected, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in found.items()} == groups


@pytest.mark.parametrize("block_rows", [4, 1024])
def test_pairs_connect_what_few_differing_bits_connect(spark, monkeypatch, block_rows):
    pick = random.Random(5)
    values = {}
    for centre in (pick.getrandbits(64) for _ in range(6)):
        for _ in range(30):
            value = centre
            for _ in range(pick.randint(0, 5)):
                value ^= 1 << pick.randrange(64)
            values[len(values)] = value
    distinct = {v: i for i, v in reversed(values.items())}
    monkeypatch.setattr(simhash.neighbours.comparison_groups, "__defaults__", (block_rows,))
    table = spark.createDataFrame([(i, int(np.uint64(v).view(np.int64))) for v, i in distinct.items()], "node long, fingerprint long")
    links = {(r["a"], r["b"]) for r in simhash.near_links(table).collect()}
    own = {i: v for v, i in distinct.items()}
    by_links = plain_components({i: i for i in own}, lambda a, b: (a, b) in links or (b, a) in links)
    assert by_links == plain_components(own, lambda a, b: (a ^ b).bit_count() <= 3)


def test_odd_rows(spark):
    docs = rows.documents(spark)
    once, twice = simhash.near_duplicates(docs), simhash.near_duplicates(rows.awkward(docs))
    assert twice.count() == 2 * once.count() + 1
    assert set(once.collect()) == set(twice.where("doc_id is not null").collect())
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_more_bits_than_the_segments_cover_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(rows.documents(spark, ["a"]), max_bits=4)
