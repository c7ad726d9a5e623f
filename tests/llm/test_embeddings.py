import numpy as np
import pytest

from shopstream.llm import embeddings
from tests.llm.rows import collected
from tests.llm.test_simhash import plain_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_links(vectors):
    """The cosine matrix of all usable vectors, by id."""
    usable = {i: np.array(v, np.float64) for i, v in vectors.items()
              if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = list(usable)
    unit = np.stack([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    near = unit @ unit.T >= 0.95
    return {i: {j for j, n in zip(ids, near[k]) if n and i != j} for k, i in enumerate(ids)}


def check(found, vectors):
    links = plain_links(vectors)
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(links.get(i, ())) for i in vectors}
    label = {i: i for i in vectors}
    for _ in range(len(links)):
        new = {i: min([label[i], *(label[j] for j in links.get(i, ()))]) for i in vectors}
        if new == label:
            break
        label = new
    assert {i: r["component_id"] for i, r in found.items()} == label
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_groups_of_copies_and_near_copies(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings.neighbours.comparison_groups, "__defaults__", (block_rows,))
    random = np.random.default_rng(1)
    centres = random.standard_normal((20, 24))
    rows = [c + random.standard_normal(24) * spread for c in centres for spread in (0, 0, 0, 0.05, 0.1, 0.2, 0.3)]
    rows += [centres[0] + random.standard_normal(24) * 0.1 for _ in range(80)] + [centres[1] * 7] * 3
    vectors = {i: np.float32(v).tolist() for i, v in enumerate(rows)}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA)
    check(collected(embeddings.near_duplicates(table), "vec_id"), vectors)


def test_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    vectors = {r["vec_id"]: r["embedding"] for r in table.collect()}
    check(collected(embeddings.near_duplicates(table), "vec_id"), vectors)


def test_odd_vectors_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.0], [1.0, 0.0], [1.0, 0.0, 0.0],
           [1e-30, 0.0], [3e38, 3e38]]
    table = spark.createDataFrame([(i, v, None) for i, v in enumerate(odd)], SCHEMA)
    found = collected(embeddings.near_duplicates(table), "vec_id")
    assert {i: r["n_links"] for i, r in found.items()} == {i: 2 if i in (6, 7, 9) else 0 for i in range(len(odd))}
    assert found[9]["component_id"] == 6
    assert embeddings.near_duplicates(table.limit(0)).collect() == []


def test_tables_follow_from_the_recall():
    for vectors in (1, 1000, 10 ** 9):
        tables, bits = embeddings.bucket_tables(vectors)
        shared = (1 - np.arccos(0.95) / np.pi) ** bits
        assert 1 - (1 - shared) ** tables >= 0.9999
