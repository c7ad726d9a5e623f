"""Embedding near-duplicates with randomised-rotation binary codes.

Every vector is rotated by random orthogonal matrices and reduced to the signs of
its coordinates.  With the cosine between the vector and its own sign code kept as
a correction factor, the product of one vector's code with another rotated vector
is an unbiased estimate of their cosine with a known error bound.  Runs of code
bits deal the vectors out to buckets; within a bucket the estimate and its bound
decide which pairs have their cosine computed exactly, in double precision.

Two vectors at the threshold share the bits of one bucket table with a known
probability, so the number of tables follows from the recall asked for.  The
more vectors there are, the more bits a bucket takes, which keeps its size steady.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import neighbours
from shopstream.operators.components import connected_components
from shopstream.llm.storage import stored

MIN_COSINE = 0.95
RECALL = 0.9999
BUCKET_ROWS = 128
BOUND = 4.0  # in standard deviations of the estimate


def bucket_tables(vectors: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(tables, bits of each) that find a pair at ``min_cosine`` with probability ``recall``."""
    bits = max(4, min(31, round(math.log2(max(vectors, 1) / BUCKET_ROWS)))) if vectors > BUCKET_ROWS else 1
    shared = (1 - math.acos(min_cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - shared)), bits


@lru_cache(maxsize=4)
def rotations(dimension: int, count: int) -> np.ndarray:
    """``count`` random orthogonal matrices, side by side; always the same for a dimension."""
    random = np.random.default_rng(dimension)
    return np.concatenate([np.linalg.qr(random.standard_normal((dimension, dimension)))[0]
                           for _ in range(count)], axis=1).astype(np.float32)


def units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of tiny and huge numbers finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encoder(tables: int, bits: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            sizes = np.diff(lists.offsets.to_numpy())
            for dimension in np.unique(sizes):
                own = np.flatnonzero(sizes == dimension)
                vectors = lists.take(pa.array(own)).flatten().to_numpy().reshape(len(own), dimension)
                unit = units(vectors).astype(np.float32)
                turned = unit @ rotations(int(dimension), math.ceil(tables * bits / dimension) or 1)
                factors = np.abs(turned[:, :dimension]).sum(axis=1) / math.sqrt(dimension)
                signs = (turned[:, :tables * bits] > 0).reshape(len(own), tables, bits)
                keys = (signs @ (1 << np.arange(bits))).astype(np.int32)
                yield pa.record_batch({
                    "node": batch["node"].take(pa.array(own)), "copies": batch["copies"].take(pa.array(own)),
                    "vector": lists.take(pa.array(own)), "factor": pa.array(factors.astype(np.float32)),
                    "keys": pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * tables, keys.ravel())})

    return encode


def _linker(min_cosine: float):
    def compare(rows: dict, own: slice, dimension: int, forest, counts: np.ndarray) -> None:
        """Find the links inside one comparison group."""
        unit, table = units(rows["vector"][own]), rows["table"][own][0]
        turned = unit.astype(np.float32) @ rotations(dimension, 1)
        factor = rows["factor"][own]
        estimate = np.where(turned > 0, np.float32(1), np.float32(-1)) @ turned.T / (math.sqrt(dimension) * factor)[:, None]
        error = BOUND * np.sqrt(np.maximum(1 - factor ** 2, 0) / max(dimension - 1, 1)) / factor
        i, j = np.nonzero(estimate >= (min_cosine - error)[:, None])
        block, crossing = rows["block"][own], rows["low"][own][0] != rows["high"][own][0]
        compared = (i < j) & (~crossing | (block[i] != block[j]))
        i, j = i[compared], j[compared]
        for k in range(0, len(i), 1 << 16):
            a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            near = np.einsum("nd,nd->n", unit[a], unit[b]) >= min_cosine
            a, b = a[near], b[near]
            # a pair that meets in several tables counts in the first one only
            keys = rows["keys"][own]
            new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
            a, b = a[new] + own.start, b[new] + own.start
            np.add.at(counts, a, rows["copies"][b])
            np.add.at(counts, b, rows["copies"][a])
            forest.join(a, b)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in neighbours.whole_groups(batches, "key"):
            rows = {c: table[c].to_numpy() for c in ("node", "copies", "factor", "table", "block", "low", "high")}
            tables = len(table["keys"][0])
            rows["keys"] = table["keys"].combine_chunks().flatten().to_numpy().reshape(-1, tables)
            lists = table["vector"].combine_chunks()
            edges = [*np.flatnonzero(np.diff(groups, prepend=-1)), len(groups)]
            forest, counts = neighbours.Forest(len(groups)), np.zeros(len(groups), np.int64)
            for start, stop in zip(edges, edges[1:]):
                if stop - start > 1:
                    vectors = lists.slice(start, stop - start).flatten().to_numpy().reshape(stop - start, -1)
                    group = {**rows, "vector": _At(vectors, start)}
                    compare(group, slice(start, stop), vectors.shape[1], forest, counts)
            linked, roots = forest.links()
            counted = np.flatnonzero(counts)
            node = rows["node"]
            yield pa.record_batch({"a": np.concatenate([node[linked], node[counted]]),
                                   "b": np.concatenate([node[roots], node[counted]]),
                                   "n": np.concatenate([np.zeros(len(linked), np.int64), counts[counted]])})

    return links


class _At:
    """Rows of a part of a table, addressed by their place in the whole."""

    def __init__(self, part: np.ndarray, start: int):
        self.part, self.start = part, start

    def __getitem__(self, own: slice) -> np.ndarray:
        return self.part[own.start - self.start:own.stop - self.start]


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows within ``min_cosine``, ``component_id`` is the
    least id reachable over links, and ``kept`` marks the row that has it.  Links
    found are exact; a pair at the very threshold is found with probability
    ``recall``, closer pairs more surely.  Vectors that are null, empty, zero, or hold
    null or non-finite numbers link with nothing, and vectors of different lengths
    don't link.  Repeated vectors are compared once and counted in full.  Other
    columns are not read; an empty table gives an empty result.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_column).cast("array<float>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(
        F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), vector).alias("vector"))
    distinct = stored(rows.where("vector is not null and id is not null")
                      .groupBy("vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")),
                      "distinct-vectors")
    tables, bits = bucket_tables(distinct.count(), min_cosine, recall)
    codes = stored(distinct.mapInArrow(
        _encoder(tables, bits), "node long, copies long, vector array<float>, factor float, keys array<int>"), "vector-codes")
    dealt = codes.select("*", F.posexplode("keys").alias("table", "value")).withColumn(
        "key", F.shiftleft(F.size("vector").cast("long"), 44) + F.shiftleft(F.col("table").cast("long"), 32) + F.col("value"))
    groups = neighbours.grouped(neighbours.comparison_groups(dealt.drop("value"), "key", "node"), "key")
    found = stored(groups.mapInArrow(_linker(min_cosine), "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    classes = stored(distinct.join(counts, "node", "left")
                     .join(connected_components(found), "node", "left")
                     .select("vector", F.coalesce("component", "node").alias("component"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "vector-classes")
    component = F.coalesce("component", "id")
    return rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
