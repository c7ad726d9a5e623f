"""Comparing the rows of each bucket with each other, in tasks of bounded size.

Near-duplicate searches deal rows out to buckets and compare the rows that meet
in one.  A bucket may hold a large share of all rows, so large buckets are cut
into blocks and every two blocks meet in a group of their own.  What leaves a
task is a spanning forest of the links found, never all linked pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

BLOCK_ROWS = 1024


def comparison_groups(rows: DataFrame, key: str, node: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal ``rows`` out so that every two rows of equal ``key`` meet in a group.

    Adds ``block``, the row's own block in its bucket, and ``low`` and ``high``,
    the two blocks that the group compares.  A bucket of at most ``block_rows``
    rows is one block.  Groups of two blocks compare only rows of different
    blocks, so that no pair is compared twice.
    """
    large = stored(rows.groupBy(key).count().where(F.col("count") > block_rows)
                   .select(key, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")), "large-buckets")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (rows.join(large, key, "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64(node), "blocks").cast("int"))
            .withColumn("other", other)
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))


def grouped(dealt: DataFrame, key: str) -> DataFrame:
    """The rows of each comparison group side by side in one partition."""
    partitions = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(partitions, key, "low", "high").sortWithinPartitions(key, "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole comparison groups, and a group number for each row."""
    held: list[pa.RecordBatch] = []

    def numbered(table):
        parts = [table[c].to_numpy() for c in (key, "low", "high")]
        new = np.zeros(table.num_rows, np.int64)
        for part in parts:
            new[1:] |= part[1:] != part[:-1]
        return np.cumsum(new)

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        table = pa.Table.from_batches(held)
        groups = numbered(table)
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut:
            yield table.slice(0, cut), groups[:cut]
        held = table.slice(cut).to_batches()
    if held and sum(b.num_rows for b in held):
        table = pa.Table.from_batches(held)
        yield table, numbered(table)


def group_pairs(groups: np.ndarray, blocks: np.ndarray, crossing: np.ndarray,
                most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i, j), i < j, of the pairs to compare, in pieces of at most ``most``.

    ``groups`` rises; ``crossing`` marks rows of groups that compare two blocks.
    """
    left = np.arange(len(groups))
    step = 1
    while len(left):
        left = left[left + step < len(groups)]
        left = left[groups[left] == groups[left + step]]
        for k in range(0, len(left), most):
            i = left[k:k + most]
            i = i[~crossing[i] | (blocks[i] != blocks[i + step])]
            yield i, i + step
        step += 1


class Forest:
    """Joins rows into trees, each rooted at its first row."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        while True:
            up = self.parent[rows]
            if np.array_equal(up, rows):
                return rows
            rows = up

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            i, j = self.roots(i), self.roots(j)
            apart = i != j
            i, j = np.minimum(i, j)[apart], np.maximum(i, j)[apart]
            self.parent[j] = i

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows that are not roots, and their roots."""
        rows = np.flatnonzero(self.parent != np.arange(len(self.parent)))
        return rows, self.roots(rows)
