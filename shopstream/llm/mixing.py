"""Interleaving sources by target weights with Pfair scheduling.

Documents of a source are cut into blocks of equal size.  If a source has the share
w of all slots, its k-th block is released at slot floor(k / w) and due by
ceil((k + 1) / w), and in each slot the released block that is due first goes next.
Up to any slot each source then has less than one block more or less than its share,
however long the mix is.

One task works the schedule out block by block from the sources' sizes and holds only
the next block of each; every document finds its slot from its number within its source.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

BLOCK_ROWS = 32
TEMPERATURE = 0.7
COUNTED_ROWS = 1000
BATCH_BLOCKS = 1 << 16


def block_schedule(weights: dict[str, float], blocks: dict[str, int]) -> Iterator[tuple[str, int, bool]]:
    """(source, block number, on target) for each slot; ``blocks`` are the sources' numbers of blocks.

    Once a source has run out the weights can't hold any more, and the others go on in
    their proportions.  Sources without a weight come after all others.
    """
    exact = {s: Fraction(w) for s, w in sorted(weights.items()) if w > 0}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    units = {s: int(w * scale) for s, w in exact.items()}  # whole numbers, so that times are exact
    period = sum(units.values())
    waiting = [(0, -(-period // n), source, 0) for source, n in units.items()]
    heapq.heapify(waiting)
    released: list[tuple[int, str, int]] = []
    time, on_target = 0, True
    while waiting or released:
        if not released:
            time = max(time, waiting[0][0])
        while waiting and waiting[0][0] <= time:
            _, due, source, k = heapq.heappop(waiting)
            heapq.heappush(released, (due, source, k))
        _, source, k = heapq.heappop(released)
        time += 1
        if k == blocks[source]:
            on_target = False
            continue
        yield source, k, on_target
        n = units[source]
        heapq.heappush(waiting, ((k + 1) * period // n, -(-(k + 2) * period // n), source, k + 1))
    rest = {s: 1.0 for s in weights if s not in units}
    if rest:
        yield from ((source, k, on_target and not units) for source, k, on_target in block_schedule(rest, blocks))


def scheduled_blocks(docs: DataFrame, weights: dict[str, float], blocks: dict[str, int]) -> DataFrame:
    """(source, block, slot, on_target) for every block of every source."""

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            slots, first = block_schedule(weights, blocks), 0
            while part := list(islice(slots, BATCH_BLOCKS)):
                source, block, on_target = zip(*part)
                yield pa.record_batch({"source": pa.array(source, pa.string()), "block": pa.array(block, pa.int64()),
                                       "slot": pa.array(range(first, first + len(part)), pa.int64()), "on_target": pa.array(on_target)})
                first += len(part)

    return docs.sparkSession.range(0, 1, 1, 1).mapInArrow(schedule, "source string, block long, slot long, on_target boolean")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_column: str = "doc_id",
                source_column: str = "source", block_rows: int = BLOCK_ROWS, result_column: str = "mix") -> DataFrame:
    """``docs`` with a column ``mix``: slot, place in the block, and whether the weights still hold.

    Sorting by slot and place gives the mix.  Every row is kept.  Once a source has run
    out the other sources go on in their proportions; ``on_target`` is true before the
    first slot that a source lacks a block for.  Without ``weights`` a source's
    weight is its number of rows to the power of 0.7, which favours small sources.
    A source that ``weights`` leave out comes after all others.  Rows without a source
    are one more source; repeated rows and missing ids have places of their own.  A
    column that is named like the result is replaced, and an empty table stays empty.  The
    driver holds one number for each source.
    """
    docs = docs.drop(result_column)
    source = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    # rows without an id are spread by what else they hold
    plain = [c for c, kind in docs.dtypes if not any(part in kind for part in ("map<", "variant"))]
    order = F.when(F.col(id_column).isNull(), F.xxhash64(*plain)).otherwise(F.xxhash64(id_column))
    rows = docs.select(F.struct("*").alias("doc"), F.struct(source.alias("source"), order.alias("order")).alias("at"))
    at = F.col("at")
    total = docs.count()
    parts = total // COUNTED_ROWS + 1
    rows = rows.withColumn("at", at.withField("part", F.pmod(at["order"], F.lit(parts))))
    counts = stored(rows.groupBy(at["source"].alias("source"), at["part"].alias("part")).agg(F.count(F.lit(1)).alias("n")), "source-counts")
    sizes = {r["source"]: r["n"] for r in counts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return docs.withColumn(result_column, F.struct(F.lit(0).cast("long").alias("slot"), F.lit(0).alias("place"), F.lit(True).alias("on_target")))
    weights = {s: (weights.get(s, 0) if weights else n ** TEMPERATURE) for s, n in sizes.items()}
    weights = weights if sum(weights.values()) > 0 else dict.fromkeys(sizes, 1)
    blocks = {s: -(-n // block_rows) for s, n in sizes.items()}
    plan = stored(scheduled_blocks(docs, weights, blocks), "block-slots").select(F.struct("*").alias("planned"))

    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(counts.select("source", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")), "source-begins")
    begins = begins.select(F.struct("source", "part", "begin").alias("first"))
    own = Window.partitionBy(at["source"], at["part"]).orderBy(at["order"], F.col("doc")[id_column])
    rows = rows.withColumn("at", at.withField("number", F.row_number().over(own) - 1))
    begin, planned = F.col("first"), F.col("planned")
    rows = rows.join(begins, (begin["source"] == at["source"]) & (begin["part"] == at["part"]))
    number = begin["begin"] + at["number"]
    rows = rows.join(plan, (planned["source"] == at["source"]) & (planned["block"] == F.floor(number / block_rows)))
    return rows.select("doc.*", F.struct(
        planned["slot"].alias("slot"), (number % block_rows).cast("int").alias("place"),
        planned["on_target"].alias("on_target")).alias(result_column))
