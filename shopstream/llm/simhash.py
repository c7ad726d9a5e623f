"""SimHash near-duplicates with pigeonring candidate filtering.

A text's fingerprint has 64 bits, each the majority over the hashes of its word
shingles.  Texts whose fingerprints differ in few bits are linked, and linked
texts form groups.

To find links without comparing all fingerprints, the 64 bits are seen as a ring
of segments.  If two fingerprints differ in at most ``max_bits`` bits, then the
ring has a starting segment from which every chain of 1, 2, 3, ... consecutive
segments differs in no more than its proportional share of ``max_bits``.  With
four segments and up to three bits, the first segment of that chain is equal and
the second differs in one bit at most, so one of its halves is equal too: these 24
bits are the bucket.  The longer chains are checked for the pairs that meet there,
and only those that pass get the full bit count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm import neighbours
from shopstream.operators.components import connected_components
from shopstream.llm.storage import stored
from shopstream.llm.words import as_bytes

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text; 0 if it has no word."""
    words = text.lower().split()  # of bytes: A-Z and ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends[n - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 15):
        part = hashes[k:k + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a string column, as a long; null counts as an empty text."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t, shingle_words) for t in as_bytes(texts)]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprints.asNondeterministic()(text.cast("binary"))


def _chain_keys() -> Column:
    """One key for each starting segment and half of the next one; the ring closes after the last."""
    keys = []
    segment = lambda i: F.shiftrightunsigned("fingerprint", SEGMENT_BITS * (i % SEGMENTS)).bitwiseAND((1 << SEGMENT_BITS) - 1)
    for i in range(SEGMENTS):
        for half in range(2):
            part = F.shiftright(segment(i + 1), half * SEGMENT_BITS // 2).bitwiseAND((1 << SEGMENT_BITS // 2) - 1)
            keys.append(F.lit((2 * i + half) << 32) + F.shiftleft(segment(i), SEGMENT_BITS // 2) + part)
    return F.array(*keys)


def within_chains(differing: np.ndarray, first: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether the chains from segment ``first`` keep to their budgets, the whole ring included."""
    passed = np.arange(len(differing))
    total = np.zeros(len(differing), np.int64)
    for length in range(1, SEGMENTS + 1):
        at = ((first[passed] + length - 1) % SEGMENTS * SEGMENT_BITS).astype(np.uint64)
        segment = (differing[passed] >> at) & np.uint64((1 << SEGMENT_BITS) - 1)
        total = total + np.bitwise_count(segment)
        within = total * SEGMENTS <= length * max_bits
        passed, total = passed[within], total[within]
    return passed


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of nodes that connect what links of at most ``max_bits`` differing bits connect.

    ``fingerprints`` are distinct, as (node, fingerprint).  The pairs are trees of the
    links found in each task: a group of n fingerprints gives n pairs or so, not n * n.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must lie between 0 and {SEGMENTS - 1}")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in neighbours.whole_groups(batches, "key"):
            bits = table["fingerprint"].to_numpy().view(np.uint64)
            first = table["key"].to_numpy() >> 33
            crossing = table["low"].to_numpy() != table["high"].to_numpy()
            forest = neighbours.Forest(table.num_rows)
            for i, j in neighbours.group_pairs(groups, table["block"].to_numpy(), crossing):
                near = within_chains(bits[i] ^ bits[j], first[i], max_bits)
                forest.join(i[near], j[near])
            rows, roots = forest.links()
            node = table["node"].to_numpy()
            yield pa.record_batch({"a": node[rows], "b": node[roots]})

    keyed = fingerprints.select("node", "fingerprint", F.explode(_chain_keys()).alias("key"))
    dealt = neighbours.comparison_groups(keyed, "key", "node")
    return neighbours.grouped(dealt, "key").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the least id reachable over links.  Texts without words,
    null included, have fingerprint 0 and are linked like any others.  Equal texts
    and repeated rows share a component.  A row without an id joins the component of
    its fingerprint, but links none; its component is null if no row with an id
    has that fingerprint.  Other columns of ``docs`` are not read.  An empty table gives an empty result.
    """
    marked = stored(docs.select(F.col(id_column).cast("long").alias("id"),
                                fingerprint(F.col(text_column), shingle_words).alias("fingerprint")),
                    "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    found = connected_components(near_links(distinct.where("node is not null"), max_bits))
    groups = stored(distinct.join(found, "node", "left")
                    .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
