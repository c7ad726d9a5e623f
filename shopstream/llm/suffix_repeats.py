"""Removal of byte strings that stand earlier in the corpus, by longest previous factors.

A text's longest previous factor at a place is the longest string that starts there and
also starts somewhere before.  It is read off the order of suffixes: those that share the
most with one another stand side by side there, and the earliest of them has the factor
that the others repeat.

Few suffixes need sorting.  Every string of ``length`` bytes has an anchor, the run of
``ANCHOR_BYTES`` in it with the least hash, and equal strings have equal anchors at the
same distance.  Neighbouring starts mostly have one anchor, so a run of them is sorted
once: by the text from its anchor on, and by the text before it, read backwards.  What
neighbours in both orders share tells which strings around their anchors are equal.

Each task first settles the repeats within a piece of its texts, so that copies which many
documents share leave it once.  What remains is dealt out by anchor, as stretches of text,
and each group of anchors is settled in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import BYTE_VALUES, as_bytes, mix

MATCH_BYTES = 100
ANCHOR_BYTES = 16
PIECE_BITS = 21  # a place within a piece; three of them fit a sort key
PIECE_BYTES = 1 << PIECE_BITS - 1
GROUP_BYTES = 16 << 20
STRETCH_GROWTH = 4  # bytes dealt out for each byte of text, at most

SLOT_BITS = 20
SAMPLED_TEXTS = 2000
SAMPLE_TASKS = 4
COMMON_SHARE, LEAST_COMMON = 0.02, 10

LEVEL = 3  # of compression
DEALT = "dealt long, known boolean, runs binary, text binary"
RUN = (np.uint8, np.int64, np.int64, np.uint8)  # bytes up to the anchor, id, first place and number of starts


def suffix_order(text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each place of ``at`` by the ``length`` bytes from there, and how many of these each rank shares with the one before."""
    padded = np.concatenate([text, np.zeros(length, np.uint8)])
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, length)[at])
    order = np.argsort(suffixes.view(f"S{length}")[:, 0])
    suffixes = suffixes[order]
    differ = suffixes[1:] != suffixes[:-1]
    shared = np.zeros(len(at), np.int64)
    shared[1:] = np.where(differ.any(1), differ.argmax(1), length)
    rank = np.empty(len(at), np.int64)
    rank[order] = np.arange(len(at))
    return rank, shared


def repeats(text: np.ndarray, starts: np.ndarray, documents: np.ndarray, places: np.ndarray, length: int,
            sizes: np.ndarray | int = 1, ahead: np.ndarray | int = 0) -> np.ndarray:
    """Which starts have a previous factor of ``length`` bytes or more.

    Each of ``starts`` begins a run of ``sizes`` starts, and the result has all of them, run
    after run.  ``ahead`` is how far the run's anchor lies behind its first start; strings
    are only compared if they have their anchors at the same place.  ``documents`` and
    ``places`` say where in the corpus each run begins; a place that is given twice isn't
    earlier than itself.
    """
    sizes, ahead = (np.broadcast_to(np.asarray(v, np.int64), len(starts)) for v in (sizes, ahead))
    found = np.zeros(sizes.sum(), bool)
    if not len(starts):
        return found
    places, last = places + ahead, np.cumsum(sizes) - sizes + ahead
    order = np.lexsort((places, documents))
    documents, places, sizes, ahead, last, anchors = (v[order] for v in (documents, places, sizes, ahead, last, starts + ahead))
    most = int(ahead.max())
    after, shared_after = suffix_order(text, anchors, length)
    before, shared_before = suffix_order(text[::-1], len(text) - anchors, max(1, most))
    for n in range(most + 1):  # the starts that lie n bytes before their anchors
        own = np.flatnonzero((ahead >= n) & (ahead - n < sizes))
        string = np.cumsum(shared_before < n)[before[own]] * (len(order) + 1) + np.cumsum(shared_after < length - n)[after[own]]
        by = np.argsort(string, kind="stable")
        own, new = own[by], np.diff(string[by], prepend=-1) != 0
        first = own[new][np.cumsum(new) - 1]
        found[last[own] - n] = (documents[own] != documents[first]) | (places[own] != places[first])
    return found


def anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` from each place of ``text``."""
    parts, size, total, done = BYTE_VALUES[text], 1, None, 0
    while size <= ANCHOR_BYTES:
        if ANCHOR_BYTES & size:
            total = parts if total is None else total[:len(parts) - done] * np.uint64(0xC2B2AE3D27D4EB4F) + parts[done:]
            done += size
        parts = parts[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + parts[size:]
        size *= 2
    return mix(total[:max(0, len(text) - ANCHOR_BYTES + 1)])


def anchors_at(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` from some places of ``text``."""
    if not len(at):
        return np.zeros(0, np.uint64)
    halves = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, ANCHOR_BYTES)[at]).view(np.uint64)
    return mix(mix(halves[:, 0]) + halves[:, 1])


def least_in_window(values: np.ndarray, window: int) -> np.ndarray:
    """The least of each ``window`` consecutive values."""
    size = 1
    while 2 * size <= window:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (window - size)], values[window - size:])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _run_heads(*values: np.ndarray) -> np.ndarray:
    changed = np.zeros(len(values[0]), bool)
    changed[:1] = True
    for v in values:
        changed[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(changed)


def _several(values: np.ndarray) -> np.ndarray:
    """Which values come more than once."""
    order = np.argsort(values)
    same = np.zeros(len(values) + 1, bool)
    same[1:-1] = values[order[1:]] == values[order[:-1]]
    several = np.empty(len(values), bool)
    several[order] = same[1:] | same[:-1]
    return several


def _stretches(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of the batch's texts by id: joined bytes, and id, place and size of each part; long texts are cut with an overlap."""
    ids = batch["id"].to_numpy()
    texts, held, size = batch["text"], [], 0
    for k in np.argsort(ids, kind="stable").tolist():
        text = texts[k].as_py() or b""
        for place in range(0, max(0, len(text) - length) + 1, PIECE_BYTES - length):
            part = text[place:place + PIECE_BYTES - 1]
            if len(part) < length:
                continue
            if size + len(part) > PIECE_BYTES:
                yield _joined(held)
                held, size = [], 0
            held.append((ids[k], place, part))
            size += len(part)
    if held:
        yield _joined(held)


def _joined(held: list):
    ids, places, parts = zip(*held)
    return (np.frombuffer(b"".join(parts), np.uint8), np.array(ids, np.int64), np.array(places, np.int64),
            np.array([len(p) for p in parts], np.int64))


def packed_runs(*columns: np.ndarray) -> bytes:
    """The columns of ``RUN`` one after the other; ids and places as steps, which compress well."""
    ahead, ids, places, sizes = columns
    return b"".join(np.ascontiguousarray(c.astype(kind)).tobytes()
                    for c, kind in zip((ahead, np.diff(ids, prepend=0), np.diff(places, prepend=0), sizes), RUN))


def unpacked_runs(packed: bytes) -> list[np.ndarray]:
    n, at, columns = len(packed) // sum(np.dtype(k).itemsize for k in RUN), 0, []
    for kind in RUN:
        columns.append(np.frombuffer(packed, kind, n, at))
        at += columns[-1].nbytes
    ahead, ids, places, sizes = columns
    return [ahead.astype(np.int64), np.cumsum(ids), np.cumsum(places), sizes.astype(np.int64)]


def _dealer(length: int, groups: int, common: np.ndarray):
    """Settles repeats within pieces and deals out the rest by anchor."""
    position = np.uint64((1 << PIECE_BITS) - 1)

    def rows(dealt, known, heads, sizes, anchor_at, ids, places, starts, text):
        """One row for each value of ``dealt``, which is given for each run of starts."""
        order = np.argsort(dealt, kind="stable")
        edges = np.append(_run_heads(dealt[order]), len(order))
        at, n = heads[order], sizes[order]
        ahead = anchor_at[at] - starts[at]
        packer = zstandard.ZstdCompressor(level=LEVEL)
        joined, ends = b"", np.zeros(len(order), np.int64)
        if not known:
            ends = np.cumsum(n + length - 1)
            joined = text[_spread(starts[at], n + length - 1)].tobytes()
        cuts = np.append(0, ends)[edges].tolist()
        runs = [packer.compress(packed_runs(ahead[a:b], ids[at[a:b]], places[at[a:b]], n[a:b])) for a, b in zip(edges, edges[1:])]
        return pa.record_batch({"dealt": dealt[order][edges[:-1]].astype(np.int64), "known": pa.array(np.full(len(runs), known)),
                                "runs": pa.array(runs, pa.binary()),
                                "text": pa.array([packer.compress(joined[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, ids, places, sizes in _stretches(batch, length):
                hashes = anchor_hashes(text) >> np.uint64(1)
                hashes |= common[(hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
                hashes = hashes & ~position | np.arange(len(hashes), dtype=np.uint64)
                least = least_in_window(hashes, length - ANCHOR_BYTES + 1)
                # the last places of a part have no string of full length
                starts = _spread(np.cumsum(sizes) - sizes, sizes - length + 1)
                owner = np.repeat(np.arange(len(ids)), sizes - length + 1)
                documents, place = ids[owner], starts - (np.cumsum(sizes) - sizes)[owner] + places[owner]
                anchor, anchor_at = least[starts] >> np.uint64(PIECE_BITS), (least[starts] & position).astype(np.int64)
                heads = _run_heads(anchor_at)
                run = np.diff(heads, append=len(starts))
                several = _several(anchor[heads])
                heads, run = heads[several], run[several]
                settled = np.zeros(len(starts), bool)
                settled[_spread(heads, run)] = repeats(text, starts[heads], documents[heads], place[heads], length,
                                                        run, anchor_at[heads] - starts[heads])
                for known in (False, True):
                    own = np.flatnonzero(settled == known)
                    if len(own):
                        heads = _run_heads(anchor_at[own], own - np.arange(len(own)), owner[own])
                        run = np.diff(heads, append=len(own))
                        by = documents.astype(np.uint64) if known else anchor  # settled ones only pass through
                        yield rows(mix(by[own[heads]]) % np.uint64(groups), known, own[heads], run, anchor_at, documents, place, starts, text)

    return deal


def _group_settler(length: int):
    def read(table: pa.Table) -> list[np.ndarray]:
        unpack = zstandard.ZstdDecompressor().decompress
        parts = [unpacked_runs(unpack(r)) for r in table["runs"].to_pylist()] or [unpacked_runs(b"")]
        return [np.concatenate(c) for c in zip(*parts)]

    def settle(group: pa.Table) -> pa.Table:
        """(id, start, size) of all runs of repeated starts, also of those that were known before."""
        out = [read(group.filter(group["known"]))[1:]]
        rest = group.filter(pc.invert(group["known"]))
        ahead, ids, starts, sizes = read(rest)
        text = np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, rest["text"].to_pylist())), np.uint8)
        begins = np.cumsum(sizes + length - 1) - (sizes + length - 1)
        anchors = anchors_at(text, begins + ahead)
        order = np.flatnonzero(_several(anchors))
        order = order[np.argsort(anchors[order], kind="stable")]
        ends, total, begin = np.cumsum(sizes[order] + length - 1), 0, 0
        last = np.append(_run_heads(anchors[order])[1:], len(order)) if len(order) else []
        for k, end in enumerate(last):  # anchors together, as many as fit a piece
            if k + 1 == len(last) or ends[last[k + 1] - 1] - total > PIECE_BYTES:
                part = order[begin:end]
                begin, total = end, ends[end - 1]
                n = sizes[part]
                own = text[_spread(begins[part], n + length - 1)]
                heads = np.cumsum(n + length - 1) - (n + length - 1)
                found = np.flatnonzero(repeats(own, heads, ids[part], starts[part], length, n, ahead[part]))
                if len(found):
                    owner, places = np.repeat(np.arange(len(part)), n)[found], _spread(starts[part], n)[found]
                    run = _run_heads(found - np.arange(len(found)), owner)
                    out.append((ids[part][owner[run]], places[run], np.diff(run, append=len(found))))
        ids, starts, sizes = (np.concatenate(c) for c in zip(*out))
        return pa.table({"id": ids, "start": starts, "size": sizes})

    return settle


def common_anchors(texts: DataFrame, share: float) -> np.ndarray:
    """Marks the hash slots of byte runs that very many texts have, as far as a sample shows.

    Anchors avoid them where they can, so that passages in a large part of the corpus don't
    draw all their surroundings into one group.  This moves work and never changes a
    result.  The table has 2 ** ``SLOT_BITS`` places, whatever the corpus.
    """
    slots = 1 << SLOT_BITS

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(slots, np.int32), 0
        for batch in batches:
            for text in as_bytes(batch["text"]):
                if len(text) >= ANCHOR_BYTES:
                    part = np.frombuffer(text[:PIECE_BYTES], np.uint8)
                    total[np.unique(anchor_hashes(part) >> np.uint64(1) & np.uint64(slots - 1)).astype(np.int64)] += 1
                n += 1
        yield pa.record_batch({"slot": pa.array(np.flatnonzero(total > max(COMMON_SHARE * n, LEAST_COMMON)))})

    sampled = texts.sample(share, 1) if share < 1 else texts
    found = sampled.select("text").repartition(SAMPLE_TASKS).mapInArrow(often, "slot long").distinct().toArrow()
    marks = np.zeros(slots, np.uint8)
    marks[found["slot"].to_numpy()] = 1
    return marks


def repeated_runs(texts: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """(id, start, size): runs of places in ``texts`` (id, text) whose next ``length`` bytes also start earlier."""
    size = texts.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(partitions, STRETCH_GROWTH * (size["bytes"] or 0) // GROUP_BYTES)
    common = common_anchors(texts, min(1.0, SAMPLED_TEXTS / max(1, size["n"])))
    return (texts.mapInArrow(_dealer(length, groups, common), DEALT)
            .groupBy("dealt").applyInArrow(_group_settler(length), "id long, start long, size long"))


def _text_packer():
    """Compresses texts one by one, so that the join with their repeats moves less."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        return pa.array([packer.compress(t) for t in as_bytes(texts)], pa.binary())

    return pack


def _remover(length: int):
    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
        sizes, removed, spans, kept = [], [], [], []
        for text, own in zip(map(zstandard.ZstdDecompressor().decompress, texts.to_pylist()), runs):
            sizes.append(len(text))
            change = np.zeros(len(text) + 1, np.int64)
            if own.is_valid:
                start, size = (own.values.field(k).to_numpy() for k in (0, 1))
                np.add.at(change, np.minimum(start, len(text)), 1)
                np.add.at(change, np.minimum(start + size + length - 1, len(text)), -1)
            gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
        whole = [pa.array(c, pa.int64()) for c in (sizes, removed, spans)] + [pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(whole, ["n_bytes", "n_removed", "n_spans", "kept"])

    return remove.asNondeterministic()


def remove_repeats(docs: DataFrame, length: int = MATCH_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``; texts count as UTF-8 bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
    row with a smaller id, or further ahead in the same text, overlapping or not.  All is
    judged on the input, and ``kept`` are the other bytes joined, which may part a
    character.  Null and empty texts have no bytes.  Rows without an id are neither
    changed nor compared.  Ids are expected to be unique: rows that share one count as one
    text, and places found in either apply to both.  Other columns are not read.
    """
    if not ANCHOR_BYTES < length <= 255:
        raise ValueError(f"length must be over {ANCHOR_BYTES} and at most 255")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    found = (repeated_runs(rows.where("id is not null"), length)
             .groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("runs")))
    packed = rows.select("id", _text_packer()("text").alias("text"))
    judged = packed.join(found, "id", "left").withColumn("result", _remover(length)("text", "runs"))
    return judged.select(F.col("id").alias(id_column), "result.*")
