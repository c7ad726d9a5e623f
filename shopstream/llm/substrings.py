"""Removal of passages that an earlier document already has, by seed and extend.

Among the word shingles of every window of ``window`` words, the one with the least
hash is the window's anchor (winnowing).  Equal windows have equal anchors, so
documents that share a passage meet on its anchors.  Each anchor is extended to the
left and right as far as the windows that chose it reach, and checked window by
window against the other documents that meet there.  Overlapping matches join into
maximal repeats when the words they cover are removed.  Of equal windows only those of
the earliest document wait for others, so a passage in every document takes little memory.

What is dealt out is one packed row for each piece of text and target partition: an
anchor, its document and place, and five bytes for each window.  Before that, the
documents of a piece are compared with each other and only the first to have a
window stands for it, so a passage that all documents share sends few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import FlatWords, as_bytes, mix, pieces, run_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
HELD_WINDOWS = 1 << 21
PACKED = "part int, known boolean, anchor binary, id binary, place binary, size binary, check_low binary, check_high binary"


def anchored_windows(hashes: np.ndarray, window: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of words: its own hash, its anchor's hash, and the anchor's first word."""
    whole = run_hashes(hashes, window)
    shingles = run_hashes(hashes, anchor_words)
    anchor, at = shingles[:len(whole)].copy(), np.arange(len(whole))
    for k in range(1, window - anchor_words + 1):
        later = shingles[k:k + len(whole)]
        less = later < anchor
        anchor[less] = later[less]
        at[less] = np.flatnonzero(less) + k
    return whole, anchor, at


def _identity(anchor: np.ndarray, check: np.ndarray) -> np.ndarray:
    return mix(anchor ^ (check * np.uint64(0xC2B2AE3D27D4EB4F)))


def _runs(windows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where runs of consecutive windows with one anchor begin."""
    return np.flatnonzero((np.diff(windows, prepend=-2) != 1) | (np.diff(at[windows], prepend=-1) != 0))


def _packer(window: int, anchor_words: int, parts: int):
    def packed(windows, known, ids, words, anchor, at, check):
        """One row for each partition that gets any of ``windows``."""
        heads = _runs(windows, at)
        sizes = np.diff(heads, append=len(windows))
        first = windows[heads]
        part = (anchor[first] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        first, sizes, part = first[order], sizes[order], part[order]
        inner = np.repeat(heads[order] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        checks = np.zeros(0, np.uint64) if known else check[windows[inner]]
        text = words.text[first]
        begins = np.flatnonzero(np.diff(part, prepend=-1))
        run_edges = np.append(begins, len(part))
        window_edges = np.concatenate([[0], np.cumsum(sizes)])[run_edges] * (not known)

        def column(values, edges):
            offsets = (edges * values.itemsize).astype(np.int32)
            return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])

        return pa.record_batch({
            "part": pa.array(part[begins].astype(np.int32)), "known": pa.array(np.full(len(begins), known)),
            "anchor": column(anchor[first] if not known else anchor[:0], run_edges * (not known)),
            "id": column(ids[text], run_edges),
            "place": column((first - words.first[text]).astype(np.int32), run_edges),
            "size": column(sizes.astype(np.uint8), run_edges),
            "check_low": column(checks.astype(np.uint32), window_edges),
            "check_high": column((checks >> np.uint64(32)).astype(np.uint8), window_edges)})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, order = batch["id"].to_numpy(), np.argsort(batch["id"].to_numpy(), kind="stable")
            texts = as_bytes(batch["text"])
            texts = [texts[i] for i in order]
            for piece in pieces(texts):
                words, own = FlatWords(texts[piece]), ids[order[piece]]
                if len(words) < window:
                    continue
                whole, anchor, at = anchored_windows(words.hashes(), window, anchor_words)
                check = whole >> np.uint64(24)
                windows = np.flatnonzero(words.text[:len(whole)] == words.text[window - 1:])
                if not len(windows):
                    continue
                same = _identity(anchor[windows], check[windows])
                by = np.argsort(same, kind="stable")  # so the least id comes first among equals
                heads = np.diff(same[by], prepend=same[by[0]] ^ np.uint64(1)) != 0
                standing = windows[by[heads]]
                earliest = own[words.text[standing]][np.cumsum(heads) - 1]
                later = windows[by[own[words.text[windows[by]]] > earliest]]
                yield packed(np.sort(standing), False, own, words, anchor, at, check)
                if len(later):
                    yield packed(np.sort(later), True, own, words, anchor, at, check)

    return pack


def _read(rows: pa.RecordBatch, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), kind)


def _unpacked(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identity, document and place of each window in packed rows."""
    size = _read(rows, "size", np.uint8).astype(np.int64)
    run = np.repeat(np.arange(len(size)), size)
    check = _read(rows, "check_low", np.uint32).astype(np.uint64) | (_read(rows, "check_high", np.uint8).astype(np.uint64) << np.uint64(32))
    inner = np.arange(len(run)) - (np.cumsum(size) - size)[run]
    return (_identity(_read(rows, "anchor", np.uint64)[run], check), _read(rows, "id", np.int64)[run],
            _read(rows, "place", np.int32)[run] + inner.astype(np.int32))


def split_repeats(same: np.ndarray, ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one with a smaller id, and which must wait for others to compare with.

    The latter are those with the least id so far, one for each place.
    """
    by = np.argsort(same)
    heads = np.flatnonzero(np.diff(same[by], prepend=same[by[0]] ^ np.uint64(1)))
    owners = ids[by]
    later = owners > np.repeat(np.minimum.reduceat(owners, heads), np.diff(heads, append=len(by)))
    least = by[~later]
    _, once = np.unique(same[least] ^ mix(place[least].astype(np.uint64)), return_index=True)
    return np.sort(by[later]), np.sort(least[once])


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, run) of windows that a smaller id has too; a run is its first word's place and its length.

    A window is passed on as soon as an earlier document with it is known.  So what a task
    holds grows with its different windows, not with the number of documents that share them.
    """

    def ranges(ids, place, size):
        return pa.record_batch({"id": pa.array(ids), "run": pa.array((place.astype(np.int64) << 8) + size)})

    def settled(windows):
        same, ids, place = map(np.concatenate, zip(*windows))
        found, waiting = split_repeats(same, ids, place)
        own, at = ids[found], place[found]
        # a run's length has eight bits
        heads = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1) | (at % 128 == 0))
        return ranges(own[heads], at[heads], np.diff(heads, append=len(found))), (same[waiting], ids[waiting], place[waiting])

    held, n_held, n_settled = [], 0, 0
    for batch in batches:
        known = batch.filter(batch["known"])
        if known.num_rows:
            yield ranges(_read(known, "id", np.int64), _read(known, "place", np.int32), _read(known, "size", np.uint8))
        windows = _unpacked(batch.filter(pc.invert(batch["known"])))
        if len(windows[0]):
            held.append(windows)
            n_held += len(windows[0])
        if n_held >= max(HELD_WINDOWS, 2 * n_settled):
            found, waiting = settled(held)
            held, n_held = [waiting], len(waiting[0])
            n_settled = n_held
            yield found
    if n_held > n_settled:
        yield settled(held)[0]


def shared_windows(docs: DataFrame, window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """(id, run) of the windows in ``docs`` (id, text) that also start in a row with a smaller id.

    A window that a text repeats is reported once at least.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.mapInArrow(_packer(window, anchor_words, parts), PACKED)
            .repartitionById(parts, F.col("part"))
            .mapInArrow(_matched, "id long, run long"))


def _covered(words: FlatWords, runs: list[np.ndarray], window: int) -> np.ndarray:
    """Which words lie in a window given by ``runs``, or in an equal one of the same text."""
    run = np.concatenate([*runs, np.zeros(0, np.int64)])
    owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    length = run & 255
    begin = (run >> 8) + words.first[owner] - (np.cumsum(length) - length)
    given = np.repeat(begin, length) + np.arange(length.sum())
    change = np.zeros(len(words) + 1, np.int64)
    if len(given):
        whole = mix(run_hashes(words.hashes(), window) + words.text[:len(words) - window + 1].astype(np.uint64))
        inside = words.text[:len(whole)] == words.text[window - 1:]
        found = np.flatnonzero(inside & np.isin(whole, whole[given[given < len(whole)]]))
        change[found] += 1
        change[found + window] -= 1
    return np.cumsum(change[:-1]) > 0


def _remover(window: int):
    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
        texts, runs = as_bytes(texts), [r.values.to_numpy() if r.is_valid else np.zeros(0, np.int64) for r in runs]
        n_words, n_removed, kept = [], [], []
        for piece in pieces(texts):
            words = FlatWords(texts[piece])
            gone = _covered(words, runs[piece], window)
            left = np.concatenate([[0], np.cumsum(~gone)])[words.first]
            rest = b"\n".join(texts[piece])
            spans = zip(words.starts[~gone].tolist(), words.ends[~gone].tolist())
            pieces_kept = [rest[s:e] for s, e in spans]
            n_words += np.diff(words.first).tolist()
            n_removed += (np.diff(words.first) - np.diff(left)).tolist()
            kept += [b" ".join(pieces_kept[a:b]).decode() for a, b in zip(left[:-1], left[1:])]
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                          ["n_words", "n_removed", "kept_text"])

    return remove.asNondeterministic()


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """(id, n_words, n_removed, kept_text) for every row of ``docs``.

    A word goes if it lies in a run of ``window`` words that also occurs in a row
    with a smaller id, as judged on the input; the other words are kept, joined by
    one space.  Null and empty texts have no words.  Rows without an id are neither
    changed nor compared.  Ids are expected to be unique: rows that share one don't
    count as earlier than each other, and where their texts differ, the places found
    in either apply to both.  Other columns are not read.
    """
    if not 1 <= anchor_words <= window <= 64:
        raise ValueError("anchor_words must not exceed window, and window not 64")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    found = (shared_windows(rows.where("id is not null"), window, anchor_words)
             .groupBy("id").agg(F.collect_list("run").alias("runs")))
    judged = rows.join(found, "id", "left").withColumn("result", _remover(window)("text", "runs"))
    return judged.select(F.col("id").alias(id_column), "result.*")
