"""Which tokens of two tokenizers stand for the same text, counted over a whole corpus.

Both tokenizers cut a text into tokens; where tokens of both end at one byte, the text is
cut into groups, and every token of one that shares a group with a token of the other is
linked to it.  The corpus index is inverted: for each linked pair of ids and each block of
documents it has compressed bitmaps (64-bit words without the zero ones), one plane for
each binary digit of a document's number of links.  The planes merged by OR show the
documents that hold the pair, and counting their bits over all blocks gives the pair's
score.  The scores then go back through the same postings to the documents.

Neither tokenizer joins text across a single blank between words, so texts are cut there,
and each different string is encoded and aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shopstream.llm.storage import stored

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Strings parted by exactly one blank; other blanks stay inside them.
STRINGS = re.compile(r"(?:^\s+)?\S+(?:(?! \S)\s+\S*)*")
BLOCK_BYTES, BLOCK_TEXTS = 8 << 20, 1 << 13
REMEMBERED = 1 << 19
PORTION = 1 << 16
ID_BITS = 20
ENTRY = np.dtype([("word", "u1"), ("plane", "u1"), ("bits", "<u8")])  # 64 documents of one plane
INDEX = ("block long, place int, id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "a int, b int, n_docs int, planes binary")


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


class Aligner:
    """Encodes and aligns strings, each given a number that stays valid until ``forget``."""

    def __init__(self, first: str, second: bytes):
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        values = byte_characters()
        self.first_bytes = {i: bytes(map(values.get, t)) if set(t) <= values.keys() else t.encode()
                            for t, i in self.first.get_vocab(with_added_tokens=True).items()}
        self.second_bytes = {i: _piece_bytes(self.second, i) for i in range(self.second.get_piece_size())}
        if any(b" " in p.lstrip(b" ") for p in self.second_bytes.values()):
            raise ValueError("the piece vocabulary has pieces that reach across blanks")
        self.first_sizes, self.second_sizes = (np.array([len(known.get(i, b"")) for i in range(max(known) + 1)])
                                               for known in (self.first_bytes, self.second_bytes))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []  # None where a string's bytes don't come back
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of each kind, groups, links
        self.starts = np.zeros(1, np.int64)  # of each string's pairs
        self.pairs, self.weights = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def numbers(self, strings: list[str]) -> np.ndarray:
        new = dict.fromkeys(s for s in strings if s not in self.known)
        alone = [s for s in new if s[0].isspace() or s[-1].isspace()]  # a blank beside them would join theirs
        parts, size = [[s] for s in alone] + [[]], 0
        for string in new.keys() - set(alone):
            if size > PORTION:
                parts.append([])
                size = 0
            parts[-1].append(string)
            size += len(string) + 1
        for part in filter(None, parts):
            self._learn(part)
        return np.fromiter(map(self.known.__getitem__, strings), np.int64, len(strings))

    def _encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """The tokens of a blank and ``text``; None unless both stand for just these bytes."""
        a, b = self.first.encode(" " + text, add_special_tokens=False).ids, self.second.encode(text)
        raw = b" " + text.encode()
        same = b"".join(map(self.first_bytes.get, a)) == raw == b"".join(map(self.second_bytes.get, b))
        return (a, b) if same else None

    def _learn(self, strings: list[str]) -> None:
        whole = self._encode(" ".join(strings))
        each = [whole] if whole else [self._encode(s) for s in strings]
        valid = np.array([e is not None for e in each]) if not whole else np.ones(len(strings), bool)
        a, b = (np.array(list(chain.from_iterable(e[k] for e in each if e)), np.int64) for k in (0, 1))
        ends_a, ends_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        string_ends = np.cumsum([len(s.encode()) + 1 if v else 0 for s, v in zip(strings, valid)])
        owner = np.searchsorted(string_ends, ends)  # of each group
        n_a, n_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        tally = lambda values: np.bincount(owner, values, len(strings)).astype(np.int64)
        self.sizes = np.concatenate([self.sizes, np.stack([tally(n_a), tally(n_b), tally(np.ones(len(ends))), tally(n_a * n_b)], 1)])

        spelled = self._spelled(a, b, group_a, group_b, n_a, n_b)
        cuts = np.cumsum([0, *np.bincount(owner, n_a + n_b, len(strings))]).astype(np.int64).tolist()
        self.groups += ["".join(spelled[i:j])[:-1] if v else None for i, j, v in zip(cuts, cuts[1:], valid.tolist())]

        pair_owner, pairs, weights = self._pairs(a, b, group_a, group_b, owner)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.bincount(pair_owner, minlength=len(strings)))])
        self.pairs, self.weights = np.concatenate([self.pairs, pairs]), np.concatenate([self.weights, weights])
        self.known.update(zip(strings, range(len(self.known), len(self.known) + len(strings))))

    @staticmethod
    def _spelled(a, b, group_a, group_b, n_a, n_b) -> list[str]:
        """Tokens in order with what follows each: ``a1,a2|b1;``."""
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        at = np.concatenate([np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a], np.arange(len(b)) + np.cumsum(n_a)[group_b]])
        words = [f"{i}{'|' if last else ','}" for i, last in zip(a.tolist(), last_a.tolist())]
        words += [f"{i}{';' if last else ','}" for i, last in zip(b.tolist(), last_b.tolist())]
        return [words[k] for k in np.argsort(at).tolist()]

    @staticmethod
    def _pairs(a, b, group_a, group_b, owner) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(string, pair, links) of each pair of ids that a string links, by string."""
        (at_a, times_a), (at_b, times_b) = (np.unique(g << ID_BITS | t, return_counts=True) for g, t in ((group_a, a), (group_b, b)))
        n_b = np.bincount(at_b >> ID_BITS, minlength=len(owner))
        reps = n_b[at_a >> ID_BITS]
        left = np.repeat(np.arange(len(at_a)), reps)
        right = (np.cumsum(n_b) - n_b)[at_a[left] >> ID_BITS] + np.arange(len(left)) - np.repeat(np.cumsum(reps) - reps, reps)
        low = (1 << ID_BITS) - 1
        pair, string = (at_a[left] & low) << ID_BITS | (at_b[right] & low), owner[at_a[left] >> ID_BITS]
        order = np.lexsort((pair, string))
        pair, string, links = pair[order], string[order], (times_a[left] * times_b[right])[order]
        heads = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(string, prepend=-1) != 0))
        return string[heads], pair[heads], np.add.reduceat(links, heads) if len(heads) else links


def _run_heads(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=values[:1] - 1))


def document_counts(pair: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """How many documents each pair has, from its planes merged by OR; ``pair`` is sorted."""
    at = pair << 8 | entries["word"]
    order = np.argsort(at, kind="stable")
    heads = _run_heads(at[order])
    merged = np.bitwise_or.reduceat(entries["bits"][order], heads)
    owner = at[order][heads] >> 8
    return np.add.reduceat(np.bitwise_count(merged).astype(np.int64), _run_heads(owner))


def postings(pair: np.ndarray, doc: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pair, entries) of the planes of all pairs, by pair; the input is sorted by pair and document."""
    pairs, found, plane = [], [], 0
    while len(links):
        held = (links & 1).astype(bool)
        if held.any():
            own, docs = pair[held], doc[held]
            heads = _run_heads(own << 8 | docs >> 6)
            entries = np.zeros(len(heads), ENTRY)
            entries["word"], entries["plane"] = docs[heads] >> 6, plane
            entries["bits"] = np.bitwise_or.reduceat(np.uint64(1) << (docs & 63).astype(np.uint64), heads)
            pairs.append(own[heads])
            found.append(entries)
        links, plane = links >> 1, plane + 1
        more = links > 0
        pair, doc, links = pair[more], doc[more], links[more]
    pairs, found = np.concatenate(pairs), np.concatenate(found)
    order = np.argsort(pairs, kind="stable")
    return pairs[order], found[order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of up to ``BLOCK_TEXTS`` rows and some ``BLOCK_BYTES``, or of one longer text."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch["id"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            if texts and (size + len(text) > BLOCK_BYTES or len(texts) == BLOCK_TEXTS):
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(i)
            texts.append(text)
            size += len(text)
    if texts:
        yield ids, texts


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> Aligner:
    return Aligner(first, second)


def _align_block(aligner: Aligner, texts: list[str]):
    """Each text's sizes and digest, and the sorted (pair, text, links) of the block."""
    if len(aligner.known) > REMEMBERED:
        aligner.forget()
    strings = [STRINGS.findall(t) or ([t] if t else []) for t in texts]
    numbers = aligner.numbers(list(chain.from_iterable(strings)))
    edges = np.cumsum([0, *map(len, strings)])
    sizes, digests, kept = np.zeros((len(texts), 4), np.int64), [], np.zeros(len(numbers), bool)
    for k, (begin, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        groups = [aligner.groups[i] for i in numbers[begin:end].tolist()]
        valid = bool(groups) and None not in groups
        digests.append(sha256(";".join(groups).encode()).hexdigest() if valid else "")
        if valid:
            sizes[k] = aligner.sizes[numbers[begin:end]].sum(0)
            kept[begin:end] = True
    text = np.repeat(np.arange(len(texts)), np.diff(edges))[kept]
    at, times = np.unique(numbers[kept] << 13 | text, return_counts=True)
    string, text = at >> 13, at & (BLOCK_TEXTS - 1)
    n = aligner.starts[string + 1] - aligner.starts[string]
    which = np.repeat(np.arange(len(at)), n)
    pair_at = aligner.starts[string][which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
    key = aligner.pairs[pair_at] << 13 | text[which]
    order = np.argsort(key)
    key, links = key[order], (aligner.weights[pair_at] * times[which])[order]
    heads = _run_heads(key)
    return sizes, digests, key[heads] >> 13, key[heads] & (BLOCK_TEXTS - 1), np.add.reduceat(links, heads) if len(heads) else links


def _indexer(first: str, second: bytes, schema: pa.Schema):
    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(first, second), TaskContext.get().partitionId() << 32
        for ids, texts in _blocks(batches):
            sizes, digests, pair, text, links = _align_block(aligner, texts)
            yield rows(block=np.full(len(ids), block), place=np.arange(len(ids)), id=ids, n_a=sizes[:, 0], n_b=sizes[:, 1],
                       n_groups=sizes[:, 2], n_links=sizes[:, 3], groups_sha256=digests)
            if len(pair):
                pair, entries = postings(pair, text, links)
                heads = _run_heads(pair)
                offsets = (np.append(heads, len(pair)) * ENTRY.itemsize).astype(np.int32)
                planes = pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())])
                yield rows(block=np.full(len(heads), block), a=pair[heads] >> ID_BITS, b=pair[heads] & ((1 << ID_BITS) - 1),
                           n_docs=document_counts(pair, entries), planes=planes)
            block += 1

    return index


def returned_scores(postings: pa.Table) -> pa.Table:
    """(block, place, n_best, count_sum) of a block's documents from (block, n, best, planes) of its pairs."""
    planes = postings["planes"].combine_chunks()
    entries = np.frombuffer(b"".join(planes.to_pylist()), ENTRY)
    owner = np.repeat(np.arange(len(planes)), np.array([len(p.as_buffer()) for p in planes]) // ENTRY.itemsize)
    n, best = postings["n"].to_numpy()[owner], postings["best"].to_numpy().astype(np.int64)[owner]
    count_sum, n_best = np.zeros(BLOCK_TEXTS, np.int64), np.zeros(BLOCK_TEXTS, np.int64)
    for k in range(0, len(entries), PORTION):
        part = entries[k:k + PORTION]
        which, bit = np.nonzero(np.unpackbits(np.ascontiguousarray(part["bits"]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        place, links = part["word"][which].astype(np.int64) << 6 | bit, np.int64(1) << part["plane"][which].astype(np.int64)
        np.add.at(count_sum, place, links * n[k + which])
        np.add.at(n_best, place, links * best[k + which])
    places = np.flatnonzero(count_sum)
    return pa.table({"block": pa.array(np.full(len(places), postings["block"][0].as_py()), pa.int64()),
                     "place": pa.array(places, pa.int32()), "n_best": n_best[places], "count_sum": count_sum[places]})


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, n, best): in how many documents the ids are linked, and whether no other b has more with this a."""
    counted = index.groupBy("a", "b").agg(F.sum("n_docs").alias("n"))
    return counted.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))  # at most one row for each b


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    ``first`` names the file of a byte-level BPE tokenizer, ``second`` that of a
    sentencepiece model; by default they lie in the folder ``TOKENIZER_DIR``.  A text is
    encoded with a blank before it.  ``n_best`` counts the links to the id that the first
    one is most often linked to, ties included, and ``count_sum`` adds up the documents
    of each link's pair.  The digest is that of the groups, written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those that either tokenizer doesn't give back byte for
    byte, have no tokens: zeros and an empty digest.  Repeated rows count as documents of
    their own, as do rows without an id; other columns are not read.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(first or os.path.join(folder, FIRST_FILE), encoding="utf-8") as file:
        first_model = file.read()
    with open(second or os.path.join(folder, SECOND_FILE), "rb") as file:
        second_model = file.read()
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = own.schema["id"].dataType
    fields = INDEX.format(id=id_type.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(fields))
    index = stored(own.mapInArrow(_indexer(first_model, second_model, schema), fields), "token-pairs")
    pairs = index.where("a is not null").select("a", "b", "block", "n_docs", "planes")
    scores = (pairs.join(pair_counts(pairs), ["a", "b"]).select("block", "n", "best", "planes")
              .groupBy("block").applyInArrow(returned_scores, "block long, place int, n_best long, count_sum long"))
    texts = index.where("place is not null").drop("a", "b", "n_docs", "planes")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return texts.join(scores, ["block", "place"], "left").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
