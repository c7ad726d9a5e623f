"""Secrets in text: known shapes, and strings that are new to their surroundings.

Known shapes are assignments to a sensitive name, access keys and long hex strings.
Beyond these, every longer string with a sensitive word anywhere in the text before
it is a candidate, so that keys of many lines are found whole, unless it reads as words
and numbers, as addresses, dates and names do.  It is compressed by zstandard with a
dictionary of identifiers that are common in the corpus and the text around it, without
other copies of the candidate; the bytes this takes beyond an empty frame are the
candidate's own information.  An identifier costs few bytes there, a random key nearly
all of its length.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

# A sensitive name and its value, which is a secret from 12 characters on.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
MIN_ASSIGNED = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_STRING = re.compile(r"[0-9a-f]{16,}")

# Whole words, also as parts of names like clientSecret or AUTH_TOKENS, but not "author" or "secretary".
SENSITIVE_WORD = re.compile(r"(?:(?i:passphrase|passw(?:or)?d|pwd|secret|token|api.?key|private.?key|credential|bearer|authorization)"
                            r"|(?<![A-Za-z])(?i:auth))[sS]?(?![a-z])", re.ASCII)
LONG_STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")  # "=" only pads; elsewhere it parts a name from its value
IDENTIFIERS = (b"password secret token api_key apikey private_key access_key client_secret authorization bearer "
               b"credential username configuration environment example placeholder default public static return "
               b"function request response connection database application development production "
               b"ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 ")
CONTEXT_CHARACTERS = 1000
LEARNT_IDENTIFIERS = 2000

# Words as they are written in names: single or joined capitalised words, capitals alone, short numbers.
WORDS = re.compile(r"(?:[A-Z]?[a-z]{2,})+|[A-Z]{2,}|[a-z]|[0-9]{1,4}")
UNREADABLE = re.compile(r"[bcdfghjklmnpqrstvwxz]{5}|^[^aeiouy]{4,}$", re.IGNORECASE)
MIN_READABLE = 0.8
MIN_NOVELTY = 0.7  # own bytes for each character


def reads_as_words(candidate: str) -> bool:
    """Whether nearly all of a string are words and short numbers, parted by signs."""
    parts = re.split("[/+_=-]+", candidate)
    plain = sum(len(p) for p in parts if WORDS.fullmatch(p) and (p.isdigit() or not UNREADABLE.search(p)))
    return plain >= MIN_READABLE * sum(map(len, parts))


def common_identifiers(docs: DataFrame, text_column: str = "text") -> bytes:
    """Names that more than two texts of the whole corpus hold, the most common last.

    They prime the compression.  At most ``LEARNT_IDENTIFIERS`` are taken, and only such as
    read as words, so a key with many copies doesn't become one of them.
    """
    names = F.array_distinct(F.regexp_extract_all(text_column, F.lit(r"\b[A-Za-z][A-Za-z0-9_]{7,40}\b"), F.lit(0)))
    counted = (docs.select(F.explode(names).alias("name")).groupBy("name").count().where("count > 2")
               .orderBy(F.desc("count"), "name").limit(LEARNT_IDENTIFIERS).collect())
    return " ".join(row["name"] for row in reversed(counted) if reads_as_words(row["name"])).encode() + b" " + IDENTIFIERS


def marginal_bytes(candidate: str, before: str, after: str, identifiers: bytes = IDENTIFIERS) -> int:
    """The bytes that ``candidate`` adds to its surroundings when compressed."""
    known = identifiers + before.encode() + b" " + after.encode()
    dictionary = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False, write_dict_id=False)
    return len(packer.compress(candidate.encode())) - len(packer.compress(b""))


def surroundings(text: str, start: int, end: int) -> tuple[str, str]:
    """The text before and after a candidate, with blanks in place of its other copies, also those cut at the edge."""
    candidate, reach = text[start:end], CONTEXT_CHARACTERS + end - start
    blank = " " * len(candidate)
    before = text[max(0, start - reach):start].replace(candidate, blank)
    return before[-CONTEXT_CHARACTERS:], text[end:end + reach].replace(candidate, blank)[:CONTEXT_CHARACTERS]


def find_secrets(text: str, identifiers: bytes = IDENTIFIERS) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, in code points, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_STRING.finditer(text)]
    known = []  # apart from each other, in order
    for start, _, end in sorted(found):
        if known and start < known[-1][1]:
            known[-1] = known[-1][0], max(end, known[-1][1])
        else:
            known.append((start, end))
    word = SENSITIVE_WORD.search(text)
    for m in LONG_STRING.finditer(text) if word else ():
        start, end = m.span()
        last = bisect_left(known, (end,)) - 1
        if start >= word.end() and (last < 0 or known[last][1] <= start) and not reads_as_words(m[0]):
            if marginal_bytes(m[0], *surroundings(text, start, end), identifiers) >= MIN_NOVELTY * len(m[0]):
                found.append((start, 3, end))
    return sorted(found)


def secret_spans(text: Column, identifiers: bytes = IDENTIFIERS) -> Column:
    """The secrets of a text column; none for a null text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t or "", identifiers)]
                         for t in texts.to_pylist()], kind)

    return scan.asNondeterministic()(text)


def mask_secrets(text: Column, mask: str = "[secret]", identifiers: bytes = IDENTIFIERS) -> Column:
    """``text`` with each secret, and those that overlap it, replaced by ``mask``; null stays null."""

    def masked(text: str) -> str:
        parts, at = [], 0
        for start, _, end in find_secrets(text, identifiers):
            if start >= at:
                parts += text[at:start], mask
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else masked(t) for t in texts.to_pylist()], pa.string())

    return replace.asNondeterministic()(text)


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) for every row of ``docs``, spans by start and kind.

    A null text counts as empty.  Repeated rows and rows without an id are scanned
    like others, an empty table gives an empty result, and other columns are not read.
    """
    identifiers = common_identifiers(docs, text_column)
    return docs.select(F.col(id_column), secret_spans(F.col(text_column), identifiers).alias("spans"))
