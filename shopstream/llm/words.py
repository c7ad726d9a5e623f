"""Words of many texts at once, as flat numpy arrays.

Texts are UTF-8 bytes.  A word is a run of bytes outside a set of separator
bytes, ASCII blanks by default.  Word hashes are taken from prefix sums over the
bytes, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

PIECE_BYTES = 2 << 20

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_OFFSETS = np.random.default_rng(12).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def pieces(texts: list[bytes], limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Consecutive slices of at most ``limit`` bytes, or of one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out, out=out)


_BLOCK_POWERS = {base: _powers(base, PIECE_BYTES + 1) for base in (_FACTOR, _INVERSE)}


class FlatWords:
    """Where the words of a list of texts lie in their joined bytes.

    ``text`` holds each word's text number, ``first`` the number of the first
    word of each text and, at the end, the number of all words.
    """

    def __init__(self, texts: list[bytes], separators: np.ndarray = BLANKS):
        self.buffer = np.frombuffer(b"\n".join(texts), np.uint8)
        inside = np.zeros(len(self.buffer) + 2, bool)
        inside[1:-1] = ~separators[self.buffer]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.starts, begins)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, longest: int | None = None, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(out):
            base = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, base + PIECE_BYTES, "right")))
            block = self.buffer[base:self.ends[j - 1]]
            up, down = (_BLOCK_POWERS[b] if len(block) <= PIECE_BYTES else _powers(b, len(block) + 1)
                        for b in (_FACTOR, _INVERSE))
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(values[block] * up[:len(block)], out=sums[1:])
            out[i:j] = (sums[ends[i:j] - base] - sums[self.starts[i:j] - base]) * down[self.starts[i:j] - base]
            i = j
        return mix(out)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words, by its first word."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out += hashes[k:k + size] * _OFFSETS[k]
    return mix(out)


def as_bytes(column) -> list[bytes]:
    """The values of an Arrow binary column; null counts as an empty text."""
    return [value or b"" for value in column.to_pylist()]
