"""Words of an Arrow text column as flat arrays, hashed without a Python loop.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All hashes are 64 bits wide and depend on nothing
but the text, so every task and every run gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WINDOW_BASE = 0xD1342543DE82EF95
WINDOW_INVERSE = pow(WINDOW_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each run of bytes."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * powers(BASE_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))


def row_slices(texts: pa.Array, max_bytes: int = 3 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows of at most `max_bytes` of text (a longer text comes alone),
    with the index of their first row; nulls become empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
        yield at, texts.slice(at, stop - at)
        at = stop


class Words:
    """The words of a run of texts: `data` holds the bytes, `start` and `end`
    the place of each word in it, `doc` its row, `first` the index of each
    row's first word (one entry more than rows)."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        n = len(texts)
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
        raw = texts.buffers()[2]
        self.data = (np.frombuffer(raw, dtype=np.uint8)[ends[0]:ends[-1]] if raw is not None
                     else np.zeros(0, dtype=np.uint8))
        if lower:
            table = np.arange(256, dtype=np.uint8)
            table[65:91] += 32
            self.data = table[self.data]
        self.text_ends = ends - ends[0]
        space = np.zeros(256, dtype=bool)
        space[[9, 10, 11, 12, 13, 32]] = True
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~space[self.data]
        cut = np.zeros(len(self.data) + 1, dtype=bool)
        cut[self.text_ends] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.first = np.searchsorted(self.start, self.text_ends)
        self.doc = np.repeat(np.arange(n), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and rolling (Rabin-Karp) hash, of every run
        of `size` words that lies in one text."""
        hashes = self.hashes() if hashes is None else hashes
        if len(hashes) < size:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        total = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * powers(WINDOW_BASE, len(hashes)), out=total[1:])
        at = np.flatnonzero(self.doc[size - 1:] == self.doc[:len(self.doc) - size + 1])
        return at, mix((total[at + size] - total[at]) * powers(WINDOW_INVERSE, len(hashes))[at])
