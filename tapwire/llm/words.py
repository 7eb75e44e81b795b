"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a longest run of bytes other than space and 0x09-0x0D. Those bytes
never occur inside a multi-byte UTF-8 character, so words are cut on the raw
bytes of a column, without making one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUES_LOWER = _BYTE_VALUES.copy()
_BYTE_VALUES_LOWER[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; kept for the next call."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TextSlice:
    """The bytes of some consecutive texts, with their words and hashes of any byte range."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool):
        self.data, self.offsets, self.lower = data, offsets, lower
        self.n_rows = len(offsets) - 1
        self.is_word = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.ones(len(data), bool)
        before[1:] = ~self.is_word[:-1]
        after = np.ones(len(data), bool)
        after[:-1] = ~self.is_word[1:]
        self.starts = np.flatnonzero(self.is_word & (before | edge[:-1]))
        self.ends = np.flatnonzero(self.is_word & (after | edge[1:])) + 1
        self.word_rows = self.rows_of(self.starts)
        self.n_words = np.bincount(self.word_rows, minlength=self.n_rows)
        self._sums: np.ndarray | None = None

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[self.offsets])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes (case-folded if ``lower``) hash alike wherever they stand."""
        if self._sums is None:
            values = (_BYTE_VALUES_LOWER if self.lower else _BYTE_VALUES)[self.data]
            self._sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(values * _power("up", _BASE, len(values)), out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _power("down", _BASE_INVERSE, len(self._sums))[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)


def runs(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words of one text, and the index of each run's first word."""
    if len(hashes) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(hashes) - length + 1
    first = np.flatnonzero(rows[:n] == rows[length - 1 :])
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total[first] + np.uint64(length)), first


def text_slices(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, TextSlice]]:
    """Cut a text column into slices of about a megabyte, each with the index of its first text.

    Every text is whole in one slice, however long; nulls count as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        start = offsets[first]
        yield first, TextSlice(data[start : offsets[last]], offsets[first : last + 1] - start, lower)
        first = last
