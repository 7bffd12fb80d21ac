"""Whole-column text work with numpy: the bytes of many texts as one array, their words, lines and fingerprints.

A batch of texts is cut into chunks of whole texts of about ``CHUNK_BYTES``, so
the memory of a task is bounded by the chunk or by its longest single text
(about 60 bytes of arrays per byte of text). A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 1 << 12

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse up to the longest chunk seen so far."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


class Fingerprints:
    """64-bit fingerprints of any byte ranges of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Of each range of ``length`` bytes, by start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


@dataclass
class Chunk:
    """Consecutive texts of a column: text i is ``data[bounds[i]:bounds[i + 1]]``; ``first`` is the row of text 0."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words (runs of bytes that are no white space), and the index of each text's first."""
        n, inside = len(self.data), ~SPACE[self.data]
        edge = np.zeros(n + 1, bool)
        edge[self.bounds] = True
        before, after = np.ones(n, bool), np.ones(n, bool)
        before[1:] = ~inside[:-1]
        after[:-1] = ~inside[1:]
        starts = np.flatnonzero(inside & (before | edge[:-1]))
        ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the lines between newlines, and the index of each text's first line."""
        breaks = np.flatnonzero(self.data == 10)
        text = np.searchsorted(self.bounds, breaks, "right") - 1
        first = np.searchsorted(breaks, self.bounds) + np.arange(len(self.bounds))
        starts = np.empty(len(breaks) + len(self), np.int64)
        ends = np.empty_like(starts)
        after = np.arange(len(breaks)) + text + 1
        starts[first[:-1]], starts[after] = self.bounds[:-1], breaks + 1
        ends[first[1:] - 1], ends[after - 1] = self.bounds[1:], breaks
        return starts, ends, first


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string or binary column into chunks of whole texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, "right")) - 1)
        last = min(last, first + CHUNK_TEXTS)
        yield Chunk(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def owners(first: np.ndarray) -> np.ndarray:
    """The text of each word or line, from the index of each text's first."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def keyed(group: np.ndarray, prints: np.ndarray, groups: int) -> np.ndarray:
    """Group and fingerprint as one sortable word: the group in the top bits, the fingerprint in the rest."""
    bits = max(1, int(groups).bit_length())
    return (group.astype(np.uint64) << np.uint64(64 - bits)) | (prints >> np.uint64(bits))


def windows_of(prints: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of each run of ``width`` consecutive words, from the fingerprints of the words."""
    n = max(0, len(prints) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + prints[k:k + n]
    return mix(total)


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose values are consecutive ranges of the bytes of ``data``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1,
                                            [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
                                             pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())
