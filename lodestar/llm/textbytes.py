"""Vectorised hashing of UTF-8 text inside Arrow batches.

The texts of a batch lie in one byte buffer.  A prefix sum of keyed bytes over that
buffer gives the hash of any slice in constant time, so words, sentences and
fixed-length strings are hashed with a few numpy passes instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_KEYS = np.random.Generator(np.random.PCG64(2026)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
# Texts are hashed in pieces of about this many bytes; one longer text makes a piece of its own.
PIECE_BYTES = 2_000_000


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``limit`` bytes; null counts as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(values):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(values))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SliceHasher:
    """Hashes of arbitrary slices of one byte array; equal bytes give equal hashes wherever they lie."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        powers, self.inverse = self._tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_KEYS[data] * powers[:len(data)], out=self.sums[1:])

    @classmethod
    def _tables(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._powers) < size:
            steps = np.full(size, BASE)
            back = np.full(size, BASE_INVERSE)
            steps[0] = back[0] = 1
            tables = np.cumprod(steps), np.cumprod(back)
            if size > 4 * PIECE_BYTES:
                return tables
            cls._powers, cls._inverses = tables
        return cls._powers, cls._inverses

    def weights(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Keyed sum of the bytes of ``data[start:end]`` for each pair of positions."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair of positions."""
        return mix(self.weights(start, end) + (end - start).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hash of every ``length``-byte string of the data, by its first position."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n] + np.uint64(length))


def hash_runs(data: np.ndarray, *runs: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Hashes as ``SliceHasher.slices`` gives them, for (starts, ends) of ascending slices that do not overlap.

    The data is read in pieces, so a very long text needs little more memory than its slices.
    """
    sums = [np.zeros(len(start), np.uint64) for start, _ in runs]
    for first in range(0, len(data), PIECE_BYTES):
        hasher = SliceHasher(data[first:first + PIECE_BYTES])
        last = min(first + PIECE_BYTES, len(data))
        for total, (start, end) in zip(sums, runs):
            i, j = np.searchsorted(end, first, "right"), np.searchsorted(start, last, "left")
            if i < j:
                part = hasher.weights(np.maximum(start[i:j], first) - first, np.minimum(end[i:j], last) - first)
                if start[i] < first:
                    # The slice began in an earlier piece.
                    part[:1] *= np.uint64(pow(int(BASE), int(first - start[i]), 1 << 64))
                total[i:j] += part
    return [mix(total + (end - start).astype(np.uint64)) for total, (start, end) in zip(sums, runs)]


WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of non-white-space bytes; runs never cross row borders."""
    ink = ~WHITE[data]
    first, last = ink.copy(), ink.copy()
    first[1:] &= ~ink[:-1]
    last[:-1] &= ~ink[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    first[borders] = ink[borders]
    last[borders - 1] = ink[borders - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1
