"""Texts of Arrow columns as NumPy arrays, and 64-bit hashes of stretches of an array.

A stretch of *units* (bytes, or one hash per word) is named by a polynomial hash
modulo 2^64 with a final mix.  Hashes of any stretch follow from prefix sums, so
naming every window of a text takes a few array operations.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a string column, joined, and their offsets (one more than rows).

    A null text has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all bits; a new array."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(1 << bits, BASE, np.uint64), np.full(1 << bits, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Stretches:
    """Hashes of stretches of one array of 64-bit units."""

    def __init__(self, units: np.ndarray):
        self.up, self.down = _powers(max(12, int(len(units)).bit_length()))
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self.up[:len(units)], dtype=np.uint64, out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of this length, by its start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])

    def at(self, start: np.ndarray, length) -> np.ndarray:
        """The hash of the stretch at each start, of one length or a length each."""
        salt = np.asarray(length).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mixed((self.sums[start + length] - self.sums[start]) * self.down[start] + salt)


BYTE_UNITS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_units(data: np.ndarray, at: np.ndarray, step: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of the joined texts, and each text's offset among the words.

    Words are runs of bytes other than ASCII white space; none crosses a text's end.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + step, "right")))
        piece = Stretches(BYTE_UNITS[data[start[i]:end[j - 1]]])
        words[i:j] = piece.at(start[i:j] - start[i], end[i:j] - start[i:j])
        i = j
    return words, np.searchsorted(start, at)
