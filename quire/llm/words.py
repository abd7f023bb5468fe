"""Words and hashes of word windows for whole Arrow columns of text.

A word is a maximal run of characters other than the space and the control
characters 9 to 13. All work is done on the column's UTF-8 bytes with numpy,
so a batch costs a few passes over its bytes, not a Python step per word.

Hashes are polynomials modulo 2**64 over prefix sums: the hash of any range is
the difference of two prefix sums, moved to position 0 by the inverse power,
then scrambled so that every bit depends on the whole range.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of ``base`` and of its inverse modulo 2**64."""
    tables = _powers.get(base)
    if tables is None or len(tables[0]) <= n:
        size = max(n + 1, 1 << 16)
        both = []
        for value in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, value, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        tables = (both[0], both[1])
        if size <= 1 << 22:
            _powers[base] = tables
    return tables


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class RangeHasher:
    """Hashes of any ranges of a sequence of numbers, each in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        self.power, self.inverse = _power_tables(base, len(values))
        self.prefix = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.power[: len(values)], dtype=np.uint64, out=self.prefix[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        moved = (self.prefix[end] - self.prefix[start]) * self.inverse[start]
        return scramble(moved + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of a text column: byte ranges in ``data``, and for text i its words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return RangeHasher(self.data.astype(np.uint64) + np.uint64(1))(self.start, self.end)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, offset of each text and the end); null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if buffers[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(buffers[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def ranges(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of bytes marked ``inside`` that stay within one text."""
    edges = offsets[:-1][np.diff(offsets) > 0]  # first byte of each non-empty text
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    return ranges(data, offsets, (data != 32) & ((data < 9) | (data > 13)))


def summed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]`` in double precision."""
    total = np.zeros(len(first) - 1)
    filled = np.diff(first) > 0
    if filled.any():
        total[filled] = np.add.reduceat(values, first[:-1][filled], dtype=np.float64)
    return total
