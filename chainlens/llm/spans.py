"""Vectorized word handling over Arrow string columns.

Texts stay in their UTF-8 buffers. A word is a maximal run of bytes that a
256-entry table marks; since every table marks all bytes from 0x80 up or
none that break a character, byte runs equal character runs. Words and runs
of words get 64-bit hashes, so equality of runs costs one integer each."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
CHUNK_BYTES = 1 << 20  # text handled at once; bounds a worker's memory
# Words are polynomials of their bytes, taken modulo a prime at two bases. Modulo
# a power of two some long words would be equal whatever the base.
_PRIME = (1 << 31) - 1
_BASES = (1640531527, 1013904223)
_PIECE = 1 << 16


def byte_table(excluded: list[tuple[int, int]]) -> np.ndarray:
    """True for bytes of words: all but the inclusive ranges given."""
    table = np.ones(256, bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


#: Words between ASCII white space.
SPACED = byte_table([(0x20, 0x20), (0x09, 0x0D)])
#: ASCII letters and digits and every character beyond ASCII.
ALNUM = byte_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finalizer of MurmurHash3)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


def _fold(x: np.ndarray) -> np.ndarray:
    """A smaller number that equals ``x`` modulo the prime, as 2**31 leaves 1."""
    return (x & U64(_PRIME)) + (x >> U64(31))


def _reduce(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime."""
    x = _fold(_fold(x))
    return np.minimum(x, x - U64(_PRIME))  # below the prime the difference wraps around


_powers: list[np.ndarray] = [np.ones(1, np.uint32)] * 4


def _power_tables(n: int) -> list[np.ndarray]:
    """The first ``n`` powers, or more, of each base and its inverse."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in _BASES:
            for x in (base, pow(base, -1, _PRIME)):
                table = np.ones(1, U64)
                while len(table) < n:
                    table = np.concatenate([table, _reduce(table * U64(pow(x, len(table), _PRIME)))])
                tables.append(table.astype(np.uint32))
        _powers = tables
    return _powers


def _prefix_sums(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Sums of bytes times powers before each position, up to multiples
    of the prime. Taken in pieces, so that wide numbers exist for one piece only."""
    sums = np.zeros(len(data) + 1, np.uint32)
    for a in range(0, len(data), _PIECE):
        part = data[a : a + _PIECE]
        terms = (part.astype(U64) + U64(1)) * powers[a : a + len(part)]
        terms[0] += U64(sums[a])
        np.cumsum(terms, out=terms)
        sums[a + 1 : a + 1 + len(part)] = _fold(terms)
    return sums


@dataclass
class Texts:
    """Some texts and their words. ``bounds[i]:bounds[i+1]`` are the bytes of
    text i in ``data``, ``first[i]:first[i+1]`` its words; word w spans the
    bytes ``start[w]:end[w]``."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    _sums: list[np.ndarray] | None = field(default=None, repr=False)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self)), self.counts())

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of byte ranges, the words by default."""
        start, end = (self.start, self.end) if start is None else (start, end)
        powers = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = [_prefix_sums(self.data, up) for up in powers[::2]]
        low, high = (
            _reduce(_fold(sums[end].astype(U64) + U64(3 * _PRIME) - sums[start]) * down[start]) for sums, down in zip(self._sums, powers[1::2]))
        return mix(low | high << U64(32))

    def word_bytes(self, word: int) -> bytes:
        return self.data[self.start[word] : self.end[word]].tobytes()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its texts; null is empty."""
    column = column.cast(pa.large_string())
    n = len(column)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    low, high = int(bounds[0]), int(bounds[-1])
    return np.frombuffer(data, np.uint8, high - low, low) if high > low else np.zeros(0, np.uint8), bounds - low


def split_words(column: pa.Array, table: np.ndarray, lower: bool = False) -> Texts:
    """The words of a string column; null is a text without words."""
    bytes_, bounds = utf8(column)
    if lower:
        bytes_ = _LOWER[bytes_]
    inside = table[bytes_]
    edge = bounds[:-1][bounds[1:] > bounds[:-1]]  # where texts begin; no word spans two
    before = np.zeros(len(bytes_), bool)
    before[1:] = inside[:-1]
    before[edge] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(bytes_), bool)
    after[:-1] = inside[1:]
    after[edge[1:] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Texts(bytes_, bounds, start, end, np.searchsorted(start, bounds))


def runs(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``length`` words of one text, and where each
    starts. Runs are hashed by doubling, so the cost grows with log(length)."""
    total = len(words) - length + 1
    if total <= 0:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    part, size, out, done = words, 1, None, 0
    while True:
        if length & size:
            piece = part[done : done + total]
            out = piece.copy() if out is None else mix(out * U64(0xD6E8FEB86659FD93) + piece)
            done += size
        if done == length:
            break
        part = mix(part[:-size] * U64(0xA0761D6478BD642F) + part[size:])
        size *= 2
    left = np.repeat(first[1:], np.diff(first))[:total] - np.arange(total)  # words from here to the text's end
    at = np.flatnonzero(left >= length)
    return out[at], at


def covered(at: np.ndarray, length: int, n: int) -> np.ndarray:
    """Marks the words inside runs of ``length`` words starting at ``at``."""
    step = np.zeros(n + 1, np.int32)
    np.add.at(step, at, 1)
    np.add.at(step, at + length, -1)
    return np.cumsum(step[:-1]) > 0


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one for each word) by text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows again, in slices of about ``limit`` bytes of ``column`` (a
    longer text gets a slice of its own)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        slot = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
