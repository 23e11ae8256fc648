"""Vectorized word boundaries and word hashes over the bytes of an Arrow text column.

A word is a run of bytes outside ASCII white space.  Nothing here makes a Python string per word:
a batch of documents is one byte array, and a word is a pair of positions and a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
HASH_BYTES = 1 << 18  # hashed together; a longer word is hashed alone
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A random 64-bit value for every byte; the lower-cased table gives A-Z the values of a-z.
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWERED = _VALUES.copy()
_LOWERED[65:91] = _VALUES[97:123]
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1) modulo 2 ** 64, kept for the next slice."""
    have = _powers.get(name)
    if have is None or len(have) < size:
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= HASH_BYTES + 1:
            _powers[name] = have
    return have[:size]


def forget_powers() -> None:
    _powers.clear()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Slice:
    """Some documents of a batch: rows first_row .. first_row + len(bounds) - 2."""

    first_row: int
    data: np.ndarray  # their bytes, end to end
    bounds: np.ndarray  # where each document begins, and the end

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def edges(self) -> np.ndarray:
        """True where a document begins (one longer than data)."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        return edge

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word."""
        solid = ~SPACES[self.data]
        edge = self.edges()
        before = np.empty_like(solid)
        after = np.empty_like(solid)
        if len(solid):
            before[0], before[1:] = False, solid[:-1]
            after[-1], after[:-1] = False, solid[1:]
        return (np.flatnonzero(solid & (~before | edge[:-1])),
                np.flatnonzero(solid & (~after | edge[1:])) + 1)

    def first_word(self, start: np.ndarray) -> np.ndarray:
        """Index of each document's first word, and the number of words."""
        return np.searchsorted(start, self.bounds)

    def hashes(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every byte range, in rising order; equal bytes give equal hashes anywhere."""
        table, out, done = _LOWERED if lower else _VALUES, np.empty(len(start), np.uint64), 0
        while done < len(start):
            base = int(start[done])
            stop = max(done + 1, int(np.searchsorted(end, base + HASH_BYTES, "right")))
            size = int(end[stop - 1]) - base
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(table[self.data[base:base + size]] * _power("up", _BASE, size), out=sums[1:])
            a, b = start[done:stop] - base, end[done:stop] - base
            out[done:stop] = mix((sums[b] - sums[a]) * _power("down", _INVERSE, size + 1)[a])
            done = stop
        return out


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The documents of a text column in slices of about ``limit`` bytes; a longer document is alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield Slice(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def shingles(keys: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that begin at each word (the last size - 1 entries run over the end)."""
    out = keys.copy()
    for k in range(1, size):
        out[:-k or None] = mix(out[:-k or None] * np.uint64(0x9FB21C651E98DF25) + keys[k:])
    return out
