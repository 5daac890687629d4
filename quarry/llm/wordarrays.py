"""Words, lines and their hashes for whole batches of texts, as numpy arrays.

An Arrow string column already holds its texts as one run of UTF-8 bytes, so
splitting, counting and hashing work on that run at once instead of on Python
strings.  Texts are taken in chunks of about ``CHUNK_BYTES`` to keep the
intermediate arrays small; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 4096


class Texts(NamedTuple):
    """Consecutive texts ``lo .. hi`` of a column: their bytes and where each one starts."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray

    def total(self, marked: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked."""
        return np.diff(running(marked)[self.offsets])


class Words(NamedTuple):
    """Words in text order: a hash each, byte range, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Per word, the index of its text within the chunk."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def running(marked: np.ndarray) -> np.ndarray:
    """Counts of marked entries before each index, one longer than the input."""
    out = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=out[1:])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input reaches every bit of the output."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _all_powers(count: int) -> np.ndarray:
    big = _powers(pow(_BASE, _STEP, 1 << 64), count // _STEP + 1)
    return np.multiply.outer(big, _powers(_BASE, _STEP)).ravel()[:count]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range; equal bytes give equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _all_powers(len(data)), out=sums[1:])
    back = _powers(pow(_BASE_INVERSE, _STEP, 1 << 64), len(data) // _STEP + 1)[starts // _STEP]
    back *= _powers(_BASE_INVERSE, _STEP)[starts % _STEP]
    return mix((sums[ends] - sums[starts]) * back)


def chunks(column: pa.Array, lower: bool = False, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string column in chunks; null counts as empty.

    ``lower`` turns A-Z, and nothing else, into a-z.
    """
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        part = data[offsets[lo]:offsets[hi]]
        yield Texts(lo, hi, _LOWER[part] if lower else part, offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def words(texts: Texts) -> Words:
    """Runs of bytes that are no white space, text by text."""
    size = len(texts.data)
    if not size:
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts.offsets), np.int64))
    inside = _IS_WORD[texts.data]
    edge = np.zeros(size + 1, bool)
    edge[texts.offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:size]
    closes[:-1] &= ~inside[1:] | edge[1:size]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(span_hashes(texts.data, starts, ends), starts, ends,
                 np.searchsorted(starts, texts.offsets))


def word_bytes(texts: Texts) -> np.ndarray:
    """Which bytes belong to words."""
    return _IS_WORD[texts.data]


def window_hashes(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie in one text, and each run's first word."""
    count = len(found.hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = found.hashes[:count].copy()
    for k in range(1, size):
        total *= _U(_BASE)
        total += found.hashes[k:k + count]
    last = np.repeat(found.first[1:], np.diff(found.first))
    at = np.flatnonzero(last[:count] - np.arange(count) >= size)
    return mix(total[at]), at
