"""A minimal perfect hash of whole numbers: every known key gets a place of its own in a dense array.

Keys are spread over segments by hash, so that Spark builds the function
segment by segment.  A segment is a row of bit arrays: a key takes the slot it
hashes to unless another key wants the same one, in which case all of them go
on to the next array.  A key's place is the number of taken slots before its
own.  Unknown keys get some place too, so the key stored there is compared.
"""

from __future__ import annotations

import numpy as np

from quarry.llm.wordarrays import mix, running

SEGMENTS = 256
_SLOTS_PER_KEY = 2
_ROUND = np.uint64(0x9E3779B97F4A7C15)
_BITS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def segment_of(keys: np.ndarray) -> np.ndarray:
    """The segment of each key."""
    return (mix(keys.astype(np.uint64)) >> np.uint64(56)).astype(np.int64)


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(keys.astype(np.uint64) + _ROUND * np.uint64(level + 1)) >> np.uint64(1)


def build(keys: np.ndarray) -> tuple[list[int], bytes, np.ndarray]:
    """Sizes of the bit arrays, the arrays, and the keys in order of their places; keys are distinct."""
    sizes, bits, placed = [], [], []
    while len(keys):
        size = -(-_SLOTS_PER_KEY * len(keys) // 8) * 8
        slot = (_hash(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(slot, minlength=size) == 1
        mine = alone[slot]
        placed.append(keys[mine][np.argsort(slot[mine])])
        bits.append(np.packbits(alone).tobytes())
        sizes.append(size)
        keys = keys[~mine]
    return sizes, b"".join(bits), np.concatenate([*placed, np.empty(0, np.int64)])


class PairIndex:
    """The functions of consecutive segments as one, from rows ``segment``, ``sizes``, ``bits`` and ``keys``."""

    def __init__(self, rows: list):
        rows = sorted(rows, key=lambda row: row.segment)
        depth = max([1, *(len(row.sizes) for row in rows)])
        self.sizes = np.zeros((SEGMENTS, depth), np.int64)
        self.starts = np.zeros((SEGMENTS, depth), np.int64)
        start = 0
        for row in rows:
            self.sizes[row.segment, :len(row.sizes)] = row.sizes
            self.starts[row.segment, :len(row.sizes)] = start + np.cumsum([0, *row.sizes[:-1]])
            start += sum(row.sizes)
        self.bits = np.frombuffer(b"".join(row.bits for row in rows), np.uint8)
        self.before = running(_BITS[self.bits])
        self.keys = np.frombuffer(b"".join(row.keys for row in rows), np.int64)

        self.extents, first = {}, 0
        for row in rows:
            self.extents[row.segment] = first, len(row.keys) // 8
            first += len(row.keys) // 8

    def extent(self, segment: int) -> tuple[int, int]:
        """The first place of a segment and its number of keys."""
        return self.extents[segment]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for keys that are not in the index."""
        out = np.full(len(keys), -1, np.int64)
        segment, left = segment_of(keys), np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[segment[left], level] > 0]
            size = self.sizes[segment[left], level].astype(np.uint64)
            slot = (_hash(keys[left], level) % size).astype(np.int64) + self.starts[segment[left], level]
            byte, bit = self.bits[slot >> 3], slot & 7
            hit = byte >> (7 - bit) & 1 == 1
            earlier = _BITS[(byte.astype(np.int64) >> (8 - bit)).astype(np.uint8)]
            out[left[hit]] = (self.before[slot >> 3] + earlier)[hit]
            left = left[~hit]
        known = out >= 0
        known[known] = self.keys[out[known]] == keys[known]
        return np.where(known, out, -1)
