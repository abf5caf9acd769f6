"""A minimal perfect hash of 32-bit integers, built and searched as arrays.

Every level is a row of bits.  A key that lands on a bit alone stays there;
keys that meet go on to the next level.  A key's index is the number of set
bits before its own, so n keys get the indexes 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

#: Bits of a level for each key that reaches it.
ROOM = 2
#: One factor for each level that may be needed; keys are multiplied by it to scatter them.

_FACTORS = np.random.default_rng(13).integers(1 << 62, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    scattered = (keys.astype(np.uint64) * _FACTORS[level]) >> np.uint64(32)
    return ((scattered * np.uint64(size)) >> np.uint64(32)).astype(np.int64)


class PerfectHash:
    """Gives each of the distinct ``keys`` an index of its own; other integers get -1."""

    def __init__(self, keys: np.ndarray):
        self.sizes, levels, left = [], [], keys
        while len(left):
            size = -(-ROOM * len(left) // 64) * 64
            places = _places(left, len(self.sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            self.sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[places]]
        self.words = np.concatenate(levels) if levels else np.empty(0, np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        self.keys = np.empty(0, keys.dtype)
        index = self._index(keys)
        self.keys = np.empty_like(keys)
        self.keys[index] = keys

    def _index(self, keys: np.ndarray) -> np.ndarray:
        index = np.full(len(keys), -1, np.int64)
        open_, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = _places(keys[open_], level, size) + base
            word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            index[open_[hit]] = (self.before[place >> 6] + below)[hit]
            open_, base = open_[~hit], base + size
        return index

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, or -1 where the stored key at that index is another one."""
        index = self._index(keys)
        if not len(self.keys):
            return index
        return np.where(self.keys[index] == keys, index, -1)
