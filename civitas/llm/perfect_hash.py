"""A minimal perfect hash over distinct 64-bit keys, in a few bits a key."""

from __future__ import annotations

import numpy as np


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives each of ``n`` distinct keys its own number below ``n``.

    Each level is a bit array twice as long as the keys left over.  A key that
    has its place to itself sets that bit, the others go on to the next level;
    a key's number is how many bits are set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        before = 0
        while len(keys):
            places = 64 * (len(keys) // 32 + 1)
            at = (_mixed(keys, len(self.levels)) % np.uint64(places)).astype(np.int64)
            alone = np.bincount(at, minlength=places) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ones = np.bitwise_count(words).astype(np.int64)
            self.levels.append((places, words, before + np.cumsum(ones) - ones))
            before += int(ones.sum())
            keys = keys[~alone[at]]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of ``keys``; a key that was not built in gets any number, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (places, words, ranks) in enumerate(self.levels):
            at = (_mixed(keys[left], level) % np.uint64(places)).astype(np.int64)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = ranks[at[hit] >> 6] + below[hit]
            left = left[~hit]
        return out
