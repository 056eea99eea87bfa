"""Context-tree weighting of bytes, each coded as eight binary choices.

A choice is a node's number among the 255 of a byte's binary tree, under the
last ``d`` bytes as context.  At each depth a Krichevsky-Trofimov estimate comes
from the zeros and ones seen there, and it is mixed with what the longer
contexts say, by how well either has coded the training bytes.

A gram holds a byte (lowest) and the ``DEPTH`` bytes before it.  Trees are built
for any set of grams that holds all those that end in the same ``SPLIT`` context
bytes; the shorter contexts are shared by all trees and are few.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import lgamma

import numpy as np

DEPTH = 5
SPLIT = 2
LOG_HALF = -np.log(2.0)
SMALL_SUMS = np.array([lgamma(k / 2) if k else 0.0 for k in range(128)])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Of multiples of one half, above zero."""
    large = np.maximum(x, 32.0)
    series = (large - 0.5) * np.log(large) - large + 0.5 * np.log(2 * np.pi) + 1 / (12 * large) - 1 / (360 * large**3)
    return np.where(x < 64, SMALL_SUMS[np.minimum(2 * x, 127).astype(np.int64)], series)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def choices(grams: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k``-th choice of each gram's byte: context and node number in one key, and the bit chosen."""
    byte = grams & np.uint64(255)
    node = np.uint64(1 << k) | (byte >> np.uint64(8 - k))
    return grams - byte + node, ((byte >> np.uint64(7 - k)) & np.uint64(1)).astype(np.int64)


def shorter(keys: np.ndarray, depth: int) -> np.ndarray:
    """Keys with only the last ``depth`` context bytes."""
    return keys & np.uint64((1 << (8 * depth + 8)) - 1)


@dataclass
class Level:
    """Nodes of one depth: their keys in order, counts, and the log odds of their own estimate against longer contexts."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    odds: np.ndarray


def merged(keys: np.ndarray, *sums: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, [np.bincount(at, weights=s, minlength=len(distinct)) for s in sums]


def grow(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[Level, np.ndarray]:
    """A level from its merged counts and its children's weighted log probabilities; with it, its own."""
    own = log_estimate(zeros, ones)
    if below is None:
        return Level(keys, zeros, ones, np.full(len(keys), np.inf)), own
    return Level(keys, zeros, ones, own - below), np.logaddexp(own, below) + LOG_HALF


def long_contexts(grams: np.ndarray, counts: np.ndarray) -> tuple[list[Level], np.ndarray]:
    """Levels from ``DEPTH`` down to ``SPLIT`` for distinct grams, and the last one's weighted log probabilities."""
    seen = counts > 0
    grams, counts = grams[seen], counts[seen]
    parts = [(key, counts * (bit == 0), counts * (bit == 1)) for key, bit in (choices(grams, k) for k in range(8))]
    keys, (zeros, ones) = merged(*map(np.concatenate, zip(*parts)))
    level, weighted = grow(keys, zeros, ones, None)
    levels = [level]
    for depth in range(DEPTH - 1, SPLIT - 1, -1):
        keys, (zeros, ones, below) = merged(shorter(level.keys, depth), level.zeros, level.ones, weighted)
        level, weighted = grow(keys, zeros, ones, below)
        levels.append(level)
    return levels, weighted


def short_contexts(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> list[Level]:
    """Levels below ``SPLIT`` from the merged sums of that depth's nodes, cut to one context byte less."""
    levels = []
    for depth in range(SPLIT - 1, -1, -1):
        keys, (zeros, ones, below) = merged(shorter(keys, depth), zeros, ones, below)
        level, below = grow(keys, zeros, ones, below)
        levels.append(level)
    return levels


def log10_probabilities(grams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Of each gram's byte after its context; a context never seen gives either bit one half."""
    out = np.zeros(len(grams))
    for k in range(8):
        key, bit = choices(grams, k)
        p = np.full(len(grams), 0.5)
        for depth, level in zip(range(DEPTH, -1, -1), levels):
            if not len(level.keys):
                continue
            wanted = shorter(key, depth)
            at = np.minimum(np.searchsorted(level.keys, wanted), len(level.keys) - 1)
            chosen = np.where(bit == 1, level.ones[at], level.zeros[at])
            own = (chosen + 0.5) / (level.zeros[at] + level.ones[at] + 1.0)
            share = 1.0 / (1.0 + np.exp(-np.clip(level.odds[at], -700, 700)))
            p = np.where(level.keys[at] == wanted, share * own + (1.0 - share) * p, 0.5)
        out += np.log10(p)
    return out
