"""Deterministic row and feature sampling for trees.

Each draw is a hash of the seed, the tree, and a row id or node path. A tree therefore does not
depend on where its nodes are computed, and one stopped early is the top of the fully grown tree.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

# A bootstrap sample includes each row a Poisson(1) number of times: once for every CDF bound that
# the row's hash exceeds.
_POISSON_BOUNDS = [
    np.uint64(cdf * 2**64)
    for cdf in accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
]
_COMMON_DRAW_COUNT = 4

SIDES = {"L": -1, "R": -2}


def node_key(seed: int, tree: int, path: str) -> np.ndarray:
    """Return a node's key as a one-element array, hashed from its parent's key and its side."""
    key = np.zeros(1, np.uint64)
    for component in (seed, tree, *map(SIDES.get, path)):
        key = splitmix64(key, np.array([component]))
    return key


def bootstrap_counts(seed: int, tree: int, row_ids: np.ndarray) -> np.ndarray:
    """Return the number of times each row appears in the tree's bootstrap sample."""
    hashes = splitmix64(~node_key(seed, tree, ""), row_ids)
    counts = np.zeros(len(row_ids), np.uint8)
    for bound in _POISSON_BOUNDS[:_COMMON_DRAW_COUNT]:
        counts += (hashes > bound).view(np.uint8)
    tail = np.flatnonzero(counts == _COMMON_DRAW_COUNT)
    counts[tail] = np.searchsorted(_POISSON_BOUNDS, hashes[tail])
    return counts


def feature_order(keys: np.ndarray, n_features: int) -> np.ndarray:
    """Return the order in which each node evaluates the features."""
    return splitmix64(keys[:, None], np.arange(n_features)).argsort(axis=1)


def splitmix64(keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the outputs at ``indices`` of the SplitMix64 generators seeded with ``keys``."""
    state = keys + (indices.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> shift
        state *= multiplier
    state ^= state >> 31
    return state
