"""Train subtrees with exact split thresholds, starting from nodes whose samples fit in one task.

Trees are grown level by level, several at a time, with one sort per candidate feature per level.
Counts are stored as ``rows + defective * 1j``, so one lookup and one cumulative sum cover both.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from faultcast.models.trees.branches import LEAF
from faultcast.models.trees.draws import SIDES, splitmix64, node_key, feature_order
from faultcast.models.trees.ranks import RankedFeatures, rank_features
from faultcast.models.trees.settings import GrowthConfig, split_threshold
from faultcast.operators.blocks import array_column
from faultcast.operators.sweeps import Record
from faultcast.operators.training_sets import Rows

# Target array length when batching small trees, or the candidate features of small levels.
_BATCH_SIZE = 2**15

# Below this fraction of duplicate samples, deduplication costs more than it saves.
_MIN_DUPLICATE_FRACTION = 0.1


class _NodeSamples(NamedTuple):
    """Samples of the active nodes: node index, offset into the ranks, and index of their counts."""

    node: np.ndarray
    offset: np.ndarray
    tally: np.ndarray

    def of(self, node_mask: np.ndarray) -> _NodeSamples:
        """Filter to the samples of the selected nodes, and reindex those nodes from zero."""
        if node_mask.all():
            return self
        node = np.where(node_mask, np.cumsum(node_mask) - 1, -1)[self.node]
        selected = np.flatnonzero(node >= 0)
        return _NodeSamples(node[selected], self.offset[selected], self.tally[selected])


# `key` seeds the node's random draws, and `size` is its number of `_NodeSamples` entries.
_NODE_DTYPE = np.dtype(
    [("tree", "i4"), ("depth", "i4"), ("key", "u8"), ("counts", "c16"), ("size", "i8")]
)

# A split falls between two ranks; `counts` and `size` describe the left child. `gain` is the
# row-weighted Gini impurity decrease multiplied by half the node's row count.
_SPLIT_DTYPE = np.dtype(
    [("gain", "f8"), ("counts", "c16")]
    + [(name, "i8") for name in ("size", "slot", "below", "above")]
)


def grow_branches(roots: list[Record], samples: Rows, growth: GrowthConfig) -> pa.Table:
    """Grow a subtree from each root, given by a ``tree`` and a ``path`` of the same length for all.

    ``samples`` has one ``weights`` column per root, holding the number of rows that each sample
    represents in that node. Its ``features`` may be raw or already rank-encoded.
    """
    features = samples["features"]
    if not isinstance(features, RankedFeatures):
        features = rank_features(
            features if features.size else np.zeros((len(features), 1))
        )
    ranks, inverse = _deduplicate_vectors(np.ascontiguousarray(features.ranks.T))
    values = features.values
    is_defective = samples["label"] == 1
    keys = np.concatenate(
        [node_key(growth.seed, root["tree"], root["path"]) for root in roots]
    )

    branches, depth = [], len(roots[0]["path"])
    roots_per_batch = max(
        _BATCH_SIZE * len(roots) // np.count_nonzero(samples["weights"]), 1
    )
    for start in range(0, len(roots), roots_per_batch):
        batch = slice(start, start + roots_per_batch)
        sample_counts = [
            [
                np.bincount(inverse, weights),
                np.bincount(inverse, weights * is_defective),
            ]
            for weights in samples["weights"].T[batch]
        ]
        branches.append(
            _grow_trees(
                values, ranks, np.array(sample_counts), keys[batch], depth, growth
            )
        )
    branch_table = pa.concat_tables(branches).append_column(
        "exits", pa.nulls(len(roots))
    )
    for name in roots[0]:
        branch_table = branch_table.append_column(
            name, pa.array([root[name] for root in roots])
        )
    return branch_table


def _deduplicate_vectors(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature vectors to train on, and each sample's index into them.

    Duplicates always reach the same node, so merging them saves work without changing any split.
    Hashes are used to estimate whether there are enough duplicates to justify an exact comparison.
    """
    multipliers = splitmix64(np.zeros(1, np.uint64), np.arange(ranks.shape[1]))
    hashes = np.sort(np.einsum("ij,j->i", ranks, multipliers))
    if np.count_nonzero(hashes[1:] == hashes[:-1]) < _MIN_DUPLICATE_FRACTION * len(
        ranks
    ):
        return ranks, np.arange(len(ranks))
    _, unique_indices, inverse = np.unique(
        ranks.view(f"V{ranks[0].nbytes}").ravel(), True, True
    )
    return ranks[unique_indices], inverse


def _grow_trees(
    values: list[np.ndarray],
    ranks: np.ndarray,
    sample_counts: np.ndarray,
    keys: np.ndarray,
    depth: int,
    growth: GrowthConfig,
) -> pa.Table:
    """Grow one tree per entry of ``sample_counts`` (total and defective row counts per sample)."""
    n_trees = len(sample_counts)
    n_features = ranks.shape[1]
    counts = sample_counts[:, 0] + 1j * sample_counts[:, 1]
    tree_idx, sample_idx = np.nonzero(counts)
    unique_counts, count_idx = np.unique_inverse(counts[tree_idx, sample_idx])
    samples = _NodeSamples(tree_idx, sample_idx * n_features, count_idx)
    nodes = _records(
        _NODE_DTYPE,
        np.arange(n_trees),
        depth,
        keys,
        counts.sum(axis=1),
        np.bincount(tree_idx),
    )
    levels = []
    while len(nodes):
        splits = _choose_splits(ranks, unique_counts, samples, nodes, growth)
        levels.append((nodes, splits))
        is_internal = splits["gain"] > 0
        samples, nodes = _split(
            ranks, samples.of(is_internal), nodes[is_internal], splits[is_internal]
        )
    return _to_branch_table(values, *map(np.concatenate, zip(*levels, strict=True)))


def _choose_splits(
    ranks: np.ndarray,
    unique_counts: np.ndarray,
    samples: _NodeSamples,
    nodes: np.ndarray,
    growth: GrowthConfig,
) -> np.ndarray:
    """Choose a split for each node. A gain of 0 marks a leaf."""
    n_rows = nodes["counts"].real
    n_defective = nodes["counts"].imag
    needs_split = (0 < n_defective) & (n_defective < n_rows) & (nodes["size"] > 1)
    needs_split &= (n_rows >= growth.shape.min_split) & (
        nodes["depth"] < growth.shape.depth_limit
    )
    n_features = ranks.shape[1]
    max_features = math.isqrt(n_features) if growth.randomised else n_features
    splits = np.zeros(len(nodes), _SPLIT_DTYPE)
    # If no sampled feature improves a node, fall back to the next one in its order that does.
    for positions, take_first in (
        (range(max_features), False),
        (range(max_features, n_features), True),
    ):
        if positions and needs_split.any():
            active_nodes = nodes[needs_split]
            candidate_features = feature_order(active_nodes["key"], n_features).T[
                positions
            ]
            split_fields = _find_best_splits(
                ranks,
                unique_counts,
                samples.of(needs_split),
                active_nodes,
                candidate_features,
            )
            best_position = (
                split_fields[0] > 0 if take_first else split_fields[0]
            ).argmax(axis=0)
            best_idx = best_position * len(active_nodes) + np.arange(len(active_nodes))
            splits[needs_split] = _records(
                _SPLIT_DTYPE, *(field.take(best_idx) for field in split_fields)
            )
            needs_split &= splits["gain"] == 0
    return splits


def _find_best_splits(
    ranks: np.ndarray,
    unique_counts: np.ndarray,
    samples: _NodeSamples,
    nodes: np.ndarray,
    candidate_features: np.ndarray,
) -> list[np.ndarray]:
    """Return the fields of the best split per feature and node. Ties go to the highest rank."""
    totals = nodes["counts"]
    ends = np.cumsum(nodes["size"])
    starts, n_samples = ends - nodes["size"], ends[-1]
    n_rows, n_defective = (
        np.repeat(part, nodes["size"]) for part in (totals.real, totals.imag)
    )
    # Pack node, rank and count index into one key, so one sort orders each node's samples by value.
    count_bits = (len(unique_counts) - 1).bit_length()
    rank_bits = (len(ranks) - 1).bit_length()
    key_dtype = (
        np.uint32 if len(nodes) << (rank_bits + count_bits) <= 2**32 else np.int64
    )
    base_keys = ((samples.node << (rank_bits + count_bits)) | samples.tally).astype(
        key_dtype
    )

    results = []
    features_per_batch = max(_BATCH_SIZE // n_samples, 1)
    for batch_start in range(0, len(candidate_features), features_per_batch):
        batch_features = candidate_features[
            batch_start : batch_start + features_per_batch
        ]
        flat_indices = batch_features.take(samples.node, axis=1, mode="clip")
        flat_indices += samples.offset
        sort_keys = np.left_shift(
            ranks.take(flat_indices, mode="clip"), count_bits, dtype=key_dtype
        )
        sort_keys |= base_keys
        sort_keys.sort()
        left_counts = unique_counts.take(_low_bits(sort_keys, count_bits), mode="clip")
        left_counts[:, starts[1:]] -= totals[:-1]
        np.cumsum(left_counts, axis=1, out=left_counts)
        sort_keys >>= count_bits

        left_rows = left_counts.real.copy()
        denominator = n_rows - left_rows
        gain = left_counts.imag * n_rows
        denominator *= left_rows
        denominator[:, ends - 1] = np.inf
        gain -= np.multiply(left_rows, n_defective, out=left_rows)
        gain *= gain
        gain /= denominator
        gain[:, :-1] *= sort_keys[:, 1:] != sort_keys[:, :-1]
        max_gain = np.maximum.reduceat(gain, starts, axis=1)
        max_indices = np.flatnonzero(gain == np.repeat(max_gain, nodes["size"], axis=1))
        row_offsets = n_samples * np.arange(len(batch_features))[:, None]
        split_idx = max_indices[np.searchsorted(max_indices, row_offsets + ends) - 1]
        boundary_ranks = (
            _low_bits(sort_keys.take(split_idx + side, mode="clip"), rank_bits)
            for side in (0, 1)
        )
        results.append(
            (
                max_gain,
                left_counts.take(split_idx),
                split_idx + 1 - row_offsets - starts,
                batch_features,
                *boundary_ranks,
            )
        )
    return [np.concatenate(parts) for parts in zip(*results, strict=True)]


def _split(
    ranks: np.ndarray, samples: _NodeSamples, nodes: np.ndarray, splits: np.ndarray
) -> tuple[_NodeSamples, np.ndarray]:
    children = np.repeat(nodes, 2)
    children["depth"] += 1
    children["key"] = splitmix64(
        nodes["key"][:, None], np.array([*SIDES.values()])
    ).ravel()
    for field in ("counts", "size"):
        children[field][::2] = splits[field]
        children[field][1::2] -= splits[field]
    rank = ranks.take(samples.offset + splits["slot"][samples.node], mode="clip")
    return (
        samples._replace(
            node=2 * samples.node + (rank > splits["below"][samples.node])
        ),
        children,
    )


def _to_branch_table(
    values: list[np.ndarray], nodes: np.ndarray, splits: np.ndarray
) -> pa.Table:
    tree_order = np.argsort(nodes["tree"], kind="stable")
    tree_sizes = np.bincount(nodes["tree"])
    flat_values = np.concatenate(values)
    offsets = np.cumsum([0, *map(len, values)])[splits["slot"]]
    low, high = (
        flat_values.take(offsets + splits[side], mode="clip")
        for side in ("below", "above")
    )
    arrays = {
        "slot": np.where(splits["gain"] > 0, splits["slot"], LEAF),
        "threshold": split_threshold(low, high),
        "n_rows": nodes["counts"].real,
        "n_defective": nodes["counts"].imag,
    }
    impurity_decrease = np.zeros((len(tree_sizes), len(values)))
    np.add.at(
        impurity_decrease,
        (nodes["tree"], splits["slot"]),
        2 * splits["gain"] / nodes["counts"].real,
    )
    columns = {
        name: array_column(array[tree_order], tree_sizes)
        for name, array in arrays.items()
    }
    return pa.table(columns | {"decrease_by_slot": list(impurity_decrease)})


def _records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, field in zip(dtype.names, fields, strict=True):
        records[name] = field
    return records


def _low_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values & ((1 << n_bits) - 1)
