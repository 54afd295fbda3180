"""Grow the top levels of many trees in shared passes over the data, without shuffling rows.

Rows are never copied per tree. Each task derives a tree's bootstrap sample from the row ids, routes
the rows through the splits found so far, and computes split statistics for the open nodes.

A node is identified by its ``path`` from the root, a string of ``L`` and ``R``. The top of a tree,
its *trunk*, has a bounded number of nodes, so its histograms are bounded too. Nodes that still need
splitting when the trunk stops growing are its *exit nodes*.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from types import SimpleNamespace

import numpy as np

from faultcast.models.trees import cuts
from faultcast.models.trees.branches import LEAF
from faultcast.models.trees.cuts import DEFECTIVE, POINTS, ROWS
from faultcast.models.trees.draws import node_key, feature_order, bootstrap_counts
from faultcast.models.trees.settings import GrowthConfig
from faultcast.operators.sweeps import Record
from faultcast.operators.training_sets import Rows, DatasetView, concat_rows

# Each of a task's `trees` starts a trunk at `path`. `lineage` holds the counts of its ancestors.
SUBTREE_TASK_SCHEMA = """
    source string, fit_id long, width int, stage int, grove string, trees array<int>, path string,
    lineage array<array<long>>, trees_per_grove int
"""

Trunk = Node = Search = SimpleNamespace

_MAX_BINS = 256

# The points of a large exit node are stored and scanned for just one tree, whereas a pass is shared
# by the whole forest. Stopping the trunk this early therefore only benefits single-tree models.
_MAX_UNSHARED_LEVELS = 12


@dataclass(frozen=True)
class TrunkGrowth:
    """Splits each trunk's root, then nodes of over ``limit`` points, up to the trunk size limits."""

    growth: GrowthConfig
    limit: int
    view: DatasetView
    max_levels: int = 24
    max_nodes: int = 1024

    def start(self, task: Record) -> Iterator[Trunk]:
        """Initialise one trunk per tree in the task. Root counts are computed in the first pass."""
        shared_fields = {name: value for name, value in task.items() if name != "trees"}
        for tree in task["trees"]:
            trunk = Trunk(
                **shared_fields, tree=tree, is_sampled=self.growth.randomised, nodes={}
            )
            trunk.searches = {trunk.path: self._search(trunk, trunk.path)}
            yield trunk

    def summary_bytes(self, trunk: Trunk) -> int:
        """Return an upper bound on the size of the open nodes' histograms and cell counts."""
        return sum(
            (
                cuts.max_cell_bytes(search.opened)
                if search.spans
                else 24 * _MAX_BINS * len(search.slots)
            )
            for search in trunk.searches.values()
        )

    def weights(self, trunk: Trunk, rows: Rows) -> np.ndarray:
        """Return how many times each stored row occurs in the tree's sample."""
        if "weights" in rows:
            return rows["weights"][:, 0]
        if trunk.is_sampled:
            return bootstrap_counts(self.growth.seed, trunk.tree, rows["row_id"])
        return np.ones(len(rows["label"]), np.uint8)

    def combine(self, blocks: list[tuple[Rows, dict]]) -> tuple[Rows, dict]:
        """Concatenate blocks, since each open node has a fixed overhead per block of any size."""
        row_blocks, binnings = zip(*blocks)
        binning_by_fit = {
            key: SimpleNamespace(
                edges=binning.edges, bins=np.hstack([b[key].bins for b in binnings])
            )
            for key, binning in binnings[0].items()
        }
        return concat_rows(row_blocks), binning_by_fit

    def summarise(
        self, block: tuple[Rows, dict], trunks: list[Trunk]
    ) -> Iterator[dict]:
        """Yield each trunk's statistics by path: a feature histogram, or refined cell counts."""
        stored_rows, binning_by_fit = block
        get_fit_rows = lru_cache(1)(
            partial(self.view.by_column, _to_column_major(stored_rows))
        )
        for trunk in trunks:
            rows, binning = get_fit_rows(trunk.fit_id), binning_by_fit[trunk.fit_id]
            weights = self.weights(trunk, rows)
            search_by_path = {
                search.counted: search for search in trunk.searches.values()
            }
            node_rows = members(trunk, rows["features"], weights, search_by_path)
            yield {
                path: _compute_split_stats(
                    search, rows, binning, node_rows[path], weights[node_rows[path]]
                )
                for path, search in search_by_path.items()
            }

    def merge(self, summaries: list[dict]) -> dict:
        """Sum the histograms or cell counts for each path."""

        def merge_stats(partials: list) -> np.ndarray | Rows:
            if isinstance(partials[0], dict):
                return cuts.merge_cells(partials)
            return cuts.downcast_counts(
                sum(histogram.astype(np.int64) for histogram in partials)
            )

        return {
            path: merge_stats([summary[path] for summary in summaries])
            for path in summaries[0]
        }

    def advance(self, trunk: Trunk, summary: dict) -> None:
        """Refine each open node's split candidates, and split it once the best one is known."""
        searches, trunk.searches = trunk.searches, {}
        if not trunk.nodes:
            counts = summary[trunk.path][0].sum(axis=0, dtype=np.int64)
            if not counts[POINTS]:
                trunk.is_sampled, trunk.searches = False, searches
                return
            trunk.nodes[trunk.path] = _make_leaf(counts)
            if not self._may_split(trunk.path, counts):
                return
        for path, search in searches.items():
            spans = _update_spans(search, summary[search.counted])
            search.spans = cuts.filter_candidate_spans(
                spans, trunk.nodes[path].counts, search.is_retry
            )
            search.opened = cuts.select_spans_to_refine(search.spans)
            if search.opened["index"].size:
                search.counted, trunk.searches[path] = path, search
            elif search.spans["turn"].size:
                self._split(trunk, path, search)
            elif not search.is_retry and len(search.slots) < trunk.width:
                trunk.searches[path] = self._search(trunk, path, is_retry=True)

    def _search(self, trunk: Trunk, path: str, is_retry: bool = False) -> Search:
        """Start a split search on the sampled features, or on the rest if those gave no split."""
        order = feature_order(
            node_key(self.growth.seed, trunk.tree, path), trunk.width
        )[0]
        n_sampled = math.isqrt(trunk.width) if self.growth.randomised else trunk.width
        feature_indices = order[n_sampled:] if is_retry else order[:n_sampled]
        return Search(
            slots=feature_indices,
            is_retry=is_retry,
            counted=path,
            histogram=None,
            spans=None,
        )

    def _split(self, trunk: Trunk, path: str, search: Search) -> None:
        node = trunk.nodes[path]
        split = cuts.find_best_split(search.spans, node.counts)
        node.slot, node.threshold = int(search.slots[split.turn]), split.threshold
        node.decrease = 2 * split.gain / node.counts[ROWS]
        child_counts = {path + "L": split.left, path + "R": node.counts - split.left}
        smaller_child = min(child_counts, key=lambda child: child_counts[child][POINTS])
        level = len(path) + 1 - len(trunk.path)
        can_grow = level < self.max_levels and len(trunk.nodes) < self.max_nodes
        can_grow &= self.growth.shape.n_trees > 1 or level < _MAX_UNSHARED_LEVELS
        for child, counts in child_counts.items():
            trunk.nodes[child] = _make_leaf(counts)
            if not self._may_split(child, counts):
                continue
            if counts[POINTS] <= self.limit or not can_grow:
                trunk.nodes[child].is_exit = True
                continue
            trunk.searches[child] = child_search = self._search(trunk, child)
            # Histogram subtraction: when all features are searched, count only the smaller child.
            if child != smaller_child and len(search.slots) == trunk.width:
                child_search.counted, child_search.histogram = (
                    smaller_child,
                    search.histogram,
                )

    def _may_split(self, path: str, counts: np.ndarray) -> bool:
        shape = self.growth.shape
        is_impure = 0 < counts[DEFECTIVE] < counts[ROWS]
        return (
            is_impure
            and counts[ROWS] >= shape.min_split
            and len(path) < shape.depth_limit
        )


def members(
    trunk: Trunk, features: np.ndarray, weights: np.ndarray, paths: Iterable[str]
) -> dict[str, np.ndarray]:
    """Return the sampled row indices of the unsplit nodes in ``paths``, and possibly of others."""
    ancestors = {
        path[:depth] for path in paths for depth in range(len(trunk.path), len(path))
    }
    node_rows = {trunk.path: np.flatnonzero(weights > 0)}
    for path in sorted(ancestors):
        indices = node_rows.pop(path)
        node = trunk.nodes[path]
        goes_left = features[:, node.slot][indices] <= node.threshold
        node_rows[path + "L"], node_rows[path + "R"] = indices.compress(
            goes_left
        ), indices.compress(~goes_left)
    return node_rows


def _to_column_major(rows: Rows) -> Rows:
    return rows | {"features": np.asfortranarray(rows["features"])}


def _make_leaf(counts: np.ndarray) -> Node:
    return Node(counts=counts, slot=LEAF, threshold=0.0, decrease=0.0, is_exit=False)


def _compute_split_stats(
    search: Search,
    rows: Rows,
    binning: SimpleNamespace,
    indices: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray | Rows:
    labels = rows["label"][indices]
    if search.spans is None:
        bins = binning.bins[np.sort(search.slots)].take(indices, axis=1)
        return cuts.histogram(bins, binning.edges.shape[1] - 1, weights, labels)
    return cuts.count_cells(
        search.spans,
        search.opened,
        binning.edges[search.slots],
        binning.bins[search.slots].take(indices, axis=1),
        lambda feature_rank, point_idx: rows["features"][
            indices[point_idx], search.slots[feature_rank]
        ],
        np.column_stack([np.ones_like(weights), weights, weights * (labels == 1)]),
    )


def _update_spans(search: Search, stats: np.ndarray | Rows) -> Rows:
    """Return the node's spans after a pass. A sibling's histogram is subtracted from the parent's."""
    if search.spans is not None:
        return cuts.refine_spans(search.spans, stats)
    stats = stats.astype(np.int64)
    search.histogram = stats if search.histogram is None else search.histogram - stats
    return cuts.histogram_to_spans(search.histogram[search.slots.argsort().argsort()])
