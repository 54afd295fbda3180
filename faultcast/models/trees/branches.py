"""Storage format and task-local traversal of subtrees (branches).

A branch is one table row with an array element per node: the feature ``slot`` that the node splits
on (``LEAF`` for none), its ``threshold``, ``n_rows`` and ``n_defective``. Nodes are in
breadth-first order, so the children of the ``i``-th internal node are at ``2i + 1`` and ``2i + 2``.
The branch is rooted at ``path``, and ``lineage`` holds both counts for each ancestor. At its
``exits`` the tree continues in a grove (subtree group) of the next ``stage``.

Only trunks, which are small, store those four arrays as columns. Other branches store their
``n_nodes`` nodes compressed in ``packed``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultcast.models.trees.settings import ForestShape
from faultcast.operators.blocks import with_arrays
from faultcast.operators.training_sets import Rows

LEAF = -1
GROVE_KEY = ["fit_id", "grove"]
BRANCH_SCHEMA = """
    stage int, tree int, path string, lineage array<array<long>>, slot array<int>,
    threshold array<double>, n_rows array<long>, n_defective array<long>,
    decrease_by_slot array<double>, exits array<struct<node int, grove string, n_points long>>,
    n_nodes int, packed binary
"""
NODE_BYTES = 28

_INTEGER_FIELDS = ("slot", "n_rows", "n_defective")
_TRAVERSAL_BATCH_SIZE = 2**14
_TRAVERSAL_STEPS_PER_PASS = 4


def pack_branches(branches: pa.Table) -> pa.Table:
    """Compress the four node arrays of each branch into the ``packed`` column."""
    names = (*_INTEGER_FIELDS, "threshold")
    packed = [
        _pack_nodes({name: branches[name][row].values.to_numpy() for name in names})
        for row in range(branches.num_rows)
    ]
    nulls = dict.fromkeys(names, pa.nulls(branches.num_rows))
    n_nodes = pc.list_value_length(branches["slot"])
    return with_arrays(
        branches, n_nodes=n_nodes, packed=pa.array(packed, pa.binary()), **nulls
    )


def _pack_nodes(nodes: Rows) -> bytes:
    """Compress a branch's byte-shuffled integer fields and its internal nodes' thresholds."""
    integers = np.array([nodes[name] + 1 for name in _INTEGER_FIELDS], "<i8")
    thresholds = nodes["threshold"][nodes["slot"] != LEAF].astype("<f8")
    payload = integers.view(np.uint8).reshape(-1, 8).T.tobytes() + thresholds.tobytes()
    return pa.compress(payload, "zstd", asbytes=True)


def unpack_nodes(branches: pa.Table | pa.RecordBatch, row: int) -> Rows:
    """Return the four node arrays of one branch, decompressing them if needed."""
    packed = branches["packed"][row]
    n_nodes = branches["n_nodes"][row].as_py()
    if not packed.is_valid:
        names = (*_INTEGER_FIELDS, "threshold")
        return {name: branches[name][row].values.to_numpy() for name in names}
    integers_end = 8 * len(_INTEGER_FIELDS) * n_nodes
    payload = pa.decompress(
        packed.as_buffer(), integers_end + 8 * (n_nodes // 2), "zstd"
    )
    byte_planes, thresholds = np.split(np.frombuffer(payload, np.uint8), [integers_end])
    integers = byte_planes.reshape(8, -1).T.copy().view("<i8").reshape(-1, n_nodes) - 1
    nodes = dict(zip(_INTEGER_FIELDS, integers), threshold=np.zeros(n_nodes))
    nodes["threshold"][nodes["slot"] != LEAF] = thresholds.view("<f8")
    return nodes


def fixed_point_scale(shapes: Sequence[ForestShape]) -> int:
    """Return the fixed-point scale for leaf scores, which makes their sum order-independent."""
    return 2 ** (62 - max(shape.n_trees for shape in shapes).bit_length())


class TreeTraverser:
    """Traverses one dataset's branches, concatenated into flat arrays and linked where present.

    Rows start at the branches of the earliest stage, one for each of the ``trees``. A shape uses
    only its first ``n_trees`` trees, truncated at its depth and minimum split limits.
    """

    def __init__(self, branches: pa.Table, shapes: Sequence[ForestShape]):
        self._shapes = shapes
        self._limits = sorted(
            {(shape.depth_limit, shape.min_split) for shape in shapes}
        )
        sizes = branches["n_nodes"].to_numpy()
        roots = np.cumsum(sizes) - sizes
        n_nodes = sizes.sum()
        self._slot = np.empty(n_nodes, np.intp)
        n_rows = np.empty(n_nodes, np.int64)
        scores = np.empty((n_nodes, len(self._limits)))
        # Leaves point to themselves, so extra steps after reaching one are harmless.
        self._threshold = np.full(n_nodes, np.inf)
        self._left = np.arange(n_nodes)
        for row, (root, size) in enumerate(zip(roots, sizes)):
            nodes = unpack_nodes(branches, row)
            node_slice = slice(root, root + size)
            self._slot[node_slice], n_rows[node_slice] = nodes["slot"], nodes["n_rows"]
            scores[node_slice] = (nodes["n_defective"] / nodes["n_rows"])[:, None]
            internal = np.flatnonzero(nodes["slot"] != LEAF)
            self._threshold[root + internal] = nodes["threshold"][internal]
            self._left[root + internal] = root + 1 + 2 * np.arange(len(internal))
        self.next_groves, self._onward = self._linked(branches, roots)

        is_entry = pc.equal(branches["stage"], pc.min(branches["stage"]))
        entries = branches.select(["tree", "lineage"]).filter(is_entry)
        self.trees = entries["tree"].to_numpy()
        self._roots = roots[is_entry.to_numpy()]
        self._stop(scores, n_rows, entries["lineage"].to_pylist())
        del n_rows
        scores *= fixed_point_scale(shapes)
        self._shares = np.rint(scores, out=scores).astype(np.int64)
        self._shares[self._onward >= 0] = 0

    def walk(
        self, values: np.ndarray, mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Route rows through all trees, or only the (tree, row) pairs selected by ``mask``.

        Returns the summed fixed-point leaf scores (defect rates) per row and shape, and per tree
        and row the index into ``next_groves`` where traversal continues, or -1 if it is complete.
        """
        n_trees = sorted({shape.n_trees for shape in self._shapes})
        sums = np.zeros((len(n_trees) + 1, len(values), len(self._limits)), np.int64)
        next_grove = np.full((len(self.trees), len(values)), -1, np.int32)
        mask = np.ones(next_grove.shape, bool) if mask is None else mask
        for entry, rows, leaves in self._ends(np.ascontiguousarray(values), mask):
            sums[
                np.searchsorted(n_trees, self.trees[entry], "right"), rows
            ] += self._shares[leaves]
            next_grove[entry, rows] = self._onward[leaves]
        size_indices = [n_trees.index(shape.n_trees) for shape in self._shapes]
        limit_indices = [
            self._limits.index((s.depth_limit, s.min_split)) for s in self._shapes
        ]
        return sums.cumsum(axis=0)[size_indices, :, limit_indices].T, next_grove

    def _ends(self, values: np.ndarray, mask: np.ndarray) -> Iterator[tuple]:
        """Yield each entry branch's index, its selected rows and the leaves they reach.

        Trees are processed a few at a time so that they stay in the CPU cache.
        """
        batch_size = max(_TRAVERSAL_BATCH_SIZE // max(len(values), 1), 1)
        for first in range(0, len(mask), batch_size):
            entries, rows = np.nonzero(mask[first : first + batch_size])
            current = self._roots[first + entries]
            active = np.arange(len(current))
            while (active := active[self._slot[current[active]] != LEAF]).size:
                node = current[active]
                offset = rows[active] * values.shape[1]
                for _ in range(_TRAVERSAL_STEPS_PER_PASS):
                    value = values.take(offset + self._slot.take(node))
                    node = self._left.take(node) + (value > self._threshold.take(node))
                current[active] = node
            bounds = np.searchsorted(
                entries, np.arange(min(batch_size, len(mask) - first) + 1)
            )
            for entry, (start, end) in enumerate(zip(bounds, bounds[1:]), first):
                yield entry, rows[start:end], current[start:end]

    def _linked(
        self, branches: pa.Table, roots: np.ndarray
    ) -> tuple[list[str], np.ndarray]:
        """Link each exit to its child branch's root, or record its grove if that is not loaded."""
        trees, groves, exits = (
            branches[name].to_pylist() for name in ("tree", "grove", "exits")
        )
        root_by_key = dict(zip(zip(trees, groves), roots))
        missing_groves = {}
        next_grove = np.full(len(self._slot), -1, np.int32)
        for tree, root, branch_exits in zip(trees, roots, exits):
            for link in branch_exits or []:
                node = root + link["node"]
                child_root = root_by_key.get((tree, link["grove"]))
                if child_root is None:
                    next_grove[node] = missing_groves.setdefault(
                        link["grove"], len(missing_groves)
                    )
                else:
                    for field in (self._slot, self._threshold, self._left):
                        field[node] = field[child_root]
        return list(missing_groves), next_grove

    def _stop(
        self, scores: np.ndarray, n_rows: np.ndarray, lineages: list[list]
    ) -> None:
        """For each pair of limits, give nodes the score of the ancestor where growth would stop."""
        depth_limit, min_split = np.array(self._limits).T
        if self._limits == [(np.inf, 2)]:
            return
        level, depth = self._roots, len(lineages[0])
        for ancestor in reversed(range(depth)):
            rows, defective = np.array([lineage[ancestor] for lineage in lineages]).T[
                :, :, None
            ]
            stopped = (ancestor >= depth_limit) | (rows < min_split)
            scores[level] = np.where(stopped, defective / rows, scores[level])
        while (level := level[self._slot[level] != LEAF]).size:
            stopped = (depth >= depth_limit) | (n_rows[level, None] < min_split)
            children = np.array([self._left[level], self._left[level] + 1])
            scores[children] = np.where(stopped, scores[level], scores[children])
            level, depth = children.T.ravel(), depth + 1


def node_paths(root_path: str, slots: Sequence[int]) -> list[str]:
    """Return the path of every node in a branch rooted at ``root_path``."""
    paths = [root_path]
    for index, slot in enumerate(slots):
        if slot != LEAF:
            paths += [paths[index] + "L", paths[index] + "R"]
    return paths
