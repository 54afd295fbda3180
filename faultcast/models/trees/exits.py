"""Convert finished trunks into model rows and into shuffle payloads (parcels) for their exits."""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from faultcast.models.trees.branches import LEAF, pack_branches
from faultcast.models.trees.cuts import DEFECTIVE, POINTS, ROWS
from faultcast.models.trees.growing import grow_branches
from faultcast.models.trees.ranks import RankEncoder, decode_selections
from faultcast.models.trees.trunk import Trunk, TrunkGrowth, members
from faultcast.operators.sweeps import Record
from faultcast.operators.training_sets import BLOCK_ROWS, Rows, concat_rows, taken

PAYLOAD_SCHEMA = "fit_id long, grove string, row_id long, n_pieces long, parcel binary"


@dataclass(frozen=True)
class TrunkExits:
    """The exit nodes of ``trees`` that fit in one task or, if ``crowded``, those that do not."""

    trunks: TrunkGrowth
    trees: range
    crowded: bool

    def seeds(self, trunk: Trunk) -> Iterator[Record]:
        """Yield a record describing the next-stage subtree for each matching exit of a trunk."""
        if trunk.tree not in self.trees:
            return
        for path, node in trunk.nodes.items():
            if (
                node.is_exit
                and (node.counts[POINTS] > self.trunks.limit) == self.crowded
            ):
                ancestors = [
                    trunk.nodes[path[:n]] for n in range(len(trunk.path), len(path))
                ]
                grove = _grove_key(trunk, path, self.trunks.limit)
                yield {
                    "source": _source_key(trunk.fit_id, grove),
                    "fit_id": trunk.fit_id,
                    "width": trunk.width,
                    "stage": trunk.stage + 1,
                    "grove": grove,
                    "trees": [trunk.tree],
                    "path": path,
                    "lineage": [
                        *trunk.lineage,
                        *(a.counts[ROWS:].tolist() for a in ancestors),
                    ],
                    "trees_per_grove": 1,
                }

    def parcels(
        self, blocks: list[tuple[Rows, dict]], trunks: list[Trunk]
    ) -> Iterator[Record]:
        """Yield one payload per grove: each row its branches need, once, with per-branch weights."""
        block_rows = concat_rows([rows for rows, _ in blocks])
        trunks_by_fit = defaultdict(list)
        block_rows["features"] = np.asfortranarray(block_rows["features"])
        for trunk in sorted(trunks, key=lambda trunk: trunk.tree):
            if any(self.seeds(trunk)):
                trunks_by_fit[trunk.fit_id].append(trunk)
        for fit_id, fit_trunks in trunks_by_fit.items():
            rows = self.trunks.view.by_column(block_rows, fit_id)
            encoder = RankEncoder(rows["features"])
            for grove, branches in self._by_grove(rows, fit_trunks).items():
                roots, sizes, positions, weights = zip(*branches)
                if any(map(len, positions)):
                    n_pieces = math.ceil(
                        max(sizes) / min(self.trunks.limit, BLOCK_ROWS)
                    )
                    payload = pickle.dumps(
                        (roots, _pack_points(rows, encoder, positions, weights))
                    )
                    yield {
                        "fit_id": fit_id,
                        "grove": grove,
                        "n_pieces": n_pieces,
                        "parcel": payload,
                    }

    def finished(self, parcels: pa.Table) -> pa.Table:
        """Grow and compress the branches of a grove from all of its payloads."""
        return pack_branches(
            grow_branches(*_unpack_payloads(parcels), self.trunks.growth)
        )

    def _by_grove(self, rows: Rows, trunks: list[Trunk]) -> dict[str, list[tuple]]:
        groves = defaultdict(list)
        for trunk in trunks:
            weights, specs = self.trunks.weights(trunk, rows), list(self.seeds(trunk))
            by_path = members(
                trunk, rows["features"], weights, (spec["path"] for spec in specs)
            )
            for spec in specs:
                root = {"tree": trunk.tree} | {
                    k: spec[k] for k in ("stage", "path", "lineage")
                }
                size = trunk.nodes[spec["path"]].counts[POINTS]
                index = by_path[spec["path"]]
                groves[spec["grove"]].append(
                    (root, size, index.astype(np.int32), weights[index])
                )
        return groves


def as_branch(limit: int, trunk: Trunk) -> Iterator[Record]:
    """Convert a trunk to a row of the model's branch table."""
    paths = sorted(trunk.nodes, key=lambda path: (len(path), path))
    nodes = [trunk.nodes[path] for path in paths]
    decrease_by_slot = np.zeros(trunk.width)
    for node in nodes:
        if node.slot != LEAF:
            decrease_by_slot[node.slot] += node.decrease
    yield vars(trunk) | {
        "n_nodes": len(nodes),
        "slot": [node.slot for node in nodes],
        "threshold": [node.threshold for node in nodes],
        "n_rows": [node.counts[ROWS] for node in nodes],
        "n_defective": [node.counts[DEFECTIVE] for node in nodes],
        "decrease_by_slot": decrease_by_slot,
        "exits": [
            (index, _grove_key(trunk, path, limit), node.counts[POINTS])
            for index, (path, node) in enumerate(zip(paths, nodes))
            if node.is_exit
        ],
    }


def repacked(parcels: pa.Table) -> pa.Table:
    """Merge payloads of an oversized exit into a block, deduplicating rows and summing weights."""
    _, points = _unpack_payloads(parcels)
    points["features"] = points["features"].features()
    keys = np.column_stack([points["features"], points["label"]])
    _, unique_indices, inverse = np.unique(
        keys.view(f"V{keys[0].nbytes}").ravel(), True, True
    )
    weights = np.bincount(inverse, points["weights"][:, 0]).astype(np.int64)
    block = pickle.dumps(taken(points, unique_indices) | {"weights": weights[:, None]})
    source = _source_key(parcels["fit_id"][0].as_py(), parcels["grove"][0].as_py())
    return pa.table({"source": [source], "block": [block]})


def _grove_key(trunk: Trunk, path: str, limit: int) -> str:
    """Return the grouping key of an exit.

    Exits of neighbouring trees share a key if their paths take the same sides of the same features.
    An exit with more than ``limit`` points gets its own key.
    """
    depths = range(len(trunk.path), len(path))
    split_path = "".join(
        f"{trunk.nodes[path[:depth]].slot}{path[depth]}" for depth in depths
    )
    if trunk.nodes[path].counts[POINTS] > limit:
        return f"{trunk.grove}/tree {trunk.tree}:{split_path}"
    return f"{trunk.grove}/{trunk.tree // trunk.trees_per_grove}:{split_path}"


def _source_key(fit_id: int | None, grove: str) -> str:
    return f"{fit_id}/{grove}"


def _pack_points(
    rows: Rows, encoder: RankEncoder, positions: tuple, weights: tuple
) -> Record:
    """Build a payload's points: rank-encoded features, labels and per-branch weights."""
    is_needed = np.zeros(len(rows["label"]), bool)
    is_needed[np.concatenate(positions)] = True
    needed = encoder.order.compress(is_needed[encoder.order])
    offsets = np.empty_like(encoder.order)
    offsets[needed] = np.arange(len(needed))
    matrix = np.zeros((len(needed), len(positions)), weights[0].dtype)
    for branch, (branch_positions, branch_weights) in enumerate(
        zip(positions, weights)
    ):
        matrix[offsets[branch_positions], branch] = branch_weights
    return {
        "features": encoder.packed(needed),
        "label": rows["label"][needed],
        "weights": matrix,
    }


def _unpack_payloads(parcels: pa.Table) -> tuple[list[Record], Record]:
    roots, parts = zip(
        *(pickle.loads(payload.as_buffer()) for payload in parcels["parcel"])
    )
    features = decode_selections([part.pop("features") for part in parts])
    return list(roots[0]), concat_rows(parts) | {"features": features}
