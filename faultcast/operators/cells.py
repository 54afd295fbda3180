"""Partition feature space into cells that each hold a bounded number of points.

An oversized cell is split into up to 256 subcells at the medians of a sample, along the sample's
principal axes, which suits strongly correlated features. Cells that are still oversized are split
again, so a few levels handle any size. The sample only determines the split planes (``walls``);
every point is assigned to a cell.

Split planes bound a cell along only a few axes. Its points' bounding box bounds it along all axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.draws import uniform
from faultcast.operators.blocks import (
    extend_schema,
    flatten_column,
    map_groups,
    map_with_lookup,
    column_to_matrix,
    with_arrays,
)
from faultcast.operators.boxes import principal_axes
from faultcast.operators.distances import VectorSpace
from faultcast.operators.joins import Lookup, null_safe_join
from faultcast.operators.ordered import top_n_per_group
from faultcast.runtime import materialize, materialize_with_metrics, task_rows

CELL_KEYS = ["fit_id", "cell"]

# A row is replicated for every cell it searches, so cells are as large as a task can easily hold.
LARGE_CELL_POINTS = 2**16
_TARGET_FILL = 0.7
_SAMPLE_PER_CELL = 128
_VISITS_PER_CHUNK = 2**13

# Splits are binary and nodes are numbered as in a heap. A cell id packs one node number per level,
# so the number of levels is limited by what fits in a bigint.
_MAX_SPLIT_DEPTH = 8
_MAX_LEVELS = 63 // (_MAX_SPLIT_DEPTH + 1)
_NO_SPLIT = -1
_SPLITS_SCHEMA = (
    "centre array<double>, axes array<double>, axis array<int>, wall array<double>"
)


@dataclass(frozen=True)
class CellIndex:
    """A spatial index: ``points`` with their ``cell`` ids, and each level's splits in ``space``."""

    points: DataFrame
    levels: list[Lookup]
    space: VectorSpace
    n_points: int

    @classmethod
    def of(
        cls,
        points: DataFrame,
        n_copies: int = 1,
        space: VectorSpace = VectorSpace(),
        capacity: int = LARGE_CELL_POINTS,
    ) -> CellIndex:
        """Partition each dataset's points, keeping the ``n_copies`` lowest ids of each vector."""
        capacity = min(capacity, task_rows(points.sparkSession))
        levels = _build_next_level(_assign_root_cell(points), capacity, 0, space)
        assigned_df = _route_to_cells(
            _assign_root_cell(_limit_duplicates(points, n_copies)), levels, None, space
        )
        points, metrics = materialize_with_metrics(assigned_df, n_points=F.count("*"))
        while metrics["n_points"] > capacity and len(levels) < _MAX_LEVELS:
            if not (
                next_level := _build_next_level(points, capacity, len(levels), space)
            ):
                break
            levels += next_level
            points = materialize(_route_to_cells(points, next_level, None, space))
        return cls(points, levels, space, metrics["n_points"])

    @property
    def depth(self) -> int:
        """The maximum split depth, summed over all levels."""
        return sum(level.facts["halvings"] for level in self.levels)

    def with_boxes(self) -> CellIndex:
        """Return the index with each cell's bounding box added, scanning the points only once."""
        coords_df = self.points.select(
            *CELL_KEYS, F.posexplode(self.space.place()).alias("slot", "value")
        )
        bounds_df = coords_df.selectExpr(
            *CELL_KEYS, "slot", "value as low", "value as high"
        )
        bounds_aggs = (F.min("low").alias("low"), F.max("high").alias("high"))
        levels, n_nodes = [], 2 ** (_MAX_SPLIT_DEPTH + 1)
        for depth, walls in reversed(list(enumerate(self.levels))):
            bounds_df = materialize(
                bounds_df.groupBy(*CELL_KEYS, "slot").agg(*bounds_aggs)
            )
            parent_cols = {
                "cell": F.expr(f"cell div {n_nodes}"),
                "part": F.col("cell") % n_nodes,
            }
            by_parent_df = bounds_df.withColumns(parent_cols | {"child": F.col("cell")})
            matched_df, unmatched_df = (
                walls.join(by_parent_df, how) for how in ("left_semi", "left_anti")
            )
            boxes_agg = F.collect_list(F.struct("part", "slot", "low", "high")).alias(
                "boxes"
            )
            with_boxes_df = null_safe_join(
                walls.table,
                matched_df.groupBy(*CELL_KEYS).agg(boxes_agg).hint("merge"),
                CELL_KEYS,
            )
            levels.insert(
                0, Lookup(with_boxes_df, CELL_KEYS, halvings=_max_split_depth())
            )
            bounds_df = matched_df.union(
                unmatched_df.withColumn("cell", F.col("child"))
            )
        return replace(self, levels=levels)

    def locate(self, rows: DataFrame, radius: Column | None = None) -> DataFrame:
        """Add each row's ``cell``, or replicate the row for every cell within ``radius``.

        Each replica has a ``gap``: a radius at which its cell is guaranteed to be returned too.
        """
        if radius is None:
            return _route_to_cells(
                _assign_root_cell(rows), self.levels, None, self.space
            )
        rows = _assign_root_cell(rows.withColumn("gap", F.lit(0.0)))
        slack = self.space.slack
        replicated_df = _route_to_cells(rows, self.levels, radius + slack, self.space)
        return replicated_df.withColumn("gap", F.col("gap") - slack)


def _build_next_level(
    points: DataFrame, capacity: int, depth: int, space: VectorSpace
) -> list[Lookup]:
    """Return one level of splits for the oversized cells, or an empty list if none can be split."""
    oversized = Lookup(
        points.groupBy(*CELL_KEYS).count().where(F.col("count") > capacity), CELL_KEYS
    )
    if oversized.is_empty:
        return []
    split_depth_sql = (
        f"least(ceil(log2(count / {capacity * _TARGET_FILL})), {_MAX_SPLIT_DEPTH})"
    )
    sample_rate = F.expr(f"{_SAMPLE_PER_CELL} * pow(2, halvings) / count")
    oversized_points = oversized.join(points).withColumn(
        "halvings", F.expr(split_depth_sql)
    )
    sample = oversized_points.where(uniform(depth, "walls", "row_id") < sample_rate)
    splits_df = map_groups(
        sample, CELL_KEYS, partial(_build_splits, space), _SPLITS_SCHEMA
    )
    walls = Lookup(splits_df, CELL_KEYS, halvings=_max_split_depth())
    return [] if walls.is_empty else [walls]


def _max_split_depth() -> Column:
    return F.max(F.bit_count(F.size("axis") - 1) - 1)


def _limit_duplicates(points: DataFrame, n_copies: int) -> DataFrame:
    # Put the hash first so that the sort rarely has to compare two arrays.
    hashed_df = points.withColumn("hash", F.xxhash64("fit_id", "features"))
    limited_df = top_n_per_group(
        hashed_df, ["hash", "fit_id", "features"], ["row_id"], n_copies
    )
    return limited_df.select(*points.columns)


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", F.lit(0).cast("long"))


def _route_to_cells(
    rows: DataFrame, levels: list[Lookup], radius: Column | None, space: VectorSpace
) -> DataFrame:
    rows = rows.withColumn("_within", F.lit(-np.inf) if radius is None else radius)
    for walls in levels:
        rows = map_with_lookup(
            rows, walls, partial(_route_to_subcells, space), extend_schema(rows)
        )
    return rows.drop("_within")


def _build_splits(space: VectorSpace, sample: pa.Table) -> pa.Table | None:
    coords = space.places(column_to_matrix(sample.sort_by("row_id")))
    centre, axes = principal_axes(coords)

    n_cells = 2 ** sample["halvings"][0].as_py()
    split_axes = np.full(2 * n_cells, _NO_SPLIT)
    thresholds = np.zeros(2 * n_cells)
    stack = [(1, (coords - centre) @ axes)]
    while stack:
        node, points = stack.pop()
        if node >= n_cells or (points == points[:1]).all():
            continue
        sorted_coords = np.sort(points, axis=0)
        n_trimmed = len(points) // 5
        widest_axis = np.lexsort(
            (
                sorted_coords[-1] - sorted_coords[0],
                sorted_coords[-1 - n_trimmed] - sorted_coords[n_trimmed],
            )
        )[-1]
        candidates = np.flatnonzero(np.diff(sorted_coords[:, widest_axis]))
        mid = candidates[np.abs(candidates + 1 - len(points) / 2).argmin()]
        split_axes[node], thresholds[node] = (
            widest_axis,
            sorted_coords[mid : mid + 2, widest_axis].mean(),
        )
        goes_right = points[:, widest_axis] > thresholds[node]
        stack += [(2 * node, points[~goes_right]), (2 * node + 1, points[goes_right])]
    if split_axes[1] == _NO_SPLIT:
        return None
    return pa.table(
        {
            "centre": [centre],
            "axes": [axes.ravel()],
            "axis": [split_axes],
            "wall": [thresholds],
        }
    )


def _route_to_subcells(
    space: VectorSpace, rows: pa.Table, walls: pa.Table
) -> Iterator[pa.Table]:
    """Assign each row to its subcell, and replicate it to the other subcells within its radius.

    A row may match every subcell, so the output is yielded in chunks to limit memory use.
    """
    if not walls.num_rows:
        yield rows
        return
    base_cell_id = rows["cell"][0].as_py() << (_MAX_SPLIT_DEPTH + 1)
    use_boxes = "boxes" in walls.column_names and "gap" in rows.column_names

    def build_chunk(matches: list[tuple]) -> pa.Table:
        indices, subcells, distances = map(np.concatenate, zip(*matches))
        routed = with_arrays(rows.take(indices), cell=base_cell_id + subcells)
        if not use_boxes:
            return routed
        gap = np.maximum(routed["gap"].to_numpy(), distances)
        return with_arrays(routed, gap=gap * (1 + 1e-12))

    pending, n_pending = [], 0
    for subcell_match in _iter_subcell_matches(space, rows, walls, use_boxes):
        pending.append(subcell_match)
        if (n_pending := n_pending + len(subcell_match[0])) >= _VISITS_PER_CHUNK:
            yield build_chunk(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield build_chunk(pending)


def _iter_subcell_matches(
    space: VectorSpace, rows: pa.Table, walls: pa.Table, use_boxes: bool
) -> Iterator[tuple]:
    """For each subcell, yield the matching row indices, its number, and the distances to it."""
    centre, split_axes, thresholds = (
        flatten_column(walls, name) for name in ("centre", "axis", "wall")
    )
    coords = space.places(column_to_matrix(rows))
    rotated = (coords - centre) @ flatten_column(walls, "axes").reshape(len(centre), -1)
    # Add a tolerance for the rounding error of the rotation.
    radii = rows["_within"].to_numpy() + 1e-12 * np.abs(rotated).sum(axis=1)
    boxes = _box_bounds(walls["boxes"][0].values, len(centre)) if use_boxes else None

    stack = [(1, np.arange(rows.num_rows), np.zeros_like(rotated))]
    while stack:
        node, indices, offsets = stack.pop()
        if not indices.size:
            continue
        if split_axes[node] == _NO_SPLIT:
            distances = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
            if use_boxes:
                node_coords = coords[indices]
                box_distances = np.linalg.norm(
                    node_coords - node_coords.clip(*boxes[:, node]), axis=1
                )
                in_range = ~(box_distances > radii[indices])
                indices = indices[in_range]
                distances = np.maximum(distances, box_distances)[in_range]
            yield indices, np.full(indices.size, node), distances
            continue
        split_offset = rotated[indices, split_axes[node]] - thresholds[node]
        far_offsets = offsets.copy()
        far_offsets[:, split_axes[node]] = split_offset
        crosses_split = (
            np.sqrt(np.einsum("ij,ij->i", far_offsets, far_offsets)) <= radii[indices]
        )
        for side, is_on_side in enumerate((~(split_offset > 0), split_offset > 0)):
            is_replica = crosses_split & ~is_on_side
            child_indices = np.concatenate([indices[is_on_side], indices[is_replica]])
            stack.append(
                (
                    2 * node + side,
                    child_indices,
                    np.vstack([offsets[is_on_side], far_offsets[is_replica]]),
                )
            )


def _box_bounds(boxes: pa.StructArray, n_dims: int) -> np.ndarray:
    """Return the lower and upper bounds, each indexed by subcell and dimension."""
    subcell, dim, *extents = (field.to_numpy() for field in boxes.flatten())
    bounds = np.zeros((2, 2 ** (_MAX_SPLIT_DEPTH + 1), n_dims))
    bounds[:, subcell, dim] = extents
    return bounds
