"""Euclidean k-nearest-neighbour search without a cross join.

The candidates are partitioned into cells. Searching a query's home cell gives a radius that is
guaranteed to contain its nearest neighbours, and only the other cells that intersect this radius
are probed next. Query vectors are deduplicated, and are replicated to other cells in batches.

When there are many cells, an exact search computes their bounding boxes and probes the nearest
cells first. The neighbours found there shrink the radius, which prunes some of the farther cells.

An exact search uses a few large cells, which tasks subdivide, to limit row replication. An
approximate search uses small cells, because its savings come from pruning at cell boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.operators.blocks import extend_schema, map_batches, map_with_partner
from faultcast.operators.cells import CELL_KEYS, LARGE_CELL_POINTS, CellIndex
from faultcast.operators.distances import (
    FOUND_SCHEMA,
    SMALL_CELL_POINTS,
    VectorSpace,
    merged_lists,
    radius_with_ties,
)
from faultcast.operators.fold_space import FoldSpace
from faultcast.operators.joins import Lookup, null_safe_join
from faultcast.runtime import materialize, materialize_with_metrics

EXACT = 1.0
APPROXIMATE = 0.5

_VECTOR_KEYS = ["fit_id", "_digest", "_check"]

# Cells within this fraction of the radius are probed first. If the index depth is below
# _MANY_HALVINGS, that pass would prune too few probes to justify its extra shuffle.
_NEAR_RADIUS_FRACTION = 1 / 3
_MANY_HALVINGS = 5

# Probe budget for one batch: per core, or per stored point or query vector if that is larger.
_VISITS_PER_CORE = 2**19
_VISITS_PER_STORED_ROW = 3

# Approximate number of query vectors sampled to estimate how many batches are needed.
_SAMPLE_VECTORS = 2**14


@dataclass(frozen=True)
class NeighbourSearch:
    """A search for the ``k`` nearest examples within the same ``fit_id``.

    ``reach`` is the fraction of a query's radius within which other cells are probed. ``EXACT``
    finds the true neighbours. A smaller fraction probes far fewer cells at a small loss of recall;
    the neighbours it returns are at most ``1 / reach`` times as far away as the true ``k``-th.
    """

    k: int = 5
    reach: float = EXACT
    exclude_self: bool = False

    def __post_init__(self) -> None:
        if self.k < 1 or not 0 <= self.reach <= EXACT:
            raise ValueError("k must be positive and reach must lie between 0 and 1")

    def join(self, queries: DataFrame, examples: DataFrame) -> DataFrame:
        """Join each query row to its ``k`` nearest ``examples``, or all of them if there are fewer.

        Replaces ``features`` with ``neighbour_id``, ``neighbour_label``, ``distance`` and ``rank``;
        ties go to the lower id. ``exclude_self`` skips the example with the query's own ``row_id``.
        Both inputs are read more than once, so they must be deterministic.
        """
        return self._pairs(queries, examples, VectorSpace())

    def across_folds(self, folds_df: DataFrame, space: FoldSpace) -> DataFrame:
        """Like :meth:`join`, but match raw rows against the rows of every other ``fit_id``.

        Rows are not copied per fold. Distances use the preprocessing of the query's own ``fit_id``.
        """
        # A literal key would be constant-folded, leaving some joins without a join key.
        pooled_cols = {
            "features": space.vector(),
            "fit_id": F.col("row_id").bitwiseAND(0),
        }
        pooled_df = folds_df.withColumn("_fold", F.col("fit_id")).withColumns(
            pooled_cols
        )
        return (
            self._pairs(pooled_df, pooled_df, space)
            .withColumn("fit_id", F.col("_fold"))
            .drop("_fold")
        )

    def _pairs(
        self, queries: DataFrame, examples: DataFrame, space: VectorSpace
    ) -> DataFrame:
        vectors = _with_digest(queries.select("fit_id", "features").distinct())
        neighbour_lookup = Lookup(self._nearest(vectors, examples, space), _VECTOR_KEYS)
        neighbours_sql = (
            "filter(_found, n -> n.neighbour_id != row_id)"
            if self.exclude_self
            else "_found"
        )
        ranked_sql = f"transform(slice({neighbours_sql}, 1, {self.k}), (n, index) -> struct(n, index + 1))"
        query_cols = queries.drop("features").columns
        pairs = neighbour_lookup.join(_with_digest(queries).drop("features"))
        pairs = pairs.select(
            *query_cols, F.expr(f"inline({ranked_sql}) as (_neighbour, rank)")
        )
        return pairs.select(*query_cols, "_neighbour.*", "rank")

    def _nearest(
        self, vectors: DataFrame, examples: DataFrame, space: VectorSpace
    ) -> DataFrame:
        """Return each vector's nearest examples, sorted by distance, as ``_found``."""
        n_neighbours = self.k + self.exclude_self
        capacity = LARGE_CELL_POINTS if self.reach == EXACT else SMALL_CELL_POINTS
        points = examples.select("fit_id", "row_id", "label", "features")
        cell_index = CellIndex.of(points, n_neighbours, space, capacity)

        def search_cells(probes: DataFrame, *extra_cols: str) -> DataFrame:
            schema = extend_schema(
                probes.select(*_VECTOR_KEYS, *extra_cols), FOUND_SCHEMA
            )
            kernel = partial(space.search, n_neighbours)
            return map_with_partner(
                probes, cell_index.points, CELL_KEYS, kernel, schema
            )

        unbounded = vectors.withColumns(
            {"row_id": F.col("_digest"), "radius": F.lit(math.inf)}
        )
        home_probes, metrics = materialize_with_metrics(
            cell_index.locate(unbounded), n_vectors=F.count("*")
        )
        if not cell_index.levels:
            return search_cells(home_probes)
        bounded = materialize(
            search_cells(home_probes, "row_id", "features", "radius", "cell")
        )
        del home_probes
        bounded, is_unvisited = bounded.withColumnRenamed("cell", "home"), F.expr(
            "cell != home"
        )
        if self.reach == EXACT and cell_index.depth >= _MANY_HALVINGS:
            cell_index, is_unvisited = cell_index.with_boxes(), is_unvisited & F.expr(
                "gap > near"
            )
            bounded = bounded.withColumn(
                "near", F.col("radius") * _NEAR_RADIUS_FRACTION
            )
            near_probes = cell_index.locate(
                bounded.drop("_found"), F.col("near")
            ).where("cell != home")
            merged = _merge_neighbours(search_cells(near_probes), bounded, n_neighbours)
            bounded = null_safe_join(
                bounded.drop("_found"), merged.hint("merge"), _VECTOR_KEYS, "left"
            )
            new_radius = F.least(
                "radius",
                radius_with_ties(F.get("_found", n_neighbours - 1)["distance"]),
            )
            bounded = materialize(bounded.withColumn("radius", new_radius))

        def build_probes(batch: DataFrame) -> DataFrame:
            return cell_index.locate(
                batch.drop("_found"), F.col("radius") * self.reach
            ).where(is_unvisited)

        def search_batch(batch: DataFrame) -> DataFrame:
            return _merge_neighbours(
                search_cells(build_probes(batch)), batch, n_neighbours
            )

        batches = _split_into_batches(
            bounded, build_probes, metrics["n_vectors"], cell_index
        )
        if len(batches) == 1:
            return search_batch(bounded)
        return reduce(
            DataFrame.union, [materialize(search_batch(batch)) for batch in batches]
        )


def _split_into_batches(
    vectors: DataFrame,
    build_probes: Callable[[DataFrame], DataFrame],
    n_vectors: int,
    cell_index: CellIndex,
) -> list[DataFrame]:
    """Split the vectors into batches whose probe count stays proportional to the stored rows."""
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    probe_budget = max(
        _VISITS_PER_CORE * n_cores,
        _VISITS_PER_STORED_ROW * max(cell_index.n_points, n_vectors),
    )
    if n_vectors * 2**cell_index.depth <= probe_budget:
        return [vectors]
    sample_step = math.ceil(n_vectors / _SAMPLE_VECTORS)
    estimated_probes = (
        sample_step
        * build_probes(vectors.where(f"pmod(_check, {sample_step}) = 0")).count()
    )
    n_batches = max(math.ceil(estimated_probes / probe_budget), 1)
    return [
        vectors.where(f"pmod(_check, {n_batches}) = {batch}")
        for batch in range(n_batches)
    ]


def _merge_neighbours(
    new_df: DataFrame, existing_df: DataFrame, n_neighbours: int
) -> DataFrame:
    """Merge each vector's new and existing neighbour lists, keeping the nearest in sorted order."""
    lists_df = new_df.union(existing_df.select(*new_df.columns)).where(
        "size(_found) > 0"
    )
    sorted_df = lists_df.repartition(*_VECTOR_KEYS).sortWithinPartitions(
        *reversed(_VECTOR_KEYS)
    )
    return map_batches(
        sorted_df, partial(merged_lists, n_neighbours), extend_schema(lists_df).toDDL()
    )


def _with_digest(df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of ``features`` as a join key, so results need not include the vector."""
    return df.selectExpr(
        "*", "xxhash64(features) as _digest", "xxhash64(1, features) as _check"
    )
