"""Distributed scoring for tree ensembles.

Trees that are small enough are sent to the executors in a few size-limited broadcasts, which avoids
shuffling rows and supports streaming. Otherwise, rows are shuffled to bundles of complete trees or,
if even a single tree is too large, stage by stage to the subtree groups (groves) that they reach.
All three strategies sum the same fixed-point integers, so they produce identical scores. Shuffled
rows are replicated only a few times per batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from faultcast.models.trees.branches import (
    GROVE_KEY,
    NODE_BYTES,
    TreeTraverser,
    fixed_point_scale,
)
from faultcast.models.trees.groves import plan_tree_batches, tree_runs
from faultcast.models.trees.settings import ForestShape
from faultcast.operators.blocks import (
    array_column,
    extend_schema,
    flatten_column,
    map_with_partner,
    column_to_matrix,
    group_indices_by_key,
    with_arrays,
)
from faultcast.operators.joins import Lookup
from faultcast.runtime import get_broadcast_threshold, materialize

_MAX_BROADCASTS = 4
_BRANCH_BYTES = 256

# Approximate number of nodes that a task unpacks from a bundle at a time, and the largest tree it
# unpacks whole, as a multiple of the broadcast threshold.
_MAX_NODES_PER_CHUNK = 2**18
_MAX_UNSPLIT_TREE_SIZE = 2

# Limits on rows * trees per call. The lower one applies when each traversal may emit a row copy.
_MAX_TRAVERSALS_PER_CHUNK = 2**22
_MAX_ROW_COPIES_PER_PASS = 2**19


class StoredTrees:
    """A materialized table containing all branches of a set of trees."""

    def __init__(self, branches: DataFrame):
        self._branches = branches.drop("decrease_by_slot")

    @property
    def n_trees(self) -> int:
        """The highest tree index plus one."""
        return max((size.tree for size in self._sizes), default=0) + 1

    @property
    def are_whole(self) -> bool:
        """Whether each individual tree of each dataset fits in a single task."""
        max_bytes = _MAX_UNSPLIT_TREE_SIZE * get_broadcast_threshold(
            self._branches.sparkSession
        )
        return all(size.largest <= max_bytes for size in self._sizes)

    @cached_property
    def batches(self) -> list[range] | None:
        """Tree ranges that each fit in a broadcast, or ``None`` if too large or too many."""
        max_bytes = get_broadcast_threshold(self._branches.sparkSession)
        batches = []
        batch_bytes = 0
        for size in self._sizes:
            if size.n_bytes > max_bytes:
                return None
            if not batches or batch_bytes + size.n_bytes > max_bytes:
                batches = [*batches, range(size.tree, size.tree)]
                batch_bytes = 0
            batches[-1], batch_bytes = (
                range(batches[-1].start, size.tree + 1),
                batch_bytes + size.n_bytes,
            )
        return batches if len(batches) <= _MAX_BROADCASTS else None

    def scores_in_place(
        self, rows: DataFrame, shapes: Sequence[ForestShape], n_swaps: int = 0
    ) -> DataFrame:
        """Replace ``features`` with ``scores``, one per shape, by broadcasting the trees.

        Requires ``batches`` not to be ``None``. With ``n_swaps``, ``features`` holds the row's own
        values followed by a donor row's. The row is then scored once for each of the first
        ``n_swaps`` features, with the donor's value substituted for that feature.
        """
        broadcasts = self._shipped
        divisors = np.array(_score_divisors(shapes, n_swaps), float)

        @F.arrow_udf("array<double>")
        def score_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            @cache
            def get_traversers(key: tuple) -> list[TreeTraverser]:
                payloads = (broadcast.value for broadcast in broadcasts)
                return [
                    TreeTraverser(table[slices[key]], shapes)
                    for table, slices in payloads
                    if key in slices
                ]

            for fit_ids, features in batches:
                batch = pa.table({"fit_id": fit_ids, "features": features})
                means = np.full((batch.num_rows, len(divisors)), np.nan)
                for key, indices in group_indices_by_key(batch, ["fit_id"]):
                    values = column_to_matrix(batch.take(indices))
                    if sums := [
                        _sum_leaf_scores(traverser, values, n_swaps)
                        for traverser in get_traversers(key)
                    ]:
                        means[indices.to_numpy()] = sum(sums) / divisors
                yield array_column(means.ravel(), np.full(len(means), len(divisors)))

        # Mark the UDF nondeterministic, or filter pushdown would copy it and score every row twice.
        scored_df = rows.withColumn(
            "scores", score_udf.asNondeterministic()("fit_id", "features")
        )
        return scored_df.drop("features").where("not isnan(scores[0])")

    def share_sums(
        self,
        rows: DataFrame,
        n_rows: int,
        shapes: Sequence[ForestShape],
        n_swaps: int = 0,
    ) -> Iterator[DataFrame]:
        """Yield the shuffled rows for each tree batch, with partial leaf score ``_sums`` per shape.

        ``n_swaps`` is only supported when ``are_whole`` is true.
        """
        if self.are_whole:
            return self._by_bundle(rows, n_rows, shapes, n_swaps)
        tree_batches = plan_tree_batches(rows.sparkSession, len(self._sizes), n_rows)
        return (
            self._by_stage(rows, shapes, self._sizes[first : last + 1])
            for first, last in tree_batches
        )

    def _by_bundle(
        self, rows: DataFrame, n_rows: int, shapes: Sequence[ForestShape], n_swaps: int
    ) -> Iterator[DataFrame]:
        """Score each dataset's rows, replicated once per broadcast-sized bundle of its packed trees."""
        spark = rows.sparkSession
        n_bytes = (
            F.coalesce(F.length("packed"), NODE_BYTES * F.col("n_nodes"))
            + _BRANCH_BYTES
        )
        n_bundles = F.least(
            F.ceil(F.sum(n_bytes) / get_broadcast_threshold(spark)),
            F.lit(len(self._sizes)),
        )
        bundle_counts_df = self._branches.groupBy("fit_id").agg(
            n_bundles.cast("int").alias("_bundle")
        )
        bundle_lookup = Lookup(
            bundle_counts_df, ["fit_id"], most=F.zeroifnull(F.max("_bundle"))
        )
        replicated_df = bundle_lookup.join(rows).withColumn(
            "_bundle", F.expr("explode(sequence(1, _bundle))")
        )
        bundles_df = bundle_lookup.join(self._branches).withColumn(
            "_bundle", F.expr("1 + tree % _bundle")
        )

        def score_block(block: pa.Table, trees: pa.Table) -> pa.Table | None:
            if not trees.num_rows:
                return None
            values = column_to_matrix(block)
            chunks = _iter_tree_chunks(trees, block.num_rows)
            sums = sum(
                _sum_leaf_scores(TreeTraverser(chunk, shapes), values, n_swaps)
                for chunk in chunks
            )
            return _with_sums(block, sums)

        schema = extend_schema(rows.drop("features"), "_sums array<long>")
        for first, last in plan_tree_batches(
            spark, bundle_lookup.facts["most"], n_rows
        ):
            in_batch = F.col("_bundle").between(first + 1, last + 1)
            join_sides = replicated_df.where(in_batch), bundles_df.where(in_batch)
            yield map_with_partner(
                *join_sides, ["fit_id", "_bundle"], score_block, schema
            )

    def _by_stage(
        self, rows: DataFrame, shapes: Sequence[ForestShape], sizes: list[Row]
    ) -> DataFrame:
        branches_df = self._branches.where(
            F.col("tree").between(sizes[0].tree, sizes[-1].tree)
        )
        grouped_roots = branches_df.where("stage = 0").groupBy(*GROVE_KEY)
        groves_by_fit = grouped_roots.agg(
            F.collect_list("tree").alias("_trees")
        ).groupBy("fit_id")
        entry_points_df = groves_by_fit.agg(
            F.expr("collect_list(struct(grove as _grove, _trees)) as _entries")
        )
        routed_df = (
            Lookup(entry_points_df, ["fit_id"])
            .join(rows)
            .select(*rows.columns, F.inline("_entries"))
        )
        schema = extend_schema(routed_df, "_sums array<long>")

        def score_block(block: pa.Table, branches: pa.Table) -> pa.Table:
            return _traverse_block(
                block, TreeTraverser(branches.sort_by("tree"), shapes)
            )

        last_stage = max(size.last_stage for size in sizes)
        partial_sum_dfs = []
        for stage in range(last_stage + 1):
            groves_df = branches_df.where(f"stage = {stage}").withColumn(
                "_grove", F.col("grove")
            )
            block_rows = (
                _MAX_TRAVERSALS_PER_CHUNK
                if stage == last_stage
                else _MAX_ROW_COPIES_PER_PASS
            ) / len(sizes)
            traversed_df = map_with_partner(
                routed_df,
                groves_df,
                ["_grove", "fit_id"],
                score_block,
                schema,
                block_rows,
            )
            traversed_df = (
                traversed_df if stage == last_stage else materialize(traversed_df)
            )
            partial_sum_dfs.append(
                traversed_df.where("_grove is null").drop(
                    "features", "_grove", "_trees"
                )
            )
            routed_df = traversed_df.where("_grove is not null").drop("_sums")
        return reduce(DataFrame.union, partial_sum_dfs)

    @cached_property
    def _sizes(self) -> list[Row]:
        n_parts = 1 + F.zeroifnull(F.array_size("exits")) + F.size("lineage") / 8
        n_bytes = F.sum(
            NODE_BYTES * F.col("n_nodes").cast("long") + _BRANCH_BYTES * n_parts
        )
        last_stage = F.max("stage").alias("stage")
        tree_sizes_df = self._branches.groupBy("fit_id", "tree").agg(
            n_bytes.alias("own"), last_stage
        )
        agg_exprs = (
            "sum(own) as n_bytes",
            "max(own) as largest",
            "max(stage) as last_stage",
        )
        return sorted(
            tree_sizes_df.groupBy("tree").agg(*map(F.expr, agg_exprs)).collect()
        )

    @cached_property
    def _shipped(self) -> list[Broadcast]:
        """One broadcast per batch, holding its branch table and each dataset's slice of it."""
        broadcasts = []
        for trees in self.batches:
            branches_df = self._branches.where(
                F.col("tree").between(trees[0], trees[-1])
            )
            table = branches_df.toArrow().sort_by("fit_id")
            groups = group_indices_by_key(table, ["fit_id"])
            slices = {
                key: slice(indices[0].as_py(), indices[-1].as_py() + 1)
                for key, indices in groups
            }
            broadcasts.append(
                branches_df.sparkSession.sparkContext.broadcast((table, slices))
            )
        return broadcasts


def score_in_batches(
    rows: DataFrame,
    tree_tables: Iterable[StoredTrees],
    shapes: Sequence[ForestShape],
    n_swaps: int = 0,
) -> DataFrame:
    """Replace ``features`` with ``scores``, one per shape, accumulating one tree batch at a time."""
    group_cols = rows.drop("features").columns
    n_rows = rows.count()
    totals_df = None
    divisors = _score_divisors(shapes, n_swaps)
    sums_agg = F.array(
        *(F.expr(f"sum(_sums[{i}])") for i in range(len(divisors)))
    ).alias("_sums")
    for trees in tree_tables:
        for partial_sums_df in trees.share_sums(rows, n_rows, shapes, n_swaps):
            combined_df = (
                partial_sums_df
                if totals_df is None
                else partial_sums_df.unionByName(totals_df)
            )
            totals_df = materialize(combined_df.groupBy(*group_cols).agg(sums_agg))
    means = (F.expr(f"_sums[{i}] / {divisor}") for i, divisor in enumerate(divisors))
    return totals_df.select(*group_cols, F.array(*means).alias("scores"))


def _score_divisors(shapes: Sequence[ForestShape], n_swaps: int) -> list[int]:
    return [fixed_point_scale(shapes) * shape.n_trees for shape in shapes] * max(
        n_swaps, 1
    )


def _sum_leaf_scores(
    traverser: TreeTraverser, values: np.ndarray, n_swaps: int
) -> np.ndarray:
    """Sum each row's leaf scores per shape, repeating for each swapped feature if there are any."""
    if not n_swaps:
        return traverser.walk(values)[0]
    original, donor = np.hsplit(values, 2)
    variants = (
        np.where(np.arange(original.shape[1]) == feature_idx, donor, original)
        for feature_idx in range(n_swaps)
    )
    return np.hstack([traverser.walk(variant)[0] for variant in variants])


def _iter_tree_chunks(branches: pa.Table, n_rows: int) -> Iterator[pa.Table]:
    """Yield chunks of complete trees, limited by node count and by traversals for ``n_rows`` rows."""
    node_counts = branches.group_by("tree", use_threads=False).aggregate(
        [("n_nodes", "sum")]
    )
    loads = (
        node_counts["n_nodes_sum"].to_numpy()
        + n_rows * _MAX_NODES_PER_CHUNK // _MAX_TRAVERSALS_PER_CHUNK
    )
    for trees, _ in tree_runs(
        zip(node_counts["tree"].to_pylist(), loads), _MAX_NODES_PER_CHUNK
    ):
        yield branches.filter(pc.is_in(branches["tree"], pa.array(trees, pa.int32())))


def _with_sums(block: pa.Table, sums: np.ndarray) -> pa.Table:
    return with_arrays(
        block, _sums=array_column(sums.ravel(), np.full(len(sums), sums.shape[1]))
    )


def _traverse_block(block: pa.Table, traverser: TreeTraverser) -> pa.Table:
    """Return each row with its ``_sums``, plus one copy per grove where its traversal continues."""
    entry_mask = np.zeros((len(traverser.trees), block.num_rows), bool)
    parent_indices = block["_trees"].combine_chunks().value_parent_indices().to_numpy()
    entry_mask[
        np.searchsorted(traverser.trees, flatten_column(block, "_trees")),
        parent_indices,
    ] = True
    sums, next_grove_idx = traverser.walk(column_to_matrix(block), entry_mask)
    partial_sums = _with_sums(
        block.drop_columns(["features", "_grove", "_trees"]), sums
    )

    tree_idx, row_idx = np.nonzero(next_grove_idx >= 0)
    routing_keys = (
        next_grove_idx[tree_idx, row_idx].astype(np.int64) * block.num_rows + row_idx
    )
    unique_keys, n_trees = np.unique(routing_keys, return_counts=True)
    grove_idx, row_idx = np.divmod(unique_keys, block.num_rows)
    forwarded_rows = with_arrays(
        block.take(row_idx),
        _grove=pa.array(traverser.next_groves, pa.string()).take(grove_idx),
        _trees=array_column(
            traverser.trees[tree_idx[np.argsort(routing_keys)]], n_trees
        ),
    )
    return pa.concat_tables([partial_sums, forwarded_rows], promote_options="default")
