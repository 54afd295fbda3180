"""Spark jobs for distributed tree training.

The top levels of a large tree (its trunk) are trained in distributed stages. The subtrees below
(branches) are trained in groups (groves), each of which runs within a single task.
"""

from __future__ import annotations

import math
import pickle
import threading
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.models.trees.binning import bin_blocks
from faultcast.models.trees.branches import BRANCH_SCHEMA, GROVE_KEY, pack_branches
from faultcast.models.trees.draws import bootstrap_counts
from faultcast.models.trees.exits import PAYLOAD_SCHEMA, TrunkExits, as_branch, repacked
from faultcast.models.trees.growing import grow_branches
from faultcast.models.trees.settings import GrowthConfig
from faultcast.models.trees.trunk import SUBTREE_TASK_SCHEMA, TrunkGrowth
from faultcast.operators.blocks import map_groups
from faultcast.operators.joins import Lookup
from faultcast.operators.sweeps import BLOCK_SCHEMA, BlockTable, ModelStates
from faultcast.operators.training_sets import (
    BLOCK_ROWS,
    TrainingSets,
    DatasetView,
    concat_rows,
)
from faultcast.runtime import (
    in_parallel,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
    task_rows,
)

# A dataset with less than this fraction of the stored rows is effectively already partitioned,
# like a node below a trunk. It needs no trunk as long as it fits in one task.
_SMALL_SHARE = 1 / 16

# For trees without a trunk: the maximum number of groves, and the minimum rows * trees per grove.
_MAX_GROVES = 8
_WORK_PER_GROVE = 2**15

# Target number of such groves per core across all datasets, since each one replicates its rows.
_GROVES_PER_CORE = 4

# Nodes with at most this many rows are not split further just to increase parallelism.
_MIN_LIMIT = 2**15

# Typically at most 1 / _ROUTES of the trees split on the same feature at the root.
_ROUTES = 4

# Samples are shuffled to their groves in batches, sized as the larger of this many task waves and
# this many copies of the stored rows. This keeps the number of scans from growing with row count.
_WAVES_PER_BATCH = 4
_COPIES_PER_BATCH = 4

# Run batches concurrently to keep the cores busy while one of them finishes. Forests trained in
# parallel share this limit; otherwise the storage used by their samples would add up.
_MAX_CONCURRENCY = 2
_CONCURRENCY_SEMAPHORE = threading.BoundedSemaphore(_MAX_CONCURRENCY)

# Number of batches whose trunks are trained in the same passes over the data.
_BATCHES_PER_TABLE = 32

# Approximate number of trees that use each row of a shared grove.
_TREES_PER_SHARED_ROW = 8

# Samples of an oversized exit node are materialized, taking this multiple of their payload size.
_OVERSIZED_CAPACITY_FACTOR = 6


def grow_tree_tables(
    training_sets: TrainingSets, growth: GrowthConfig
) -> Iterator[DataFrame]:
    """Yield materialized tables of complete trees: those without a trunk, then batches with one."""
    spark = training_sets.fits.sparkSession
    n_trees = growth.shape.n_trees
    n_cores = get_shuffle_partitions(spark)
    max_task_rows = task_rows(spark)
    row_limit = min(
        max_task_rows, max(2 * training_sets.n_rows * n_trees // n_cores, _MIN_LIMIT)
    )
    has_trunk = F.expr(
        f"width > 0 and n_rows > {min(row_limit, _SMALL_SHARE * training_sets.n_rows)}"
    )
    fits, metrics = materialize_with_metrics(
        training_sets.fits.withColumn("n_rows", F.expr("n_clean + n_defective")),
        n_large=F.count_if(has_trunk),
        large=F.sum(F.when(has_trunk, F.col("n_rows"))),
        unshared=F.sum(
            F.when(has_trunk & (F.col("n_rows") > max_task_rows), F.col("n_rows"))
        ),
        small=F.sum(F.when(~has_trunk, F.col("n_rows"))),
    )
    if metrics["small"] or not metrics["large"]:
        yield _grow_without_trunks(
            training_sets, fits.where(~has_trunk), growth, metrics["small"] or 1
        )
    if not metrics["large"]:
        return

    # Trees share a grove only if their entire dataset fits in one task.
    trees_per_grove = math.ceil(_ROUTES * metrics["n_large"] * n_trees / n_cores)
    roots_df = fits.where(has_trunk).selectExpr(
        "source",
        "fit_id",
        "width",
        "0 as stage",
        "'' as path",
        "cast(array() as array<array<long>>) as lineage",
        f"if(n_rows <= {max_task_rows}, {trees_per_grove}, 1) as trees_per_grove",
    )
    blocks = bin_blocks(training_sets.blocks, roots_df, training_sets.view)
    trainer = TrunkGrowth(growth, row_limit, training_sets.view)
    capacity = _max_batch_rows(spark, training_sets.n_rows) * (
        1 if metrics["unshared"] else _TREES_PER_SHARED_ROW
    )
    tree_loads = ((tree, metrics["large"]) for tree in range(n_trees))
    for trees, _ in tree_runs(tree_loads, _BATCHES_PER_TABLE * capacity):
        first, last = trees[0], trees[-1]
        batch_df = roots_df.selectExpr(
            "*", f"sequence({first}, {last}) as trees", f"'{first}' as grove"
        )
        yield reduce(
            DataFrame.unionByName, _grow_in_stages(blocks, batch_df, trainer, capacity)
        )


def plan_tree_batches(
    spark: SparkSession, n_trees: int, n_rows: int
) -> list[tuple[int, int]]:
    """Return inclusive tree index ranges, sized so that each tree can replicate ``n_rows`` rows."""
    batch_size = _max_batch_rows(spark, n_rows) // max(n_rows, 1)
    return [
        (first, min(first + batch_size, n_trees) - 1)
        for first in range(0, n_trees, batch_size)
    ]


def tree_runs(loads: Iterable[tuple[int, int]], room: float) -> list[tuple[range, int]]:
    """Group consecutive trees into batches and return each batch with its total load.

    A batch exceeds the capacity ``room`` only if it consists of a single tree.
    """
    batches = []
    for tree, load in sorted(loads):
        if batches and batches[-1][1] + load <= room:
            batches[-1] = range(batches[-1][0].start, tree + 1), batches[-1][1] + load
        else:
            batches.append((range(tree, tree + 1), load))
    return batches


def _max_batch_rows(spark: SparkSession, n_stored: int) -> int:
    rows_per_wave = spark.sparkContext.defaultParallelism * task_rows(spark)
    return max(_WAVES_PER_BATCH * rows_per_wave, _COPIES_PER_BATCH * n_stored)


def _grow_in_stages(
    blocks: BlockTable, roots_df: DataFrame, trainer: TrunkGrowth, room: int
) -> Iterator[DataFrame]:
    """Train each root's trunk and subtrees, shuffling about ``room`` samples per batch."""
    trunks = ModelStates.fitted(roots_df, trainer.start, trainer, blocks)
    schema = f"fit_id long, grove string, {BRANCH_SCHEMA}"
    trunks_df = materialize(trunks.flat_map(partial(as_branch, trainer.limit), schema))
    yield trunks_df
    is_oversized = (F.col("n_points") > trainer.limit).alias("is_crowded")
    grouped_exits = trunks_df.select("tree", F.inline("exits")).groupBy(
        "tree", is_oversized
    )
    loads = grouped_exits.agg(
        F.sum("n_points").alias("total"), F.max("n_points").alias("most")
    ).collect()

    def plan_batches(oversized: bool, room: float) -> list[tuple[range, int]]:
        return tree_runs(
            ((row.tree, row.total) for row in loads if row.is_crowded == oversized),
            room,
        )

    def grow_batch(trees: range, n_samples: int) -> DataFrame:
        small_exits = TrunkExits(trainer, trees, crowded=False)
        with _CONCURRENCY_SEMAPHORE:
            payloads_df = trunks.map_blocks(blocks, small_exits.parcels, PAYLOAD_SCHEMA)
            branches_df = materialize(
                map_groups(
                    payloads_df,
                    GROVE_KEY,
                    small_exits.finished,
                    BRANCH_SCHEMA,
                    n_samples,
                )
            )
        return branches_df.coalesce(get_shuffle_partitions(roots_df.sparkSession))

    work_queues = [
        starmap(grow_batch, plan_batches(False, room)[i::_MAX_CONCURRENCY])
        for i in range(_MAX_CONCURRENCY)
    ]
    yield from chain(
        *in_parallel(
            roots_df.sparkSession, *(partial(list, queue) for queue in work_queues)
        )
    )
    for trees, n_samples in plan_batches(True, room / _OVERSIZED_CAPACITY_FACTOR):
        oversized_exits = TrunkExits(trainer, trees, crowded=True)
        payloads_df = trunks.map_blocks(blocks, oversized_exits.parcels, PAYLOAD_SCHEMA)
        bucketed_df = payloads_df.withColumn(
            "piece", F.pmod(F.xxhash64("grove", "row_id"), "n_pieces")
        )
        blocks_df = materialize(
            map_groups(
                bucketed_df, [*GROVE_KEY, "piece"], repacked, BLOCK_SCHEMA, n_samples
            )
        )
        max_exit_size = max(load.most for load in loads if load.tree in trees)
        n_buckets = math.ceil(max_exit_size / min(trainer.limit, BLOCK_ROWS))
        next_roots_df = materialize(
            trunks.flat_map(oversized_exits.seeds, SUBTREE_TASK_SCHEMA)
        )
        next_blocks = bin_blocks(
            BlockTable(blocks_df, n_buckets), next_roots_df, trainer.view
        )
        yield from _grow_in_stages(next_blocks, next_roots_df, trainer, room)


def _grow_without_trunks(
    training_sets: TrainingSets, fits: DataFrame, growth: GrowthConfig, n_rows: int
) -> DataFrame:
    n_trees = growth.shape.n_trees
    n_cores = fits.sparkSession.sparkContext.defaultParallelism
    target_groves = (
        f"least(ceil(n_rows * {n_trees} / {_WORK_PER_GROVE}), {_MAX_GROVES}, {n_trees})"
    )
    capped_groves = f"least({target_groves}, ceil(n_rows * {_GROVES_PER_CORE * n_cores} / {n_rows}))"
    forests_df = fits.selectExpr(
        "source", "fit_id", "n_rows", f"int({capped_groves}) as n_groves"
    )
    forest_lookup = Lookup(
        forests_df,
        ["source"],
        n_points=F.expr(f"zeroifnull(sum(n_rows * {target_groves}))"),
    )
    blocks_df = forest_lookup.join(training_sets.blocks.table.select("source", "block"))
    replicated_df = blocks_df.selectExpr(
        "*", "explode(sequence(0, n_groves - 1)) as grove"
    )
    grow_fn = partial(_grow_whole_trees, growth, training_sets.view)
    trees_df = map_groups(
        replicated_df,
        GROVE_KEY,
        grow_fn,
        BRANCH_SCHEMA,
        forest_lookup.facts["n_points"],
    )
    return materialize(trees_df.withColumn("grove", F.col("grove").cast("string")))


def _grow_whole_trees(
    growth: GrowthConfig, view: DatasetView, blocks: pa.Table
) -> pa.Table:
    fit_id, first_tree, n_groves = (
        blocks[name][0].as_py() for name in (*GROVE_KEY, "n_groves")
    )
    rows = view(
        concat_rows([pickle.loads(block.as_buffer()) for block in blocks["block"]]),
        fit_id,
    )
    trees = range(first_tree, growth.shape.n_trees, n_groves)
    weights = np.zeros((len(trees), len(rows["label"])), np.uint8)
    if growth.randomised:
        weights[:] = [
            bootstrap_counts(growth.seed, tree, rows["row_id"]) for tree in trees
        ]
    weights[~weights.any(axis=1)] = 1
    roots = [{"tree": tree, "stage": 0, "path": "", "lineage": []} for tree in trees]
    return pack_branches(grow_branches(roots, rows | {"weights": weights.T}, growth))
