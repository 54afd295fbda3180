"""Decision tree and random forest learners and their fitted model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.models.base import BlockLearner
from faultcast.models.trees.branches import LEAF, node_paths, unpack_nodes
from faultcast.models.trees.groves import grow_tree_tables
from faultcast.models.trees.scoring import StoredTrees, score_in_batches
from faultcast.models.trees.settings import GrowthConfig, ForestShape
from faultcast.operators.blocks import map_batches
from faultcast.operators.training_sets import TrainingSets
from faultcast.runtime import BROADCAST_BYTES, materialize
from faultcast.schema import SEED, StreamingUnsupportedError

_NODE_SCHEMA = """
    fit_id long, tree int, path string, slot int, threshold double, n_rows long, n_defective long
"""


class TreeLearner(BlockLearner):
    """Base class for decision trees and random forests. Examples must have no missing values."""

    growth: GrowthConfig

    def fit(self, examples: DataFrame | TrainingSets) -> ForestModel:
        """Train the trees and return the fitted model."""
        tables = grow_tree_tables(TrainingSets.of(examples), self.growth)
        return ForestModel(reduce(DataFrame.unionByName, tables))

    def score_once(
        self, examples: DataFrame | TrainingSets, df: DataFrame
    ) -> DataFrame:
        """Compute ``fit(examples).score(df)``, keeping only one batch of trees at a time."""
        return _with_single_score(
            self.score_shapes_once(examples, df, [self.growth.shape])
        )

    def score_shapes_once(
        self,
        examples: DataFrame | TrainingSets,
        df: DataFrame,
        shapes: Sequence[ForestShape],
    ) -> DataFrame:
        """Compute ``fit(examples).score_shapes(df, shapes)``, one batch of trees at a time."""
        _require_enough_trees(shapes, self.growth.shape.n_trees)
        stored_trees = map(
            StoredTrees, grow_tree_tables(TrainingSets.of(examples), self.growth)
        )
        first, *second = islice(stored_trees, 2)
        if not second and first.batches is not None and len(first.batches) <= 1:
            return first.scores_in_place(df, shapes)
        return score_in_batches(df, chain([first], second, stored_trees), shapes)


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    """Trees trained on bootstrap samples. The score is the mean defect rate of the leaves reached."""

    shape: ForestShape = ForestShape()
    seed: int = SEED

    @property
    def growth(self) -> GrowthConfig:
        """Training config that samples rows per tree and features per node."""
        return GrowthConfig(self.shape, True, self.seed)


@dataclass(frozen=True)
class DecisionTree(TreeLearner):
    """A single tree, grown until its leaves are pure or no split improves them."""

    max_depth: int | None = None
    min_split: int = 2
    seed: int = SEED

    @property
    def growth(self) -> GrowthConfig:
        """Training config that uses every row and every feature."""
        return GrowthConfig(
            ForestShape(1, self.max_depth, self.min_split), False, self.seed
        )


class ForestModel:
    """The fitted trees of each dataset, stored as a DataFrame of branches (subtrees)."""

    def __init__(self, branches: DataFrame):
        if "packed" not in branches.columns:
            default_columns = {
                "n_nodes": F.size("slot"),
                "packed": F.lit(None).cast("binary"),
            }
            branches = branches.withColumns(default_columns)
        self._branches = branches
        self._trees = StoredTrees(branches)

    def score(self, df: DataFrame) -> DataFrame:
        """Score a batch DataFrame, or a stream if the trees are small enough to broadcast."""
        return _with_single_score(
            self.score_shapes(df, [ForestShape(self._trees.n_trees)])
        )

    def score_shapes(self, df: DataFrame, shapes: Sequence[ForestShape]) -> DataFrame:
        """Replace ``features`` with ``scores``, one for each of the smaller forest ``shapes``.

        A smaller forest equals the first trees of this one, truncated, so a grid search only needs
        to train its largest candidate.
        """
        _require_enough_trees(shapes, self._trees.n_trees)
        if self._trees.batches is not None:
            return self._trees.scores_in_place(df, shapes)
        if df.isStreaming:
            hint = f"raise {BROADCAST_BYTES}, or score each micro-batch in foreachBatch"
            raise StreamingUnsupportedError(
                f"These trees are too large to score a stream; {hint}"
            )
        return score_in_batches(materialize(df), [self._trees], shapes)

    @property
    def can_swap(self) -> bool:
        """Whether :meth:`score_swaps` is supported, which requires each tree to fit in one task."""
        return self._trees.are_whole

    def score_swaps(self, df: DataFrame, n_features: int) -> DataFrame:
        """Replace ``features`` and ``donor`` with ``scores``, one for each of ``n_features`` slots.

        Each is the row's score with the donor's value substituted in that slot. The variants are
        generated inside tasks, so a row is shuffled only once for all of them.
        """
        if n_features < 1 or not self.can_swap:
            raise ValueError(
                "Swaps need at least one slot, and trees that each fit into a task"
            )
        combined_df = df.withColumn("features", F.concat("features", "donor")).drop(
            "donor"
        )
        shapes = [ForestShape(self._trees.n_trees)]
        if self._trees.batches is not None:
            return self._trees.scores_in_place(combined_df, shapes, n_features)
        return score_in_batches(
            materialize(combined_df), [self._trees], shapes, n_features
        )

    def importances(self) -> DataFrame:
        """Return each ``slot``'s mean share of a tree's total Gini decrease, per dataset."""
        explode_slots = "posexplode(decrease_by_slot) as (slot, decrease)"
        return (
            self._branches.selectExpr("fit_id", "tree", explode_slots)
            .where("decrease > 0")
            .groupBy("fit_id", "tree", "slot")
            .agg(_share_of_sum("decrease", ["fit_id", "tree"]).alias("share"))
            .groupBy("fit_id", "slot")
            .agg(_share_of_sum("share", ["fit_id"]).alias("importance"))
        )

    def nodes(self) -> DataFrame:
        """Return one row per node. Examples with ``slot`` at or below ``threshold`` go left."""
        return map_batches(self._branches, _flatten_nodes, _NODE_SCHEMA).withColumns(
            {
                "slot": F.expr(f"nullif(slot, {LEAF})"),
                "threshold": F.expr(f"if(slot = {LEAF}, null, threshold)"),
                "gini": F.expr(
                    "2 * (n_defective / n_rows) * (1 - n_defective / n_rows)"
                ),
            }
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the fitted state, keyed by constructor argument name."""
        return {"branches": self._branches}


def _require_enough_trees(shapes: Sequence[ForestShape], n_trees: int) -> None:
    if any(shape.n_trees > n_trees for shape in shapes):
        raise ValueError(f"This forest has only {n_trees} trees")


def _with_single_score(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("score", F.col("scores")[0]).drop("scores")


def _share_of_sum(column: str, partition_by: Sequence[str]) -> Column:
    return F.sum(column) / F.sum(F.sum(column)).over(Window.partitionBy(*partition_by))


def _flatten_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            nodes = unpack_nodes(batch, row)
            paths = node_paths(batch["path"][row].as_py(), nodes["slot"].tolist())
            keys = {
                name: pa.repeat(batch[name][row], len(paths))
                for name in ("fit_id", "tree")
            }
            exit_indices = [link["node"] for link in batch["exits"][row].as_py() or []]
            non_exit_indices = np.delete(np.arange(len(paths)), exit_indices)
            yield pa.record_batch({"path": paths} | nodes | keys).take(non_exit_indices)
