"""Training examples packed into blocks of NumPy arrays, materialized once and scanned many times.

Spark then handles one value per block in each scan instead of one per row and feature.
Cross-validation folds share their blocks: tasks filter and preprocess the same rows for each fold.

Rows are packed within their existing partitions. If that fragments many datasets into small blocks,
each of which would need a partial aggregate per model and scan, the blocks are shuffled once and
compacted. They are also repartitioned if partitions hold many blocks, since Spark would send those
to Python in very large batches.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.operators.blocks import (
    map_batches,
    column_to_matrix,
    group_indices_by_key,
)
from faultcast.operators.joins import Lookup
from faultcast.operators.labelled import class_counts
from faultcast.operators.ordered import SortedGroups
from faultcast.operators.preparation import Preparation
from faultcast.operators.sweeps import (
    BLOCK_SCHEMA,
    BlockTable,
    Record,
    records_to_dataframe,
    map_records,
)
from faultcast.runtime import (
    materialize,
    materialize_with_metrics,
    repartition_if_small,
    task_rows,
)

# Equal-length arrays keyed by column: `row_id`, `label`, `features` and, in cross-validation, `fold`.
Rows = dict[str, np.ndarray]

BLOCK_ROWS = 2**15

# Target partition size when repartitioning, measured in full blocks.
_BLOCKS_PER_TASK = 4

# Datasets are fragmented if their block count exceeds the required count by this factor.
_FRAGMENTATION_THRESHOLD = 4

_SIZES_SCHEMA = "fit_id long, n_clean long, n_defective long, width int"


def taken(rows: Rows, indices: np.ndarray) -> Rows:
    """Return the rows at the given indices."""
    return {name: values.take(indices, axis=0) for name, values in rows.items()}


def concat_rows(parts: Sequence[Rows]) -> Rows:
    """Concatenate the rows of several blocks."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def prepared(features: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Impute and scale raw features using ``steps``, each a (position, fill, scale) triple."""
    positions, fills, scales = steps.T
    raw = features.take(positions.astype(int), axis=1)
    return np.where(np.isfinite(raw), (raw - fills) / scales, 0.0)


@dataclass(frozen=True)
class DatasetView:
    """A per-dataset view of stored rows. ``steps`` maps folds to their positions, fills and scales."""

    steps: Mapping[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, preparation: Preparation, folds: Sequence[int]) -> DatasetView:
        """Collect the steps of a small number of ``folds``; folds without training values get none."""
        steps = dict.fromkeys(folds, np.zeros((0, 3)))
        for fit_id, fold_steps in preparation.table.select("fit_id", "steps").collect():
            steps[fit_id] = np.array(
                [(step.position, step.fill, step.scale) for step in fold_steps]
            )
        return cls(steps)

    def __call__(self, rows: Rows, fit_id: int | None) -> Rows:
        """Return the preprocessed training rows for ``fit_id``."""
        if "fold" not in rows:
            return rows
        train_rows = taken(rows, np.flatnonzero(rows["fold"] != fit_id))
        del train_rows["fold"]
        if fit_id in self.steps:
            train_rows["features"] = prepared(
                train_rows["features"], self.steps[fit_id]
            )
        return train_rows

    def by_column(self, rows: Rows, fit_id: int | None) -> Rows:
        """Like ``__call__``, but for column-major features, avoiding full temporary copies."""
        if "fold" not in rows:
            return rows
        train_indices = np.flatnonzero(rows["fold"] != fit_id)
        columns = rows["features"].T
        train_rows = {
            name: rows[name].take(train_indices) for name in ("row_id", "label")
        }
        if fit_id not in self.steps:
            return train_rows | {"features": columns.take(train_indices, axis=1).T}
        features = np.empty((len(self.steps[fit_id]), len(train_indices)))
        for values, (position, fill, scale) in zip(features, self.steps[fit_id]):
            columns[int(position)].take(train_indices, out=values, mode="clip")
            missing_indices = np.flatnonzero(~np.isfinite(values))
            values -= fill
            values /= scale
            values[missing_indices] = 0.0
        return train_rows | {"features": features.T}


@dataclass(frozen=True)
class TrainingSets:
    """``n_rows`` rows stored in ``blocks``, and the ``fits`` that read them through ``view``.

    Each fit has a block ``source``, ``fit_id``, ``n_clean``, ``n_defective`` and ``width``.
    """

    blocks: BlockTable
    fits: DataFrame
    n_rows: int
    view: DatasetView = DatasetView()

    @classmethod
    def of(cls, examples: DataFrame | TrainingSets) -> TrainingSets:
        """Pack preprocessed examples into blocks by ``fit_id``, unless they are already packed."""
        if isinstance(examples, TrainingSets):
            return examples
        return cls._packed(examples.select("fit_id", "row_id", "label", "features"))

    @classmethod
    def in_folds(
        cls, parts: DataFrame, preparation: Preparation | None = None
    ) -> TrainingSets:
        """Build cross-validation sets in which each ``fit_id`` trains on the rows of all the others.

        Assumes a small number of folds. Rows must already be preprocessed unless ``preparation``
        is given, in which case each fold applies the steps for its ``fit_id``.
        """
        columns = ("0L as fit_id", "fit_id as fold", "row_id", "label", "features")
        full_set = cls._packed(parts.selectExpr(*columns))
        folds = class_counts(parts).collect()
        total = full_set.fits.first()
        view = (
            DatasetView.of(preparation, [fold.fit_id for fold in folds])
            if preparation
            else DatasetView()
        )
        fits = [
            {name: total[name] - fold[name] for name in ("n_clean", "n_defective")}
            | {"source": total.source, "fit_id": fold.fit_id}
            | {"width": len(view.steps[fold.fit_id]) if view.steps else total.width}
            for fold in (folds if len(folds) > 1 else [])
        ]
        fits_df = records_to_dataframe(
            parts.sparkSession, fits, f"source string, {_SIZES_SCHEMA}"
        )
        return replace(full_set, fits=fits_df, view=view)

    def only(self, fit_id: int) -> TrainingSets:
        """Filter to a single fit, reusing the same stored blocks."""
        return replace(self, fits=self.fits.where(F.col("fit_id") == fit_id))

    @classmethod
    def _packed(cls, examples: DataFrame) -> TrainingSets:
        limit = min(task_rows(examples.sparkSession), BLOCK_ROWS)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _rebatch(batches, limit):
                groups = group_indices_by_key(table, ["fit_id"])
                yield pa.RecordBatch.from_pylist(
                    [_to_block_record(table.take(indices)) for _, indices in groups]
                )

        row_hash = F.shiftrightunsigned(F.xxhash64("row_id"), 1)
        partitioned_df = repartition_if_small(examples, "row_id").withColumn(
            "lot", row_hash
        )
        packed_df = map_batches(
            partitioned_df, pack_batches, f"{BLOCK_SCHEMA}, {_SIZES_SCHEMA}"
        )
        blocks = materialize(
            packed_df.withColumn("serial", F.monotonically_increasing_id())
        )
        fits, stats = _summarise_datasets(blocks)
        n_rows = stats["n_rows"]
        n_partitions = stats["n_partitions"]
        n_required_blocks = stats["n_fits"] + n_partitions + n_rows // limit
        is_fragmented = stats["n_blocks"] > _FRAGMENTATION_THRESHOLD * n_required_blocks
        if n_rows > _BLOCKS_PER_TASK * BLOCK_ROWS * (
            1 if is_fragmented else n_partitions
        ):
            blocks = _repartition_blocks(blocks, n_rows, limit)
            fits, stats = _summarise_datasets(blocks)
        return cls(BlockTable(blocks.drop("serial"), stats["most"]), fits, n_rows)


def _summarise_datasets(blocks: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return one row per dataset in ``blocks``, along with overall size statistics."""
    with_partition_id = blocks.withColumn("part", F.spark_partition_id())
    agg_exprs = (
        "sum(n_clean) n_clean",
        "sum(n_defective) n_defective",
        "count(*) n",
        "max(part) part",
    )
    fits, stats = materialize_with_metrics(
        with_partition_id.groupBy("source", "fit_id", "width").agg(
            *map(F.expr, agg_exprs)
        ),
        n_fits=F.count("*"),
        n_rows=F.expr("zeroifnull(sum(n_clean + n_defective))"),
        n_blocks=F.zeroifnull(F.sum("n")),
        n_partitions=F.zeroifnull(F.max("part")) + 1,
        most=F.zeroifnull(F.max("n")),
    )
    return fits.drop("n", "part"), stats


def _repartition_blocks(blocks: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Shuffle blocks into evenly sized partitions, ordered by dataset, and compact them."""
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_rows / (n_cores * _BLOCKS_PER_TASK * BLOCK_ROWS))
    sizes = materialize(
        blocks.selectExpr("source", "serial", "n_clean + n_defective as n_rows")
    )
    sorted_sizes = SortedGroups.of(sizes, [], "source", "serial")
    end_offsets = sorted_sizes.with_running_sums(so_far=F.col("n_rows")).rows
    task_ids = end_offsets.selectExpr(
        "serial", f"int((so_far - n_rows / 2) / {n_rows} * {n_tasks}) as task"
    )
    partitioned_df = (
        Lookup(task_ids, ["serial"]).join(blocks).repartitionById(n_tasks, "task")
    )
    sorted_df = partitioned_df.sortWithinPartitions("source", "serial")
    return materialize(
        map_records(
            sorted_df,
            partial(_compact_blocks, limit),
            f"{BLOCK_SCHEMA}, {_SIZES_SCHEMA}",
        )
    )


def _compact_blocks(limit: int, blocks: Iterator[Record]) -> Iterator[Record]:
    """Merge adjacent blocks of the same dataset, up to ``limit`` rows per block."""
    for _, dataset_blocks in groupby(blocks, itemgetter("source", "width")):
        pending, n_pending = [], 0
        for block in dataset_blocks:
            n_rows = block["n_clean"] + block["n_defective"]
            if pending and n_pending + n_rows > limit:
                yield _merge_blocks(pending)
                pending, n_pending = [], 0
            pending.append(block)
            n_pending += n_rows
        yield _merge_blocks(pending)


def _merge_blocks(blocks: list[Record]) -> Record:
    if len(blocks) == 1:
        return blocks[0]
    counts = {
        name: sum(block[name] for block in blocks)
        for name in ("n_clean", "n_defective")
    }
    rows = concat_rows([pickle.loads(block["block"]) for block in blocks])
    return blocks[0] | counts | {"block": pickle.dumps(rows)}


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows; the last table may be smaller."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= n_rows:
            yield table.slice(0, n_rows).combine_chunks()
            table = table.slice(n_rows)
        pending = table.to_batches() if table.num_rows else []
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def _to_block_record(table: pa.Table) -> dict[str, object]:
    dtypes = {"row_id": np.int64, "label": np.int8, "fold": np.int32}
    present_columns = [name for name in dtypes if name in table.column_names]
    rows = {
        name: table[name].to_numpy().astype(dtypes[name]) for name in present_columns
    }
    rows["features"] = column_to_matrix(table)
    fit_id = table["fit_id"][0].as_py()
    n_defective = int(rows["label"].sum())
    return {
        "source": str(fit_id),
        "row_id": table["lot"][0].as_py(),
        "block": pickle.dumps(rows),
        "fit_id": fit_id,
        "n_clean": table.num_rows - n_defective,
        "n_defective": n_defective,
        "width": rows["features"].shape[1],
    }
