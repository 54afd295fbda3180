"""Test that rows are packed into a few well-filled blocks regardless of input partitioning."""

import pickle

import numpy as np

from faultcast.operators import training_sets
from faultcast.operators.training_sets import TrainingSets
from tests.support import collect_sorted_tuples


def numbered(spark, n_rows, fit_id_expr):
    return spark.range(n_rows).selectExpr(
        f"{fit_id_expr} as fit_id",
        "id as row_id",
        "int(id < 600) as label",
        "array(id / 2) as features",
    )


def get_stored_row_ids(training_data):
    blocks = [
        (row.fit_id, pickle.loads(row.block))
        for row in training_data.blocks.table.collect()
    ]
    for _, block in blocks:
        assert (block["features"][:, 0] == block["row_id"] / 2).all()
        assert (block["label"] == (block["row_id"] < 600)).all()
    assert sorted(np.concatenate([block["row_id"] for _, block in blocks])) == [
        *range(training_data.n_rows)
    ]
    return [(fit_id, block["row_id"]) for fit_id, block in blocks]


def test_interleaved_datasets_are_compacted_into_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(training_sets, "BLOCK_ROWS", 200)
    training_data = TrainingSets.of(numbered(spark, 6000, "nullif(id % 30, 0)"))
    assert training_data.n_rows == 6000 and training_data.blocks.most <= 4
    assert all(
        (row_ids % 30 == (fit_id or 0)).all()
        for fit_id, row_ids in get_stored_row_ids(training_data)
    )
    assert (
        collect_sorted_tuples(training_data.fits, "n_clean", "n_defective")
        == [(180, 20)] * 30
    )


def test_partition_size_is_bounded_regardless_of_table_size(spark, monkeypatch):
    monkeypatch.setattr(training_sets, "BLOCK_ROWS", 100)
    n_rows = 1200 * spark.sparkContext.defaultParallelism
    training_data = TrainingSets.of(numbered(spark, n_rows, "0L"))
    block_sizes_df = training_data.blocks.table.selectExpr(
        "spark_partition_id() as task", "n_clean + n_defective n"
    )
    assert max(n for _, n in block_sizes_df.groupBy("task").sum("n").collect()) <= 500
    assert training_data.n_rows == n_rows and training_data.blocks.most == len(
        get_stored_row_ids(training_data)
    )
