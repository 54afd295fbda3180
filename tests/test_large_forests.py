"""Test that forest training and scoring bound memory and shuffle size without changing results."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from faultcast.models.trees import cuts, groves, scoring
from faultcast.models.trees.branches import (
    NODE_BYTES,
    TreeTraverser,
    unpack_nodes,
    pack_branches,
)
from faultcast.models.trees.forest import ForestModel, RandomForest
from faultcast.models.trees.growing import grow_branches
from faultcast.models.trees.ranks import RankEncoder, rank_features, decode_selections
from faultcast.models.trees.settings import GrowthConfig, ForestShape
from faultcast.runtime import BROADCAST_BYTES, TASK_ROWS
from tests.support import (
    collect_column,
    examples,
    frame,
    impute_and_scale,
    settings,
    measure_peak_memory,
    collect_sorted_tuples,
)


def make_noisy_examples(spark, n_rows=1000, fit_id=0):
    rng = np.random.default_rng(0)
    values = rng.integers(50, size=(n_rows, 4)) / 7
    return examples(
        spark, values, values[:, 0] + rng.normal(0, 2, n_rows) > 3.5, fit_id
    )


def test_samples_are_compressed_and_shuffled_in_tree_batches(spark, monkeypatch):
    df = make_noisy_examples(spark, 4000)
    forest = RandomForest(ForestShape(12))
    unbatched_nodes = collect_sorted_tuples(forest.fit(df).nodes())
    monkeypatch.setattr(groves, "_WAVES_PER_BATCH", 0)
    monkeypatch.setattr(groves, "map_groups", mock.Mock(wraps=groves.map_groups))
    with settings(spark, {TASK_ROWS: 3000}):
        assert collect_sorted_tuples(forest.fit(df).nodes()) == unbatched_nodes
    assert groves.map_groups.call_count == 2
    for (payloads_df, *_, n_points), _ in groves.map_groups.call_args_list:
        assert n_points <= 4 * 4000
        assert (
            payloads_df.selectExpr("sum(length(parcel))").first()[0] < 4 * 8 * n_points
        )


def test_packed_branches_are_compact_and_match_unpacked_scores(spark):
    df = make_noisy_examples(spark)
    model = RandomForest(ForestShape(3)).fit(df)
    branches_df = model.tables()["branches"]
    assert (
        branches_df.selectExpr("sum(length(packed)) / sum(n_nodes)").first()[0]
        < NODE_BYTES / 4
    )

    table = branches_df.toArrow()
    schema = branches_df.drop("n_nodes", "packed").schema
    unpacked = [
        branch | unpack_nodes(table, index)
        for index, branch in enumerate(table.to_pylist())
    ]
    unpacked_df = frame(
        spark,
        [[branch[name] for name in schema.names] for branch in unpacked],
        schema.toDDL(),
    )
    scores = [
        list(collect_column(forest.score(df), "score"))
        for forest in (model, ForestModel(unpacked_df))
    ]
    assert scores[0] == scores[1]


def test_scoring_replicates_rows_per_matching_tree_group_in_batches(spark, monkeypatch):
    df = make_noisy_examples(spark).union(make_noisy_examples(spark, 20, fit_id=None))
    model = RandomForest(ForestShape(30)).fit(df)
    broadcast_scores = collect_sorted_tuples(model.score(df))
    monkeypatch.setattr(groves, "_WAVES_PER_BATCH", 0)
    monkeypatch.setattr(
        scoring, "map_with_partner", mock.Mock(wraps=scoring.map_with_partner)
    )
    with settings(spark, {BROADCAST_BYTES: 12_000}):
        assert (
            collect_sorted_tuples(ForestModel(**model.tables()).score(df))
            == broadcast_scores
        )
    batches = [call.args[0] for call in scoring.map_with_partner.call_args_list]
    first_counts, second_counts = (
        dict(batch_df.groupBy("fit_id").count().collect()) for batch_df in batches
    )
    assert first_counts == {0: 4 * 1000, None: 20} and list(second_counts) == [0]


def test_many_small_datasets_are_not_replicated_for_training(spark):
    n_datasets = 4 * spark.sparkContext.defaultParallelism
    df = spark.range(700 * n_datasets).selectExpr(
        "id div 700 as fit_id",
        "id as row_id",
        "int(id % 2) as label",
        "array(id % 2D) as features",
    )
    branches_df = RandomForest().fit(df).tables()["branches"]
    assert branches_df.count() == 100 * n_datasets
    assert branches_df.select("fit_id", "grove").distinct().count() == n_datasets


def test_refined_bin_has_one_cell_per_distinct_value():
    values = np.arange(6000.0) % 3
    bins = np.zeros((1, 6000), np.uint8)
    counts = np.column_stack([np.ones(6000, int), np.full(6000, 2), 2 * (values == 1)])
    spans = cuts.histogram_to_spans(counts.sum(axis=0)[None, None])
    edges = np.array([[-1.0, 3.0]])
    cells = cuts.count_cells(
        spans,
        cuts.select_spans_to_refine(spans),
        edges,
        bins,
        lambda _, indices: values[indices],
        counts,
    )
    assert cells["low"].tolist() == [0, 1, 2]
    assert cells["own"].tolist() == [
        [2000, 4000, 0],
        [2000, 4000, 4000],
        [2000, 4000, 0],
    ]


def test_scaled_decimals_compress_to_under_half_size(spark, monkeypatch):
    values = np.random.default_rng(0).lognormal(3, size=(16_000, 8)).round(2)
    df = examples(spark, impute_and_scale(values), np.arange(16_000) % 2)
    monkeypatch.setattr(groves, "map_groups", mock.Mock(wraps=groves.map_groups))
    RandomForest(ForestShape(1)).fit(df)
    payloads_df, *_, n_points = groves.map_groups.call_args.args
    assert payloads_df.selectExpr("sum(length(parcel))").first()[0] < 8 * 4 * n_points


@pytest.mark.parametrize("n_rows", [1, 5, 3000])
def test_rank_encoding_is_lossless(n_rows):
    rng = np.random.default_rng(n_rows)
    max_float = np.finfo(float).max
    columns = [
        (rng.lognormal(3, 2, n_rows).round(2) - 147.3) / 991.7,
        rng.normal(size=n_rows),
        rng.normal(size=n_rows) * 10.0 ** rng.integers(-300, 300, n_rows),
        rng.choice(
            [0, 5e-324, -5e-324, max_float, -max_float, np.inf, -np.inf, np.nan], n_rows
        ),
        1 + rng.integers(6, size=n_rows) * np.finfo(float).eps,
        np.ones(n_rows),
    ]
    first = np.column_stack(columns)
    second = np.column_stack(columns[::-1])
    all_indices = np.arange(n_rows)
    sample_indices = rng.permutation(n_rows)[::3]
    actual = decode_selections(
        [
            RankEncoder(first).packed(all_indices),
            RankEncoder(second).packed(sample_indices),
        ]
    )
    expected = np.vstack([first, second[sample_indices]])
    np.testing.assert_array_equal(actual.features(), expected)
    not_nan = ~np.isnan(expected.T)
    assert (actual.ranks == rank_features(expected).ranks)[not_nan].all()


def test_branches_are_unpacked_for_scoring_one_at_a_time():
    values = np.random.default_rng(0).random((5000, 3))
    labels = np.arange(5000) % 2
    points = {
        "features": values,
        "label": labels,
        "weights": np.ones((5000, 1), np.uint8),
    }
    root = {"tree": 0, "stage": 0, "path": "", "lineage": [], "grove": ""}
    branch = pack_branches(
        grow_branches([root], points, GrowthConfig(ForestShape(1), False))
    )
    branches = pa.concat_tables([branch] * 40).drop_columns("tree")
    branches = branches.append_column("tree", pa.array(range(40)))
    traverser, peak_bytes = measure_peak_memory(
        lambda: TreeTraverser(branches, [ForestShape(40)])
    )
    assert peak_bytes < 50 * sum(branches["n_nodes"].to_pylist())
    sums, _ = traverser.walk(values)
    assert (sums[:, 0] / sums.max() == labels).all()
