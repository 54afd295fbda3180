"""Test trees against brute-force split search, and forests against their exported nodes."""

import pickle
from functools import partial
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from faultcast.models.trees import groves
from faultcast.models.trees.draws import bootstrap_counts
from faultcast.models.trees.forest import DecisionTree, ForestModel, RandomForest
from faultcast.models.trees.scoring import StoredTrees
from faultcast.models.trees.settings import ForestShape
from faultcast.runtime import BROADCAST_BYTES, TASK_ROWS
from faultcast.schema import DataError
from tests.support import collect_column, examples, settings, collect_sorted_tuples


def generate_noisy_data(n_rows=600):
    """Generate features and noisy labels.

    Feature 0 is predictive, feature 3 is constant and a third of the feature rows are duplicates.
    """
    rng = np.random.default_rng(0)
    values = np.column_stack(
        [rng.lognormal(size=(n_rows, 2)), rng.integers(4, size=n_rows), np.ones(n_rows)]
    )
    values[::3] = values[0]
    return values, (np.log(values[:, 0]) + rng.normal(0, 0.4, n_rows) > 0.3).astype(int)


def get_rows_by_node_path(nodes, values):
    """Apply one tree's split rules and return a mask of the rows reaching each node, by path."""
    row_masks = {"": np.ones(len(values), bool)}
    for node in nodes.sort_values("path").dropna(subset="slot").itertuples():
        goes_left = values[:, int(node.slot)] <= node.threshold
        row_masks[node.path + "L"] = row_masks[node.path] & goes_left
        row_masks[node.path + "R"] = row_masks[node.path] & ~goes_left
    assert sorted(row_masks) == sorted(nodes.path)
    return row_masks


def decrease(labels, goes_left):
    def weighted_gini(node_labels):
        return 2 * node_labels.sum() * (1 - node_labels.mean())

    return (
        weighted_gini(labels)
        - weighted_gini(labels[goes_left])
        - weighted_gini(labels[~goes_left])
    )


def best_impurity_decrease(values, labels):
    candidate_splits = [
        feature <= value for feature in values.T for value in np.unique(feature)[:-1]
    ]
    return max(
        (decrease(labels, goes_left) for goes_left in candidate_splits), default=0.0
    )


def scores_from_rules(nodes, values, shape):
    """Return the defective fraction at each row's terminal node, averaged over all trees."""
    total = np.zeros(len(values))
    for tree in range(shape.n_trees):
        tree_nodes = nodes[nodes.tree == tree]
        row_masks = get_rows_by_node_path(tree_nodes, values)
        tree_scores = np.zeros(len(values))
        for node in tree_nodes.sort_values("path", ascending=False).itertuples():
            reached_max_depth = len(node.path) >= shape.depth_limit
            if (
                np.isnan(node.slot)
                or reached_max_depth
                or node.n_rows < shape.min_split
            ):
                tree_scores[row_masks[node.path]] = node.n_defective / node.n_rows
        total += tree_scores
    return total / shape.n_trees


def count_trunk_splits(model):
    trunks_df = model.tables()["branches"].where("exits is not null")
    return trunks_df.selectExpr("zeroifnull(sum(size(slot) div 2))").first()[0]


@pytest.mark.parametrize("task_rows", [1000, 120])
def test_splits_are_optimal_and_leaves_have_no_remaining_gain(spark, task_rows):
    values, labels = generate_noisy_data()
    with settings(spark, {TASK_ROWS: task_rows}):
        model = DecisionTree().fit(examples(spark, values, labels))
    nodes = model.nodes().toPandas()
    assert (count_trunk_splits(model) == 1) == (task_rows > len(labels))

    row_masks = get_rows_by_node_path(nodes, values)
    for node in nodes.itertuples():
        node_values = values[row_masks[node.path]]
        node_labels = labels[row_masks[node.path]]
        assert (node.n_rows, node.n_defective) == (len(node_labels), node_labels.sum())
        is_leaf = np.isnan(node.slot)
        gain = (
            0
            if is_leaf
            else decrease(node_labels, node_values[:, int(node.slot)] <= node.threshold)
        )
        assert gain == pytest.approx(
            best_impurity_decrease(node_values, node_labels), abs=1e-9
        )


@pytest.mark.parametrize(
    "learner", [DecisionTree(), RandomForest(ForestShape(7))], ids=["one", "forest"]
)
def test_distributed_and_task_local_splits_produce_same_model(
    spark, monkeypatch, learner
):
    monkeypatch.setattr("faultcast.models.trees.binning._BINS", 8)
    monkeypatch.setattr(groves, "_WAVES_PER_BATCH", 2)
    values, labels = generate_noisy_data()
    # A duplicated feature creates ties, and constant features force nodes to sample more features.
    df = examples(spark, values[:, [0, 1, 2, 0, 3, 3, 3, 3]], labels)

    def fit_and_collect(task_rows, small_share=0.0, max_levels=12):
        with settings(spark, {TASK_ROWS: task_rows}), monkeypatch.context() as patch:
            patch.setattr(groves, "_SMALL_SHARE", small_share)
            patch.setattr(
                groves,
                "TrunkGrowth",
                partial(groves.TrunkGrowth, max_levels=max_levels),
            )
            model = learner.fit(df)
        assert (count_trunk_splits(model) == 0) == (small_share == 1)
        scores = list(collect_column(model.score(df), "score"))
        with settings(spark, {BROADCAST_BYTES: 0}):
            assert (
                list(collect_column(ForestModel(**model.tables()).score(df), "score"))
                == scores
            )
        return (
            collect_sorted_tuples(model.nodes()),
            scores,
            collect_column(model.importances(), "importance", "slot"),
        )

    *local_result, local_importances = fit_and_collect(1_000_000, small_share=1)
    for *distributed_result, importances in (
        fit_and_collect(1_000_000),
        fit_and_collect(200),
        fit_and_collect(230, max_levels=2),
    ):
        assert distributed_result == local_result
        assert importances == pytest.approx(local_importances, rel=1e-12)
    assert list(collect_column(learner.score_once(df, df), "score")) == local_result[1]


def test_root_splits_are_distributed_and_subtrees_share_shuffled_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(groves, "map_groups", mock.Mock(wraps=groves.map_groups))
    model = RandomForest(ForestShape(200)).fit(examples(spark, *generate_noisy_data()))
    assert count_trunk_splits(model) == 200
    payloads = groves.map_groups.call_args.args[0].toPandas()
    payloads["n_rows"] = [
        len(pickle.loads(payload)[1]["label"]) for payload in payloads.parcel
    ]
    assert payloads.groupby("grove").n_rows.sum().max() < 600
    assert payloads.n_rows.sum() < 10 * 600


def test_scoring_batches_trees_to_fit_broadcast_limit(
    spark, tmp_path, capsys, monkeypatch
):
    df = examples(spark, *generate_noisy_data())
    with_unknown_fit_df = df.union(examples(spark, *generate_noisy_data(9), fit_id=5))
    model = RandomForest(ForestShape(9)).fit(df)
    monkeypatch.setattr(StoredTrees, "_by_stage", None)
    branches_df = model.tables()["branches"]
    expected_scores = list(collect_column(model.score(df), "score"))
    with settings(spark, {BROADCAST_BYTES: 14_000}):
        batches = StoredTrees(branches_df).batches
        scores_df = ForestModel(branches_df).score(with_unknown_fit_df)
    assert len(batches) > 1 and [tree for batch in batches for tree in batch] == list(
        range(9)
    )
    assert list(collect_column(scores_df, "score")) == expected_scores
    scores_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1

    with settings(spark, {BROADCAST_BYTES: 6000}):
        assert StoredTrees(branches_df).batches is None
        assert (
            list(
                collect_column(
                    ForestModel(branches_df).score(with_unknown_fit_df), "score"
                )
            )
            == expected_scores
        )

    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path))
    with settings(spark, {BROADCAST_BYTES: 100}), pytest.raises(
        DataError, match="too large"
    ):
        ForestModel(branches_df).score(stream_df)


def test_empty_bootstrap_sample_falls_back_to_all_rows(spark):
    df = examples(spark, np.array([[0.0], [1.0]]), [0, 1])
    roots_df = RandomForest(ForestShape(40)).fit(df).nodes().where("path = ''")
    sample_sizes = [
        bootstrap_counts(42, tree, np.arange(2)).sum() for tree in range(40)
    ]
    assert 0 in sample_sizes and list(collect_column(roots_df, "n_rows", "tree")) == [
        n or 2 for n in sample_sizes
    ]


def test_empty_training_set_produces_no_scores(spark):
    df = examples(spark, *generate_noisy_data(5))
    assert DecisionTree().fit(df.limit(0)).score(df).collect() == []
    assert DecisionTree().score_once(df.limit(0), df).collect() == []


def test_root_exceeding_task_row_limit_separates_rare_class(spark):
    uniform_expr = "pmod(xxhash64(id, {}), 1000000007) / 1000000007"
    df = spark.range(135_000).selectExpr(
        "id & 0 as fit_id",
        "id as row_id",
        f"array({uniform_expr.format(0)}, {uniform_expr.format(1)}) as features",
        "int(features[0] > 0.98) as label",
    )
    root, *leaves = DecisionTree().fit(df).nodes().sort("path").collect()
    assert (root.slot, root.threshold) == (0, pytest.approx(0.98, abs=1e-4))
    assert [leaf.gini for leaf in leaves] == [0, 0]


def test_one_shot_scoring_with_distributed_splits_matches_fitted_model(spark):
    df = examples(spark, *generate_noisy_data())
    forest = RandomForest(ForestShape(3))
    shapes = [ForestShape(3), ForestShape(2, 1), ForestShape(3, None, 350)]
    with settings(spark, {TASK_ROWS: 330}):
        one_shot_scores = collect_column(
            forest.score_shapes_once(df, df, shapes), "scores"
        )
    assert (
        one_shot_scores
        == collect_column(forest.fit(df).score_shapes(df, shapes), "scores")
    ).all()


def test_bootstrap_samples_are_independent_with_expected_out_of_bag_rate():
    counts = np.array(
        [bootstrap_counts(42, tree, np.arange(50_000)) for tree in range(2)]
    )
    assert [counts.mean(), counts.var()] == pytest.approx([1, 1], abs=0.02)
    assert (counts == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)
    assert abs(np.corrcoef(counts)[0, 1]) < 0.02


@pytest.mark.parametrize("task_rows", [1000, 300])
def test_scores_and_importances_match_exported_split_rules(spark, task_rows):
    values, labels = generate_noisy_data()
    df = examples(spark, values, labels)
    shapes = [
        ForestShape(6),
        ForestShape(2),
        ForestShape(6, 0),
        ForestShape(5, 1),
        ForestShape(6, 4, 10),
        ForestShape(6, None, 350),
    ]
    with settings(spark, {TASK_ROWS: task_rows}):
        model = RandomForest(ForestShape(6)).fit(df)
        scores = collect_column(model.score_shapes(df, shapes), "scores")
    nodes = model.nodes().toPandas()
    for shape, actual in zip(shapes, scores.T, strict=True):
        assert actual == pytest.approx(scores_from_rules(nodes, values, shape))
    assert len(set(scores[::3, 0])) == 1

    impurity = (nodes.gini * nodes.n_rows).set_axis([nodes.tree, nodes.path])
    gains = np.zeros((6, 4))
    for node in nodes.dropna(subset="slot").itertuples():
        parent, left, right = (
            impurity[node.tree, node.path + suffix] for suffix in ("", "L", "R")
        )
        gains[node.tree, int(node.slot)] += parent - left - right
    expected = (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
    assert collect_column(model.importances(), "importance", "slot") == pytest.approx(
        expected[:3]
    )
    assert expected.argmax() == 0 and expected[3] == 0


def test_truncated_forest_matches_forest_trained_with_same_shape(spark):
    df = examples(spark, *generate_noisy_data())
    shape = ForestShape(40, max_depth=5, min_split=10)
    truncated_df = RandomForest(ForestShape(200)).fit(df).score_shapes(df, [shape])
    retrained_df = RandomForest(shape).fit(df.repartition(5, "row_id")).score(df)
    assert collect_column(truncated_df, "scores").ravel() == pytest.approx(
        collect_column(retrained_df, "score"), abs=1e-12
    )


def test_single_fit_handles_datasets_with_different_feature_and_row_counts(cramped):
    values, labels = generate_noisy_data(180)
    single_class_values = np.arange(150.0)[:, None]
    df = (
        examples(cramped, values, labels, None)
        .union(examples(cramped, single_class_values, np.ones(150), 1))
        .union(examples(cramped, np.zeros((4, 0)), [0, 0, 0, 1], 2))
    )
    scores = DecisionTree().fit(df).score(df).toPandas().sort_values("row_id")
    expected = np.where(np.arange(180) % 3 == 0, labels[::3].mean(), labels)
    assert list(scores[scores.fit_id.isna()].score) == pytest.approx(list(expected))
    assert list(scores[scores.fit_id == 1].score) == [1.0] * 150
    assert list(scores[scores.fit_id == 2].score) == [0.25] * 4
