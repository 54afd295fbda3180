"""Test evaluation metrics on worked examples, and the error bounds of sketch-based metrics."""

import numpy as np
import pytest

from faultcast.operators.evaluation import class_report, compare_metrics, rank_by_metric
from faultcast.operators.roc import (
    best_thresholds,
    evaluate,
    roc_points,
    approx_auc,
    approx_roc_points,
)
from faultcast.queries import evaluation, evaluation_sql
from tests.support import frame, pairwise_auc, run_duckdb_sql, collect_sorted_tuples

PREDICTIONS_SCHEMA = "model string, label int, score double"
LABELS = [1, 0, 1, 1, 0, 1, 0, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.5, 0.3, 0.2, 0.1, 0.1]


@pytest.fixture
def worked(spark):
    return frame(
        spark,
        [("m", *row) for row in zip(LABELS, SCORES, strict=True)],
        PREDICTIONS_SCHEMA,
    )


def test_metrics_match_worked_example(spark, worked):
    edge_case_rows = [("flat", label, 0.1) for label in LABELS] + [
        ("one class", 0, 0.7)
    ]
    metrics_df = evaluate(
        worked.union(frame(spark, edge_case_rows, PREDICTIONS_SCHEMA)), ["model"]
    )
    flat, typical, one_class = collect_sorted_tuples(metrics_df)
    assert typical[1:] == pytest.approx(
        (5, 1, 1, 3, 0.8, 0.75, 0.75, 0.75, 0.875, 0.2**0.5)
    )
    assert flat[1:] == pytest.approx((6, 0, 4, 0, 0.6, 0, 0, 0, 0.5, 0.4**0.5))
    assert one_class[1:] == (0, 1, 0, 0, 0, 0, 0, 0, None, 1)


def test_roc_curve_drops_only_intermediate_collinear_point(worked):
    points = collect_sorted_tuples(
        roc_points(worked, ["model"]), "point_no", "fp", "tp"
    )
    expected_points = [(0, 0), (0, 1), (1, 2), (1, 3), (2, 4), (4, 4), (6, 4)]
    assert points == [
        (point_no, *point) for point_no, point in enumerate(expected_points)
    ]


def test_best_threshold_and_class_report(worked):
    best = best_thresholds(worked, ["model"]).first()
    assert (best.threshold, best.tp, best.fp, best.f1, best.f1_default) == (
        0.5,
        4,
        2,
        0.8,
        0.75,
    )
    per_class = {"clean": 5 / 6, "defective": 0.75}
    overall = {"accuracy": 0.8, "macro_avg": 19 / 24, "weighted_avg": 0.8}
    report_df = class_report(worked, ["model"])
    assert dict(collect_sorted_tuples(report_df, "entry", "f1")) == pytest.approx(
        per_class | overall
    )


def test_ranking_ignores_rounding_error_and_comparison_joins_on_key(spark):
    rows = [("a", 0.3), ("b", 0.1 + 0.2), ("c", None), ("d", 1)]
    metrics_df = frame(spark, rows, "m string, f1 double")
    ranks = collect_sorted_tuples(
        rank_by_metric(metrics_df, "f1", [], "m"), "rank", "m"
    )
    assert [model for _, model in ranks] == ["d", "a", "b", "c"]
    new_metrics_df = frame(spark, [("d", 0.25), ("e", 0)], "m string, f1 double")
    assert collect_sorted_tuples(
        compare_metrics(metrics_df, new_metrics_df, ["m"], ["f1"])
    ) == [("d", 1, 0.25, -0.75)]


def assert_sketches_within_tolerance(labels, scores, bounds, curve):
    auc = pairwise_auc(labels, scores)
    assert (bounds.n_defective, bounds.n_clean) == (labels.sum(), (1 - labels).sum())
    assert (
        bounds.auc_lo - 1e-12 <= auc <= bounds.auc_hi + 1e-12 <= bounds.auc_lo + 0.004
    )

    thresholds = np.append(np.unique(scores), np.inf)
    fpr, tpr = (
        (class_scores.size - np.searchsorted(np.sort(class_scores), thresholds))
        / class_scores.size
        for class_scores in (scores[labels == 0], scores[labels == 1])
    )
    assert sorted(curve.fpr_pct) == list(range(101))
    for max_fpr, approx_tpr in zip(curve.fpr_pct / 100, curve.tpr, strict=True):
        assert (
            tpr[fpr <= max_fpr - 0.004].max(initial=0)
            <= approx_tpr
            <= tpr[fpr <= max_fpr].max()
        )


def test_sketches_within_tolerance_for_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(8000) < 0.2).astype(int)
    signal = rng.normal(labels)
    scores_by_model = {
        "crowded": 1 - 1e-12 * np.exp(-signal),
        "tied": (signal.clip(-2, 2).round() + 2) / 4,
        "mostly one score": np.where(
            rng.random(8000) < 0.6, 0.5, 1 / (1 + np.exp(-signal))
        ),
    }
    rows = [
        (name, *row)
        for name in scores_by_model
        for row in zip(labels, scores_by_model[name], strict=True)
    ]
    scores_df = frame(
        spark, [*rows, ("one class", 1, 0.5)], PREDICTIONS_SCHEMA
    ).repartition(4)
    bounds = {row.model: row for row in approx_auc(scores_df, ["model"]).collect()}
    curves = approx_roc_points(scores_df, ["model"]).toPandas()
    assert tuple(bounds["one class"]) == ("one class", 1, 0, None, None, None)
    assert set(curves.model) == set(scores_by_model)
    for name, scores in scores_by_model.items():
        assert_sketches_within_tolerance(
            labels, scores, bounds[name], curves[curves.model == name]
        )


def test_sketches_within_tolerance_on_sample_warehouse(spark, warehouse):
    keys = ["run_stage", "model_id"]
    bounds = {
        row[:2]: row for row in evaluation.approx_roc_auc(spark, warehouse).collect()
    }
    curves = evaluation.approx_roc_curve(spark, warehouse).toPandas().groupby(keys)
    for key, group in (
        run_duckdb_sql(evaluation_sql.USABLE_SCORES, warehouse)
        .to_pandas()
        .groupby(keys)
    ):
        labels = group.label.to_numpy()
        scores = group.score.to_numpy()
        assert_sketches_within_tolerance(
            labels, scores, bounds[key], curves.get_group(key)
        )
