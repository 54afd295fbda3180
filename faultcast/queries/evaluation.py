"""Evaluate and compare models using the scores logged by experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.operators import roc, score_logs
from faultcast.operators.evaluation import class_report
from faultcast.operators.score_logs import MODEL_KEYS, filter_valid_scores
from faultcast.sources.tables import read_table

_CROSS_RUN_KEYS = ("run_stage", "model_id")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1, exact AUC and RMSE per model."""
    return roc.evaluate(
        filter_valid_scores(_read_score_log(spark, data_dir)), MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return class_report(
        filter_valid_scores(_read_score_log(spark, data_dir)), MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of every model, omitting redundant points."""
    return roc.roc_points(
        filter_valid_scores(_read_score_log(spark, data_dir)), MODEL_KEYS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximises F1 for every model."""
    return roc.best_thresholds(
        filter_valid_scores(_read_score_log(spark, data_dir)), MODEL_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC across all runs, with guaranteed bounds and without sorting."""
    return roc.approx_auc(
        filter_valid_scores(_read_score_log(spark, data_dir)), _CROSS_RUN_KEYS
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's achievable recall across all runs, in 1% steps of false positive rate."""
    return roc.approx_roc_points(
        filter_valid_scores(_read_score_log(spark, data_dir)), _CROSS_RUN_KEYS
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models of each run and stage by F1 and by AUC, and flag the best one."""
    specs = read_table(spark, data_dir, "model_specs")
    return score_logs.build_leaderboards(_read_score_log(spark, data_dir), specs)


def smote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's F1 and recall before and after SMOTE, on the same test modules."""
    return score_logs.compare_stages(
        _read_score_log(spark, data_dir),
        ("baseline", "smote"),
        ["f1", "recall"],
        ("before", "after"),
    )


def tuning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's F1 and AUC before and after tuning, on the same test modules."""
    return score_logs.compare_stages(
        _read_score_log(spark, data_dir),
        ("untuned", "baseline"),
        ["f1", "auc"],
        ("default", "tuned"),
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's models with those from the previous run of the same study."""
    runs = read_table(spark, data_dir, "experiment_runs")
    return score_logs.compare_with_previous_run(_read_score_log(spark, data_dir), runs)


def codebase_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model and codebase, using the labels in ``modules`` as ground truth."""
    modules, codebases = (
        read_table(spark, data_dir, name) for name in ("modules", "codebases")
    )
    return score_logs.quality_by_codebase(
        _read_score_log(spark, data_dir), modules, codebases
    )


def missed_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find defective test modules missed by all baseline models, and the SMOTE models detecting them."""
    return score_logs.find_missed_defects(
        _read_score_log(spark, data_dir), read_table(spark, data_dir, "modules")
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logged cross-validations, reporting the mean, standard deviation and range of fold F1."""
    folds, specs = (
        read_table(spark, data_dir, name) for name in ("fold_scores", "model_specs")
    )
    return score_logs.cross_validation_ranking(folds, specs)


def best_grid_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best random forest hyperparameters from every logged grid search."""
    folds, specs = (
        read_table(spark, data_dir, name) for name in ("fold_scores", "model_specs")
    )
    return score_logs.select_best_candidates(folds, specs)


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")
