"""Reports over experiment score logs, which record each model's score for each module.

A hold-out log is keyed by ``run_id, run_stage, model_id, module_id``; a fold log has a ``fold``
instead of a stage. Both hold the ground truth ``defects`` and the ``score``, and may contain
duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.dates import utc_day
from faultcast.functions.quality import (
    CONFUSION_COUNT_COLUMNS,
    metric_columns,
    prediction,
)
from faultcast.operators.evaluation import (
    compare_metrics,
    confusion_metrics,
    summarise_folds,
    rank_by_metric,
)
from faultcast.operators.joins import Lookup
from faultcast.operators.ordered import SortedGroups
from faultcast.operators.roc import evaluate
from faultcast.runtime import materialize

MODEL_KEYS = ("run_id", "run_stage", "model_id")

_HAS_SCORE = "score between 0 and 1"
_IS_USABLE = f"{_HAS_SCORE} and defects is not null"


def filter_valid_scores(
    score_log: DataFrame, model_keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return deduplicated, labelled rows with a score in [0, 1], adding an integer ``label``.

    Supports both batch and streaming input.
    """
    deduplicated = score_log.where(_IS_USABLE).dropDuplicates(
        [*model_keys, "module_id"]
    )
    return deduplicated.withColumn("label", F.col("defects").cast("int"))


def build_leaderboards(score_log: DataFrame, model_specs: DataFrame) -> DataFrame:
    """Rank the models of each run and stage by F1, and by AUC to show where the two disagree."""
    results = evaluate(filter_valid_scores(score_log), MODEL_KEYS)
    for metric in ("f1", "auc"):
        results = rank_by_metric(
            results, metric, ["run_id", "run_stage"], "model_id", f"{metric}_rank"
        )
    return results.join(model_specs, "model_id", "left").selectExpr(
        *MODEL_KEYS,
        "model_name",
        "f1",
        "auc",
        "f1_rank",
        "auc_rank",
        "f1_rank = 1 as is_best",
    )


def compare_stages(
    score_log: DataFrame,
    stages: tuple[str, str],
    metrics: Sequence[str],
    suffixes: tuple[str, str],
) -> DataFrame:
    """Compare each run's models between two stages, on the modules that both stages scored."""
    keys = ["run_id", "model_id"]
    # A single aggregation both deduplicates rows and aligns the two stages.
    stage_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.max(F.when(F.col("run_stage") == stage, F.col("defects")))
            .cast("int")
            .alias("label"),
            F.max(F.when(F.col("run_stage") == stage, F.col("score"))).alias("score"),
        )
        for side, stage in enumerate(stages)
    ]
    paired_scores = (
        score_log.where(F.expr(_IS_USABLE) & F.col("run_stage").isin(*stages))
        .groupBy(*keys, "module_id")
        .agg(F.array(*stage_structs).alias("sides"))
        .where("sides[0].score is not null and sides[1].score is not null")
        .select(*keys, F.inline("sides"))
    )
    if "auc" in metrics:
        results = evaluate(paired_scores, [*keys, "side"])
    else:
        results = confusion_metrics(paired_scores, [*keys, "side"], *metrics)
    results = materialize(results.withColumn("n_test", F.expr("tn + fp + fn + tp")))
    before = results.where("side = 0")
    after = results.where("side = 1")
    return compare_metrics(before, after, [*keys, "n_test"], metrics, suffixes)


def compare_with_previous_run(score_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute F1 and recall for each run's models, with deltas from the study's previous run."""
    study_runs = runs.where("study is not null").select("study", "started_at", "run_id")
    newest_first = SortedGroups.of(
        study_runs, ["study"], F.desc("started_at"), F.desc("run_id")
    )
    run_pairs = newest_first.with_next("previous_run_id", F.col("run_id")).rows
    results = materialize(
        confusion_metrics(filter_valid_scores(score_log), MODEL_KEYS, "f1", "recall")
    )
    previous_results = results.selectExpr(
        "run_id as previous_run_id",
        "run_stage",
        "model_id",
        "struct(f1, recall) as previous",
    )
    return (
        results.join(run_pairs, "run_id")
        .join(previous_results, ["previous_run_id", "run_stage", "model_id"])
        .selectExpr(
            *MODEL_KEYS,
            "previous_run_id",
            "f1",
            "recall",
            "f1 - previous.f1 as delta_f1",
            "recall - previous.recall as delta_recall",
        )
    )


def quality_by_codebase(
    score_log: DataFrame, modules: DataFrame, codebases: DataFrame
) -> DataFrame:
    """Evaluate each model per codebase and stage across all runs, using the labels in ``modules``.

    Predictions are pre-aggregated per module so that modules scored in every run do not become hot
    keys in the join.
    """
    keys = ["codebase_id", "run_stage", "model_id"]
    prediction_counts = (
        score_log.where(_HAS_SCORE)
        .dropDuplicates([*MODEL_KEYS, "module_id"])
        .groupBy("module_id", "run_stage", "model_id", prediction())
        .count()
    )
    labels = modules.where("defects is not null").select(
        "module_id", "codebase_id", "defects"
    )
    confusion_aggs = [
        F.expr(f"sum(if(2 * int(defects) + prediction = {index}, count, 0)) as {name}")
        for index, name in enumerate(CONFUSION_COUNT_COLUMNS)
    ]
    counts = (
        prediction_counts.join(labels, "module_id").groupBy(*keys).agg(*confusion_aggs)
    )
    return counts.join(codebases, "codebase_id", "left").select(
        *keys,
        "codebase_name",
        "lang",
        *CONFUSION_COUNT_COLUMNS,
        *metric_columns("precision", "recall", "f1"),
    )


def find_missed_defects(
    score_log: DataFrame,
    modules: DataFrame,
    stage: str = "baseline",
    retry_stage: str = "smote",
) -> DataFrame:
    """Find the defective modules that every model missed in each run's ``stage``.

    ``caught_by`` lists the models that detected the defect in ``retry_stage``.
    """
    in_stage = F.col("run_stage") == stage
    is_caught_on_retry = (F.col("run_stage") == retry_stage) & (prediction() == 1)
    missed = materialize(
        score_log.where(
            F.expr(f"{_HAS_SCORE} and defects") & (in_stage | is_caught_on_retry)
        )
        .groupBy("run_id", "module_id")
        .agg(
            F.size(F.collect_set(F.when(in_stage, F.col("model_id")))).alias(
                "n_models"
            ),
            F.max(F.when(in_stage, F.col("score"))).alias("max_score"),
            F.sort_array(
                F.collect_set(F.when(is_caught_on_retry, F.col("model_id")))
            ).alias("caught_by"),
        )
        .where(prediction("max_score") == 0)
    )
    # A module may be missed in every run, so look up its name with a skew-tolerant join.
    missed_modules = modules.join(
        missed.select("module_id").distinct(), "module_id", "left_semi"
    )
    name_lookup = Lookup(
        missed_modules.select("module_id", "codebase_id", "module_name"), ["module_id"]
    )
    return name_lookup.join(missed, "left").select(
        "run_id",
        "module_id",
        "codebase_id",
        "module_name",
        "n_models",
        "max_score",
        "caught_by",
    )


def daily_quality(score_log: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics per UTC day, stage and model. Supports streaming."""
    dated_scores = score_log.withColumn("score_day", utc_day("scored_at")).drop(
        "scored_at"
    )
    counts = confusion_metrics(
        filter_valid_scores(dated_scores), ["score_day", "run_stage", "model_id"]
    )
    return counts.select("*", *metric_columns())


def cross_validation_ranking(fold_log: DataFrame, model_specs: DataFrame) -> DataFrame:
    """Summarise F1 across folds and rank each run's classifiers by mean F1."""
    classifiers = model_specs.where("not in_grid").select("model_id", "model_name")
    summary = _fold_summaries(fold_log, classifiers)
    return rank_by_metric(summary, "mean_f1", ["run_id"], "model_id")


def select_best_candidates(fold_log: DataFrame, model_specs: DataFrame) -> DataFrame:
    """Select the random forest hyperparameters with the best mean F1 in each run's grid search.

    Candidates that stopped early, with fewer folds than the run's maximum, are excluded.
    """
    param_columns = ["model_id", "n_trees", "max_depth", "min_split"]
    run_window = Window.partitionBy("run_id")
    complete_candidates = (
        _fold_summaries(fold_log, model_specs.where("in_grid").select(*param_columns))
        .withColumn("most_folds", F.max("n_folds").over(run_window))
        .where("n_folds = most_folds")
        .withColumn("n_candidates", F.count("*").over(run_window).cast("int"))
    )
    best_candidates = rank_by_metric(
        complete_candidates, "mean_f1", ["run_id"], "model_id"
    ).where("rank = 1")
    return best_candidates.select(
        "run_id", *param_columns, "mean_f1", "n_folds", "n_candidates"
    )


def _fold_summaries(fold_log: DataFrame, model_specs: DataFrame) -> DataFrame:
    model_keys = ["run_id", "model_id"]
    scores = filter_valid_scores(
        fold_log.join(model_specs, "model_id", "left_semi"), model_keys
    )
    fold_metrics = confusion_metrics(scores, [*model_keys, "fold"], "f1").join(
        model_specs, "model_id"
    )
    return summarise_folds(fold_metrics, ["run_id", *model_specs.columns])
