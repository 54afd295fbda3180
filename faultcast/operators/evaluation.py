"""Classification metrics at the default decision threshold.

These operators take rows with ``label`` and ``score`` from any source, plus the ``keys`` that
identify each model, so a single aggregation evaluates any number of models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import array_sum
from faultcast.functions.quality import confusion_counts, measure, metric_columns
from faultcast.operators.joins import null_safe_join
from faultcast.operators.ordered import with_row_number

_REPORT_METRICS = ("precision", "recall", "f1")


def confusion_metrics(
    scores: DataFrame, keys: Sequence[str], *metric_names: str
) -> DataFrame:
    """Return ``tn, fp, fn, tp`` per group, followed by the requested metrics."""
    counts = scores.groupBy(*keys).agg(*confusion_counts())
    return counts.select("*", *map(measure, metric_names))


def class_report(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support per group, in five rows identified by ``entry``.

    ``clean`` and ``defective`` treat that class as positive, and ``macro_avg`` and ``weighted_avg``
    average the two. The ``accuracy`` row stores its value in the ``f1`` column.
    """
    counts = confusion_metrics(scores, keys, "accuracy")
    class_metrics = F.struct(
        *metric_columns(*_REPORT_METRICS), F.expr("tp + fn as support")
    )
    swapped_counts = {
        "tp": F.col("tn"),
        "tn": F.col("tp"),
        "fp": F.col("fn"),
        "fn": F.col("fp"),
    }
    per_class_df = (
        counts.withColumns(
            {"defective": class_metrics, "n": F.expr("tn + fp + fn + tp")}
        )
        .withColumns(swapped_counts)
        .withColumn("clean", class_metrics)
    )

    def format_metrics(template: str) -> str:
        return ", ".join(template.format(name) for name in _REPORT_METRICS)

    weighted_template = (
        "(clean.{0} * clean.support + defective.{0} * defective.support) / n"
    )
    stack_sql = f"""
        stack(5,
              'clean', {format_metrics("clean.{0}")}, clean.support,
              'defective', {format_metrics("defective.{0}")}, defective.support,
              'accuracy', null, null, accuracy, n,
              'macro_avg', {format_metrics("(clean.{0} + defective.{0}) / 2")}, n,
              'weighted_avg', {format_metrics(weighted_template)}, n
        ) as (entry, precision, recall, f1, support)
    """
    return per_class_df.selectExpr(*keys, stack_sql)


def summarise_folds(fold_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the fold count and the mean, standard deviation, min and max of ``f1`` per group."""
    return fold_results.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg("f1").alias("mean_f1"),
        F.stddev_pop("f1").alias("std_f1"),
        F.min("f1").alias("min_f1"),
        F.max("f1").alias("max_f1"),
    )


def rank_by_metric(
    results: DataFrame,
    metric: str,
    keys: Sequence[str],
    tiebreak: Column | str,
    name: str = "rank",
) -> DataFrame:
    """Rank the models in each group by ``metric``, starting at 1, descending with nulls last.

    Values are rounded to 12 decimals so that floating-point summation order cannot affect the rank.
    """
    return with_row_number(
        results, keys, [F.round(metric, 12).desc_nulls_last(), tiebreak], name
    )


def rank_candidates(fold_results: DataFrame, *param_cols: str) -> DataFrame:
    """Return ``fold_f1`` (in fold order), ``mean_f1`` and ``is_best`` per grid ``candidate``."""
    candidates = (
        fold_results.groupBy("candidate", *param_cols)
        .agg(F.expr("sort_array(collect_list(struct(fold, f1))).f1 as fold_f1"))
        .withColumn("mean_f1", array_sum(F.col("fold_f1")) / F.size("fold_f1"))
    )
    ranked_df = rank_by_metric(candidates, "mean_f1", [], "candidate")
    return ranked_df.withColumn("is_best", F.col("rank") == 1).drop("rank")


def compare_metrics(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    suffixes: tuple[str, str] = ("before", "after"),
) -> DataFrame:
    """Join two result tables on ``keys``, with both values of each metric and ``delta_<metric>``."""
    suffixed_dfs = [
        df.selectExpr(*keys, *[f"{metric} as {metric}_{suffix}" for metric in metrics])
        for df, suffix in zip((before, after), suffixes, strict=True)
    ]
    columns = []
    for metric in metrics:
        before_col, after_col = (f"{metric}_{suffix}" for suffix in suffixes)
        columns += [
            before_col,
            after_col,
            f"{after_col} - {before_col} as delta_{metric}",
        ]
    return null_safe_join(*suffixed_dfs, keys).selectExpr(*keys, *columns)
