"""Confusion matrix counts and classification metrics. The positive class is defective."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5

CONFUSION_COUNT_COLUMNS = ("tn", "fp", "fn", "tp")

_METRIC_FORMULAS = {
    "accuracy": "try_divide(tp + tn, tn + fp + fn + tp)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "rmse": "sqrt(try_divide(fp + fn, tn + fp + fn + tp))",
}


def prediction(score_col: str = "score") -> Column:
    """Return 1 if the score is strictly above the decision threshold, otherwise 0 (clean)."""
    return (F.col(score_col) > DECISION_THRESHOLD).cast("int").alias("prediction")


def confusion_counts() -> list[Column]:
    """Return aggregate expressions that compute ``tn, fp, fn, tp`` from ``label`` and ``score``."""
    cell = 2 * F.col("label") + prediction()
    return [
        F.count_if(cell == index).alias(name)
        for index, name in enumerate(CONFUSION_COUNT_COLUMNS)
    ]


def measure(name: str) -> Column:
    """Compute one metric from the columns ``tn, fp, fn, tp``, returning 0 where it is undefined.

    ``rmse`` is computed on hard predictions, so it equals ``sqrt(1 - accuracy)``.
    """
    return F.expr(f"coalesce({_METRIC_FORMULAS[name]}, 0D)").alias(name)


def metric_columns(*names: str) -> list[Column]:
    """Return columns for the named metrics, or for all metrics if none are given."""
    return [measure(name) for name in names or _METRIC_FORMULAS]
