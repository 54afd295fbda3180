"""Threshold-independent score evaluation: ROC curves, AUC and optimal thresholds.

The exact operators count both classes per distinct score and take cumulative sums. The approximate
operators use a histogram of a few hundred buckets instead, which avoids sorting the scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.quality import (
    CONFUSION_COUNT_COLUMNS,
    DECISION_THRESHOLD,
    measure,
    metric_columns,
)
from faultcast.operators.joins import Lookup
from faultcast.operators.ordered import SortedGroups, with_bin
from faultcast.runtime import materialize

_CLASS_COUNTS = ("count_if(label = 0) as clean", "count_if(label = 1) as defective")
_DEFAULT_THRESHOLD_COUNTS = (
    f"sum(if(score > {DECISION_THRESHOLD}, 0, clean)) as tn",
    f"sum(if(score > {DECISION_THRESHOLD}, clean, 0)) as fp",
    f"sum(if(score > {DECISION_THRESHOLD}, 0, defective)) as fn",
    f"sum(if(score > {DECISION_THRESHOLD}, defective, 0)) as tp",
)


def evaluate(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1, exact AUC and RMSE per group.

    AUC is the probability that a defective row scores higher than a clean one, with ties counting
    as half. It is null if either class is absent.
    """
    # Count pairs as decimals so the sum is exact, order-independent and safe from bigint overflow.
    auc_expr = """
        try_divide(double(sum(cast(clean as decimal(15)) * (2 * tp - defective))),
                   2D * sum(clean) * sum(defective)) as auc
    """
    totals = (
        _cumulative_class_counts(scores, keys)
        .rows.groupBy(*keys)
        .agg(*map(F.expr, [*_DEFAULT_THRESHOLD_COUNTS, auc_expr]))
    )
    threshold_metrics = metric_columns("accuracy", "precision", "recall", "f1")
    return totals.select(
        *keys, *CONFUSION_COUNT_COLUMNS, *threshold_metrics, "auc", measure("rmse")
    )


def roc_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve, starting at the origin, for each group with both classes.

    Points with equal incoming and outgoing steps are dropped, as they do not affect the curve.
    """
    step = F.struct("clean", "defective")
    is_first = F.expr("fp = clean and tp = defective")
    is_corner = is_first | ~step.eqNullSafe(F.col("next_step"))
    corners = (
        _cumulative_class_counts(scores, keys)
        .with_next("next_step", step)
        .where(F.expr("fp_total > 0 and tp_total > 0") & is_corner)
        .numbered("point_no")
    )
    point = "named_struct('point_no', point_no, 'threshold', score, 'fp', fp, 'tp', tp)"
    origin = (
        "named_struct('point_no', 0L, 'threshold', double(null), 'fp', 0L, 'tp', 0L)"
    )
    points_with_origin = (
        f"inline(if(point_no = 1, array({origin}, {point}), array({point})))"
    )
    return corners.rows.selectExpr(
        *keys, points_with_origin, "fp_total", "tp_total"
    ).selectExpr(
        *keys,
        "point_no",
        "threshold",
        "fp",
        "tp",
        "fp / fp_total as fpr",
        "tp / tp_total as tpr",
    )


def best_thresholds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the threshold that maximises F1 for each group with defects.

    Rows with ``score >= threshold`` are predicted defective, and ties go to the highest threshold.
    ``f1_default`` holds the F1 at the default threshold for comparison.
    """
    candidates = (
        _cumulative_class_counts(scores, keys)
        .rows.where("tp_total > 0")
        .withColumn("fn", F.expr("tp_total - tp"))
    )
    best = F.max(F.struct(measure("f1"), "score", "tp", "fp", "fn")).alias("best")
    return (
        candidates.groupBy(*keys)
        .agg(best, *map(F.expr, _DEFAULT_THRESHOLD_COUNTS))
        .withColumn("f1_default", measure("f1"))
        .select(*keys, "best.*", "f1_default")
        .withColumnRenamed("score", "threshold")
        .select("*", *metric_columns("precision", "recall"))
        .select(
            *keys,
            "threshold",
            "tp",
            "fp",
            "fn",
            "precision",
            "recall",
            "f1",
            "f1_default",
        )
    )


def approx_auc(
    scores: DataFrame, keys: Sequence[str], max_error: float = 0.004
) -> DataFrame:
    """Estimate AUC per group as the midpoint of the bounds ``auc_lo`` and ``auc_hi``.

    The bounds are at most ``max_error`` apart. Only pairs within the same range bucket have unknown
    order; the lower bound counts them all as discordant and the upper bound as concordant.
    """
    totals = (
        _score_histogram(scores, keys, max_error)
        .groupBy(*keys)
        .agg(
            F.sum("defective").alias("n_defective"),
            F.sum("clean").alias("n_clean"),
            F.expr("sum(clean * (tp - if(is_tie, 0.5D, 1) * defective)) as fewest_won"),
            F.expr("sum(clean * (tp - if(is_tie, 0.5D, 0) * defective)) as most_won"),
        )
    )
    bounds = totals.selectExpr(
        "*",
        "nullif(double(n_clean) * n_defective, 0) as n_pairs",
        "least(fewest_won, n_pairs) / n_pairs as auc_lo",
        "least(most_won, n_pairs) / n_pairs as auc_hi",
    )
    midpoint = "(auc_lo + auc_hi) / 2 as auc"
    return bounds.selectExpr(
        *keys, "n_defective", "n_clean", midpoint, "auc_lo", "auc_hi"
    )


def approx_roc_points(
    scores: DataFrame, keys: Sequence[str], max_error: float = 0.004
) -> DataFrame:
    """Estimate recall at each whole-percent false positive rate (FPR), per group with both classes.

    Each ``tpr`` is achieved by an actual threshold within that FPR limit, and is at least the best
    recall achievable with the limit lowered by ``max_error``.
    """
    buckets = _score_histogram(scores, keys, max_error).where(
        "clean > 0 and tp_total > 0"
    )
    # A bucket covers the FPR limits that admit all higher buckets but not the bucket itself.
    fpr_ranges = buckets.selectExpr(
        "*",
        "(100 * (fp - clean) + fp_total - 1) div fp_total as first_pct",
        "if(fp = fp_total, 100, (100 * fp - 1) div fp_total) as last_pct",
    )
    fpr_pct_expr = "explode(if(first_pct <= last_pct, sequence(int(first_pct), int(last_pct)), null))"
    return fpr_ranges.selectExpr("*", f"{fpr_pct_expr} as fpr_pct").selectExpr(
        *keys, "fpr_pct", "if(fpr_pct = 100, 1, (tp - defective) / tp_total) as tpr"
    )


def _cumulative_class_counts(scores: DataFrame, keys: Sequence[str]) -> SortedGroups:
    """Count each class per distinct score, with running ``fp`` and ``tp`` by descending score."""
    counts = scores.groupBy(*keys, "score").agg(*map(F.expr, _CLASS_COUNTS))
    by_score = SortedGroups.of(counts, keys, F.desc("score"))
    return by_score.with_running_sums(fp=F.col("clean"), tp=F.col("defective"))


def _score_histogram(
    scores: DataFrame, keys: Sequence[str], max_fraction: float
) -> DataFrame:
    """Build a cumulative histogram with a bucket per clean-score quantile and per range in between.

    No range holds more than ``max_fraction`` of the clean rows, even with skewed scores, because a
    heavily tied score becomes a quantile and therefore gets its own bucket (``is_tie``).
    """
    # Allocate 75% of the error budget to quantile spacing and the rest to the quantile sketch.
    n_ranges = round(1 / (0.75 * max_fraction)) + 1
    accuracy = round(8 / max_fraction)
    probabilities = (
        "array("
        + ", ".join(f"{step / n_ranges}D" for step in range(n_ranges + 1))
        + ")"
    )
    quantiles = (
        f"percentile_approx(if(label = 0, score, null), {probabilities}, {accuracy})"
    )

    scores = materialize(scores.select(*keys, "label", "score"))
    edges = Lookup(
        scores.groupBy(*keys).agg(F.expr(f"array_distinct({quantiles}) as edges")), keys
    )
    buckets = (
        with_bin(edges.join(scores), "score", "edges", n_ranges + 1)
        .groupBy(*keys, "bin", F.expr("get(edges, bin) <=> score as is_tie"))
        .agg(*map(F.expr, _CLASS_COUNTS))
    )
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(F.desc("bin"), F.desc("is_tie"))
    return buckets.select(
        "*",
        F.sum("clean").over(cumulative_window).alias("fp"),
        F.sum("defective").over(cumulative_window).alias("tp"),
        F.sum("clean").over(group_window).alias("fp_total"),
        F.sum("defective").over(group_window).alias("tp_total"),
    )
