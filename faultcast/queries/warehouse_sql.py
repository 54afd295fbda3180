"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from faultcast.schema import METRICS

METRIC_LIST = ", ".join(METRICS)

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (label = 1 AND score > 0.5) AS tp
"""
ACCURACY = "(tp + tn) / (tn + fp + fn + tp)"
PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
RMSE = "sqrt((fp + fn) / (tn + fp + fn + tp))"

LABELLED_MODULES = (
    "(SELECT *, defects::INT AS label FROM modules WHERE defects IS NOT NULL)"
)
DISTINCT_SCANS = "(SELECT DISTINCT *, defects::INT AS label FROM module_scans)"


def unpivot_metrics_sql(table: str) -> str:
    """Build a subquery that unpivots the metrics into ``position``, ``feature`` and ``value``.

    Non-finite values become null.
    """
    value_exprs = ", ".join(
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)" for name in METRICS
    )
    return f"""(
        SELECT * EXCLUDE ({METRIC_LIST}), unnest(range({len(METRICS)})) AS position,
               unnest({list(METRICS)}) AS feature, unnest([{value_exprs}]) AS value
        FROM {table})"""


def preparation_ctes(training_table: str = LABELLED_MODULES) -> str:
    """Build CTEs for the ``preparation`` statistics, and ``train`` and ``scans`` with z-scores."""
    return f"""
    raw AS {unpivot_metrics_sql(training_table)},
    fills AS (SELECT position, feature, avg(value) AS fill FROM raw GROUP BY ALL),
    preparation AS (
        SELECT position, feature, fill, count(*) - count(value) AS n_filled,
               if(min(value) = max(value), 1, stddev_pop(coalesce(value, fill))) AS scale
        FROM raw JOIN fills USING (position, feature)
        WHERE fill IS NOT NULL GROUP BY ALL),
    train AS (
        SELECT *, (coalesce(value, fill) - fill) / scale AS z
        FROM raw JOIN preparation USING (position, feature)),
    scans AS (
        SELECT *, (coalesce(value, fill) - fill) / scale AS z
        FROM {unpivot_metrics_sql(DISTINCT_SCANS)} JOIN preparation USING (position, feature))"""


def summary_stats_ctes(table: str, *keys: str) -> str:
    """Build CTEs for the unpivoted values (``cells``) and metric statistics (``description``)."""
    group_cols = ", ".join([*keys, "feature"])
    return f"""
    cells AS (
        SELECT *, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3,
               q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi
        FROM {unpivot_metrics_sql(table)} WINDOW w AS (PARTITION BY {group_cols})),
    description AS (
        SELECT {group_cols}, q1, q3, fence_lo, fence_hi, count(*) AS n_rows, count(value) AS n_values,
               avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
               quantile_cont(value, 0.5) AS median, max(value) AS max,
               if(min(value) = max(value), 1, stddev_pop(value)) AS deviation,
               count(*) FILTER (value NOT BETWEEN fence_lo AND fence_hi) AS n_outliers,
               100 * n_outliers / n_rows AS outlier_pct,
               min(value) FILTER (value >= fence_lo) AS whisker_lo,
               max(value) FILTER (value <= fence_hi) AS whisker_hi
        FROM cells GROUP BY {group_cols}, q1, q3, fence_lo, fence_hi)"""
