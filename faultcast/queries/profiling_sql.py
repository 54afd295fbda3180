"""DuckDB reference queries for :mod:`faultcast.queries.profiling`."""

from faultcast.queries.warehouse_sql import (
    LABELLED_MODULES,
    summary_stats_ctes,
    unpivot_metrics_sql,
)
from faultcast.schema import METRICS


def _label_correlation_ctes(group_expr: str) -> str:
    """Build CTEs ending in ``correlations``, grouped by ``group_expr`` (aliased as ``part``).

    The p-value uses the series expansion of the incomplete beta function, evaluated at ``x`` or
    ``1 - x`` depending on which converges.
    """
    return f"""
    filled AS (
        SELECT {group_expr} AS part, feature, label, value,
               coalesce(value, avg(value) OVER (PARTITION BY {group_expr}, feature)) AS filled
        FROM {unpivot_metrics_sql(LABELLED_MODULES)}),
    pearson AS (
        SELECT part, feature, count(*) AS n, (n - 2) / 2 AS half_dof,
               if(min(value) < max(value) AND min(label) < max(label),
                  greatest(-1, least(1, corr(filled, label))), NULL) AS r
        FROM filled GROUP BY part, feature),
    series AS (
        SELECT *, r * r * (half_dof + 10) > 5 AS from_tail, if(from_tail, 1 - r * r, r * r) AS x,
               if(from_tail, half_dof, 0.5) AS a, if(from_tail, 0.5, half_dof) AS b
        FROM pearson),
    summed AS (
        SELECT *, CASE WHEN n < 3 THEN NULL WHEN x = 0 THEN 0 ELSE list_sum([
                      exp(lgamma(a + b + k) - lgamma(a + 1 + k) - lgamma(b)
                          + (a + k) * ln(x) + b * ln(1 - x))
                      FOR k IN range(4 * n + 200)]) END AS total
        FROM series),
    correlations AS (
        SELECT part, feature, n, r,
               if(from_tail, if(total < 1e-300, 0, total), 1 - total) AS p_value,
               CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**'
                    WHEN p_value < 0.05 THEN '*' ELSE 'ns' END AS significance,
               row_number() OVER (
                   PARTITION BY part ORDER BY round(abs(r), 9) DESC NULLS LAST, feature
               )::INT AS r_rank
        FROM summed)"""


_STATISTIC_COLUMNS = "mean, std, min, q1, median, q3, max, n_outliers, outlier_pct"
_OUTLIER_RANK = "row_number() OVER (ORDER BY n_outliers DESC, feature)::INT AS rank"

EDA_REPORT = f"""
    WITH {summary_stats_ctes(LABELLED_MODULES)}, {_label_correlation_ctes("label >= 0")}
    SELECT feature, n_values, n_rows - n_values AS n_missing, {_STATISTIC_COLUMNS},
           r, p_value, significance, r_rank
    FROM description JOIN correlations USING (feature)
"""

POINT_BISERIAL = f"""
    WITH {_label_correlation_ctes("label >= 0")}
    SELECT feature, r, p_value, significance, r_rank FROM correlations
"""

CODEBASE_TOP_CORRELATIONS = f"""
    WITH {_label_correlation_ctes("codebase_id")}
    SELECT part AS codebase_id, r_rank AS rank, feature, n AS n_rows, r, significance
    FROM correlations WHERE n >= 3 AND r IS NOT NULL AND r_rank <= 15
"""

TABLE_PROFILE = f"""
    WITH declared AS (
        SELECT column_name, ordinal_position::INT AS position,
               CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                    ELSE lower(split_part(data_type, ' ', 1)) END AS data_type
        FROM information_schema.columns WHERE table_name = 'modules'),
    present AS (
        SELECT feature AS column_name, count(value) AS n FROM {unpivot_metrics_sql("modules")} GROUP BY ALL
        UNION ALL
        SELECT unnest(['module_id', 'codebase_id', 'module_name', 'measured_at', 'defects']),
               unnest([count(module_id), count(codebase_id), count(module_name),
                       count(measured_at), count(defects)])
        FROM modules)
    SELECT column_name, position, data_type,
           CASE WHEN column_name IN ('module_id', 'codebase_id') THEN 'id'
                WHEN column_name = 'defects' THEN 'target'
                WHEN data_type IN ('bigint', 'int', 'double') THEN 'feature'
                ELSE 'dropped' END AS role,
           (SELECT count(*) FROM modules) - n AS n_missing,
           (SELECT count(*) FROM modules) AS n_rows,
           count(*) OVER ()::INT AS n_columns, {len(METRICS)} AS n_features
    FROM declared JOIN present USING (column_name)
"""

CLASS_DISTRIBUTION = """
    WITH totals AS (
        SELECT count(*) FILTER (NOT defects) AS clean, count(*) FILTER (defects) AS defective,
               count(*) FILTER (defects IS NULL) AS n_unlabelled
        FROM modules)
    SELECT unnest([0, 1]) AS label, unnest(['clean', 'defective']) AS class_name,
           unnest([clean, defective]) AS n_rows,
           100 * unnest([clean, defective]) / nullif(clean + defective, 0) AS pct,
           clean / nullif(defective, 0) AS imbalance_ratio, n_unlabelled
    FROM totals
"""

CLASS_FEATURE_VALUES = f"""
    SELECT module_id, feature, label, value FROM {unpivot_metrics_sql(LABELLED_MODULES)} WHERE value IS NOT NULL
"""

CLASS_HISTOGRAMS = f"""
    WITH cells AS ({CLASS_FEATURE_VALUES}),
    ranges AS (
        SELECT feature, label, count(*) AS n, if(min(value) = max(value), 0.5, 0) AS padding,
               min(value) - padding AS lo, max(value) + padding AS hi, (hi - lo) / 30 AS width
        FROM cells GROUP BY feature, label),
    counts AS (
        SELECT feature, label, least(29, floor(30 * (value - lo) / (hi - lo)))::INT AS bin,
               count(*) AS in_bin
        FROM cells JOIN ranges USING (feature, label) GROUP BY ALL)
    SELECT feature, label, bin, lo + bin * width AS bin_lo, lo + (bin + 1) * width AS bin_hi,
           coalesce(in_bin, 0) AS n_values, n_values / width / n AS density
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges)
    LEFT JOIN counts USING (feature, label, bin)
"""

IQR_OUTLIER_COUNTS = f"""
    WITH {summary_stats_ctes("modules")}
    SELECT feature, {_OUTLIER_RANK}, q1, q3, fence_lo, fence_hi, n_outliers, outlier_pct
    FROM description WHERE n_values > 0
"""

IQR_OUTLIER_FLAGS = f"""
    WITH {summary_stats_ctes("modules")}
    SELECT module_id,
           coalesce(list(feature ORDER BY position) FILTER (value < fence_lo), []) AS low_features,
           coalesce(list(feature ORDER BY position) FILTER (value > fence_hi), []) AS high_features,
           count(*) FILTER (value NOT BETWEEN fence_lo AND fence_hi)::INT AS n_outliers
    FROM cells GROUP BY module_id
"""

ZSCORE_BOX_STATS = f"""
    WITH {summary_stats_ctes("modules")}
    SELECT feature, {_OUTLIER_RANK}, n_outliers, (whisker_lo - mean) / deviation AS whisker_lo_z,
           (q1 - mean) / deviation AS q1_z, (median - mean) / deviation AS median_z,
           (q3 - mean) / deviation AS q3_z, (whisker_hi - mean) / deviation AS whisker_hi_z
    FROM description WHERE n_values > 0 QUALIFY rank <= 10
"""

CORRELATION_MATRIX = f"""
    WITH cells AS {unpivot_metrics_sql("modules")},
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
               if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
        FROM cells a JOIN cells b ON a.module_id = b.module_id AND a.position > b.position)
    SELECT feature_a, feature_b, count(x) AS n_pairs,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM pairs GROUP BY ALL
"""

CODEBASE_FEATURE_PROFILES = f"""
    WITH {summary_stats_ctes("modules", "codebase_id")}
    SELECT codebase_id, feature, n_rows, n_values, {_STATISTIC_COLUMNS} FROM description
"""
