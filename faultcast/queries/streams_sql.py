"""DuckDB reference queries for the final tables of :mod:`faultcast.queries.streams`."""

from faultcast.queries.classifiers_sql import GAUSSIANS_CTE, POSTERIORS_CTE
from faultcast.queries.evaluation_sql import USABLE_SCORES
from faultcast.queries.ingest_sql import CSV_LOAD_REPORT
from faultcast.queries.warehouse_sql import (
    ACCURACY,
    CONFUSION_COUNTS,
    F1,
    METRIC_LIST,
    PRECISION,
    RECALL,
    RMSE,
    DISTINCT_SCANS,
    summary_stats_ctes,
    unpivot_metrics_sql,
    preparation_ctes,
)


def _utc_day(timestamp_col: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"


STREAM_CSV_INGEST = CSV_LOAD_REPORT

STREAM_SCORE_SCANS = f"""
    WITH {POSTERIORS_CTE} SELECT scan_id, module_id, scanned_at, score, prediction FROM posteriors
"""

STREAM_OUTLIER_ALERTS = f"""
    WITH {summary_stats_ctes("modules")}
    SELECT scan_id, feature, module_id, value, if(value < fence_lo, 'low', 'high') AS side,
           if(value < fence_lo, fence_lo, fence_hi) AS fence
    FROM {unpivot_metrics_sql(DISTINCT_SCANS)} JOIN description USING (feature)
    WHERE value NOT BETWEEN fence_lo AND fence_hi
"""

STREAM_LATEST_SCANS = f"""
    SELECT module_id, scan_id, codebase_id, scanned_at, {METRIC_LIST}, defects,
           count(*) OVER (PARTITION BY module_id) AS n_scans
    FROM {DISTINCT_SCANS}
    QUALIFY row_number() OVER (PARTITION BY module_id ORDER BY scanned_at DESC, scan_id DESC) = 1
"""

STREAM_FEATURE_PROFILE = f"""
    SELECT {_utc_day("scanned_at")} AS scan_day, feature, count(value) AS n_values,
           count(*) - count(value) AS n_missing, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min, max(value) AS max
    FROM {unpivot_metrics_sql(DISTINCT_SCANS)} GROUP BY ALL
"""

STREAM_CLASS_BALANCE = f"""
    SELECT date_trunc('week', {_utc_day("scanned_at")})::DATE AS week_start, codebase_id,
           count(*) FILTER (NOT defects) AS n_clean, count(*) FILTER (defects) AS n_defective,
           count(*) FILTER (defects IS NULL) AS n_unlabelled,
           100 * n_defective / nullif(n_clean + n_defective, 0) AS pct_defective,
           n_clean / nullif(n_defective, 0) AS imbalance_ratio
    FROM {DISTINCT_SCANS} GROUP BY week_start, codebase_id
"""

STREAM_MODEL_METRICS = f"""
    SELECT {_utc_day("scored_at")} AS score_day, run_stage, model_id, {CONFUSION_COUNTS},
           {ACCURACY} AS accuracy, {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1,
           {RMSE} AS rmse
    FROM {USABLE_SCORES} GROUP BY score_day, run_stage, model_id
"""

STREAM_NAIVE_BAYES_REFIT = f"""
    WITH {preparation_ctes(f"(SELECT * FROM {DISTINCT_SCANS} WHERE defects IS NOT NULL)")}, {GAUSSIANS_CTE}
    SELECT * FROM gaussians
"""
