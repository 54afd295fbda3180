"""DuckDB SQL for the exact results of :mod:`faultcast.queries.evaluation`."""

from faultcast.queries.warehouse_sql import (
    ACCURACY,
    CONFUSION_COUNTS,
    F1,
    PRECISION,
    RECALL,
    RMSE,
)

_MODEL_KEYS = "run_id, run_stage, model_id"

# DuckDB drops range predicates implied by Parquet min/max statistics, which ignore NaN.
_HAS_SCORE = "isfinite(score) AND score BETWEEN 0 AND 1"

USABLE_SCORES = f"""(
    SELECT DISTINCT *, defects::INT AS label FROM holdout_scores
    WHERE defects IS NOT NULL AND {_HAS_SCORE})"""


def _model_metrics_sql(scores: str) -> str:
    """Build a query for all metrics per model; AUC uses the rank sum of the defective rows."""
    return f"""
    SELECT {_MODEL_KEYS}, {CONFUSION_COUNTS}, {ACCURACY} AS accuracy, {PRECISION} AS precision,
           {RECALL} AS recall, {F1} AS f1,
           (sum(midrank * label) - (tp + fn) * (tp + fn + 1) / 2)
               / nullif((tp + fn) * (tn + fp), 0) AS auc,
           {RMSE} AS rmse
    FROM (SELECT *, rank() OVER (PARTITION BY {_MODEL_KEYS} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {_MODEL_KEYS}, score) - 1) / 2 AS midrank
          FROM {scores})
    GROUP BY {_MODEL_KEYS}"""


def _stage_comparison_ctes(stage_a: str, stage_b: str) -> str:
    """Build CTEs ``a`` and ``b`` with the metrics of two stages, on the modules that both scored."""
    shared_scores = f"""(
        SELECT * FROM {USABLE_SCORES} WHERE run_stage IN ('{stage_a}', '{stage_b}')
        QUALIFY count(*) OVER (PARTITION BY run_id, model_id, module_id) = 2)"""
    return f"""
    quality AS ({_model_metrics_sql(shared_scores)}),
    a AS (SELECT *, tn + fp + fn + tp AS n_test FROM quality WHERE run_stage = '{stage_a}'),
    b AS (SELECT * FROM quality WHERE run_stage = '{stage_b}')"""


_CUMULATIVE_COUNTS_CTE = f"""
    sweep AS (
        SELECT *, sum(clean) OVER down::BIGINT AS fp, sum(defective) OVER down::BIGINT AS tp,
               sum(clean) OVER whole AS n_clean, sum(defective) OVER whole::BIGINT AS n_defective,
               row_number() OVER down = 1 OR lead(clean) OVER down IS DISTINCT FROM clean
                   OR lead(defective) OVER down IS DISTINCT FROM defective AS is_corner
        FROM (SELECT {_MODEL_KEYS}, score, sum(1 - label) AS clean, sum(label) AS defective
              FROM {USABLE_SCORES} GROUP BY ALL)
        WINDOW whole AS (PARTITION BY {_MODEL_KEYS}),
               down AS (PARTITION BY {_MODEL_KEYS} ORDER BY score DESC))"""

_FOLD_SUMMARIES_CTE = f"""
    folds AS (
        SELECT run_id, model_id, fold, {CONFUSION_COUNTS}, {F1} AS f1
        FROM (SELECT DISTINCT *, defects::INT AS label FROM fold_scores
              WHERE defects IS NOT NULL AND {_HAS_SCORE})
        GROUP BY run_id, model_id, fold),
    summaries AS (
        SELECT run_id, model_id, count(*)::INT AS n_folds, avg(f1) AS mean_f1,
               stddev_pop(f1) AS std_f1, min(f1) AS min_f1, max(f1) AS max_f1
        FROM folds GROUP BY ALL)"""

_MEAN_F1_RANK = (
    "row_number() OVER (PARTITION BY run_id ORDER BY round(mean_f1, 12) DESC, model_id)"
)

EVALUATE_MODELS = _model_metrics_sql(USABLE_SCORES)

CLASSIFICATION_REPORT = f"""
    WITH counts AS (SELECT {_MODEL_KEYS}, {CONFUSION_COUNTS} FROM {USABLE_SCORES} GROUP BY ALL),
    classes AS (
        SELECT {_MODEL_KEYS}, entry, {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1,
               tp + fn AS support
        FROM (SELECT {_MODEL_KEYS}, 'defective' AS entry, tp, fp, fn FROM counts
              UNION ALL SELECT {_MODEL_KEYS}, 'clean', tn, fn, fp FROM counts))
    SELECT * FROM classes
    UNION ALL SELECT {_MODEL_KEYS}, 'accuracy', NULL, NULL, {ACCURACY}, tn + fp + fn + tp FROM counts
    UNION ALL
    SELECT {_MODEL_KEYS}, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY {_MODEL_KEYS}
    UNION ALL
    SELECT {_MODEL_KEYS}, 'weighted_avg', weighted_avg(precision, support),
           weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
    FROM classes GROUP BY {_MODEL_KEYS}
"""

ROC_CURVE = f"""
    WITH {_CUMULATIVE_COUNTS_CTE},
    points AS (
        SELECT {_MODEL_KEYS}, row_number() OVER (PARTITION BY {_MODEL_KEYS} ORDER BY score DESC) AS point_no,
               score AS threshold, fp, tp, fp / n_clean AS fpr, tp / n_defective AS tpr
        FROM sweep WHERE is_corner AND n_clean > 0 AND n_defective > 0)
    SELECT * FROM points
    UNION ALL SELECT {_MODEL_KEYS}, 0, NULL, 0, 0, 0, 0 FROM points WHERE point_no = 1
"""

BEST_THRESHOLD = f"""
    WITH {_CUMULATIVE_COUNTS_CTE},
    cuts AS (
        SELECT {_MODEL_KEYS}, score AS threshold, tp, fp, n_defective - tp AS fn,
               {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1
        FROM sweep WHERE n_defective > 0)
    SELECT cuts.*, usual.f1 AS f1_default FROM cuts JOIN ({EVALUATE_MODELS}) usual USING ({_MODEL_KEYS})
    QUALIFY row_number() OVER (PARTITION BY {_MODEL_KEYS} ORDER BY cuts.f1 DESC, threshold DESC) = 1
"""

LEADERBOARD = f"""
    SELECT {_MODEL_KEYS}, model_name, f1, auc,
           row_number() OVER (stage ORDER BY round(f1, 12) DESC, model_id)::INT AS f1_rank,
           row_number() OVER (stage ORDER BY round(auc, 12) DESC NULLS LAST, model_id)::INT
               AS auc_rank,
           f1_rank = 1 AS is_best
    FROM ({EVALUATE_MODELS}) LEFT JOIN model_specs USING (model_id)
    WINDOW stage AS (PARTITION BY run_id, run_stage)
"""

SMOTE_IMPACT = f"""
    WITH {_stage_comparison_ctes("baseline", "smote")}
    SELECT run_id, model_id, n_test, a.f1 AS f1_before, b.f1 AS f1_after, b.f1 - a.f1 AS delta_f1,
           a.recall AS recall_before, b.recall AS recall_after, b.recall - a.recall AS delta_recall
    FROM a JOIN b USING (run_id, model_id)
"""

TUNING_IMPACT = f"""
    WITH {_stage_comparison_ctes("untuned", "baseline")}
    SELECT run_id, model_id, n_test, a.f1 AS f1_default, b.f1 AS f1_tuned, b.f1 - a.f1 AS delta_f1,
           a.auc AS auc_default, b.auc AS auc_tuned, b.auc - a.auc AS delta_auc
    FROM a JOIN b USING (run_id, model_id)
"""

COMPARE_RUNS = f"""
    WITH quality AS ({EVALUATE_MODELS}),
    links AS (
        SELECT run_id,
               lag(run_id) OVER (PARTITION BY study ORDER BY started_at, run_id) AS previous_run_id
        FROM experiment_runs WHERE study IS NOT NULL)
    SELECT b.run_id, b.run_stage, b.model_id, previous_run_id, b.f1, b.recall,
           b.f1 - a.f1 AS delta_f1, b.recall - a.recall AS delta_recall
    FROM links JOIN quality b USING (run_id)
    JOIN quality a
        ON (a.run_id, a.run_stage, a.model_id) = (previous_run_id, b.run_stage, b.model_id)
"""

CODEBASE_MODEL_METRICS = f"""
    WITH scores AS (
        SELECT codebase_id, run_stage, model_id, score, modules.defects::INT AS label
        FROM (SELECT DISTINCT * FROM holdout_scores) JOIN modules USING (module_id)
        WHERE {_HAS_SCORE} AND modules.defects IS NOT NULL)
    SELECT codebase_id, run_stage, model_id, codebase_name, lang, {CONFUSION_COUNTS},
           {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1
    FROM scores LEFT JOIN codebases USING (codebase_id)
    GROUP BY codebase_id, run_stage, model_id, codebase_name, lang
"""

MISSED_DEFECTS = f"""
    SELECT run_id, module_id, codebase_id, module_name,
           count(*) FILTER (run_stage = 'baseline')::INT AS n_models,
           max(score) FILTER (run_stage = 'baseline') AS max_score,
           coalesce(list(model_id ORDER BY model_id) FILTER (run_stage = 'smote' AND score > 0.5),
                    []) AS caught_by
    FROM {USABLE_SCORES} LEFT JOIN modules USING (module_id)
    WHERE label = 1 GROUP BY ALL HAVING max_score <= 0.5
"""

CV_SUMMARY = f"""
    WITH {_FOLD_SUMMARIES_CTE}
    SELECT run_id, model_id, model_name, n_folds, mean_f1, std_f1, min_f1, max_f1,
           {_MEAN_F1_RANK}::INT AS rank
    FROM summaries JOIN model_specs USING (model_id) WHERE NOT in_grid
"""

BEST_GRID_CANDIDATE = f"""
    WITH {_FOLD_SUMMARIES_CTE},
    competing AS (
        SELECT * FROM summaries JOIN model_specs USING (model_id) WHERE in_grid
        QUALIFY n_folds = max(n_folds) OVER (PARTITION BY run_id))
    SELECT run_id, model_id, n_trees, max_depth, min_split, mean_f1, n_folds,
           count(*) OVER (PARTITION BY run_id)::INT AS n_candidates
    FROM competing QUALIFY {_MEAN_F1_RANK} = 1
"""
