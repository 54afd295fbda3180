"""DuckDB SQL for the naive Bayes results of :mod:`faultcast.queries.classifiers`."""

from faultcast.queries.warehouse_sql import preparation_ctes

GAUSSIANS_CTE = """
    gaussians AS (
        SELECT label, feature, fill, scale, count(*) AS n_rows,
               count(*) / sum(count(*)) OVER (PARTITION BY feature) AS prior, avg(z) AS mean,
               var_pop(z) + 1e-9 * (
                   SELECT var_pop(z) FROM train GROUP BY feature ORDER BY 1 DESC LIMIT 1
               ) AS variance
        FROM train GROUP BY label, feature, fill, scale)"""

POSTERIORS_CTE = f"""
    {preparation_ctes()}, {GAUSSIANS_CTE},
    likelihoods AS (
        SELECT scan_id, module_id, scanned_at, gaussians.label,
               ln(max(prior)) - sum(ln(variance) + (z - mean) ** 2 / variance) / 2 AS joint
        FROM scans JOIN gaussians USING (feature) GROUP BY ALL),
    posteriors AS (
        SELECT scan_id, module_id, scanned_at,
               1 / (1 + exp(least(sum(if(label = 0, joint, -joint)), 700))) AS posterior,
               if(posterior < 1e-300, 0, posterior) AS score, (score > 0.5)::INT AS prediction
        FROM likelihoods GROUP BY scan_id, module_id, scanned_at)"""

NAIVE_BAYES_FIT = f"""
    WITH {preparation_ctes()}, {GAUSSIANS_CTE}
    SELECT label, feature, n_rows, prior, mean, variance FROM gaussians
"""

NAIVE_BAYES_SCORES = (
    f"WITH {POSTERIORS_CTE} SELECT scan_id, score, prediction FROM posteriors"
)
