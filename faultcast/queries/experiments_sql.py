"""DuckDB SQL for the only query in :mod:`faultcast.queries.experiments` with no random sampling."""

from faultcast.queries.warehouse_sql import (
    CONFUSION_COUNTS,
    F1,
    LABELLED_MODULES,
    PRECISION,
    RECALL,
    unpivot_metrics_sql,
)

LEAVE_ONE_CODEBASE_OUT = f"""
    WITH cells AS (
        SELECT *, dense_rank() OVER (ORDER BY codebase_id) AS own FROM {unpivot_metrics_sql(LABELLED_MODULES)}),
    others AS (
        SELECT part, feature, label, value
        FROM (SELECT DISTINCT own AS part FROM cells) JOIN cells ON own != part),
    preparation AS (
        SELECT part, feature, avg(value) AS fill,
               if(min(value) = max(value), 1, sqrt(var_pop(value) * count(value) / count(*)))
                   AS scale
        FROM others GROUP BY ALL HAVING count(value) > 0),
    gaussians AS (
        SELECT part, feature, label AS class, fill, scale, count(*) AS n_rows,
               avg(coalesce(value - fill, 0) / scale) AS mean,
               var_pop(coalesce(value - fill, 0) / scale) + 1e-9 AS variance
        FROM others JOIN preparation USING (part, feature) GROUP BY ALL),
    likelihoods AS (
        SELECT codebase_id, module_id, label, class, n_rows,
               ln(n_rows) - sum(
                   ln(variance) + (coalesce(value - fill, 0) / scale - mean) ** 2 / variance
               ) / 2 AS joint
        FROM cells JOIN gaussians ON own = part AND cells.feature = gaussians.feature
        GROUP BY codebase_id, module_id, label, class, n_rows),
    scores AS (
        SELECT codebase_id, module_id, label, sum(n_rows)::BIGINT AS n_train,
               (sum(if(class = 1, joint, -joint)) > 0)::INT AS score
        FROM likelihoods GROUP BY ALL HAVING count(*) = 2)
    SELECT codebase_id, n_train, {CONFUSION_COUNTS}, {PRECISION} AS precision, {RECALL} AS recall,
           {F1} AS f1
    FROM scores GROUP BY codebase_id, n_train
"""
