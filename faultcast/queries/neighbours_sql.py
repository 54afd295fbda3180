"""Brute-force DuckDB reference queries for :mod:`faultcast.queries.neighbours`."""

from faultcast.queries.warehouse_sql import (
    CONFUSION_COUNTS,
    F1,
    LABELLED_MODULES,
    unpivot_metrics_sql,
    preparation_ctes,
)

_VECTORS_CTE = f"""
    {preparation_ctes()},
    module_vectors AS (
        SELECT module_id AS id, label, list(z ORDER BY position) AS vector FROM train GROUP BY ALL),
    scan_vectors AS (
        SELECT scan_id AS id, label, list(z ORDER BY position) AS vector FROM scans GROUP BY ALL),
    minority_vectors AS (
        SELECT * FROM module_vectors
        WHERE label = (SELECT (2 * sum(label) <= count(*))::INT FROM module_vectors))"""


def _nearest(query_table: str, candidate_table: str, k: int) -> str:
    return f"""
    closest AS (
        SELECT id, label, min((round(distance, 9), other, other_label, distance), {k}) AS found
        FROM (SELECT a.id, a.label, b.id AS other, b.label AS other_label,
                     list_distance(a.vector, b.vector) AS distance
              FROM {query_table} a JOIN {candidate_table} b ON {query_table != candidate_table} OR a.id != b.id)
        GROUP BY ALL),
    nearest AS (
        SELECT id, label, rank::INT AS rank, neighbour[2] AS neighbour_id, neighbour[3] AS vote,
               neighbour[4] AS distance
        FROM (SELECT *, generate_subscripts(found, 1) AS rank, unnest(found) AS neighbour
              FROM closest))"""


KNN_JOIN = f"""
    WITH {_VECTORS_CTE}, {_nearest("scan_vectors", "module_vectors", 5)}
    SELECT id AS scan_id, rank, neighbour_id, distance FROM nearest
"""

KNN_CLASSIFY = f"""
    WITH {_VECTORS_CTE}, {_nearest("scan_vectors", "module_vectors", 5)}
    SELECT id AS scan_id, avg(vote) AS score, (score > 0.5)::INT AS prediction
    FROM nearest GROUP BY id
"""

MINORITY_NEIGHBOURS = f"""
    WITH {_VECTORS_CTE}, {_nearest("minority_vectors", "minority_vectors", 5)}
    SELECT id AS module_id, rank, neighbour_id, distance FROM nearest
"""

KNN_GRID_SEARCH = f"""
    WITH {_VECTORS_CTE}, {_nearest("module_vectors", "module_vectors", 15)},
    scores AS (
        SELECT k::INT AS k, id, label, avg(vote) AS score
        FROM nearest JOIN range(1, 16, 2) AS candidates(k) ON rank <= k GROUP BY ALL),
    quality AS (SELECT k, {CONFUSION_COUNTS}, {F1} AS f1 FROM scores GROUP BY k)
    SELECT *, row_number() OVER (ORDER BY f1 DESC, k) = 1 AS is_best FROM quality
"""

KNN_CODEBASE_VALIDATION = f"""
    WITH turns AS (
        SELECT codebase_id AS own,
               (row_number() OVER (ORDER BY count(*) DESC, own NULLS FIRST) - 1) % 10 AS turn
        FROM {LABELLED_MODULES} GROUP BY own),
    cells AS (
        SELECT *, least(turn, 9 - turn)::INT AS home
        FROM {unpivot_metrics_sql(LABELLED_MODULES)} JOIN turns ON own IS NOT DISTINCT FROM codebase_id),
    preparation AS (
        SELECT fold, position, avg(value) AS fill,
               if(min(value) = max(value), 1, sqrt(var_pop(value) * count(value) / count(*)))
                   AS scale
        FROM (SELECT DISTINCT home AS fold FROM cells) JOIN cells ON home != fold
        GROUP BY ALL HAVING count(value) > 0),
    vectors AS (
        SELECT fold, home, module_id AS id, label,
               list(coalesce(value - fill, 0) / scale ORDER BY position) AS vector
        FROM cells JOIN preparation USING (position) GROUP BY ALL),
    closest AS (
        SELECT fold, a.id, a.label,
               min((round(list_distance(a.vector, b.vector), 9), b.id, b.label), 15) AS found
        FROM vectors a JOIN vectors b USING (fold) WHERE a.home = fold AND b.home != fold
        GROUP BY ALL),
    scores AS (
        SELECT k::INT AS k, fold, label, list_avg([voter[3] FOR voter IN found[:k]]) AS score
        FROM closest, range(1, 16, 2) AS candidates(k)),
    quality AS (SELECT k, fold, {CONFUSION_COUNTS}, {F1} AS f1 FROM scores GROUP BY k, fold),
    summary AS (
        SELECT k, avg(f1) AS mean_f1, stddev_pop(f1) AS std_f1, min(f1) AS min_f1,
               max(f1) AS max_f1,
               row_number() OVER (ORDER BY round(avg(f1), 12) DESC, k) = 1 AS is_best
        FROM quality GROUP BY k)
    SELECT * FROM quality JOIN summary USING (k)
"""
