"""DuckDB reference queries for :mod:`faultcast.queries.preparation`."""

from faultcast.queries.warehouse_sql import preparation_ctes

FIT_PREPARATION = f"""
    WITH {preparation_ctes()}
    SELECT feature, row_number() OVER (ORDER BY preparation.position)::INT AS position, n_filled,
           fill AS mean, scale
    FROM preparation
"""

APPLY_PREPARATION = f"""
    WITH {preparation_ctes()}
    SELECT scan_id, list(coalesce(value, fill) ORDER BY position) AS imputed,
           list(z ORDER BY position) AS scaled
    FROM scans GROUP BY scan_id
"""
