"""DuckDB reference queries for :mod:`faultcast.queries.ingest`."""

from faultcast.queries.warehouse_sql import METRIC_LIST
from faultcast.schema import METRICS

_WHITESPACE_PATTERN = r"[\s\x{B}\x{85}\p{Z}]"
_WORD_PATTERN = r"[^\s\x{B}\x{85}\p{Z}]*"
_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_CSV_FIELD_PATTERN = (
    f'({_WHITESPACE_PATTERN}*"(?:[^"]|"")*"{_WHITESPACE_PATTERN}*|[^",]*)'
)
_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_number(expr: str) -> str:
    return f"if(regexp_full_match({expr}, {_NUMBER_PATTERN}), try_cast({expr} AS DOUBLE), NULL)"


def _parse_boolean(expr: str) -> str:
    return f"if(lower({expr}) IN ('true', '1', 'false', '0'), lower({expr}) IN ('true', '1'), NULL)"


def _parse_metrics(names_expr: str) -> str:
    fields = {
        name: f"fields[list_position({names_expr}, '{name}')]" for name in METRICS
    }
    return ", ".join(
        f"{_parse_number(field)} AS {name}" for name, field in fields.items()
    )


_ARFF_CTE = f"""
    arff AS (SELECT *, {_trim("line_text")} AS text FROM arff_lines),
    attributes AS (
        SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no)::INT AS position,
               trim(regexp_extract(text, '^{_WORD_PATTERN}{_WHITESPACE_PATTERN}*({_WORD_PATTERN})', 1), '''"') AS declared_name,
               lower(regexp_replace(text, '^({_WORD_PATTERN}{_WHITESPACE_PATTERN}*){{2}}', '')) AS declared_type,
               position = count(*) OVER (PARTITION BY file_id) AS is_target,
               if(is_target, 'defects', declared_name) AS column_name
        FROM arff WHERE text ILIKE '@attribute%'),
    declared AS (
        SELECT file_id, list(column_name ORDER BY position) AS names,
               list(declared_type ORDER BY position) AS types
        FROM attributes GROUP BY file_id),
    arff_files AS (
        SELECT * FROM (
            SELECT file_id, count(*) AS n_lines,
                   min(line_no) FILTER (text ILIKE '@data%') AS data_line
            FROM arff GROUP BY file_id) LEFT JOIN declared USING (file_id)),
    content AS (
        SELECT *, [trim({_trim("f")}, '''"') FOR f IN string_split(text, ',')] AS fields
        FROM arff JOIN arff_files USING (file_id) WHERE text[1] NOT IN ('', '%')),
    records AS (
        SELECT * FROM content
        WHERE line_no > data_line AND text NOT ILIKE '@attribute%' AND text NOT ILIKE '@data%'),
    dense AS (SELECT * FROM records WHERE text[1] != '{{' AND len(fields) = len(names))"""

_UNQUOTED_FIELD = """if(contains(f, '"'), replace(regexp_extract(f, '(?s)"(.*)"', 1), '""', '"'), f)"""

_CSV_CTE = f"""
    csv AS (
        SELECT *, if(regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)+'),
                     [{_trim(_UNQUOTED_FIELD)}
                      FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)],
                     NULL) AS fields,
               row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header
        FROM csv_lines WHERE {_trim("line_text")} != ''),
    headers AS (SELECT file_id, line_text AS header, fields AS names FROM csv WHERE is_header),
    body AS (
        SELECT *, coalesce(len(fields) = len(names), false) AS is_sound,
               {_parse_boolean("fields[list_position(names, 'defects')]")} AS defects
        FROM csv JOIN headers USING (file_id) WHERE NOT is_header),
    csv_cells AS (
        SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
        FROM body WHERE is_sound),
    csv_columns AS (
        SELECT file_id, position::INT AS position, column_name,
               count(*) FILTER (field IN {_NULL_TOKENS}) AS n_missing,
               count(field) - n_missing AS n_present,
               n_present - count({_parse_number("field")}) AS n_not_numeric,
               CASE n_present
                   WHEN 0 THEN 'empty'
                   WHEN count(*) FILTER (regexp_full_match(field, '[+-]?[0-9]+')) THEN 'integer'
                   WHEN n_present - n_not_numeric THEN 'float'
                   WHEN count(*) FILTER (lower(field) IN ('true', 'false')) THEN 'boolean'
                   ELSE 'text' END AS inferred_type,
               CASE WHEN position = target THEN 'target'
                    WHEN inferred_type IN ('empty', 'integer', 'float') THEN 'feature'
                    ELSE 'dropped' END AS role
        FROM (SELECT file_id, generate_subscripts(names, 1) AS position,
                     unnest(names) AS column_name, list_position(names, 'defects') AS target
              FROM headers)
        LEFT JOIN csv_cells USING (file_id, position)
        GROUP BY file_id, position, column_name, target)"""

SOURCE_FILE_CHECKS = f"""
    WITH {_ARFF_CTE}, {_CSV_CTE},
    found AS (
        SELECT file_id, 'arff' AS file_format, n_lines,
               (SELECT count(*) FROM records WHERE file_id = files.file_id) AS n_rows,
               if(names IS NULL, 'no_attributes', NULL) AS problem
        FROM arff_files files
        UNION ALL
        SELECT file_id, 'csv', count(*), (SELECT count(*) FROM body WHERE file_id = lines.file_id),
               if('defects' IN [{_trim("f")} FOR f IN string_split(replace(header, '"', ''), ',')],
                  NULL, 'no_target')
        FROM csv_lines lines LEFT JOIN headers USING (file_id) GROUP BY file_id, header)
    SELECT file_id,
           CASE WHEN n_lines IS NULL THEN 'missing_file' WHEN problem IS NOT NULL THEN problem
                WHEN n_rows = 0 THEN 'no_rows' ELSE 'ok' END AS status,
           coalesce(n_lines, 0) AS n_lines, coalesce(n_rows, 0) AS n_rows
    FROM source_files LEFT JOIN found USING (file_id, file_format)
"""

ARFF_ATTRIBUTES = f"""
    WITH {_ARFF_CTE}
    SELECT file_id, position, declared_name, declared_type, column_name, is_target FROM attributes
"""

ARFF_SCAN = f"""
    WITH {_ARFF_CTE}
    SELECT file_id, line_no, {_parse_metrics("names[:-2]")}, {_parse_boolean("fields[-1]")} AS defects FROM dense
"""

ARFF_REJECTED_LINES = f"""
    WITH {_ARFF_CTE}
    SELECT file_id, line_no,
           CASE WHEN names IS NULL THEN 'no_attributes'
                WHEN data_line IS NULL OR line_no < data_line THEN 'before_data'
                WHEN text[1] = '{{' THEN 'sparse'
                WHEN len(fields) < len(names) THEN 'too_few_fields'
                WHEN len(fields) > len(names) THEN 'too_many_fields'
                WHEN {_parse_boolean("fields[-1]")} IS NULL THEN 'bad_label'
                WHEN len(list_filter(fields[:-2], lambda f, i:
                         f != '?' AND {_parse_number("f")} IS NULL
                         AND regexp_extract(types[i], '^{_WORD_PATTERN}') IN ('numeric', 'real', 'integer')
                     )) > 0 THEN 'bad_number' END AS reason,
           line_text
    FROM content WHERE text[1] != '@' AND reason IS NOT NULL
"""

ARFF_DATASET_PROFILES = f"""
    WITH {_ARFF_CTE},
    cells AS (
        SELECT *, {_parse_number("field")} AS value
        FROM (SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
              FROM dense))
    SELECT file_id, position, column_name, count(field) AS n_rows, count(value) AS n_values,
           count(*) FILTER (field = '?') AS n_missing, n_rows - n_values - n_missing AS n_other,
           avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
    FROM attributes LEFT JOIN cells USING (file_id, position)
    WHERE NOT is_target GROUP BY file_id, position, column_name
"""

ARFF_TO_CSV = f"""
    WITH {_ARFF_CTE}
    SELECT file_id, 0 AS record_no, names AS fields FROM declared
    UNION ALL
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no), fields
    FROM records WHERE names IS NOT NULL
"""

ARFF_INCREMENTAL_CONVERSION = f"""
    WITH {_ARFF_CTE}
    SELECT file_id,
           CASE WHEN n_lines IS NULL THEN 'missing' WHEN names IS NULL THEN 'failed'
                WHEN landed_at < TIMESTAMPTZ '2025-02-15 00:00:00+00' THEN 'skipped'
                ELSE 'converted' END AS status,
           len(names)::INT AS n_columns,
           if(names IS NULL, NULL, (SELECT count(*) FROM records WHERE file_id = files.file_id))
               AS n_rows
    FROM source_files files LEFT JOIN arff_files USING (file_id) WHERE file_format = 'arff'
"""

SELECT_NUMERIC_FEATURES = f"""
    WITH {_CSV_CTE}
    SELECT file_id, position, column_name, inferred_type, role, n_missing, n_not_numeric
    FROM csv_columns
"""

CSV_SCAN = f"""
    WITH {_CSV_CTE}
    SELECT file_id, line_no, {_parse_metrics("names")}, defects
    FROM body WHERE is_sound AND line_text != header
"""

CSV_LOAD_LABELLED = f"""
    WITH {_CSV_CTE},
    chosen AS (
        SELECT file_id,
               coalesce(list(position ORDER BY position) FILTER (role = 'feature'), []) AS places
        FROM csv_columns GROUP BY file_id)
    SELECT file_id, line_no, [names[i] FOR i IN places] AS feature_names,
           [{_parse_number("fields[i]")} FOR i IN places] AS features, defects::INT AS label
    FROM body JOIN chosen USING (file_id) WHERE is_sound AND defects IS NOT NULL
"""

CSV_LOAD_REPORT = f"""
    WITH {_CSV_CTE}
    SELECT file_id,
           file_id IN (SELECT file_id FROM headers WHERE 'defects' IN names) AS has_target,
           count(defects) FILTER (is_sound) AS n_loaded,
           count(*) FILTER (is_sound AND defects) AS n_defective,
           count(*) FILTER (NOT is_sound) AS n_malformed,
           count(*) FILTER (is_sound AND defects IS NULL) AS n_bad_label
    FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN body USING (file_id) GROUP BY file_id
"""

CSV_SINK = f"""
    SELECT module_id, codebase_id, nullif(module_name, '') AS module_name, measured_at,
           {", ".join(f"if(isfinite({name}::DOUBLE), {name}, NULL) AS {name}" for name in METRICS)},
           defects
    FROM modules
"""

MERGE_SCANS_INTO_MODULES = f"""
    WITH latest AS (
        SELECT * FROM module_scans WHERE defects IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY module_id ORDER BY scanned_at DESC, scan_id DESC)
            = 1),
    applied AS (
        SELECT module_id, if(measured_at IS NULL, 'inserted', 'updated') AS action, scan_id,
               codebase_id, module_name, scanned_at AS measured_at, {METRIC_LIST}, defects
        FROM latest
        LEFT JOIN (SELECT module_id, module_name, measured_at FROM modules) kept USING (module_id)
        WHERE kept.measured_at IS NULL OR scanned_at > kept.measured_at)
    SELECT * FROM applied
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM modules ANTI JOIN applied USING (module_id)
"""
