"""DuckDB SQL equivalents of the CSV ingestion and export queries."""

from tabletwin.layout import CSV_HEADER, FEATURES
from tabletwin.plans.inputs_sql import finite

_PADDING = "' ' || chr(9) || chr(13) || chr(65279)"
_IS_MISSING = "lower(text) IN ('', 'na', 'n/a', 'nan', 'null', 'none')"
_IS_INTEGER = "regexp_full_match(text, '[+-]?[0-9]{1,18}')"
_IS_DECIMAL = (
    r"regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)

_LINES = f"""
WITH lines AS (
    SELECT DISTINCT file_id, line_no,
        [regexp_replace(trim(field, {_PADDING}), '^"(.*)"$', '\\1', 's')
            FOR field IN string_split(line_text, ',')] AS fields
    FROM csv_lines WHERE trim(line_text, {_PADDING}) <> ''
),
headers AS (
    SELECT file_id, fields AS header,
        list_sort([name FOR name IN fields IF name IN {CSV_HEADER}]) = {sorted(CSV_HEADER)}
            AS is_usable
    FROM lines WHERE line_no = 1
),
texts AS (
    SELECT file_id, line_no, is_usable, generate_subscripts(fields, 1) AS ordinal,
        unnest(header) AS column_name, unnest(fields) AS text
    FROM lines JOIN headers USING (file_id) WHERE line_no > 1 AND len(fields) = len(header)
),
accepted AS (
    SELECT file_id, line_no, map(list(column_name), list(number)) AS numbers
    FROM (
        SELECT *, CASE WHEN {_IS_DECIMAL} THEN try_cast(text AS DOUBLE) END AS number
        FROM texts WHERE is_usable AND column_name IN {CSV_HEADER}
    )
    GROUP BY file_id, line_no
    HAVING bool_and(
        {_IS_MISSING}
        OR coalesce(if(column_name = 'Class', number IN (0, 1), isfinite(number)), false)
    )
)"""

CSV_INGEST = f"""{_LINES}
SELECT file_id, line_no,
    {", ".join(f"numbers['{header}'] AS {name}" for header, name in zip(CSV_HEADER, FEATURES))},
    numbers['Class']::INT AS class_label
FROM accepted
"""

CSV_FILE_AUDIT = f"""{_LINES}
SELECT file_id, len(header)::INT AS n_columns,
    coalesce(array_to_string(
        [name FOR name IN {list(CSV_HEADER)} IF NOT list_contains(coalesce(header, []), name)], ','
    ), '') AS lacking_columns,
    coalesce(n_lines, 0) AS n_rows, coalesce(n_good, 0) AS n_accepted,
    n_rows - n_accepted AS n_rejected, coalesce(n_ones, 0) AS n_fraud
FROM (SELECT DISTINCT file_id FROM csv_lines)
LEFT JOIN headers USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS n_lines FROM lines WHERE line_no > 1 GROUP BY file_id
) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS n_good, count(*) FILTER (numbers['Class'] = 1) AS n_ones
    FROM accepted GROUP BY file_id
) USING (file_id)
"""

CSV_TYPE_INFERENCE = f"""{_LINES}
SELECT file_id, ordinal::INT AS ordinal, column_name,
    CASE WHEN n_integers = n_fields THEN 'bigint'
        WHEN n_decimals + n_gaps < n_fields THEN 'string' ELSE 'double' END AS inferred_type,
    coalesce(n_fields - n_gaps, 0) AS n_values, coalesce(n_gaps, 0) AS n_missing
FROM (
    SELECT file_id, generate_subscripts(header, 1) AS ordinal, unnest(header) AS column_name
    FROM headers
)
LEFT JOIN (
    SELECT file_id, ordinal, count(*) AS n_fields, count(*) FILTER ({_IS_MISSING}) AS n_gaps,
        count(*) FILTER ({_IS_INTEGER}) AS n_integers, count(*) FILTER ({_IS_DECIMAL}) AS n_decimals
    FROM texts GROUP BY file_id, ordinal
) USING (file_id, ordinal)
"""

EXPORTED_SYNTHETIC_ROWS = f"""
SELECT run_id, {", ".join(f"{finite(name)} AS {name}" for name in FEATURES)}, class_label
FROM synth_txns
"""
