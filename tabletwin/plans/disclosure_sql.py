"""DuckDB SQL reference implementations of the exact disclosure queries."""

from tabletwin.layout import FEATURES
from tabletwin.plans.inputs_sql import BOTH_SIDES, cells, finite

_RECORD = f"[{', '.join(map(finite, FEATURES))}]"

EXACT_COPY_RATE = f"""
SELECT run_id, count(DISTINCT s.row_id) AS n_rows,
    count(DISTINCT s.row_id) FILTER (r.row_id IS NOT NULL) AS n_copies,
    n_copies / n_rows AS copy_rate, count(DISTINCT r.row_id) AS n_real_exposed,
    count(DISTINCT r.row_id) FILTER (class_label = 1) AS n_fraud_exposed
FROM (SELECT row_id, run_id, {_RECORD} AS record FROM synth_txns) s
LEFT JOIN (
    SELECT row_id, class_label, {_RECORD} AS record FROM real_txns WHERE list_count(record) > 0
) r ON s.record IS NOT DISTINCT FROM r.record
GROUP BY run_id
"""

RELEASE_VERDICTS = f"""
WITH numbers AS {cells(BOTH_SIDES, FEATURES, "side", "row_id")},
points AS (
    SELECT side, row_id, count(value) = count(*) AS is_complete,
        bool_or(value NOT BETWEEN lo AND hi) AS is_outside,
        list(coalesce(if(lo < hi, value / deviation, 0), 0) ORDER BY column_no) AS point
    FROM numbers
    LEFT JOIN (
        SELECT column_no, min(value) AS lo, max(value) AS hi, stddev_samp(value) AS deviation
        FROM numbers WHERE side = 'real' GROUP BY column_no
    ) USING (column_no)
    GROUP BY side, row_id
),
too_close AS (
    SELECT s.row_id
    FROM points s JOIN points r ON r.point[2] BETWEEN s.point[2] - 0.11 AND s.point[2] + 0.11
    WHERE s.side = 'synthetic' AND r.side = 'real' AND r.is_complete
        AND list_distance(s.point, r.point) <= 0.1
)
SELECT row_id, run_id,
    CASE WHEN class_label IS NULL OR class_label NOT IN (0, 1) THEN 'bad_label'
        WHEN NOT is_complete THEN 'incomplete'
        WHEN is_outside THEN 'out_of_range'
        WHEN row_id IN (SELECT row_id FROM too_close) THEN 'too_close'
        ELSE 'released' END AS verdict
FROM synth_txns JOIN points USING (row_id) WHERE side = 'synthetic'
"""

ATTRIBUTE_GUESSES = """
WITH names AS (SELECT unnest(['credit_limit', 'installments', 'class_label']) AS column_name),
hidden AS (
    SELECT side, merchant_name, entry_mode, date_trunc('hour', auth_ts) AS hour, column_name, value
    FROM (
        SELECT 'real' AS side, * FROM real_auths
        UNION ALL BY NAME SELECT 'synthetic' AS side, * FROM synth_auths
    ) UNPIVOT (value FOR column_name IN (credit_limit, installments, class_label))
),
guesses AS (
    SELECT column_name, merchant_name, entry_mode, hour, value AS guess
    FROM hidden WHERE side = 'synthetic' GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (
        PARTITION BY column_name, merchant_name, entry_mode, hour ORDER BY count(*) DESC, value) = 1
),
baselines AS (
    SELECT column_name, value AS baseline FROM hidden WHERE side = 'synthetic' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name, count(value) AS n_real, count(guess) AS n_matched,
    count(*) FILTER (value = guess) AS n_right,
    count(guess) FILTER (value = baseline) AS n_baseline_right,
    (n_right - n_baseline_right) / nullif(n_matched, 0) AS advantage
FROM names
LEFT JOIN (FROM hidden WHERE side = 'real') USING (column_name)
LEFT JOIN guesses USING (column_name, merchant_name, entry_mode, hour)
LEFT JOIN baselines USING (column_name)
GROUP BY column_name
"""
