"""DuckDB SQL for the expected streaming report results once all input is processed."""

from tabletwin.layout import AMOUNT, MEASURE_COLUMNS, SUMMARY_COLUMNS
from tabletwin.plans.inputs_sql import cells
from tabletwin.plans.score_log_sql import OUTCOME_CTES

HOURLY_CLASS_BALANCE = """
SELECT floor(time_s / 3600)::BIGINT AS hour_no, count(*) AS n_rows,
    count(*) FILTER (class_label = 0) AS n_legit, count(*) FILTER (class_label = 1) AS n_fraud,
    100 * n_fraud / n_rows AS fraud_rate_pct
FROM real_txns WHERE abs(time_s) <= 1e15 GROUP BY hour_no
"""

RUN_SUMMARIES = f"""
SELECT run_id, column_name, count(value) AS n_values, avg(value) AS synth_mean,
    stddev_samp(value) AS synth_std, min(value) AS synth_min, max(value) AS synth_max,
    real_mean, real_std
FROM {cells("synth_txns", SUMMARY_COLUMNS, "run_id")}
LEFT JOIN (
    SELECT column_name, avg(value) AS real_mean, stddev_samp(value) AS real_std
    FROM {cells("real_txns", SUMMARY_COLUMNS)} GROUP BY column_name
) USING (column_name)
GROUP BY ALL
"""

CLASSIFIER_METRICS = f"""{OUTCOME_CTES}
SELECT run_id, trained_on, tp, fp, fn, tn, f1_score FROM outcomes
"""

DAILY_SHAPE_DRIFT = f"""
WITH synthetic AS (
    SELECT * FROM {cells("synth_txns", (*MEASURE_COLUMNS, AMOUNT))} WHERE value IS NOT NULL
),
deciles AS (
    SELECT column_name, [rising[(k * len(rising) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT column_name, list_sort(list(value)) AS rising FROM synthetic GROUP BY column_name)
),
expected AS (
    SELECT column_name, list(len([cut FOR cut IN cuts IF cut < value])) AS synthetic_bins
    FROM synthetic JOIN deciles USING (column_name) GROUP BY column_name
),
seen AS (
    SELECT arrived_at::DATE AS arrival_day, column_name,
        list(len([cut FOR cut IN cuts IF cut < value])) AS bins
    FROM {cells("real_txns", (*MEASURE_COLUMNS, AMOUNT), "arrived_at")}
    LEFT JOIN deciles USING (column_name)
    WHERE value IS NOT NULL GROUP BY arrival_day, column_name
)
SELECT arrival_day, column_name, len(bins) AS n_values,
    1 - list_sum([
        abs(len([bin FOR bin IN bins IF bin = k]) / len(bins)
            - len([bin FOR bin IN synthetic_bins IF bin = k]) / len(synthetic_bins))
        FOR k IN range(10)
    ]) / 2 AS score
FROM seen LEFT JOIN expected USING (column_name)
"""
