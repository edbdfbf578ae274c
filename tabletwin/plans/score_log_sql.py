"""DuckDB SQL equivalents of the score log reports."""

from tabletwin.plans.fidelity_sql import QUALITY_BY_RUN
from tabletwin.plans.inputs_sql import rating


def _class_scores(tp: str, fp: str, fn: str) -> str:
    return f"""coalesce({tp} / nullif({tp} + {fp}, 0), 0) AS precision_score,
        coalesce({tp} / nullif({tp} + {fn}, 0), 0) AS recall_score,
        coalesce(2 * {tp} / nullif(2 * {tp} + {fp} + {fn}, 0), 0) AS f1_score"""


def _outcomes_above(threshold: str) -> str:
    return f"""count(*) FILTER (class_label = 1 AND fraud_prob > {threshold}) AS tp,
        count(*) FILTER (class_label = 0 AND fraud_prob > {threshold}) AS fp,
        count(*) FILTER (class_label = 1 AND fraud_prob <= {threshold}) AS fn"""


OUTCOME_CTES = f"""
WITH usable AS (
    SELECT DISTINCT case_id, run_id, trained_on, class_label, fraud_prob FROM holdout_scores
    WHERE class_label IN (0, 1) AND fraud_prob BETWEEN 0 AND 1 AND NOT isnan(fraud_prob)
),
outcomes AS (
    SELECT run_id, trained_on, count(*) AS n_cases, {_outcomes_above("0.5")},
        n_cases - tp - fp - fn AS tn, {_class_scores("tp", "fp", "fn")},
        avg(-ln(greatest(if(class_label = 1, fraud_prob, 1 - fraud_prob), 1e-15))) AS log_loss
    FROM usable GROUP BY run_id, trained_on
)"""

CONFUSION_MATRIX = f"""{OUTCOME_CTES}
SELECT run_id, trained_on, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([tn, fp, fn, tp]) AS n_cases
FROM outcomes
"""

BINARY_METRICS = f"""{OUTCOME_CTES}
SELECT run_id, trained_on, n_cases, tp + fn AS n_fraud,
    precision_score, recall_score, f1_score, log_loss
FROM outcomes
"""

CLASSIFICATION_REPORT = f"""{OUTCOME_CTES},
classes AS (
    SELECT run_id, trained_on, 'Fraud' AS line_name,
        precision_score, recall_score, f1_score, tp + fn AS support
    FROM outcomes
    UNION ALL
    SELECT run_id, trained_on, 'Legitimate', {_class_scores("tn", "fn", "fp")}, tn + fp
    FROM outcomes
)
SELECT * FROM classes
UNION ALL
SELECT run_id, trained_on, 'accuracy', NULL, NULL, (tp + tn) / n_cases, n_cases FROM outcomes
UNION ALL
SELECT run_id, trained_on, 'macro avg',
    avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY run_id, trained_on
UNION ALL
SELECT run_id, trained_on, 'weighted avg', weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY run_id, trained_on
"""

THRESHOLD_SWEEP = f"""{OUTCOME_CTES}
SELECT *,
    row_number() OVER (PARTITION BY run_id, trained_on ORDER BY f1_score DESC, threshold_pct) = 1
        AS is_best
FROM (
    SELECT run_id, trained_on, threshold_pct, {_outcomes_above("threshold_pct / 100")},
        {_class_scores("tp", "fp", "fn")}
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM usable)
    GROUP BY run_id, trained_on, threshold_pct
)
"""

ROC_AUC_BY_MODEL = f"""{OUTCOME_CTES}
SELECT run_id, trained_on, count(*) FILTER (class_label = 1) AS n_fraud,
    count(*) - n_fraud AS n_legit,
    (sum(mid_rank * class_label) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0)
        AS auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM usable WINDOW rising AS (PARTITION BY run_id, trained_on ORDER BY fraud_prob)
)
GROUP BY run_id, trained_on
"""

RETENTION_BY_RUN = f"""{OUTCOME_CTES}
SELECT run_id, metric, synthetic_value, real_value, real_value - synthetic_value AS gap,
    100 * synthetic_value / nullif(real_value, 0) AS retention_pct,
    100 * gap / nullif(real_value, 0) AS gap_pct,
    {rating("kept >= 90", "kept >= 80", "kept >= 70")} AS tier
FROM (
    SELECT run_id, unnest(['f1', 'precision', 'recall']) AS metric,
        unnest([s.f1_score, s.precision_score, s.recall_score]) AS synthetic_value,
        unnest([r.f1_score, r.precision_score, r.recall_score]) AS real_value,
        round(100 * s.f1_score / nullif(r.f1_score, 0), 6) AS kept
    FROM outcomes s JOIN outcomes r USING (run_id)
    WHERE s.trained_on = 'synthetic' AND r.trained_on = 'real'
)
"""

_STATUS = rating(
    *(
        f"round(overall_score, 6) >= 0.{min_pct} AND round(retention_pct, 6) >= {min_pct}"
        for min_pct in (85, 75, 65)
    )
)

FINAL_ASSESSMENT_BY_RUN = f"""
SELECT run_id, overall_score AS quality_score, synthetic_value AS synthetic_f1,
    real_value AS real_f1, retention_pct AS f1_retention, {_STATUS} AS status
FROM synth_runs
LEFT JOIN ({QUALITY_BY_RUN}) USING (run_id)
LEFT JOIN (SELECT * FROM ({RETENTION_BY_RUN}) WHERE metric = 'f1') USING (run_id)
"""
