"""DuckDB SQL equivalents of the training-set queries that have exact results."""

_CLASS_COUNTS = """count(*) FILTER (class_label = 0) AS n_legit,
    count(*) FILTER (class_label = 1) AS n_fraud"""

SET_SUMMARY = f"""
WITH split AS (
    SELECT *, greatest(n_legit + n_fraud, 1) AS n, (n_legit + n_fraud + 3) // 4 AS n_test,
        n_fraud * n_test // n + (n_fraud * n_test % n > n_legit * n_test % n)::INT AS test_fraud,
        n_test - test_fraud AS test_legit
    FROM (SELECT {_CLASS_COUNTS} FROM real_txns)
)
SELECT set_name, n_legit + n_fraud AS n_rows, n_legit, n_fraud,
    100 * n_fraud / nullif(n_rows, 0) AS fraud_rate_pct,
    CASE WHEN set_name <> 'real_test' THEN n_legit / nullif(n_fraud, 0) END AS fraud_weight
FROM (
    SELECT 'synthetic_train' AS set_name, {_CLASS_COUNTS} FROM synth_txns
    UNION ALL SELECT 'real_train', n_legit - test_legit, n_fraud - test_fraud FROM split
    UNION ALL SELECT 'real_test', test_legit, test_fraud FROM split
)
"""

CLASS_WEIGHTS = f"""
SELECT row_id, run_id, class_label, if(class_label = 1, n_legit / n_fraud, 1) AS row_weight
FROM synth_txns JOIN (SELECT run_id, {_CLASS_COUNTS} FROM synth_txns GROUP BY run_id) USING (run_id)
WHERE class_label IN (0, 1)
"""
