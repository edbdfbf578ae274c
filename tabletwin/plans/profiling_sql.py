"""DuckDB SQL equivalents of the profiling queries."""

from tabletwin.layout import FEATURES, PAYMENT_COLUMNS, SUMMARY_COLUMNS
from tabletwin.plans.inputs_sql import BOTH_SIDES, cells, column_list, finite

_REAL_COLUMNS = ("row_id", "issuer_id", "arrived_at", *PAYMENT_COLUMNS)
_SYNTHETIC_COLUMNS = ("row_id", "run_id", "issuer_id", *PAYMENT_COLUMNS)

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, '{name}' AS column_name, {ordinal} AS ordinal, count(*) AS n_rows,
        {len(columns)} AS n_columns, count(*) - count({name}) AS n_null,
        count(*) FILTER ({f"isnan({name})" if name in FEATURES else False}) AS n_nan,
        count(*) FILTER ({f"isinf({name})" if name in FEATURES else False}) AS n_infinite,
        {name in other_columns} AS in_both
    FROM {table}"""
    for side, table, columns, other_columns in (
        ("real", "real_txns", _REAL_COLUMNS, _SYNTHETIC_COLUMNS),
        ("synthetic", "synth_txns", _SYNTHETIC_COLUMNS, _REAL_COLUMNS),
    )
    for ordinal, name in enumerate(columns, 1)
)

_TYPE_BY_CARDINALITY = "if(n_distinct <= 10, 'categorical', 'numerical')"
_AUTHORISATION_TYPES = {
    "auth_id": "'id'",
    "auth_ts": "'datetime'",
    "amount": "'numerical'",
    "credit_limit": _TYPE_BY_CARDINALITY,
    "installments": _TYPE_BY_CARDINALITY,
    "merchant_name": "'categorical'",
    "merchant_category": "'categorical'",
    "entry_mode": "'categorical'",
    "is_online": "'boolean'",
    "memo": "'categorical'",
    "class_label": "'categorical'",
}

COLUMN_TYPES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal, {type_expr} AS semantic_type, *
    FROM (
        SELECT count(DISTINCT value) AS n_distinct, count(*) - count(value) AS n_missing
        FROM (SELECT {finite(name) if name == "amount" else name} AS value FROM real_auths)
    )""" for ordinal, (name, type_expr) in enumerate(_AUTHORISATION_TYPES.items(), 1))

CLASS_DISTRIBUTION = """
SELECT class_label, if(class_label = 1, 'Fraud', 'Legitimate') AS class_name, n_rows, n_total,
    100 * n_rows / n_total AS pct
FROM (
    SELECT class_label, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM real_txns GROUP BY class_label
)
WHERE class_label IS NOT NULL
"""

_CLASS_COUNTS = """count(*) AS n_rows, count(DISTINCT class_label) AS n_classes,
    count(*) FILTER (class_label = 0) AS n_legit, count(*) FILTER (class_label = 1) AS n_fraud"""

IMBALANCE_RATIO = f"""
SELECT *,
    CASE WHEN n_classes = 2 AND n_legit > 0 AND n_fraud > 0 THEN n_legit / n_fraud END
        AS imbalance_ratio,
    100 * n_fraud / nullif(n_rows, 0) AS fraud_rate_pct
FROM (
    SELECT 'real' AS dataset, {_CLASS_COUNTS} FROM real_txns
    UNION ALL SELECT 'run_' || run_id, {_CLASS_COUNTS} FROM synth_txns GROUP BY run_id
)
"""

SYNTHETIC_PREVIEW = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY row_id))::INT AS row_no, row_id,
    {", ".join(f"{finite(name)} AS {name}" for name in FEATURES)}, class_label
FROM synth_txns QUALIFY row_no <= 5
"""

CLASS_COMPARISON = f"""
SELECT *, abs(real_pct - synthetic_pct) AS gap_pct
FROM (
    SELECT class_label,
        CASE class_label WHEN 0 THEN 'Legitimate' WHEN 1 THEN 'Fraud' END AS class_name,
        count(*) FILTER (side = 'real') AS n_real,
        count(*) FILTER (side = 'synthetic') AS n_synthetic,
        100 * n_real / (SELECT nullif(count(*), 0) FROM real_txns) AS real_pct,
        100 * n_synthetic / (SELECT nullif(count(*), 0) FROM synth_txns) AS synthetic_pct
    FROM {BOTH_SIDES} WHERE class_label IS NOT NULL GROUP BY class_label
)
"""

_RATES = """
    count(*) FILTER (side = 'real') AS n_real,
    count(*) FILTER (side = 'synthetic') AS n_synthetic,
    100 * count(*) FILTER (side = 'real' AND class_label = 1) / nullif(n_real, 0) AS real_rate_pct,
    100 * count(*) FILTER (side = 'synthetic' AND class_label = 1) / nullif(n_synthetic, 0)
        AS synthetic_rate_pct,
    abs(real_rate_pct - synthetic_rate_pct) AS gap_pct"""

FRAUD_RATE_GAP = f"SELECT {_RATES} FROM {BOTH_SIDES}"

FRAUD_RATE_GAP_BY_ISSUER = f"""
SELECT issuer_id, {_RATES} FROM {BOTH_SIDES} WHERE issuer_id IS NOT NULL GROUP BY issuer_id
"""

SUMMARY_STATISTICS = f"""
SELECT column_name, real_mean, real_std, real_min, real_max,
    synth_mean, synth_std, synth_min, synth_max
FROM {column_list(SUMMARY_COLUMNS)}
LEFT JOIN (
    SELECT column_name, avg(value) AS real_mean, stddev_samp(value) AS real_std,
        min(value) AS real_min, max(value) AS real_max
    FROM {cells("real_txns", SUMMARY_COLUMNS)} GROUP BY column_name
) USING (column_name)
LEFT JOIN (
    SELECT column_name, avg(value) AS synth_mean, stddev_samp(value) AS synth_std,
        min(value) AS synth_min, max(value) AS synth_max
    FROM {cells("synth_txns", SUMMARY_COLUMNS)} GROUP BY column_name
) USING (column_name)
"""

CLASS_FEATURE_SUMMARY = f"""
SELECT class_label, column_name,
    count(value) FILTER (side = 'real') AS n_real,
    count(value) FILTER (side = 'synthetic') AS n_synthetic,
    avg(value) FILTER (side = 'real') AS real_mean,
    avg(value) FILTER (side = 'synthetic') AS synth_mean,
    stddev_samp(value) FILTER (side = 'real') AS real_std,
    stddev_samp(value) FILTER (side = 'synthetic') AS synth_std,
    CASE WHEN count(DISTINCT value) FILTER (side = 'real') > 1
        THEN (synth_mean - real_mean) / real_std END AS mean_shift
FROM {cells(BOTH_SIDES, FEATURES, "side", "class_label")}
WHERE class_label IS NOT NULL GROUP BY class_label, column_name
"""

IMPORTANT_COLUMNS = f"""
SELECT (row_number() OVER (
        ORDER BY column_name = 'amount' DESC, column_name = 'time_s' DESC,
            sample_variance DESC NULLS LAST, column_no
    ))::INT AS place, column_name, sample_variance
FROM {column_list(FEATURES)}
LEFT JOIN (
    SELECT column_name, var_samp(value) AS sample_variance
    FROM {cells("real_txns", FEATURES)} GROUP BY column_name
) USING (column_name)
QUALIFY place <= 5
"""

SYNTHETIC_RANGE_CHECK = f"""
SELECT run_id, column_name, count(value) AS n_values, count(*) - n_values AS n_missing,
    count(*) FILTER (value < lo) AS n_below, count(*) FILTER (value > hi) AS n_above,
    CASE WHEN n_values > 0 AND lo <= hi THEN (n_values - n_below - n_above) / n_values END
        AS in_range_share,
    CASE WHEN n_values > 0 AND lo < hi
        THEN greatest(least(max(value), hi) - greatest(min(value), lo), 0) / (hi - lo) END
        AS range_coverage
FROM {cells("synth_txns", FEATURES, "run_id")}
LEFT JOIN (
    SELECT column_name, min(value) AS lo, max(value) AS hi
    FROM {cells("real_txns", FEATURES)} GROUP BY column_name
) USING (column_name)
GROUP BY run_id, column_name, lo, hi
"""
