"""DuckDB SQL equivalents of the fidelity metrics, computed directly from their definitions."""

from collections.abc import Sequence

from tabletwin.layout import FEATURES
from tabletwin.plans.inputs_sql import BOTH_SIDES, cells, column_list, rating

_TIER = rating("overall_score >= 0.9", "overall_score >= 0.8", "overall_score >= 0.7")


def _score_ctes(
    source_sql: str, numeric: Sequence[str], categorical: Sequence[str]
) -> str:
    """Build the CTEs for all scores. `source_sql` must include `grp`, `side` and `row_id`."""
    return f"""
WITH sides AS ({source_sql}),
names AS (
    SELECT *, column_no >= {len(numeric)} AS is_category
    FROM {column_list([*numeric, *categorical])}
),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, b.is_category
    FROM names a JOIN names b ON a.column_no < b.column_no
),
numbers AS {cells("sides", numeric, "grp", "side", "row_id")},
categories AS (
    SELECT grp, side, row_id, {len(numeric)} + unnest(range({len(categorical)})) AS column_no,
        unnest({list(categorical)}::VARCHAR[]) AS column_name,
        unnest([{", ".join(f"{name}::VARCHAR" for name in categorical)}]::VARCHAR[]) AS category
    FROM sides
),
distances AS (
    SELECT grp, column_name, n_real, n_synthetic,
        1 - max(abs(real_up_to / nullif(n_real, 0) - synthetic_up_to / nullif(n_synthetic, 0)))
            AS score
    FROM (
        SELECT grp, column_name,
            count(value) FILTER (side = 'real') OVER whole AS n_real,
            count(value) FILTER (side = 'synthetic') OVER whole AS n_synthetic,
            count(value) FILTER (side = 'real') OVER rising AS real_up_to,
            count(value) FILTER (side = 'synthetic') OVER rising AS synthetic_up_to
        FROM numbers
        WINDOW whole AS (PARTITION BY grp, column_name),
            rising AS (PARTITION BY grp, column_name ORDER BY value)
    )
    GROUP BY ALL
),
correlations AS (
    SELECT grp, column_a, column_b,
        max(n) FILTER (side = 'real') AS n_real, max(n) FILTER (side = 'synthetic') AS n_synthetic,
        max(r) FILTER (side = 'real') AS real_correlation,
        max(r) FILTER (side = 'synthetic') AS synthetic_correlation,
        1 - abs(real_correlation - synthetic_correlation) / 2 AS score
    FROM (
        SELECT grp, side, a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
            CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS r
        FROM numbers a JOIN numbers b USING (grp, side, row_id)
        WHERE a.column_no < b.column_no AND a.value IS NOT NULL AND b.value IS NOT NULL
        GROUP BY 1, 2, 3, 4
    )
    GROUP BY 1, 2, 3
),
binned AS (
    SELECT grp, side, row_id, column_no, column_name,
        CASE WHEN value < lo THEN -1 WHEN value > hi THEN 10 WHEN value = hi THEN 9
            ELSE floor((value - lo) / (hi - lo) * 10)::INT END::VARCHAR AS category
    FROM numbers
    JOIN (
        SELECT column_no, min(value) AS lo, max(value) AS hi
        FROM numbers WHERE side = 'real' GROUP BY column_no
    ) USING (column_no)
    UNION ALL SELECT * FROM categories
),
combinations AS (
    SELECT grp, side, a.column_name AS column_a, b.column_name AS column_b,
        a.category AS value_a, b.category AS value_b
    FROM binned a JOIN categories b USING (grp, side, row_id) WHERE a.column_no < b.column_no
    UNION ALL SELECT grp, side, column_name, NULL, category, category FROM categories
),
variations AS (
    SELECT grp, column_a, column_b, n_real, n_synthetic, count(*) AS n_categories,
        1 - sum(abs(real_here / nullif(n_real, 0) - synthetic_here / nullif(n_synthetic, 0))) / 2
            AS score
    FROM (
        SELECT *, (sum(real_here) OVER whole)::BIGINT AS n_real,
            (sum(synthetic_here) OVER whole)::BIGINT AS n_synthetic
        FROM (
            SELECT grp, column_a, column_b, count(*) FILTER (side = 'real') AS real_here,
                count(*) FILTER (side = 'synthetic') AS synthetic_here
            FROM combinations WHERE value_a IS NOT NULL AND value_b IS NOT NULL
            GROUP BY grp, column_a, column_b, value_a, value_b
        )
        WINDOW whole AS (PARTITION BY grp, column_a, column_b)
    )
    GROUP BY ALL
),
details AS (
    SELECT grp, column_name AS column_a, NULL::VARCHAR AS column_b, score FROM distances
    UNION ALL SELECT grp, column_a, column_b, score FROM correlations
    UNION ALL SELECT grp, column_a, column_b, score FROM variations
),
quality AS (
    SELECT grp, avg(score) FILTER (column_b IS NULL) AS shape_score,
        avg(score) FILTER (column_b IS NOT NULL) AS trend_score,
        (shape_score + trend_score) / 2 AS overall_score
    FROM details GROUP BY grp
)"""


_PAYMENT_SCORE_CTES = _score_ctes(
    f"SELECT 0 AS grp, * FROM {BOTH_SIDES}", FEATURES, ["class_label"]
)

_AUTHORISATION_SCORE_CTES = _score_ctes(
    """
    SELECT 0 AS grp, auth_id AS row_id, * REPLACE (epoch_us(auth_ts) AS auth_ts)
    FROM (
        SELECT 'real' AS side, * EXCLUDE (memo) FROM real_auths
        UNION ALL BY NAME SELECT 'synthetic' AS side, * FROM synth_auths
    )""",
    ["auth_ts", "amount", "credit_limit"],
    [
        "installments",
        "merchant_name",
        "merchant_category",
        "entry_mode",
        "is_online",
        "class_label",
    ],
)

_RUN_SCORE_CTES = _score_ctes(
    """
    SELECT unnest((SELECT list(DISTINCT run_id) FROM synth_txns)) AS grp, 'real' AS side, *
    FROM real_txns
    UNION ALL BY NAME SELECT run_id AS grp, 'synthetic' AS side, * FROM synth_txns""",
    FEATURES,
    ["class_label"],
)

_REPORT = f"""
SELECT shape_score, trend_score, overall_score, {_TIER} AS tier
FROM (SELECT 0 AS grp) LEFT JOIN quality USING (grp)
"""

COLUMN_SHAPES_NUMERIC = f"""{_PAYMENT_SCORE_CTES}
SELECT column_name, coalesce(n_real, 0) AS n_real, coalesce(n_synthetic, 0) AS n_synthetic, score
FROM names LEFT JOIN distances USING (column_name) WHERE NOT is_category
"""

AMOUNT_SHAPE_BY_ISSUER = f"""
{_score_ctes(f"SELECT issuer_id AS grp, * FROM {BOTH_SIDES}", ["amount"], [])}
SELECT grp AS issuer_id, n_real, n_synthetic, score FROM distances WHERE grp IS NOT NULL
"""

COLUMN_SHAPES_CATEGORICAL = f"""{_AUTHORISATION_SCORE_CTES}
SELECT column_name, coalesce(n_real, 0) AS n_real, coalesce(n_synthetic, 0) AS n_synthetic,
    coalesce(n_categories, 0) AS n_categories, score
FROM names LEFT JOIN variations ON column_name = column_a AND column_b IS NULL WHERE is_category
"""

CATEGORY_COVERAGE = f"""{_AUTHORISATION_SCORE_CTES}
SELECT column_name, category, if(side = 'real', 'lost', 'invented') AS finding, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name, side) AS row_share
FROM categories WHERE category IS NOT NULL GROUP BY column_name, category, side
QUALIFY count(*) OVER (PARTITION BY column_name, category) = 1
"""

PAIR_TRENDS_CORRELATION = f"""{_PAYMENT_SCORE_CTES}
SELECT column_a, column_b, coalesce(n_real, 0) AS n_real, coalesce(n_synthetic, 0) AS n_synthetic,
    real_correlation, synthetic_correlation, score
FROM pairs LEFT JOIN correlations USING (column_a, column_b) WHERE NOT is_category
"""

PAIR_TRENDS_CONTINGENCY = f"""{_AUTHORISATION_SCORE_CTES}
SELECT column_a, column_b, score
FROM pairs LEFT JOIN variations USING (column_a, column_b) WHERE is_category
"""

QUALITY_DETAILS = f"""{_PAYMENT_SCORE_CTES}
SELECT 'shape' AS aspect, if(is_category, 'total_variation', 'kolmogorov_smirnov') AS metric,
    column_name AS column_a, column_b, score
FROM names LEFT JOIN details ON column_name = details.column_a AND column_b IS NULL
UNION ALL
SELECT 'trend', if(is_category, 'contingency', 'correlation'), column_a, column_b, score
FROM pairs LEFT JOIN details USING (column_a, column_b)
"""

QUALITY_REPORT = _PAYMENT_SCORE_CTES + _REPORT

QUALITY_REPORT_MIXED = _AUTHORISATION_SCORE_CTES + _REPORT

QUALITY_BY_CLASS = f"""
{_score_ctes(f"SELECT class_label AS grp, * FROM {BOTH_SIDES}", FEATURES, [])}
SELECT grp AS class_label, n_real, n_synthetic, shape_score, trend_score, overall_score
FROM (
    SELECT grp, count(*) FILTER (side = 'real') AS n_real,
        count(*) FILTER (side = 'synthetic') AS n_synthetic
    FROM sides GROUP BY grp
)
JOIN quality USING (grp)
"""

QUALITY_BY_RUN = f"""{_RUN_SCORE_CTES}
SELECT run_id, epochs, batch_size, coalesce(n_rows, 0) AS n_rows,
    shape_score, trend_score, overall_score, {_TIER} AS tier,
    (row_number() OVER (ORDER BY overall_score DESC NULLS LAST, run_id))::INT AS place
FROM (
    SELECT * FROM synth_runs
    FULL JOIN (SELECT run_id, count(*) AS n_rows FROM synth_txns GROUP BY run_id) USING (run_id)
)
LEFT JOIN quality ON grp = run_id
"""
