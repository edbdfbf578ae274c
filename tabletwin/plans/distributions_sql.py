"""DuckDB SQL equivalents of the exact distribution queries."""

from tabletwin.layout import FEATURES, PAYMENT_COLUMNS
from tabletwin.plans.inputs_sql import BOTH_SIDES, cells, column_list

PLOT_KIND_BY_COLUMN = f"""
SELECT column_name,
    CASE WHEN coalesce(n_real, 0) <= 10 THEN coalesce(n_real, 0)::INT END AS real_levels,
    CASE WHEN coalesce(n_synthetic, 0) <= 10 THEN coalesce(n_synthetic, 0)::INT END
        AS synthetic_levels,
    real_levels + synthetic_levels IS NOT NULL AS low_cardinality,
    if(low_cardinality AND column_name LIKE 'v%', 'histogram', 'kde') AS plot_kind
FROM {column_list(PAYMENT_COLUMNS)}
LEFT JOIN (
    SELECT column_name, count(DISTINCT value) FILTER (side = 'real') AS n_real,
        count(DISTINCT value) FILTER (side = 'synthetic') AS n_synthetic
    FROM {cells(BOTH_SIDES, PAYMENT_COLUMNS, "side")} GROUP BY column_name
) USING (column_name)
"""

HISTOGRAM_DENSITY = f"""
WITH numbers AS (SELECT * FROM {cells(BOTH_SIDES, FEATURES, "side")} WHERE value IS NOT NULL),
ranges AS (
    SELECT column_name, side, count(*) AS n, if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS lo, max(value) + margin AS hi, (hi - lo) / 50 AS width
    FROM numbers GROUP BY column_name, side
),
counts AS (
    SELECT column_name, side, least(floor((value - lo) / (hi - lo) * 50), 49)::INT AS bin_no,
        count(*) AS n_here
    FROM numbers JOIN ranges USING (column_name, side) GROUP BY ALL
)
SELECT column_name, side, bin_no, lo + (bin_no + 0.5) * width AS bin_centre,
    coalesce(n_here, 0) AS n_values, n_values / (n * width) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
LEFT JOIN counts USING (column_name, side, bin_no)
"""

_COMPLETE_LABELLED = f"""(
    SELECT * FROM real_txns
    WHERE class_label IS NOT NULL AND {" AND ".join(f"isfinite({name})" for name in FEATURES)}
)"""

CLASS_RANK_CORRELATIONS = f"""
WITH ranks AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM {cells(_COMPLETE_LABELLED, FEATURES, "row_id", "class_label")}
    WINDOW rising AS (PARTITION BY class_label, column_no ORDER BY value)
)
SELECT a.class_label, a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_rows,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.mid_rank, b.mid_rank) END AS rank_correlation
FROM ranks a JOIN ranks b ON a.row_id = b.row_id AND a.column_no < b.column_no
GROUP BY 1, 2, 3
"""

MODE_NORMALIZE = """
SELECT row_id, mode_no, normalized
FROM real_txns
LEFT JOIN (
    SELECT row_id, mode_no, (amount - mean) / (4 * deviation) AS normalized
    FROM (
        SELECT row_id, amount, unnest([1, 2, 3, 4]) AS mode_no,
            unnest([0.55, 0.35, 0.09, 0.01]::DOUBLE[]) AS weight,
            unnest([10, 55, 200, 900]) AS mean, unnest([8, 30, 110, 1200]) AS deviation
        FROM real_txns WHERE isfinite(amount)
    )
    QUALIFY row_number() OVER (
        PARTITION BY row_id
        ORDER BY ln(weight / deviation) - pow((amount - mean) / deviation, 2) / 2 DESC, mode_no
    ) = 1
) USING (row_id)
"""
