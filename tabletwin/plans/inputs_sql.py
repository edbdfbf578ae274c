"""SQL fragments shared by the DuckDB query modules."""

from collections.abc import Sequence

from tabletwin.layout import PAYMENT_COLUMNS

_PAYMENT = ", ".join(PAYMENT_COLUMNS)

BOTH_SIDES = f"""(
    SELECT 'real' AS side, row_id, issuer_id, {_PAYMENT} FROM real_txns
    UNION ALL SELECT 'synthetic', row_id, issuer_id, {_PAYMENT} FROM synth_txns
)"""


def finite(name: str) -> str:
    """Build an expression that casts a column to double, mapping NaN and infinity to null."""
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE + 0 END"


def cells(table: str, columns: Sequence[str], *id_columns: str) -> str:
    """Build a subquery unpivoting `columns` to `column_no`, `column_name` and finite `value`."""
    return f"""(
        SELECT {"".join(f"{name}, " for name in id_columns)}
            unnest(range({len(columns)})) AS column_no,
            unnest({list(columns)}) AS column_name,
            unnest([{", ".join(map(finite, columns))}]) AS value
        FROM {table}
    )"""


def column_list(columns: Sequence[str]) -> str:
    """Build a subquery with one (`column_no`, `column_name`) row per column."""
    return f"""(
        SELECT unnest(range({len(columns)})) AS column_no, unnest({list(columns)}) AS column_name
    )"""


def rating(excellent_cond: str, good_cond: str, acceptable_cond: str) -> str:
    """Build a CASE expression that returns the rating label of the first matching condition."""
    return f"""CASE WHEN {excellent_cond} THEN 'EXCELLENT' WHEN {good_cond} THEN 'GOOD'
        WHEN {acceptable_cond} THEN 'ACCEPTABLE' ELSE 'NEEDS IMPROVEMENT' END"""
