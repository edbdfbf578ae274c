"""Column names and schema conventions for the card payment tables."""

import re
from collections.abc import Collection

TIME = "time_s"
AMOUNT = "amount"
LABEL = "class_label"
ROW_ID = "row_id"
RUN_ID = "run_id"
SUMMARY_COLUMNS = (AMOUNT, TIME, LABEL)

# Lineage columns, which are never used as features.
ID_COLUMNS = (ROW_ID, RUN_ID, "issuer_id", "arrived_at", "sample_no")

# Standard schema. Jobs and models use whichever features a table has; see `get_feature_columns`.
MEASURE_COLUMNS = tuple(f"v{number}" for number in range(1, 29))
FEATURES = (TIME, *MEASURE_COLUMNS, AMOUNT)
PAYMENT_COLUMNS = (*FEATURES, LABEL)

# Maps column names to CSV headers. Measure columns use their name in upper case.
CSV_COLUMN_NAMES = {TIME: "Time", AMOUNT: "Amount", LABEL: "Class"}

LEGITIMATE = 0
FRAUD = 1
CLASS_NAMES = {LEGITIMATE: "Legitimate", FRAUD: "Fraud"}

# The two sides of every comparison.
REAL = "real"
SYNTHETIC = "synthetic"

SEED = 42


def is_measure(name: str) -> bool:
    """Return whether a column is one of the anonymised measures (v1, v2, ...)."""
    return re.fullmatch(r"v[0-9]+", name) is not None


def get_feature_columns(columns: Collection[str]) -> list[str]:
    """Return a payment table's feature columns: all except the label and `ID_COLUMNS`."""
    return [name for name in columns if name not in (*ID_COLUMNS, LABEL)]


def get_standard_columns(columns: Collection[str]) -> list[str]:
    """Return the standard columns present, in order: time, measures by number, amount, label."""
    measures = sorted(filter(is_measure, columns), key=lambda name: int(name[1:]))
    return [name for name in (TIME, *measures, AMOUNT, LABEL) if name in columns]


def csv_title(name: str) -> str:
    return CSV_COLUMN_NAMES.get(name, name.upper() if is_measure(name) else name)


def header_to_column_name(header: str) -> str:
    """Map a header in `CSV_COLUMN_NAMES` to its column name, leaving other headers unchanged."""
    return next(
        (name for name, value in CSV_COLUMN_NAMES.items() if value == header), header
    )


CSV_HEADER = tuple(map(csv_title, PAYMENT_COLUMNS))
