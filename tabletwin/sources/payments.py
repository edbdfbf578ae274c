"""CSV export and validation for the all-numeric payment tables that jobs exchange."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tabletwin.functions.values import finite_columns
from tabletwin.layout import LABEL, csv_title, get_feature_columns
from tabletwin.sources.csv_tables import write_csv
from tabletwin.sources.labelled import LabelledTable


def write_payment_csv(
    payments: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the features and label using their CSV header names, and return the written rows.

    Overwrites existing output, omits id columns, and writes missing values as empty fields.
    """
    df = payments.select(
        *partition_by, *finite_columns(get_feature_columns(payments.columns)), LABEL
    )
    renamed = df.toDF(*map(csv_title, df.columns))
    return write_csv(renamed, path, partition_by).toDF(*df.columns)


def payments_of(table: LabelledTable) -> DataFrame:
    """Validate a payment table and return its rows; non-numeric columns raise an error."""
    if table.target != LABEL:
        raise ValueError(
            f"This takes only a target called {csv_title(LABEL)} or {LABEL}."
        )
    non_numeric = [
        f.name for f in table.rows.schema if not isinstance(f.dataType, NumericType)
    ]
    if non_numeric:
        raise ValueError(
            f"This takes only numbers; ignore the columns {', '.join(non_numeric)}."
        )
    return table.rows
