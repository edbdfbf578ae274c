"""Scalar column expressions. Null, NaN and infinite values are all treated as missing."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Prefix `name` with underscores until it differs from all existing names, ignoring case."""
    existing_lower = {existing.lower() for existing in existing_names}
    while name.lower() in existing_lower:
        name = f"_{name}"
    return name


def _finite_or_null_sql(name: str) -> str:
    double_sql = f"double({quoted(name)})"
    return f"if(abs({double_sql}) < double('Infinity'), {double_sql}, NULL)"


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing missing values with null and -0.0 with 0.0."""
    return F.expr(f"{_finite_or_null_sql(name)} + 0d")


def finite_columns(names: Iterable[str]) -> list[Column]:
    """Cast columns to double, keeping their names and replacing missing values with null."""
    return [F.expr(f"{_finite_or_null_sql(name)} AS {quoted(name)}") for name in names]


def columns_to_double_array(names: Iterable[str]) -> Column:
    """Combine the columns into a single array of doubles."""
    elements_sql = ", ".join(f"double({quoted(name)})" for name in names)
    return F.expr(f"cast(array({elements_sql}) AS array<double>)")


def all_finite(names: Iterable[str]) -> Column:
    """Check that none of the columns has a missing value. The result is never null."""
    # x * 0 is zero only for finite x, and one sum generates less code than a predicate per column.
    sum_sql = " + ".join(f"{quoted(name)} * 0d" for name in names)
    return F.expr(f"({sum_sql}) <=> 0d")


def lookup_string(options: Sequence[str], index: Column | str) -> Column:
    """Return the string at a zero-based index in a constant list."""
    return F.get(string_array_literal(options), index)


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build a constant array from one JSON string, as per-element literals slow query planning."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array of doubles. See `string_array_literal`."""
    return F.from_json(F.lit(json.dumps(list(map(float, values)))), "array<double>")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def epoch_micros(name: str, data_type: DataType) -> Column:
    """Convert a date or timestamp to epoch microseconds, independent of the session time zone."""
    if isinstance(data_type, TimestampType):
        return F.expr(f"unix_micros({quoted(name)})")
    interval_sql = f"cast({quoted(name)} AS timestamp_ntz) - {_EPOCH}"
    return F.expr(f"bigint(cast({interval_sql} AS decimal(19, 6)) * 1000000)")


def is_datetime(data_type: DataType) -> bool:
    return isinstance(data_type, DateType | TimestampType | TimestampNTZType)


def to_number(name: str, data_type: DataType) -> Column:
    """Convert a numeric or datetime column to double, with null for missing values."""
    return (
        epoch_micros(name, data_type).cast("double")
        if is_datetime(data_type)
        else finite_or_null(name)
    )


def from_number(name: str, data_type: DataType) -> Column:
    """Convert a double to the nearest value of the given type. Inverse of `to_number`."""
    rounded_sql = f"try_cast(rint({quoted(name)}) AS bigint)"
    if isinstance(data_type, TimestampType):
        return F.expr(f"timestamp_micros({rounded_sql})")
    if is_datetime(data_type):
        return F.expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * {rounded_sql}").cast(
            data_type
        )
    return F.expr(
        rounded_sql if isinstance(data_type, IntegralType) else quoted(name)
    ).cast(data_type)
