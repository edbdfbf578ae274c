"""Data profiling: table shape, missing values and semantic type inference."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from tabletwin.functions.batches import to_record_batches, to_vector
from tabletwin.functions.values import (
    epoch_micros,
    finite_or_null,
    is_datetime,
    lookup_string,
    quoted,
)
from tabletwin.layout import LABEL, REAL, SYNTHETIC
from tabletwin.operators.pair import TablePair
from tabletwin.operators.reshape import reindex_by_column
from tabletwin.sources.tables import create_literal_table

ID = "id"
NUMERICAL = "numerical"
DATETIME = "datetime"
CATEGORICAL = "categorical"
BOOLEAN = "boolean"

# A column with at most this many distinct values is considered low-cardinality.
MAX_LEVELS = 10

# Strings at least as long as their digest are hashed before the shuffle.
_DIGEST_LENGTH = 64


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and `n_columns`."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def first_rows_per_group(
    df: DataFrame, n_rows: int, order_by: str, by: Sequence[str]
) -> DataFrame:
    """Return the first `n_rows` rows of each group, with a 1-based `row_no`.

    Spark applies the limit within each partition before the shuffle, so large groups are safe.
    """
    row_no = F.row_number().over(Window.partitionBy(*by).orderBy(order_by))
    return df.withColumn("row_no", row_no).filter(F.col("row_no") <= n_rows)


def profile_tables(pair: TablePair) -> DataFrame:
    """Report table shape, missing value counts and presence in both tables, per side and column."""
    real = _profile_table(pair.real, REAL, pair.synthetic.columns)
    return real.unionByName(
        _profile_table(pair.synthetic, SYNTHETIC, pair.real.columns)
    )


def low_cardinality_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return exact distinct counts for the numeric columns with at most MAX_LEVELS distinct values.

    Each task emits at most MAX_LEVELS + 1 values per column, enough to detect high cardinality.
    """
    if not columns:
        return {}

    def find_distinct_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = {name: np.empty(0) for name in columns}
        for batch in batches:
            for name, levels in seen.items():
                if len(levels) <= MAX_LEVELS:
                    values = to_vector(batch, name)
                    seen[name] = np.union1d(levels, values[~np.isnan(values)])[
                        : MAX_LEVELS + 1
                    ]
        yield from to_record_batches(name=list(seen), levels=list(seen.values()))

    counts = (
        df.select(*columns)
        .mapInArrow(find_distinct_values, "name string, levels array<double>")
        .select("name", F.explode("levels").alias("value"))
        .groupBy("name")
        .agg(F.count_distinct("value"))
    )
    cardinalities = dict.fromkeys(columns, 0) | dict(counts.collect())
    return {
        name: n_levels
        for name, n_levels in cardinalities.items()
        if n_levels <= MAX_LEVELS
    }


def detect_types(
    df: DataFrame, ids: Sequence[str] = (), label: str = LABEL
) -> dict[str, str]:
    """Infer the semantic type of every column, scanning only the integer columns."""
    types = {field.name: _type_from_schema(field, ids, label) for field in df.schema}
    low_cardinality = low_cardinality_counts(
        df, [name for name, kind in types.items() if kind is None]
    )
    return {
        name: kind or (CATEGORICAL if name in low_cardinality else NUMERICAL)
        for name, kind in types.items()
    }


def type_table(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Convert the result of `detect_types` to a report DataFrame."""
    return create_literal_table(
        spark, types.items(), "column_name string, semantic_type string"
    )


def describe_columns(
    df: DataFrame, ids: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Report each column's type, as in `detect_types`, with exact `n_distinct` and `n_missing`."""
    counts = (
        df.select(
            F.posexplode(F.array(*map(_as_text, df.schema))).alias("column_no", "text")
        )
        .groupBy("column_no", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.count("text").alias("n_distinct"),
            F.sum(F.when(F.isnull("text"), F.col("count"))).alias("n_missing"),
        )
    )
    schema_type = lookup_string(
        [_type_from_schema(field, ids, label) for field in df.schema], "column_no"
    )
    inferred_type = F.when(F.col("n_distinct") <= MAX_LEVELS, CATEGORICAL).otherwise(
        NUMERICAL
    )
    return (
        reindex_by_column(counts, df.columns)
        .fillna(0)
        .select(
            "column_name",
            (F.col("column_no") + 1).alias("ordinal"),
            F.coalesce(schema_type, inferred_type).alias("semantic_type"),
            "n_distinct",
            "n_missing",
        )
    )


def numeric_columns(types: Mapping[str, str]) -> list[str]:
    """Return the numerical and datetime columns, which are compared and modelled as numbers."""
    return [name for name, kind in types.items() if kind in (NUMERICAL, DATETIME)]


def categorical_columns(types: Mapping[str, str]) -> list[str]:
    """Return the categorical and boolean columns, which are compared and modelled by frequency."""
    return [name for name, kind in types.items() if kind in (CATEGORICAL, BOOLEAN)]


def _type_from_schema(field: StructField, ids: Sequence[str], label: str) -> str | None:
    """Infer the semantic type from the schema; None for integers, which may be codes or amounts."""
    if field.name in ids:
        return ID
    if field.name == label:
        return CATEGORICAL
    if isinstance(field.dataType, BooleanType):
        return BOOLEAN
    if is_datetime(field.dataType):
        return DATETIME
    if isinstance(field.dataType, IntegralType):
        return None
    return NUMERICAL if isinstance(field.dataType, NumericType) else CATEGORICAL


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def _as_text(field: StructField) -> Column:
    """Convert a column to strings that preserve equality, with null for missing values."""
    if _is_floating(field):
        return finite_or_null(field.name).cast("string")
    if is_datetime(field.dataType):
        return epoch_micros(field.name, field.dataType).cast("string")
    text = F.col(quoted(field.name)).cast("string")
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def _profile_table(df: DataFrame, side: str, other_columns: Sequence[str]) -> DataFrame:
    # Only floating-point columns can be NaN or infinite, so other non-null values are mapped to 0.
    values_sql = ", ".join(
        (
            quoted(field.name)
            if _is_floating(field)
            else f"nvl2({quoted(field.name)}, 0d, NULL)"
        )
        for field in df.schema
    )
    counts = (
        df.select(
            F.posexplode(F.expr(f"array({values_sql})")).alias("column_no", "value")
        )
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("value")).alias("n_null"),
            F.count_if(F.isnan("value")).alias("n_nan"),
            F.count_if(F.abs("value") == float("inf")).alias("n_infinite"),
        )
    )
    return (
        reindex_by_column(counts, df.columns)
        .fillna(0)
        .select(
            F.lit(side).alias("side"),
            "column_name",
            (F.col("column_no") + 1).alias("ordinal"),
            "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
            "n_null",
            "n_nan",
            "n_infinite",
            F.col("column_name").isin(list(other_columns)).alias("in_both"),
        )
    )
