"""Similarity of marginal and joint category frequencies, as 1 minus total variation distance.

All frequency tables of a report are computed in a single aggregation, indexed by `column_no`.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabletwin.functions.values import double_array_literal, lookup_string, quoted
from tabletwin.operators.moments import collect_moments
from tabletwin.operators.pair import TablePair
from tabletwin.operators.reshape import reindex_by_column, melt
from tabletwin.sources.folders import checkpoint

CONTINGENCY_BINS = 10

_COUNT_COLUMNS = ["n_real", "n_synthetic", "n_categories"]


def precompute_joint_counts(
    pair: TablePair, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the joint counts and the number of rows compared.

    Both `category_scores` and `contingency_scores` can reuse the counts. Requires at least one
    numeric and one categorical column.
    """
    pair = pair.with_group_sizes()
    joint_counts = _joint_counts(pair, numeric_cols, categorical_cols)
    totals = joint_counts.filter(F.col("column_no") == 0).agg(
        F.sum("n_real"), F.sum("n_synthetic")
    )
    n_real, n_synthetic = (total or 0 for total in totals.first())
    # Groups that share the real table each have a copy of its counts.
    return joint_counts, n_real // (pair.n_groups or 1) + n_synthetic


def category_scores(
    pair: TablePair, columns: Sequence[str], joint_counts: DataFrame | None = None
) -> DataFrame:
    """Compute each side's value count, the category count and `score` per group and `column_name`.

    Pass `joint_counts` from `precompute_joint_counts` on the same categorical columns to avoid
    scanning the source tables.
    """
    scores = _frequency_similarity(
        _category_counts(pair, columns, joint_counts), pair.keys, columns
    )
    return scores.select(*pair.keys, "column_name", *_COUNT_COLUMNS, "score")


def contingency_scores(
    pair: TablePair,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    joint_counts: DataFrame | None = None,
) -> DataFrame:
    """Score the joint frequencies of every column pair that includes a categorical column.

    Numeric columns use equal-width bins over the real range, plus underflow and overflow bins, so
    out-of-range synthetic values lower the score. Pass `joint_counts` from
    `precompute_joint_counts` on the same columns to avoid scanning the source tables.
    """
    if joint_counts is None:
        joint_counts = _joint_counts(pair, numeric_cols, categorical_cols)
    non_null_counts = joint_counts.filter(
        F.isnotnull("value_a") & F.isnotnull("value_b")
    )
    names_a, names_b = zip(
        *product([*numeric_cols, *categorical_cols], categorical_cols)
    )
    pair_no = F.col("column_no")
    n_categorical = len(categorical_cols)
    return (
        _frequency_similarity(non_null_counts, pair.keys, names_a)
        .filter(
            F.floor(pair_no / n_categorical)
            < len(numeric_cols) + pair_no % n_categorical
        )
        .select(
            *pair.keys,
            F.col("column_name").alias("column_a"),
            lookup_string(names_b, pair_no).alias("column_b"),
            "score",
        )
    )


def find_unmatched_categories(pair: TablePair, columns: Sequence[str]) -> DataFrame:
    """Return real-only ('lost') and synthetic-only ('invented') categories with count and share."""
    n_real = F.col("n_real")
    n_synthetic = F.col("n_synthetic")
    is_real_only = n_synthetic == 0
    side_total = F.when(is_real_only, F.col("real_total")).otherwise(
        F.col("synthetic_total")
    )
    return (
        _with_totals(_category_counts(pair, columns), pair.keys)
        .filter(is_real_only | (n_real == 0))
        .select(
            *pair.keys,
            lookup_string(columns, "column_no").alias("column_name"),
            F.col("category").cast("string"),
            F.when(is_real_only, "lost").otherwise("invented").alias("finding"),
            (n_real + n_synthetic).alias("n_rows"),
            ((n_real + n_synthetic) / side_total).alias("row_share"),
        )
    )


def _common_type(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the cheapest common type that preserves each column's distinct values."""
    are_integers = (
        isinstance(df.schema[name].dataType, IntegralType) for name in columns
    )
    return "bigint" if all(are_integers) else "string"


def _category_array(columns: Sequence[str], data_type: str) -> Column:
    return F.expr(
        f"array({', '.join(f'{data_type}({quoted(name)})' for name in columns)})"
    )


def _category_counts(
    pair: TablePair, columns: Sequence[str], joint_counts: DataFrame | None = None
) -> DataFrame:
    """Return checkpointed real and synthetic row counts per column and `category`."""
    if joint_counts is not None:
        sums = [F.sum(name).alias(name) for name in ("n_real", "n_synthetic")]
        return checkpoint(
            joint_counts.filter(
                (F.col("column_no") < len(columns)) & F.isnotnull("value_b")
            )
            .groupBy(*pair.keys, "column_no", F.col("value_b").alias("category"))
            .agg(*sums)
        )
    categories = _category_array(columns, _common_type(pair.real, columns))

    def explode_categories(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        exploded_df = df.select(
            *keys, F.posexplode(categories).alias("column_no", "category")
        )
        return exploded_df.filter(F.isnotnull("category")).withColumn("n", F.lit(1))

    return checkpoint(pair.cell_counts(explode_categories, columns, len(columns)))


def _joint_counts(
    pair: TablePair, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return checkpointed real and synthetic row counts per column pair and value pair.

    A pair's index is a * len(categorical_cols) + b, where a is the first column's position among
    all columns and b is the second's position among the categorical columns. Pairs with a = 0 also
    count missing values as null, so each of those pairs counts every row exactly once.
    """
    data_type = _common_type(pair.real, categorical_cols)
    ranges = collect_moments(pair.real, numeric_cols) if numeric_cols else {}

    def pair_with_categories(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            df.select("*", F.posexplode("categories").alias("b", "value_b"))
            .filter(f"a < {len(numeric_cols)} + b")
            .filter("a = 0 OR (value_a IS NOT NULL AND value_b IS NOT NULL)")
            .withColumn("column_no", F.col("a") * len(categorical_cols) + F.col("b"))
            .select(*keys, "column_no", "value_a", "value_b", F.lit(1).alias("n"))
        )

    def explode_value_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        base_df = df.withColumn(
            "categories", _category_array(categorical_cols, data_type)
        )
        binned_df = melt(base_df, numeric_cols, [*keys, "categories"]).withColumns(
            {
                "a": F.col("column_no"),
                "value_a": _bin_index(numeric_cols, ranges).cast(data_type),
            }
        )
        if len(categorical_cols) == 1:
            return pair_with_categories(binned_df, keys)
        categorical_df = base_df.select(
            *keys, "categories", F.posexplode("categories").alias("a", "value_a")
        )
        categorical_df = categorical_df.withColumn("a", F.col("a") + len(numeric_cols))
        return pair_with_categories(binned_df, keys).unionByName(
            pair_with_categories(categorical_df, keys)
        )

    columns = [*numeric_cols, *categorical_cols]
    return checkpoint(
        pair.cell_counts(
            explode_value_pairs, columns, len(columns) * len(categorical_cols)
        )
    )


def _bin_index(columns: Sequence[str], real_ranges: Mapping[str, Row]) -> Column:
    """Return a melted `value`'s bin, or null if it is missing or its column has no real values."""
    ranges = [
        real_ranges.get(name, {"min": math.nan, "max": math.nan}) for name in columns
    ]
    lo = F.get(double_array_literal(bounds["min"] for bounds in ranges), "column_no")
    hi = F.get(double_array_literal(bounds["max"] for bounds in ranges), "column_no")
    value = F.col("value")
    in_range_bin = F.floor(F.try_divide(value - lo, hi - lo) * CONTINGENCY_BINS)
    return (
        F.when(F.isnan(lo), F.lit(None))
        .when(value < lo, -1)
        .when(value <= hi, F.least(in_range_bin, F.lit(CONTINGENCY_BINS - 1)))
        .when(value > hi, CONTINGENCY_BINS)
    )


def _with_totals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each frequency table's `real_total` and `synthetic_total` to its checkpointed counts."""
    totals = counts.groupBy(*keys, "column_no").agg(
        F.sum("n_real").alias("real_total"),
        F.sum("n_synthetic").alias("synthetic_total"),
    )
    # Broadcast ungrouped totals (one row per table); otherwise let Spark decide by measured size.
    return counts.join(totals if keys else F.broadcast(totals), [*keys, "column_no"])


def _frequency_similarity(
    counts: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute _COUNT_COLUMNS and `score` per frequency table, with its name as `column_name`."""
    real_share = F.try_divide("n_real", "real_total")
    synthetic_share = F.try_divide("n_synthetic", "synthetic_total")
    scores = (
        _with_totals(counts, keys)
        .groupBy(*keys, "column_no")
        .agg(
            F.sum("n_real").alias("n_real"),
            F.sum("n_synthetic").alias("n_synthetic"),
            F.count("*").alias("n_categories"),
            F.abs(1 - F.sum(F.abs(real_share - synthetic_share)) / 2).alias("score"),
        )
    )
    if keys:
        return scores.withColumn("column_name", lookup_string(names, "column_no"))
    return reindex_by_column(scores, names).fillna(0, _COUNT_COLUMNS)
