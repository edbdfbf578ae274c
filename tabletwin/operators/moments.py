"""Single-pass summary statistics for multiple columns, and the reports built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabletwin.functions.values import lookup_string, string_array_literal
from tabletwin.layout import AMOUNT, REAL, SYNTHETIC, TIME
from tabletwin.operators.pair import TablePair, side_value
from tabletwin.operators.reshape import reindex_by_column, melt

_SIDE_PREFIXES = {REAL: "real", SYNTHETIC: "synth"}


def column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per group and `column_no`.

    Returns `n_values`, `mean`, sample `variance` and `std`, `min` and `max`. Missing values are
    ignored per column. Also supports streaming DataFrames.
    """
    return value_moments(melt(df, columns, by), [*by, "column_no"])


def value_moments(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the `column_moments` statistics for a long-format table with one `value` per row."""
    return (
        long_df.groupBy(*by)
        .agg(
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean"),
            F.var_samp("value").alias("variance"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .withColumn("std", F.sqrt("variance"))
    )


def collect_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect `column_moments` keyed by column name, in input order, omitting empty columns."""
    rows = sorted(column_moments(df, columns).filter(F.col("n_values") > 0).collect())
    return {columns[row.column_no]: row for row in rows}


def summary_table(pair: TablePair, columns: Sequence[str]) -> DataFrame:
    """Return the real and synthetic mean, std, min and max of columns present in both tables."""
    common_columns = set(pair.real.columns) & set(pair.synthetic.columns)
    columns = [name for name in columns if name in common_columns]
    agg_exprs = [
        side_value(side, name).alias(f"{prefix}_{name}")
        for side, prefix in _SIDE_PREFIXES.items()
        for name in ("mean", "std", "min", "max")
    ]
    moments = column_moments(pair.stacked(columns), columns, ["is_real"])
    pivoted_df = moments.groupBy("column_no").agg(*agg_exprs)
    return reindex_by_column(pivoted_df, columns).orderBy("column_no").drop("column_no")


def mean_shifts(pair: TablePair, columns: Sequence[str]) -> DataFrame:
    """Return each side's mean and std, and the synthetic mean shift in real standard deviations."""
    real_varies = side_value(REAL, "min") < side_value(REAL, "max")
    shift = F.try_divide(
        side_value(SYNTHETIC, "mean") - side_value(REAL, "mean"),
        side_value(REAL, "std"),
    )
    return (
        column_moments(pair.stacked(columns), columns, ["is_real", *pair.keys])
        .groupBy(*pair.keys, lookup_string(columns, "column_no").alias("column_name"))
        .agg(
            *(
                F.coalesce(side_value(side, "n_values"), F.lit(0)).alias(f"n_{side}")
                for side in _SIDE_PREFIXES
            ),
            *(
                side_value(side, name).alias(f"{prefix}_{name}")
                for name in ("mean", "std")
                for side, prefix in _SIDE_PREFIXES.items()
            ),
            F.when(real_varies, shift).alias("mean_shift"),
        )
    )


def check_ranges(pair: TablePair, columns: Sequence[str]) -> DataFrame:
    """Report missing and out-of-range values and real range coverage per synthetic group and column."""
    value, lo, hi, n_values = map(F.col, ("value", "lo", "hi", "n_values"))
    real_ranges = column_moments(pair.real, columns).select(
        "column_no", F.col("min").alias("lo"), F.col("max").alias("hi")
    )
    is_comparable = lo.isNotNull() & (n_values > 0)
    n_in_range = n_values - F.col("n_below") - F.col("n_above")
    overlap = F.greatest(F.least("max", hi) - F.greatest("min", lo), F.lit(0.0))
    return (
        melt(pair.synthetic, columns, pair.keys)
        .join(F.broadcast(real_ranges), "column_no", "left")
        .groupBy(*pair.keys, "column_no")
        .agg(
            F.count(value).alias("n_values"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.count_if(value < lo).alias("n_below"),
            F.count_if(value > hi).alias("n_above"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.first(lo).alias("lo"),
            F.first(hi).alias("hi"),
        )
        .select(
            *pair.keys,
            lookup_string(columns, "column_no").alias("column_name"),
            "n_values",
            "n_missing",
            "n_below",
            "n_above",
            F.when(is_comparable, F.try_divide(n_in_range, n_values)).alias(
                "in_range_share"
            ),
            F.when(is_comparable, F.try_divide(overlap, hi - lo)).alias(
                "range_coverage"
            ),
        )
    )


def top_columns(
    df: DataFrame,
    columns: Sequence[str],
    top_n: int = 5,
    pinned: Sequence[str] = (AMOUNT, TIME),
    preferred_prefix: str = "v",
) -> DataFrame:
    """Return the `top_n` highest-ranked columns with their `place` and `sample_variance`.

    Pinned columns come first, then those with the prefix by descending variance, then the rest by
    descending variance. Ties preserve input order, and null variances sort last.
    """
    name = F.col("column_name")
    pinned_rank = F.nullif(
        F.array_position(string_array_literal(pinned), name), F.lit(0)
    )
    top_df = (
        reindex_by_column(column_moments(df, columns), columns)
        .orderBy(
            pinned_rank.asc_nulls_last(),
            name.startswith(preferred_prefix).desc(),
            F.desc_nulls_last("variance"),
            "column_no",
        )
        .limit(top_n)
    )
    # The limit produces a single partition, so the generated ids are consecutive from 0.
    rank = (F.monotonically_increasing_id() + 1).cast("int")
    return top_df.select(
        rank.alias("place"), name, F.col("variance").alias("sample_variance")
    )
