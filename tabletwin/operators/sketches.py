"""Approximate quantiles and distinct counts of many columns from Spark's mergeable sketches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import (
    double_array_literal,
    finite_columns,
    lookup_string,
    quoted,
)

# Sketches are merged in two stages, so no task has to read one from every input partition.
MERGE_GROUPS = 256

# A KLL sketch of this size has a normalised rank error below 0.04%.
SKETCH_SIZE = 8192

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
LOG2_REGISTERS = 14


def percentiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate `quantile_value` for each group, non-empty column and `pct` from 0 to 100.

    The minimum and maximum are always exact. All percentiles are exact up to SKETCH_SIZE values.
    """
    sketches = _column_sketches(
        df,
        columns,
        by,
        lambda name: f"kll_sketch_agg_double({name}, {SKETCH_SIZE})",
        F.kll_merge_agg_double("sketch", SKETCH_SIZE),
    )
    probabilities = double_array_literal(pct / 100 for pct in range(101))
    quantiles = F.when(
        F.col("n_values") > 0, F.kll_sketch_get_quantile_double("sketch", probabilities)
    )
    return (
        sketches.select("*", F.posexplode(quantiles).alias("pct", "quantile_value"))
        .withColumn("column_name", lookup_string(columns, "column_no"))
        .select(*by, "column_name", "pct", "n_values", "quantile_value")
    )


def distinct_estimates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact `n_values` and approximate `n_distinct` per group and `column_no`."""
    sketches = _column_sketches(
        df,
        columns,
        by,
        lambda name: f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {LOG2_REGISTERS})",
        F.hll_union_agg("sketch"),
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), F.col("n_values"))
    return sketches.select(*by, "column_no", "n_values", estimate.alias("n_distinct"))


def _column_sketches(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_sketch_sql: Callable[[str], str],
    merge_expr: Column,
) -> DataFrame:
    structs_sql = ", ".join(
        f"struct({column_no} AS column_no, count({name}) AS n_values, {build_sketch_sql(name)} AS sketch)"
        for column_no, name in enumerate(map(quoted, columns))
    )
    merge_group = (F.spark_partition_id() % MERGE_GROUPS).alias("_lane")
    return (
        df.select(*by, *finite_columns(columns), merge_group)
        .groupBy(*by, "_lane")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"array({structs_sql})").alias("sketches"),
        )
        .select(*by, "n_rows", F.inline("sketches"))
        .groupBy(*by, "column_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
            merge_expr.alias("sketch"),
        )
    )
