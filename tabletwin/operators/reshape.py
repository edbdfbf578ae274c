"""Reshaping helpers: unpivot columns, repeat rows and reindex per-column results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.functions.values import (
    finite_or_null,
    columns_to_double_array,
    lookup_string,
    quoted,
)

MIN_TASK_ROWS = 5_000
MAX_TASK_ROWS = 1_000_000


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to rows of `id_cols`, a zero-based `column_no` and `value` (null if missing)."""
    long_df = df.select(
        *id_cols,
        F.posexplode(columns_to_double_array(columns)).alias("column_no", "value"),
    )
    return long_df.withColumn("value", finite_or_null("value"))


def column_table(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table from `column_no` to `column_name`."""
    column_no = F.col("id").cast("int")
    return spark.range(len(columns), numPartitions=1).select(
        column_no.alias("column_no"),
        lookup_string(columns, column_no).alias("column_name"),
    )


def reindex_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `column_name` and a row for each missing column. `column_no` must be unique in `df`."""
    return column_table(df.sparkSession, columns).join(
        F.broadcast(df), "column_no", "left"
    )


def extend_schema(
    df: DataFrame, passthrough_cols: Sequence[str], extra_fields: str
) -> str:
    """Build a DDL schema string from the passthrough columns followed by `extra_fields`."""
    fields = [
        f"{quoted(name)} {df.schema[name].dataType.simpleString()}"
        for name in passthrough_cols
    ]
    return ", ".join([*fields, extra_fields])


def double_fields(names: Sequence[str]) -> str:
    """Return a DDL fragment that declares the given columns as doubles."""
    return ", ".join(f"{quoted(name)} double" for name in names)


def task_count(
    spark: SparkSession,
    n_rows: int,
    min_rows: int = MIN_TASK_ROWS,
    max_rows: int = MAX_TASK_ROWS,
) -> int:
    """Choose a task count that uses the cluster without creating tiny or oversized partitions."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows)
    )
    return max(2, parallelism, math.ceil(n_rows / max_rows))


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, n_total: int
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Each row is first split into short index ranges that are repartitioned across all tasks. This
    avoids skew when one row accounts for most of the `n_total` output rows.
    """
    start = F.col("_first")
    count = F.col(count_col).cast("bigint")
    step = F.greatest(F.lit(MIN_TASK_ROWS), F.ceil(F.sqrt(count)))
    return (
        df.filter(count > 0)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count, step)))
        .repartition(task_count(df.sparkSession, n_total))
        .withColumn(
            index_col, F.explode(F.sequence(start, F.least(start + step - 1, count)))
        )
        .drop("_first")
    )
