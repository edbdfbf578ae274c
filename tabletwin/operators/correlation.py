"""Single-pass correlations of all column pairs, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletwin.functions.batches import (
    to_record_batches,
    iter_chunks,
    iter_group_indices,
    to_matrix,
)
from tabletwin.functions.pair_moments import PAIR_MOMENTS_SCHEMA, PairMoments
from tabletwin.functions.values import all_finite, lookup_string
from tabletwin.operators.buckets import Buckets
from tabletwin.operators.pair import TablePair
from tabletwin.operators.ranks import mid_ranks
from tabletwin.operators.reshape import extend_schema
from tabletwin.sources.tables import create_literal_table

# Approximate number of values per column that a task ranks in memory.
RANK_BATCH_SIZE = 2_000_000

# A task flushes its buffered moments early once it reaches this many groups.
MAX_HELD_GROUPS = 2000


def correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute row count `n` and Pearson `correlation` per group and column index pair `a` < `b`.

    The correlation is null if either column is constant over the pair's complete rows. Each task
    aggregates its rows into partial `PairMoments`, which Spark then merges.
    """
    partial_moments = _partial_pair_moments(df, columns, by)
    n = F.col("n")
    pair_window = Window.partitionBy(*by, "a", "b")

    def offset_from_pooled_mean(mean_col: str) -> Column:
        return F.col(mean_col) - F.sum(n * F.col(mean_col)).over(pair_window) / F.sum(
            n
        ).over(pair_window)

    def pool_moment(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(moment_col) + n * F.col(f"off_{left}") * F.col(f"off_{right}")
        )

    def has_variance(suffix: str) -> Column:
        return (F.max(f"squares_{suffix}") > 0) | (
            F.min(f"mean_{suffix}") < F.max(f"mean_{suffix}")
        )

    norm_product = F.sqrt(pool_moment("squares_a", "a", "a")) * F.sqrt(
        pool_moment("squares_b", "b", "b")
    )
    co_moment = pool_moment("products", "a", "b")
    correlation = F.try_divide(co_moment, F.greatest(norm_product, F.abs(co_moment)))
    is_defined = has_variance("a") & has_variance("b") & ~F.isnan(correlation)
    return (
        partial_moments.filter(n > 0)
        .withColumns(
            {
                "off_a": offset_from_pooled_mean("mean_a"),
                "off_b": offset_from_pooled_mean("mean_b"),
            }
        )
        .groupBy(*by, "a", "b")
        .agg(F.sum(n).alias("n"), F.when(is_defined, correlation).alias("correlation"))
    )


def correlation_scores(pair: TablePair, columns: Sequence[str]) -> DataFrame:
    """Compare real and synthetic correlations per group and column pair.

    `score` is 1 minus half their absolute difference.
    """
    real, synthetic = (
        correlations(df, columns, keys).withColumnsRenamed(
            {"n": f"n_{side}", "correlation": f"{side}_correlation"}
        )
        for side, df, keys in pair.sides
    )
    if pair.keys:
        joined_df = synthetic.join(real, [*pair.real_keys, "a", "b"], "left")
    else:
        column_pairs = create_literal_table(
            pair.spark, combinations(range(len(columns)), 2), "a int, b int"
        )
        joined_df = column_pairs.join(F.broadcast(real), ["a", "b"], "left")
        joined_df = joined_df.join(F.broadcast(synthetic), ["a", "b"], "left")
    difference = F.col("real_correlation") - F.col("synthetic_correlation")
    return joined_df.fillna(0, ["n_real", "n_synthetic"]).select(
        *pair.keys,
        *_pair_names(columns),
        "n_real",
        "n_synthetic",
        "real_correlation",
        "synthetic_correlation",
        (1 - F.abs(difference) / 2).alias("score"),
    )


def rank_correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact pairwise Spearman correlations over each group's complete rows."""
    buckets = Buckets.of_size(df, columns, RANK_BATCH_SIZE)
    ranks = mid_ranks(df.filter(all_finite(columns)), buckets, by)
    return correlations(ranks, columns, by).select(
        *by,
        *_pair_names(columns),
        F.col("n").alias("n_rows"),
        F.col("correlation").alias("rank_correlation"),
    )


def _partial_pair_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute partial moments (PAIR_MOMENTS_SCHEMA) per partition, group and column pair."""

    def flush(buffer: dict[tuple, PairMoments]) -> Iterator[pa.RecordBatch]:
        while buffer:
            group_key, moments = buffer.popitem()
            moment_columns = moments.as_columns()
            key_columns = {
                key: pa.repeat(value, len(moment_columns["n"]))
                for key, value in zip(by, group_key)
            }
            yield from to_record_batches(**key_columns, **moment_columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: dict[tuple, PairMoments] = {}
        for table in iter_chunks(batches):
            for rows in map(table.take, iter_group_indices(table, by)):
                group_key = tuple(rows[key][0] for key in by)
                matrix = to_matrix(rows, columns)
                moments = PairMoments.of(matrix)
                buffer[group_key] = (
                    buffer[group_key].merged(moments)
                    if group_key in buffer
                    else moments
                )
                if len(buffer) >= MAX_HELD_GROUPS:
                    yield from flush(buffer)
        yield from flush(buffer)

    schema = extend_schema(df, by, PAIR_MOMENTS_SCHEMA)
    return df.select(*by, *columns).mapInArrow(aggregate_partition, schema)


def _pair_names(columns: Sequence[str]) -> list[Column]:
    return [
        lookup_string(columns, "a").alias("column_a"),
        lookup_string(columns, "b").alias("column_b"),
    ]
