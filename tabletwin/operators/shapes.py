"""Distribution similarity of numeric columns, scored as 1 minus the Kolmogorov-Smirnov distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletwin.functions.values import lookup_string
from tabletwin.layout import REAL, SYNTHETIC
from tabletwin.operators.buckets import MISSING_BUCKET, Buckets, is_singleton_bucket
from tabletwin.operators.joins import lookup
from tabletwin.operators.pair import TablePair
from tabletwin.operators.reshape import reindex_by_column
from tabletwin.sources.folders import checkpoint


def ks_scores(
    pair: TablePair,
    columns: Sequence[str],
    tolerance: float = 0.0,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute `n_real`, `n_synthetic` and the KS `score` per group and `column_name`.

    Bucket counts for both sides give the exact CDF gap at every bucket edge and an upper bound on
    the gap within each bucket. Only buckets whose bound exceeds the largest edge gap are sorted,
    and these usually hold a small fraction of the values.

    The score is null if either side is empty, and exact by default. A nonzero `tolerance` lets it
    be overestimated by up to that amount, skipping buckets that could not change it by more. Pass
    `n_rows`, the combined row count of both tables, to avoid a counting pass.
    """
    buckets = Buckets.fine(pair.stacked(columns), columns, n_rows)
    counts = pair.cell_counts(buckets.partial_counts, columns, len(columns))
    bounds = checkpoint(_bucket_bounds(counts, pair.keys, tolerance))
    group_cols = [*pair.keys, "column_no", "n_real", "n_synthetic"]
    gaps = bounds.select(*group_cols, "gap")
    if (
        interior_gaps := _within_bucket_gaps(
            pair, buckets, bounds.filter("is_undecided")
        )
    ) is not None:
        gaps = gaps.unionByName(interior_gaps.select(gaps.columns))

    scores = gaps.groupBy(*group_cols).agg((1 - F.max("gap")).alias("score"))
    if pair.keys:
        scores = scores.withColumn("column_name", lookup_string(columns, "column_no"))
    else:
        scores = reindex_by_column(scores, columns).fillna(0, ["n_real", "n_synthetic"])
    return scores.select(*pair.keys, "column_name", "n_real", "n_synthetic", "score")


def _cdf_difference(real_count: Column, synthetic_count: Column) -> Column:
    """Return the real CDF minus the synthetic CDF at the given cumulative counts."""
    return F.try_divide(real_count, "n_real") - F.try_divide(
        synthetic_count, "n_synthetic"
    )


def _bucket_bounds(
    counts: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Return candidate buckets and each column's first bucket, with totals and the max edge `gap`.

    Candidates, flagged `is_undecided`, may contain a gap larger than `gap` plus `tolerance`.
    """
    column_window = Window.partitionBy(*keys, "column_no")
    cumulative_window = column_window.orderBy("bucket")
    has_values = (F.col("bucket") != MISSING_BUCKET).cast("int")
    real_count = F.col("real_here")
    synthetic_count = F.col("synthetic_here")
    real_before = F.col("real_before")
    synthetic_before = F.col("synthetic_before")
    real_after = real_before + real_count
    synthetic_after = synthetic_before + synthetic_count
    gap_upper_bound = F.greatest(
        _cdf_difference(real_after, synthetic_before),
        -_cdf_difference(real_before, synthetic_after),
    )
    return (
        counts.select(
            *keys,
            "column_no",
            "bucket",
            (F.col("n_real") * has_values).alias("real_here"),
            (F.col("n_synthetic") * has_values).alias("synthetic_here"),
        )
        .withColumns(
            {
                "real_before": F.sum(real_count).over(cumulative_window) - real_count,
                "synthetic_before": F.sum(synthetic_count).over(cumulative_window)
                - synthetic_count,
                "is_first": F.row_number().over(cumulative_window) == 1,
                "n_real": F.sum(real_count).over(column_window),
                "n_synthetic": F.sum(synthetic_count).over(column_window),
            }
        )
        .withColumn(
            "gap",
            F.max(F.abs(_cdf_difference(real_after, synthetic_after))).over(
                column_window
            ),
        )
        .withColumn(
            "is_undecided",
            ~is_singleton_bucket() & (gap_upper_bound > F.col("gap") + tolerance),
        )
        .filter(F.col("is_undecided") | F.col("is_first"))
        .drop("real_here", "synthetic_here", "is_first")
    )


def _within_bucket_gaps(
    pair: TablePair, buckets: Buckets, candidates: DataFrame
) -> DataFrame | None:
    """Return the CDF `gap` at each value in the candidate buckets, or None if there are none."""
    # Collects at most one row per bucket, regardless of the number of groups.
    groups_per_bucket = candidates.groupBy("column_no", "bucket").count().collect()
    if not groups_per_bucket:
        return None
    selected_buckets = [(row.column_no, row.bucket) for row in groups_per_bucket]
    n_candidates = sum(row["count"] for row in groups_per_bucket)
    bucket_keys = ["column_no", "bucket"]
    real, synthetic = (
        lookup(
            buckets.values(df, keys, selected_buckets)
            .groupBy(*keys, *bucket_keys, "value")
            .count(),
            candidates,
            [*keys, *bucket_keys],
            n_facts=n_candidates,
        ).withColumn("side", F.lit(side))
        for side, df, keys in pair.sides
    )
    # The default RANGE frame includes tied values from both sides at once.
    cumulative_window = Window.partitionBy(*pair.keys, *bucket_keys).orderBy("value")

    def cumulative_count(side: str) -> Column:
        side_count = F.when(F.col("side") == side, F.col("count")).otherwise(0)
        return F.col(f"{side}_before") + F.sum(side_count).over(cumulative_window)

    gap = F.abs(_cdf_difference(cumulative_count(REAL), cumulative_count(SYNTHETIC)))
    return real.unionByName(synthetic).withColumn("gap", gap)
