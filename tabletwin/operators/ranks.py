"""Exact ranks, quantiles and running totals without sorting a whole group in a single task."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tabletwin.functions.batches import (
    CHUNK_ROWS,
    to_record_batches,
    iter_chunks,
    from_matrix,
    take_key_columns,
    group_vectors_by_label,
    iter_group_indices,
    to_vector,
)
from tabletwin.operators.buckets import MISSING_BUCKET, Buckets
from tabletwin.operators.joins import lookup
from tabletwin.operators.reshape import double_fields, extend_schema
from tabletwin.sources.folders import checkpoint

# Block size scales with the bucket count so each batch holds roughly this many values or more.
MIN_BATCH_VALUES = 8


def with_running_total(
    df: DataFrame, weight_col: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight_col` within each group."""
    return with_running_totals(df, {"running_total": weight_col}, order_by, by)


def with_running_totals(
    df: DataFrame,
    weight_cols: Mapping[str, str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total for each entry of `weight_cols` (output column -> count column).

    `order_by` must have no ties. Rows are shuffled once by range partitioning. Each partition
    computes a local cumulative sum, and only the partition totals are summed across the group.
    """

    def add_local_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = dict.fromkeys(weight_cols, 0)
        for batch in batches:
            for total_col, weight_col in weight_cols.items():
                sums = carry[total_col] + batch[weight_col].to_numpy().cumsum(
                    dtype=np.int64
                )
                batch, carry[total_col] = (
                    batch.append_column(total_col, pa.array(sums)),
                    sums[-1],
                )
            yield batch

    partition_keys = [*by, "_part"]
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    schema = extend_schema(
        df, df.columns, ", ".join(f"{name} bigint" for name in weight_cols)
    )
    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    sums_df = sorted_df.mapInArrow(add_local_totals, schema)
    sums_df = checkpoint(sums_df.withColumn("_part", F.spark_partition_id()))

    def offset_expr(total_col: str, weight_col: str) -> Column:
        cumulative_sum = F.sum(F.sum(weight_col)).over(
            Window.partitionBy(*by).orderBy("_part")
        )
        return (cumulative_sum - F.max(total_col)).alias(f"_{total_col}")

    offsets = sums_df.groupBy(*partition_keys).agg(
        *(offset_expr(*pair) for pair in weight_cols.items())
    )
    totals = ((F.col(name) + F.col(f"_{name}")).alias(name) for name in weight_cols)
    n_offsets = None if by else sums_df.rdd.getNumPartitions()
    return lookup(sums_df, offsets, partition_keys, n_facts=n_offsets).select(
        *df.columns, *totals
    )


def mid_ranks(df: DataFrame, buckets: Buckets, by: Sequence[str] = ()) -> DataFrame:
    """Replace each value with its rank within its group, using the average rank for ties.

    The bucketed columns must have no missing values, and row order must be deterministic across
    reads, as it is for file sources. Values are packed into one batch per row block and bucket,
    shuffled by bucket for ranking, then shuffled back by block. Bucket counts are cogrouped with
    the batches in the first shuffle, regardless of the number of buckets and groups.
    """
    columns = buckets.columns
    bucket_keys = [*by, "column_no", "bucket"]
    batched_df = _batch_values_by_bucket(df, buckets, by)
    batch_columns = batched_df.columns

    def rank_bucket(table: pa.Table, counts: pa.Table) -> pa.Table:
        if not table.num_rows:
            return table.select(batch_columns)
        values = table["values"].combine_chunks()
        _, inverse, tie_counts = np.unique(
            values.flatten(), return_inverse=True, return_counts=True
        )
        if len(tie_counts) == 1:
            tie_counts[0] = counts["n"][0].as_py()
        ranks = (
            counts["n_before"][0].as_py() + np.cumsum(tie_counts) - (tie_counts - 1) / 2
        )
        ranked = pa.ListArray.from_arrays(values.offsets, ranks[inverse])
        return (
            table.drop_columns("values")
            .append_column("values", ranked)
            .select(batch_columns)
        )

    def rebuild_block(table: pa.Table) -> pa.Table:
        positions, ranks = (
            pc.list_flatten(table[name]) for name in ("positions", "values")
        )
        column_indices = np.repeat(
            table["column_no"], pc.list_value_length(table["values"])
        )
        matrix = np.empty((len(ranks) // len(columns), len(columns)), order="F")
        matrix[positions.to_numpy(), column_indices] = ranks.to_numpy()
        key_columns = take_key_columns(table, by, np.zeros(len(matrix), int))
        return pa.table({**key_columns, **from_matrix(matrix, columns)})

    def group_by_salted_bucket(input_df: DataFrame, salt: Column) -> GroupedData:
        skewed_buckets = F.broadcast(buckets.crowded(df.sparkSession))
        joined_df = input_df.join(skewed_buckets, ["column_no", "bucket"], "left")
        return joined_df.withColumn("_part", salt).groupBy(*bucket_keys, "_part")

    # A boundary value's rank depends only on the counts, so its bucket can be salted across tasks.
    n_salts = F.coalesce("n_parts", F.lit(1))
    counts = _with_bucket_offsets(buckets.count(df, by), by)
    return (
        group_by_salted_bucket(batched_df, F.pmod(F.hash("block"), n_salts))
        .cogroup(
            group_by_salted_bucket(counts, F.explode(F.sequence(F.lit(0), n_salts - 1)))
        )
        .applyInArrow(rank_bucket, batched_df.schema)
        .groupBy("block")
        .applyInArrow(rebuild_block, extend_schema(df, by, double_fields(columns)))
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return the quantiles that split each non-empty column into equal-frequency bins.

    For n sorted values, quantile k is the value at position ceil(k * n / n_bins). Bucket counts
    identify the bucket containing each position, and only those buckets are sorted.
    """
    buckets = Buckets.fine(df, columns)
    n_total = F.sum("n").over(Window.partitionBy("column_no"))
    rank_in_bucket = F.expr(f"(k * n_total + {n_bins - 1}) DIV {n_bins}") - F.col(
        "n_before"
    )
    targets = checkpoint(
        _with_bucket_offsets(buckets.count(df))
        .withColumn("n_total", n_total)
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n_bins - 1))))
        .filter(rank_in_bucket.between(1, F.col("n")))
        .select("column_no", "bucket", "k", rank_in_bucket.alias("place"))
    )
    bucket_window = Window.partitionBy("column_no", "bucket").orderBy("value")
    quantiles_df = (
        buckets.values(df, only=targets.select("column_no", "bucket").collect())
        .groupBy("column_no", "bucket", "value")
        .count()
        .withColumn("n_up_to", F.sum("count").over(bucket_window))
        .join(F.broadcast(targets), ["column_no", "bucket"])
        .filter(F.col("n_up_to") >= F.col("place"))
        .groupBy("column_no", "k")
        .agg(F.min("value"))
    )
    quantiles: dict[str, list[float]] = {}
    for column_no, _, value in sorted(quantiles_df.collect()):
        quantiles.setdefault(columns[column_no], []).append(value)
    return quantiles


def _batch_values_by_bucket(
    df: DataFrame, buckets: Buckets, by: Sequence[str]
) -> DataFrame:
    """Batch `values` and their `positions` by `block` (rows of one group), column and bucket."""
    block_rows = max(CHUNK_ROWS, MIN_BATCH_VALUES * max(map(len, buckets.edges)))

    def pack_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_chunks(batches, block_rows):
            for block in map(table.take, iter_group_indices(table, by)):
                for column_no, name in enumerate(buckets.columns):
                    values = to_vector(block, name)
                    bucket_ids, (positions, value_batches) = group_vectors_by_label(
                        buckets.locate(column_no, values),
                        np.arange(len(values), dtype=np.int32),
                        values,
                    )
                    yield from to_record_batches(
                        **take_key_columns(
                            block, [*by, "block"], np.zeros(len(bucket_ids), int)
                        ),
                        column_no=np.full(len(bucket_ids), column_no, np.int32),
                        bucket=bucket_ids,
                        positions=positions,
                        values=value_batches,
                    )

    schema = "block bigint, column_no int, bucket int, positions array<int>, values array<double>"
    indexed_df = df.select(
        *by, *buckets.columns, F.monotonically_increasing_id().alias("block")
    )
    return indexed_df.mapInArrow(pack_values, extend_schema(df, by, schema))


def _with_bucket_offsets(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop the missing-value bucket and add `n_before`, the number of values in lower buckets."""
    cumulative_window = Window.partitionBy(*by, "column_no").orderBy("bucket")
    return counts.filter(F.col("bucket") != MISSING_BUCKET).withColumn(
        "n_before", F.sum("n").over(cumulative_window) - F.col("n")
    )
