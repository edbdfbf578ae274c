"""Baseline for evaluating generators: sample each column independently from its real values."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.batches import (
    to_record_batches,
    iter_chunks,
    from_matrix,
    group_vectors_by_label,
    iter_group_indices,
    to_vector,
)
from tabletwin.functions.randomness import draw_uniform
from tabletwin.functions.values import quoted
from tabletwin.layout import ROW_ID, SEED
from tabletwin.operators.reshape import double_fields, melt, task_count

MAX_BLOCK_ROWS = 131_072


def sample_columns_independently(
    real_df: DataFrame, columns: Sequence[str], seed: int = SEED, key: str = ROW_ID
) -> DataFrame:
    """Generate as many rows as `real_df` has, sampling each value independently from its column.

    The output is generated in blocks. Each column is randomly partitioned into pools,
    independently of the other columns, and each block samples from one pool per column. Sparse
    columns have fewer pools, shared by several blocks, so no pool is empty. This takes a single
    shuffle, and the result depends on the data and seed but not on row order or storage layout.
    """
    spark = real_df.sparkSession
    counts = (
        melt(real_df, columns)
        .groupBy("column_no")
        .agg(F.count("*"), F.count("value"))
        .collect()
    )
    n_rows = counts[0][1] if counts else 0
    block_rows = min(max(16 * math.isqrt(n_rows), 1024), MAX_BLOCK_ROWS)
    n_blocks = _floor_power_of_two(n_rows // block_rows)
    pool_counts = {
        column_no: _floor_power_of_two(n_values // block_rows)
        for column_no, _, n_values in counts
        if n_values
    }

    if pool_counts:
        target_blocks = F.sequence("pool", F.lit(n_blocks - 1), "n_pools")
        sampled_df = (
            _build_value_pools(
                real_df, columns, pool_counts, F.xxhash64(F.lit(seed), key)
            )
            .select(F.explode(target_blocks).alias("block"), "column_no", "values")
            .repartition(task_count(spark, n_rows), "block")
            .transform(_sample_blocks, columns, n_rows, n_blocks, seed)
        )
    else:
        sampled_df = spark.range(1, n_rows + 1).toDF("sample_no")
        sampled_df = sampled_df.withColumns(dict.fromkeys(columns, F.lit(None)))
    cast_exprs = (
        f"cast({quoted(name)} AS {dtype})"
        for name, dtype in real_df.select(*columns).dtypes
    )
    return sampled_df.selectExpr("sample_no", *cast_exprs)


def _build_value_pools(
    real_df: DataFrame,
    columns: Sequence[str],
    pool_counts: Mapping[int, int],
    random_key: Column,
) -> DataFrame:
    """Randomly assign each column's values to pools, returning each task's `values` per `pool`."""

    def assign_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_chunks(batches):
            keys = table["_random_key"].to_numpy()
            for column_no, n_pools in pool_counts.items():
                values = to_vector(table, columns[column_no])
                is_present = ~np.isnan(values)
                pool_ids = (
                    draw_uniform(keys[is_present], columns[column_no])[:, 0] * n_pools
                ).astype(np.int64)
                unique_pool_ids, (pool_values,) = group_vectors_by_label(
                    pool_ids, values[is_present]
                )
                yield from to_record_batches(
                    column_no=np.full(len(unique_pool_ids), column_no, np.int32),
                    pool=unique_pool_ids,
                    n_pools=np.full(len(unique_pool_ids), n_pools, np.int64),
                    values=pool_values,
                )

    schema = "column_no int, pool bigint, n_pools bigint, values array<double>"
    return real_df.select(random_key.alias("_random_key"), *columns).mapInArrow(
        assign_pools, schema
    )


def _sample_blocks(
    pools: DataFrame, columns: Sequence[str], n_rows: int, n_blocks: int, seed: int
) -> DataFrame:
    """Sample each block's share of the output rows from the pools assigned to it."""

    def sample_block(group_key: tuple[pa.Scalar], block_pools: pa.Table) -> pa.Table:
        block = group_key[0].as_py()
        sample_no = np.arange(block + 1, n_rows + 1, n_blocks)
        samples = np.full((len(sample_no), len(columns)), np.nan)
        for pool_chunks in map(
            block_pools.take, iter_group_indices(block_pools, ["column_no"])
        ):
            column_no = pool_chunks["column_no"][0].as_py()
            pool = np.sort(pc.list_flatten(pool_chunks["values"]).to_numpy() + 0.0)
            rng = np.random.default_rng([seed, block, column_no])
            samples[:, column_no] = rng.choice(pool, len(sample_no))
        return pa.table({"sample_no": sample_no, **from_matrix(samples, columns)})

    return pools.groupBy("block").applyInArrow(
        sample_block, f"sample_no bigint, {double_fields(columns)}"
    )


def _floor_power_of_two(limit: int) -> int:
    return 1 << max(limit.bit_length() - 1, 0)
