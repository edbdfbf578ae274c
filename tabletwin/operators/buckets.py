"""Range buckets of roughly equal size, for exact order statistics without a global sort.

Per-bucket row counts give the number of values below each bucket, so ranking only requires sorting
within buckets, and often only a few. Cut points affect how work is partitioned, never the result.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.functions.batches import (
    to_record_batches,
    iter_chunks,
    take_key_columns,
    make_chunk_reducer,
    iter_group_indices,
    to_vector,
)
from tabletwin.functions.values import double_array_literal
from tabletwin.layout import SEED
from tabletwin.operators.reshape import melt, extend_schema
from tabletwin.sources.tables import create_literal_table

# The cut points of all columns are serialized with every task, so cap the number per column.
MIN_CUTS = 6
MAX_FINE_CUTS = 8192
MAX_CUTS = 32_768
SAMPLE_ROWS_PER_CUT = 32

MISSING_BUCKET = -1


@dataclass(frozen=True)
class Buckets:
    """Ascending bucket edges for each column.

    Each cut value gets its own odd-numbered bucket, so very frequent values are counted rather
    than sorted. Even-numbered buckets cover the ranges between cuts. `repeats` holds the number of
    cut points equal to each cut value, which approximates its row count in units of bucket size.
    """

    columns: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    repeats: tuple[np.ndarray, ...]

    @classmethod
    def fine(
        cls, df: DataFrame, columns: Sequence[str], n_rows: int | None = None
    ) -> "Buckets":
        """Build fine-grained buckets to narrow down the value ranges that need sorting."""
        n_rows = n_rows or max(df.count(), 1)
        return cls._sampled(df, columns, n_rows, min(math.isqrt(n_rows), MAX_FINE_CUTS))

    @classmethod
    def of_size(
        cls, df: DataFrame, columns: Sequence[str], bucket_size: int
    ) -> "Buckets":
        """Build buckets of about `bucket_size` rows for in-memory sorting, subject to MAX_CUTS."""
        n_rows = max(df.count(), 1)
        n_cuts = min(max(n_rows // bucket_size, MIN_CUTS), MAX_CUTS)
        return cls._sampled(df, columns, n_rows, n_cuts)

    @classmethod
    def _sampled(
        cls, df: DataFrame, columns: Sequence[str], n_rows: int, n_cuts: int
    ) -> "Buckets":
        """Place cut points at sample quantiles, as range partitioning does."""
        probabilities = double_array_literal((np.arange(n_cuts) + 0.5) / n_cuts)
        sample_df = df.sample(min(1.0, SAMPLE_ROWS_PER_CUT * n_cuts / n_rows), SEED)
        cuts = dict(
            melt(sample_df, columns)
            .repartition("column_no")
            .groupBy("column_no")
            .agg(F.percentile_approx("value", probabilities, 2 * n_cuts))
            .collect()
        )
        return cls.at(
            columns, [cuts.get(column_no) or [] for column_no in range(len(columns))]
        )

    @classmethod
    def at(cls, columns: Sequence[str], cuts: Iterable[Sequence[float]]) -> "Buckets":
        """Build buckets at and between the given cut values of each column."""
        cut_counts = [
            np.unique_counts(np.asarray(values, dtype=np.float64)) for values in cuts
        ]
        edges = [
            np.column_stack([points, np.nextafter(points, np.inf)]).ravel()
            for points, _ in cut_counts
        ]
        return cls(
            tuple(columns), tuple(edges), tuple(repeats for _, repeats in cut_counts)
        )

    def crowded(self, spark: SparkSession) -> DataFrame:
        """Return `column_no`, `bucket` and `n_parts` for skewed values that span multiple cuts."""
        rows = [
            (column_no, 2 * cut_no + 1, n_parts)
            for column_no, repeats in enumerate(self.repeats)
            for cut_no, n_parts in enumerate(repeats.tolist())
            if n_parts > 1
        ]
        return create_literal_table(
            spark, rows, "column_no int, bucket int, n_parts int"
        )

    def locate(self, column_no: int, values: np.ndarray) -> np.ndarray:
        """Return the bucket index of each value in one column."""
        indices = np.searchsorted(self.edges[column_no], values, side="right")
        return np.where(np.isnan(values), MISSING_BUCKET, indices).astype(np.int32)

    def count(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Count rows as `n` per group, `column_no` and `bucket`, including MISSING_BUCKET."""
        grouped = self.partial_counts(df, keys).groupBy(*keys, "column_no", "bucket")
        return grouped.agg(F.sum("n").alias("n"))

    def partial_counts(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Compute map-side counts without a shuffle; unlike in `count`, a bucket may repeat."""

        def count_chunk(table: pa.Table) -> Iterator[pa.RecordBatch]:
            group_first_row = np.empty(table.num_rows, np.int64)
            for row_indices in iter_group_indices(table, keys):
                group_first_row[row_indices] = row_indices[0]
            for column_no, name in enumerate(self.columns):
                slot = self.locate(column_no, to_vector(table, name)) - MISSING_BUCKET
                n_slots = len(self.edges[column_no]) + 2
                packed_keys, n = np.unique(
                    group_first_row * n_slots + slot, return_counts=True
                )
                yield from to_record_batches(
                    **take_key_columns(table, keys, packed_keys // n_slots),
                    column_no=np.full(len(packed_keys), column_no, np.int32),
                    bucket=(packed_keys % n_slots + MISSING_BUCKET).astype(np.int32),
                    n=n,
                )

        schema = extend_schema(df, keys, "column_no int, bucket int, n bigint")
        return df.select(*keys, *self.columns).mapInArrow(
            make_chunk_reducer(count_chunk), schema
        )

    def values(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        only: Iterable[tuple[int, int]] | None = None,
    ) -> DataFrame:
        """Unpivot non-missing values into rows of keys, `column_no`, `bucket` and `value`.

        `only` lists the (column_no, bucket) pairs to keep; the rest are filtered out map-side.
        """
        # One mask entry per bucket, plus a trailing entry indexed by MISSING_BUCKET.
        bucket_masks = [
            np.append(np.full(len(edges) + 1, only is None), False)
            for edges in self.edges
        ]
        for column_no, bucket in only or ():
            bucket_masks[column_no][bucket] = True

        def unpivot_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in iter_chunks(batches):
                for column_no, name in enumerate(self.columns):
                    values = to_vector(table, name)
                    bucket = self.locate(column_no, values)
                    row_indices = np.flatnonzero(bucket_masks[column_no][bucket])
                    yield from to_record_batches(
                        **take_key_columns(table, keys, row_indices),
                        column_no=np.full(len(row_indices), column_no, np.int32),
                        bucket=bucket[row_indices],
                        value=values[row_indices],
                    )

        schema = extend_schema(df, keys, "column_no int, bucket int, value double")
        return df.select(*keys, *self.columns).mapInArrow(unpivot_partition, schema)


def is_singleton_bucket() -> Column:
    """Return true where `bucket` holds a single cut value."""
    return F.col("bucket") % 2 == 1
