"""Shared model fitting utilities: bounded sampling, distributed sums and isotonic calibration."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import quoted

_SAMPLE_HASH_RANGE = 2**62


def bounded_sample(
    df: DataFrame, max_rows: int, seed: int, columns: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Return `columns` for at most `max_rows` rows, sampled deterministically by a full-row hash.

    A pre-filter keeps slightly more than `max_rows` rows. `columns` are computed on the source
    partitions, so the single task that applies the limit receives neither the full table nor the
    sampled texts.
    """
    row_hash = F.pmod(
        F.xxhash64(F.lit(seed), *map(quoted, df.columns)), F.lit(_SAMPLE_HASH_RANGE)
    )
    fraction = min(1.0, (max_rows + 5 * math.sqrt(max_rows) + 10) / max(df.count(), 1))
    sampled = df.filter(row_hash < int(fraction * _SAMPLE_HASH_RANGE)).select(
        row_hash, F.struct(*columns)
    )
    return sampled.toDF("draw", "row").orderBy("draw").limit(max_rows).select("row.*")


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that `batch_fn` returns for each Arrow batch.

    Each partition sums its own batches, then Spark adds the partial sums element-wise. An empty
    DataFrame yields zeros.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from raw scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, n_rows: np.ndarray, n_positive: np.ndarray
    ) -> Self:
        """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

        `scores` must be distinct and ascending. If there are no rows, every score maps to 0.5.
        """
        pools: list[np.ndarray] = []
        for pool in np.column_stack([n_rows, n_positive, n_rows * scores])[n_rows > 0]:
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        if not pools:
            return cls(np.zeros(1), np.full(1, 0.5))
        sizes, positives, score_sums = np.array(pools).T
        return cls(score_sums / sizes, positives / sizes)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities).clip(0, 1)
