"""Ordering of class labels across generated rows."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.layout import LABEL
from tabletwin.operators.reshape import task_count

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def permute_position(position: Column, n_rows: int) -> Column:
    """Permute 0 to n_rows - 1 so that consecutive positions are spread evenly over the range."""
    stride = max(1, int(n_rows * _GOLDEN_SECTION))
    while math.gcd(stride, n_rows) > 1:
        stride += 1
    return (position.cast("decimal(19, 0)") * stride % max(n_rows, 1)).cast("bigint")


def generate_labels(spark: SparkSession, counts: Mapping[int, int]) -> DataFrame:
    """Generate evenly interleaved labels in the exact `counts`, with a 1-based `sample_no`."""
    n_rows = sum(counts.values())
    labels = np.array(list(counts), np.int32)
    end_offsets = np.cumsum(list(counts.values()))

    @F.arrow_udf("int")
    def label_at(positions: pa.Array) -> pa.Array:
        return pa.array(labels[np.searchsorted(end_offsets, positions, side="right")])

    return spark.range(n_rows, numPartitions=task_count(spark, n_rows)).select(
        (F.col("id") + 1).alias("sample_no"),
        label_at(permute_position(F.col("id"), n_rows)).alias(LABEL),
    )
