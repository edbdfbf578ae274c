"""Tests that a task aggregating a large partition holds at most one chunk and never copies it."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from tabletwin.functions.batches import LARGE_CHUNK_ROWS, from_matrix
from tabletwin.layout import FEATURES, LABEL
from tabletwin.operators import summaries
from tabletwin.operators.buckets import Buckets
from tabletwin.operators.summaries import Summary, summarise
from tabletwin.sources.tables import PAYMENT_SCHEMA, create_literal_table

BATCH_ROWS = 10_000
CHUNK_BYTES = 8 * len(FEATURES) * LARGE_CHUNK_ROWS


@pytest.fixture
def chunks_held(spark, monkeypatch):
    """Return a function that measures the peak memory, in chunks, of an operator's first task."""
    payments = create_literal_table(spark, [], PAYMENT_SCHEMA)
    tasks = []
    map_in_arrow = type(payments).mapInArrow

    def spy_map_in_arrow(df, task, schema):
        tasks.append(task)
        return map_in_arrow(df, task, schema)

    def generate_batches(n_groups, n_chunks):
        rng = np.random.default_rng(0)
        for _ in range(n_chunks * LARGE_CHUNK_ROWS // BATCH_ROWS):
            keys = {
                LABEL: np.arange(BATCH_ROWS) % n_groups,
                "_lane": np.zeros(BATCH_ROWS, int),
            }
            yield pa.record_batch(
                keys | {name: rng.random(BATCH_ROWS) for name in FEATURES}
            )

    def measure(operator, n_groups, n_chunks=1):
        operator(payments)
        baseline = pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            arrow_bytes = [
                pa.total_allocated_bytes()
                for _ in tasks[0](generate_batches(n_groups, n_chunks))
            ]
            return (
                tracemalloc.get_traced_memory()[1] + max(arrow_bytes) - baseline
            ) / CHUNK_BYTES
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(type(payments), "mapInArrow", spy_map_in_arrow)
    return measure


def by_class(payments):
    return summarise(payments, FEATURES, [LABEL])


def test_many_small_groups_are_emitted_incrementally(chunks_held):
    assert chunks_held(by_class, n_groups=2000) < 1.5


def test_single_large_group_is_summarised_without_copying(chunks_held):
    assert chunks_held(by_class, n_groups=1) < 1.5


def test_blockwise_summary_matches_full_matrix_summary():
    rng = np.random.default_rng(1)
    columns = list("abcdef")
    matrix = rng.normal(size=(50_000, len(columns))).cumsum(axis=1)
    matrix[:, 1], matrix[:, 2], matrix[:, 3] = matrix[:, 1].round(), 7.5, np.nan
    matrix[::3, 4], matrix[-2, 1] = np.nan, 0.25
    row_indices = np.arange(0, len(matrix), 2)
    actual = Summary.of_many(
        pa.table(from_matrix(matrix, columns)), columns, row_indices
    )
    expected = Summary.of(matrix[row_indices])
    for field in ("n_rows", "n_values", "points", "precision"):
        np.testing.assert_array_equal(getattr(actual, field), getattr(expected, field))
    np.testing.assert_allclose(actual.correlation, expected.correlation, rtol=1e-12)


def test_bucket_counts_release_each_chunk_before_reading_the_next(chunks_held):
    buckets = Buckets.at(FEATURES, [[0.5]] * len(FEATURES))
    assert chunks_held(buckets.partial_counts, n_groups=1, n_chunks=2) < 1.5


def test_grouping_by_frequent_amount_does_not_copy_chunk(chunks_held):
    assert chunks_held(by_class, n_groups=100) < 1.5


def test_grouping_by_amount_band_does_not_copy_chunk(chunks_held):
    assert chunks_held(by_class, n_groups=12) < 1.5


def test_large_partition_summary_does_not_buffer_whole_partition(chunks_held):
    assert chunks_held(by_class, n_groups=1) < 0.7


def test_summaries_merged_within_task_cover_all_chunks(spark, monkeypatch):
    monkeypatch.setattr(summaries, "HELD_SUMMARIES", 2)
    df = spark.range(200_000, numPartitions=1).selectExpr(
        f"int(id % 1000 = 1) AS {LABEL}",
        "double(id) AS rising",
        "double(-id) AS falling",
    )
    table = summarise(df, ["rising", "falling"], [LABEL]).toArrow().sort_by(LABEL)
    assert table["n_rows"].to_pylist() == [199_800, 200]
    majority = Summary.read(table, 0)
    assert majority.knots[0, [0, -1]].tolist() == [0, 199_999]
    np.testing.assert_allclose(
        majority.knots[0] / 200_000, summaries.KNOT_LEVELS, atol=0.01
    )
    assert majority.correlation[0, 1] == pytest.approx(-1, abs=0.01)


@pytest.mark.parametrize("n_amounts", [100, 2000])
def test_per_amount_summaries_do_not_buffer_whole_partition(chunks_held, n_amounts):
    assert chunks_held(by_class, n_groups=n_amounts) < 0.7


def test_per_band_summaries_do_not_buffer_whole_partition(chunks_held):
    assert chunks_held(by_class, n_groups=12) < 0.7


def measure_peak_memory(func, arg):
    tracemalloc.start()
    try:
        return func(arg), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_raw_rows_from_many_chunks_are_summarised_without_copying(spark, monkeypatch):
    tasks = []
    apply_in_arrow = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped, task, schema):
        tasks.append(task)
        return apply_in_arrow(grouped, task, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    by_class(create_literal_table(spark, [], PAYMENT_SCHEMA))
    matrix = (
        np.random.default_rng(0).normal(size=(150_000, len(FEATURES))).cumsum(axis=1)
    )
    matrix[:, 0], matrix[::3, 1], matrix[:, 2] = matrix[:, 0].round(1), np.nan, np.nan
    chunks = list(matrix.reshape(500, -1))
    group = pa.table(
        {LABEL: [0] * len(chunks), "n_rows": [0] * len(chunks), "points": chunks}
    )
    merged, peak_bytes = measure_peak_memory(tasks[0], group)
    assert peak_bytes < matrix.nbytes / 2
    actual = Summary.read(merged, 0)
    expected = Summary.of(matrix)
    for field in ("n_rows", "n_values", "points", "precision"):
        np.testing.assert_array_equal(getattr(actual, field), getattr(expected, field))
    np.testing.assert_allclose(actual.correlation, expected.correlation, rtol=1e-12)


def test_partition_summaries_are_merged_without_copying_all_knots():
    partitions = np.random.default_rng(0).random((400, 330, len(FEATURES)))
    partial_summaries = list(map(Summary.of, partitions))
    merged, peak_bytes = measure_peak_memory(Summary.merged, partial_summaries)
    assert peak_bytes < sum(summary.knots.nbytes for summary in partial_summaries) / 2
    assert merged.n_rows == 400 * 330
    np.testing.assert_allclose(merged.knots[0], summaries.KNOT_LEVELS, atol=0.01)
