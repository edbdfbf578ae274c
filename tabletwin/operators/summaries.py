"""Single-pass, mergeable per-group summaries of quantiles, precision and rank correlations.

Spark's sketches have uniform rank error, so on a large table they lose detail in the extreme 0.1%
of values, where fraud and false positives occur. Here each task computes exact quantiles for one
small chunk at a time, at levels that are denser in the tails. Summaries are merged within each
task, then across tasks. A task emits raw rows when they are smaller than their summary, so this
scales to any number of groups.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.batches import (
    iter_chunks,
    take_key_columns,
    iter_group_indices,
    to_matrix,
    iter_column_vectors,
)
from tabletwin.functions.precision import infer_column_precision
from tabletwin.functions.randomness import normal_cdf
from tabletwin.operators.reshape import extend_schema

# Knots are quantiles at evenly spaced z-scores; the endpoints are the minimum and the maximum.
KNOT_SCORES = np.linspace(-4, 4, 321)
KNOT_LEVELS = np.concatenate([[0.0], normal_cdf(KNOT_SCORES[1:-1]), [1.0]])
KNOT_WEIGHTS = np.gradient(KNOT_LEVELS) / np.gradient(KNOT_LEVELS).sum()

# Summaries are merged in two stages, so no task has to read from every input partition.
PARTITIONS_PER_LANE = 512

# Maximum rows of a chunk to summarise at once, because summarising makes several copies of them.
BLOCK_ROWS = 10_000

# A task merges and flushes its buffered chunk summaries once it has this many.
HELD_SUMMARIES = 64

_SCHEMA = (
    "n_rows bigint, n_values array<bigint>, points array<double>, precision array<bigint>, "
    "correlation array<double>, alike_share double"
)
_FIELDS = [field.split()[0] for field in _SCHEMA.split(", ")]


@dataclass(frozen=True)
class Summary:
    """Mergeable column statistics for a group of rows.

    Arrays have one row per input column. NaN marks a missing value or an undefined correlation.
    `points` holds the knots, or all sorted values if there are fewer rows than knots.
    """

    n_rows: int
    n_values: np.ndarray
    points: np.ndarray
    precision: np.ndarray
    correlation: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        """Summarise a matrix of shape (rows, columns)."""
        sorted_values = np.sort(matrix.T + 0.0)
        is_present = ~np.isnan(matrix.T)
        n_values = is_present.sum(axis=1)
        knots = np.take_along_axis(sorted_values, knot_ranks(n_values) - 1, 1)
        levels = mid_levels(matrix.T, knots) * is_present
        centred = (
            levels - (levels.sum(axis=1) / n_values.clip(1))[:, None]
        ) * is_present
        squares = np.square(centred) @ is_present.T
        return cls(
            len(matrix),
            n_values,
            sorted_values if len(matrix) < len(KNOT_LEVELS) else knots,
            infer_column_precision(matrix, at_least=infer_column_precision(knots.T)),
            _correlation(centred @ centred.T, squares, squares.T),
        )

    @classmethod
    def of_many(cls, table: pa.Table, columns: Sequence[str], rows: np.ndarray) -> Self:
        """Summarise a large selection of a table's `rows` without copying them all at once."""

        def read_block(indices: np.ndarray) -> np.ndarray:
            return to_matrix(
                table[indices.min() : indices.max() + 1].take(indices - indices.min()),
                columns,
            )

        blocks = map(
            read_block, np.split(rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS))
        )
        return cls._of_blocks(iter_column_vectors(table, columns, rows), blocks)

    @classmethod
    def of_pieces(cls, matrices: Sequence[np.ndarray]) -> Self:
        """Summarise the rows of many small matrices without copying them all at once."""
        vectors = map(np.concatenate, zip(*(matrix.T for matrix in matrices)))
        return cls._of_blocks(vectors, map(np.concatenate, _batch_groups(matrices)))

    @classmethod
    def _of_blocks(
        cls, vectors: Iterable[np.ndarray], blocks: Iterable[np.ndarray]
    ) -> Self:
        """Compute knots one column at a time, then accumulate correlations over row blocks."""
        n_values, knots, mean_levels = map(
            np.array, zip(*map(_summarise_column, vectors))
        )
        n_rows = 0
        precision = infer_column_precision(knots.T)
        products, squares = np.zeros((2, len(knots), len(knots)))
        for matrix in blocks:
            n_rows += len(matrix)
            is_present = ~np.isnan(matrix.T)
            centred = (mid_levels(matrix.T, knots) - mean_levels[:, None]) * is_present
            products += centred @ centred.T
            squares += np.square(centred) @ is_present.T
            precision = infer_column_precision(matrix, at_least=precision)
        correlation = _correlation(products, squares, squares.T)
        return cls(n_rows, n_values, knots, precision, correlation)

    @classmethod
    def merged(cls, summaries: Sequence[Self]) -> Self:
        """Merge partial summaries, combining within-summary and between-summary rank covariance."""
        if len(summaries) == 1:
            return summaries[0]
        counts = np.array([summary.n_values for summary in summaries]).T
        partial_knots = map(
            np.concatenate, zip(*(summary.knots for summary in summaries))
        )
        knots, means, variances = map(
            np.array, zip(*map(_merge_marginals, counts, partial_knots))
        )

        weights = counts / counts.sum(axis=1, keepdims=True).clip(1)
        weighted_stds = np.sqrt(weights * variances)
        offsets = np.sqrt(weights) * (
            means - (weights * means).sum(axis=1, keepdims=True)
        )
        correlations = np.nan_to_num([summary.correlation for summary in summaries])
        covariance = (
            np.einsum("ap,bp,pab->ab", weighted_stds, weighted_stds, correlations)
            + offsets @ offsets.T
        )
        return cls(
            sum(summary.n_rows for summary in summaries),
            counts.sum(axis=1),
            knots,
            np.max([summary.precision for summary in summaries], axis=0),
            _correlation(covariance, np.diag(covariance), np.diag(covariance)[:, None]),
        )

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row: int) -> Self:
        """Deserialise a summary from one row of an Arrow table or record batch."""
        n_values, points, precision, correlation = (
            table[name][row].values.to_numpy() for name in _FIELDS[1:5]
        )
        points, correlation = (
            array.reshape(len(n_values), -1) for array in (points, correlation)
        )
        return cls(
            table["n_rows"][row].as_py(), n_values, points, precision, correlation
        )

    @cached_property
    def knots(self) -> np.ndarray:
        """Each column's quantiles at KNOT_LEVELS, taken from its observed values."""
        if self.points.shape[1] == len(KNOT_LEVELS):
            return self.points
        return np.take_along_axis(self.points, knot_ranks(self.n_values) - 1, 1)

    @cached_property
    def commonest_row(self) -> tuple[np.ndarray, float]:
        """Each column's mode, and the lower quartile of the modes' relative frequencies."""
        run_ids = np.cumsum(np.diff(self.knots, prepend=-np.inf) > 0, axis=1)
        freqs = np.array([np.bincount(ids, KNOT_WEIGHTS)[ids] for ids in run_ids])
        mode_freqs = sorted(freqs.max(axis=1)[self.n_values > 0]) or [0.0]
        return (
            self.knots[np.arange(len(run_ids)), freqs.argmax(axis=1)],
            mode_freqs[len(mode_freqs) // 4],
        )

    def as_row(self) -> tuple:
        arrays = (
            self.n_values,
            self.points.ravel(),
            self.precision,
            self.correlation.ravel(),
        )
        return self.n_rows, *arrays, self.commonest_row[1]


def summarise(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute one summary per value of `by[0]`. Other keys must be functionally dependent on it."""
    input_df = df.select(*by, merge_group_id(), *columns)
    keys = [*by, "_lane"]

    def to_partial_row(matrix: np.ndarray) -> tuple:
        if len(matrix) >= len(KNOT_LEVELS):
            return Summary.of(matrix).as_row()
        return 0, np.empty(0, int), matrix.ravel(), np.empty(0, int), np.empty(0), 0.0

    def reduce_chunk(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for groups in _batch_groups(iter_group_indices(table, by[:1])):
            if columns and len(groups[0]) > BLOCK_ROWS:
                partials = [Summary.of_many(table, columns, groups[0]).as_row()]
            else:
                matrix = to_matrix(table.take(np.concatenate(groups)), columns)
                ends = np.cumsum([len(group) for group in groups])
                partials = list(
                    map(
                        to_partial_row,
                        np.split(np.ascontiguousarray(matrix), ends[:-1]),
                    )
                )
            key_columns = take_key_columns(
                table, keys, np.array([group[0] for group in groups])
            )
            yield from _to_arrow_table(key_columns, partials).to_batches()

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for partials in chain.from_iterable(map(reduce_chunk, iter_chunks(batches))):
            is_summary = partials["n_rows"].to_numpy() > 0
            if not is_summary.all():
                yield partials.filter(~is_summary)
            if is_summary.any():
                buffer.append(partials.filter(is_summary))
            if sum(map(len, buffer)) >= HELD_SUMMARIES:
                yield from merge_buffer(buffer)
                buffer = []
        if buffer:
            yield from merge_buffer(buffer)

    def merge_buffer(buffer: Sequence[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        for group in iter_group_indices(table, by[:1]):
            merged = Summary.merged([Summary.read(table, row) for row in group])
            yield from _to_arrow_table(
                take_key_columns(table, keys, group[:1]), [merged.as_row()]
            ).to_batches()

    def merge_partials(group: pa.Table) -> pa.Table:
        is_summary = group["n_rows"].to_numpy() > 0
        partials = [Summary.read(group, row) for row in np.flatnonzero(is_summary)]
        if not is_summary.all():
            partials.append(
                _summarise_raw_rows(group["points"], ~is_summary, len(columns))
            )
        return _to_arrow_table(
            take_key_columns(group, by, [0]), [Summary.merged(partials).as_row()]
        )

    partials_df = input_df.mapInArrow(
        reduce_partition, extend_schema(input_df, keys, _SCHEMA)
    )
    merge_groups = partials_df.groupBy(*keys)
    return merge_summaries(
        merge_groups.applyInArrow(merge_partials, extend_schema(input_df, by, _SCHEMA))
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one summary per group."""
    return _merge_by_group(summaries, lambda partials: [Summary.merged(partials)])


def compact_summaries(summaries: DataFrame) -> DataFrame:
    """Apply size-tiered compaction, leaving O(log n) summaries per group.

    Only summaries of similar size are merged. Small summaries would be lost to rounding if they
    were merged one at a time into a much larger one.
    """

    def compact(partials: list[Summary]) -> list[Summary]:
        compacted: list[Summary] = []
        for summary in sorted(partials, key=lambda summary: -summary.n_rows):
            while compacted and compacted[-1].n_rows < 2 * summary.n_rows:
                summary = Summary.merged([compacted.pop(), summary])
            compacted.append(summary)
        return compacted

    return _merge_by_group(summaries, compact)


def merge_group_id() -> Column:
    return F.floor(F.spark_partition_id() / PARTITIONS_PER_LANE).alias("_lane")


def knot_ranks(n_values: int | np.ndarray) -> np.ndarray:
    """Return the one-based rank of each knot among `n_values` sorted values."""
    return np.maximum(np.ceil(np.multiply.outer(n_values, KNOT_LEVELS)), 1).astype(
        np.int64
    )


def mid_levels(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Convert each column's values to normalised ranks in [0, 1], using the midrank for ties."""
    levels = np.empty(values.shape)
    for column_no, (column_values, column_knots) in enumerate(zip(values, knots)):
        start, end = (
            np.searchsorted(column_knots, column_knots, side)
            for side in ("left", "right")
        )
        levels[column_no] = np.interp(
            column_values, column_knots, (KNOT_LEVELS[start] + KNOT_LEVELS[end - 1]) / 2
        )
    return np.nan_to_num(levels, copy=False)


def _summarise_column(values: np.ndarray) -> tuple[int, np.ndarray, float]:
    """Return a column's non-missing count, its knots and the mean of its `mid_levels`."""
    sorted_values = np.sort(values + 0.0)
    n_values = np.count_nonzero(~np.isnan(values))
    knots = sorted_values[knot_ranks(n_values) - 1]
    levels = mid_levels(sorted_values[None, :n_values], knots[None])
    return n_values, knots, levels.sum() / max(n_values, 1)


def _summarise_raw_rows(
    points: pa.ChunkedArray, is_raw: np.ndarray, width: int
) -> Summary:
    """Summarise raw rows from upstream tasks. Each chunk emits few, but the total can be large."""
    if pc.list_value_length(points).to_numpy()[is_raw].sum() <= BLOCK_ROWS * width:
        values = points.filter(is_raw).combine_chunks().flatten().to_numpy()
        return Summary.of(values.reshape(-1, width))
    arrays = (points[row].values.to_numpy() for row in np.flatnonzero(is_raw))
    return Summary.of_pieces([array.reshape(-1, width) for array in arrays])


def _batch_groups(groups: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Pack groups into batches of at most BLOCK_ROWS rows. A larger group gets its own batch."""
    batch: list[np.ndarray] = []
    batch_rows = 0
    for group in groups:
        if batch and batch_rows + len(group) > BLOCK_ROWS:
            yield batch
            batch, batch_rows = [], 0
        batch.append(group)
        batch_rows += len(group)
    if batch:
        yield batch


def _merge_by_group(
    summaries: DataFrame, merge_fn: Callable[[list[Summary]], list[Summary]]
) -> DataFrame:
    keys = summaries.drop(*_FIELDS).columns

    def merge_group(group: pa.Table) -> pa.Table:
        if group.num_rows == 1:
            return group
        merged = merge_fn([Summary.read(group, row) for row in range(group.num_rows)])
        return _to_arrow_table(
            take_key_columns(group, keys, [0] * len(merged)),
            [summary.as_row() for summary in merged],
        )

    return summaries.groupBy(*keys).applyInArrow(merge_group, summaries.schema)


def _to_arrow_table(
    key_columns: dict[str, pa.Array], rows: Sequence[tuple]
) -> pa.Table:
    return pa.table({**key_columns, **dict(zip(_FIELDS, zip(*rows)))})


def _correlation(
    products: np.ndarray, squares_a: np.ndarray, squares_b: np.ndarray
) -> np.ndarray:
    has_variance = np.minimum(squares_a, squares_b) > 1e-15
    return products / np.sqrt(np.where(has_variance, squares_a * squares_b, np.nan))


def _merge_marginals(
    n_values: np.ndarray, partial_knots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a column's merged knots, and each summary's rank mean and variance against them."""
    knots = _merge_knots(n_values, partial_knots)
    levels = mid_levels(partial_knots[None], knots[None]).reshape(len(n_values), -1)
    means = levels @ KNOT_WEIGHTS
    return knots, means, np.square(levels - means[:, None]) @ KNOT_WEIGHTS


def _merge_knots(n_values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Merge knots across summaries, weighting each by half the rank span between its neighbours."""
    ranks = np.column_stack(
        [np.zeros_like(n_values), knot_ranks(n_values), n_values + 1]
    )
    weights = (ranks[:, 2:] - ranks[:, :-2]).ravel() / 2
    sort_order = np.argsort(knots)
    positions = np.searchsorted(
        np.cumsum(weights[sort_order]), knot_ranks(n_values.sum()) - 0.5
    )
    return knots[sort_order[positions]]
