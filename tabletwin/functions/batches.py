"""Conversions between Arrow batches and NumPy inside `mapInArrow` and `applyInArrow` tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_ROWS = 60_000

# For operations that process one column at a time and emit a fixed-size summary per chunk.
LARGE_CHUNK_ROWS = 400_000


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_rows: int = CHUNK_ROWS
) -> Iterator[pa.Table]:
    """Buffer small batches into tables that pre-aggregate well and still fit in memory."""
    buffer: list[pa.RecordBatch] = []
    n_buffered = 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def make_chunk_reducer(
    reduce_chunk: Callable[[pa.Table], Iterable[pa.RecordBatch]],
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that reduces and releases each large chunk before the next."""
    return lambda batches: chain.from_iterable(
        map(reduce_chunk, iter_chunks(batches, LARGE_CHUNK_ROWS))
    )


def to_vector(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column to a float64 array, with NaN for null and non-finite values."""
    values = np.asarray(table[name].to_numpy(zero_copy_only=False), dtype=np.float64)
    return np.where(np.isfinite(values), values, np.nan)


def iter_column_vectors(
    table: pa.Table, names: Sequence[str], indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield `to_vector` of each column at the given row indices, copying one column at a time."""
    return (to_vector(table.select([name]).take(indices), name) for name in names)


def to_matrix(table: pa.Table | pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Return a float64 (rows, columns) matrix, with NaN for null and non-finite values."""
    columns = np.array([to_vector(table, name) for name in names])
    return columns.reshape(len(names), table.num_rows).T


def arrays_to_column_matrix(
    arrays: pa.Array | pa.ChunkedArray, n_columns: int
) -> np.ndarray:
    """Convert per-row arrays to a (columns, rows) matrix.

    Spark transfers one array per row faster than one field per column.
    """
    values = pc.list_flatten(arrays).to_numpy(zero_copy_only=False)
    return values.reshape(-1, n_columns).T.copy()


def from_matrix(matrix: np.ndarray, names: Sequence[str]) -> dict[str, pa.Array]:
    """Convert matrix columns to Arrow arrays keyed by name, mapping NaN to null."""
    return {
        name: pa.array(values, from_pandas=True)
        for name, values in zip(names, matrix.T)
    }


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to one binary value, which shuffles faster than one field per column."""
    data = pa.py_buffer(matrix.astype(np.float64, copy=False).tobytes())
    return pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), [None, data]
    ).cast(pa.binary())


def unpack_rows(packed: pa.Array | pa.ChunkedArray, n_columns: int) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a matrix."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False))).reshape(
        -1, n_columns
    )


def group_vectors_by_label(
    labels: np.ndarray, *vectors: np.ndarray
) -> tuple[np.ndarray, list[pa.ListArray]]:
    """Return the distinct labels and each vector grouped into one list per label."""
    order = np.argsort(labels, kind="stable")
    distinct_labels, starts = np.unique(labels[order], return_index=True)
    offsets = np.append(starts, len(labels)).astype(np.int32)
    return distinct_labels, [
        pa.ListArray.from_arrays(offsets, vector[order]) for vector in vectors
    ]


def iter_group_indices(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> Iterator[np.ndarray]:
    """Group by `keys` and yield each group's row indices, or all indices if `keys` is empty."""
    indices = np.arange(table.num_rows)
    if not keys:
        yield indices
        return
    indexed = pa.table({**{key: table[key] for key in keys}, "_position": indices})
    grouped = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("_position", "list")]
    )
    for group_indices in grouped["_position_list"]:
        yield group_indices.values.to_numpy()


def take_key_columns(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str], indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return a mapping from each key column's name to its values at the given row indices."""
    return {key: table[key].take(indices) for key in keys}


def to_record_batches(
    **columns: np.ndarray | pa.Array | pa.ChunkedArray,
) -> list[pa.RecordBatch]:
    """Convert equal-length columns to record batches for a `mapInArrow` task to yield."""
    return pa.table(columns).to_batches()
