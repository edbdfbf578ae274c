"""Numeric column precision: the coarsest rounding step that preserves all of a column's values."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rounding steps as fractions: a day, a second and a millisecond in microseconds, then 0 to 6
# decimal places. A precision is an index into these arrays; the last index means no rounding.
_NUMERATORS = np.array([86_400e6, 1e6, 1e3, 1, 1, 1, 1, 1, 1, 1, 0])
_DENOMINATORS = np.array([1, 1, 1, 1, 1e1, 1e2, 1e3, 1e4, 1e5, 1e6, 1])

INTEGER_PRECISION = 3


def grid_steps(precision: np.ndarray) -> np.ndarray:
    return _NUMERATORS[precision] / _DENOMINATORS[precision]


def round_to_precision(matrix: np.ndarray, precision: np.ndarray) -> np.ndarray:
    """Round each column of a (rows, columns) matrix to its precision."""
    numerators = _NUMERATORS[precision]
    denominators = _DENOMINATORS[precision]
    with np.errstate(all="ignore"):
        rounded = (
            np.rint(matrix * denominators / numerators) * numerators / denominators
        )
    return np.where(np.isfinite(rounded), rounded + 0.0, matrix)


def infer_value_precision(value: Column) -> Column:
    """Return the coarsest precision, starting at INTEGER_PRECISION, that preserves `value`."""
    scales = enumerate(_DENOMINATORS[INTEGER_PRECISION:-1].tolist(), INTEGER_PRECISION)
    candidates = (
        F.when(value.eqNullSafe(F.rint(value * scale) / scale), index)
        for index, scale in scales
    )
    return F.coalesce(*candidates, F.lit(len(_DENOMINATORS) - 1))


def infer_column_precision(
    matrix: np.ndarray, at_least: np.ndarray | int = 0
) -> np.ndarray:
    """Return each column's coarsest lossless precision, starting at `at_least`."""
    precision = np.zeros(matrix.shape[1], np.int64) + at_least
    while (
        is_lossy := (np.abs(round_to_precision(matrix, precision) - matrix) > 0).any(
            axis=0
        )
    ).any():
        precision += is_lossy
    return precision
