"""Per-task partial aggregates from which Spark computes pairwise column correlations."""

from typing import NamedTuple

import numpy as np

PAIR_MOMENTS_SCHEMA = (
    "a int, b int, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)

# A ratio of centred to raw sum of squares below this indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


class PairMoments(NamedTuple):
    """Pairwise counts, means, and centred sums of squares and cross-products.

    Entry [i, j] of each matrix describes column i over the rows where both i and j are present.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "PairMoments":
        """Compute the pairwise moments of a (rows, columns) matrix, treating NaN as missing."""
        present = ~np.isnan(matrix)
        offset = np.nan_to_num(
            matrix[present.argmax(axis=0), np.arange(matrix.shape[1])]
        )
        shifted = np.where(present, matrix - offset, 0.0)
        mask = present.astype(np.float64)
        n = mask.T @ mask
        mean = shifted.T @ mask / np.maximum(n, 1)
        raw_squares = np.square(shifted).T @ mask
        squares = raw_squares - n * mean * mean
        products = shifted.T @ shifted - n * mean * mean.T
        mean += offset[:, None]

        # If an outlier or a constant caused cancellation, recompute the pair on its complete rows.
        is_unstable = (n > 0) & ~(squares >= _CANCELLATION_TOLERANCE * raw_squares)
        for i, j in np.argwhere(np.triu(is_unstable | is_unstable.T, 1)):
            rows = matrix[:, [i, j]][present[:, i] & present[:, j]]
            pair_mean = rows[0] + (rows - rows[0]).mean(axis=0)
            scatter_matrix = (rows - pair_mean).T @ (rows - pair_mean)
            mean[i, j], mean[j, i] = pair_mean
            (squares[i, j], products[i, j]), (products[j, i], squares[j, i]) = (
                scatter_matrix
            )
        return cls(n, mean, squares, products)

    def merged(self, other: "PairMoments") -> "PairMoments":
        """Return the combined moments of both sets of rows (Chan, Golub and LeVeque, 1983)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return PairMoments(
            n,
            np.where(self.n > 0, self.mean + weight * delta, other.mean),
            self.squares + other.squares + self.n * weight * delta * delta,
            self.products + other.products + self.n * weight * delta * delta.T,
        )

    def as_columns(self) -> dict[str, np.ndarray]:
        """Return the PAIR_MOMENTS_SCHEMA columns, with one row per column index pair `a` < `b`."""
        a, b = np.triu_indices(len(self.n), 1)
        return {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": self.n[a, b].astype(np.int64),
            "mean_a": self.mean[a, b],
            "mean_b": self.mean[b, a],
            "squares_a": self.squares[a, b],
            "squares_b": self.squares[b, a],
            "products": self.products[a, b],
        }
