"""Spatial index for the nearest-neighbour join: assign rows to cells and find nearby cells.

The space is partitioned along orthogonal directions, which gives a lower bound on the distance
from a point to every cell. The bound shows when pruned cells cannot contain a closer match.
"""

from dataclasses import dataclass

import numpy as np

# Nodes get their own split thresholds down to this depth and share them below it, to cap the count.
ADAPTIVE_DEPTH = 12

QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class Space:
    """A scaled Euclidean metric and the split thresholds that partition the targets into cells.

    Bit k of a cell ID indicates which side of the split along direction k the cell is on.
    """

    scale: np.ndarray
    centre: np.ndarray
    directions: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, scale: np.ndarray, depth: int) -> "Space":
        """Recursively split a sample of the targets at the median along its principal axes."""
        points = np.unique(points, axis=0)
        centre = np.median(points, axis=0)
        scaled = (points - centre) * scale
        directions = np.linalg.eigh(scaled.T @ scaled)[1][:, ::-1][:, :depth]
        cuts = np.full((depth, 1 << min(depth, ADAPTIVE_DEPTH)), np.inf)
        node = np.zeros(len(points), np.int64)
        for level, coords in enumerate((scaled @ directions).T):
            sorted_coords = coords[np.lexsort((coords, node))]
            nodes, sizes = np.unique(node, return_counts=True)
            middle = (np.cumsum(sizes) - sizes // 2)[sizes > 1]
            cuts[level, nodes[sizes > 1]] = (
                sorted_coords[middle - 1] + sorted_coords[middle]
            ) / 2
            node = (
                node | (coords > cuts[level, node]).astype(np.int64) << level
            ) % cuts.shape[1]
        return cls(scale, centre, directions, cuts)

    def cells_near(
        self, points: np.ndarray, radius: np.ndarray, max_cells: int | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the candidate cells within each point's radius, up to the nearest `max_cells`.

        Returns the point index and cell ID of every candidate, and for each point a lower bound
        on its distance to all pruned cells.
        """
        radius_sq = np.square(radius * (1 + 1e-9) + 1e-12)[:, None]
        cells, bounds = np.zeros((len(points), 1), np.int64), np.zeros((len(points), 1))
        min_pruned = np.full(len(points), np.inf)
        for level, coords in enumerate(
            ((points - self.centre) * self.scale @ self.directions).T
        ):
            offsets = coords[:, None] - self.cuts[level, cells % self.cuts.shape[1]]
            same_side = cells | (offsets > 0).astype(np.int64) << level
            cells = np.hstack([same_side, same_side ^ (1 << level)])
            bounds = np.hstack([bounds, bounds + np.square(offsets)])
            order = np.argsort(bounds, axis=1, kind="stable")
            cells, bounds = (
                np.take_along_axis(array, order, 1) for array in (cells, bounds)
            )
            n_cells = min((bounds <= radius_sq).sum(axis=1).max(), max_cells or np.inf)
            min_pruned = np.minimum(
                min_pruned, bounds[:, n_cells:].min(axis=1, initial=np.inf)
            )
            cells, bounds = cells[:, :n_cells], bounds[:, :n_cells]
        rows, candidates = np.nonzero(bounds <= radius_sq)
        min_pruned = np.minimum(
            min_pruned, np.where(bounds <= radius_sq, np.inf, bounds).min(axis=1)
        )
        return (
            rows,
            cells[rows, candidates],
            np.maximum(np.sqrt(min_pruned) * (1 - 1e-9) - 1e-12, 0),
        )

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell that contains each point."""
        cell = np.zeros(len(points), np.int64)
        for level, coords in enumerate(
            ((points - self.centre) * self.scale @ self.directions).T
        ):
            cell |= (coords > self.cuts[level, cell % self.cuts.shape[1]]).astype(
                np.int64
            ) << level
        return cell

    def closest(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of and distance to each query's nearest target within a tile.

        Targets are ranked with a matrix product. Ties within floating-point tolerance are resolved
        by computing the distances directly.
        """
        shifted = (targets - targets[0]) * self.scale
        half_norms = np.square(shifted).sum(axis=1) / 2
        max_abs = np.abs(shifted).max()
        indices, distances = [], []
        for batch in np.split(
            queries, range(QUERY_BATCH_SIZE, len(queries), QUERY_BATCH_SIZE)
        ):
            offsets = (batch - targets[0]) * self.scale
            scores = offsets @ shifted.T
            scores -= half_norms
            tolerance = 1e-14 * (
                np.abs(offsets).sum(axis=1) * max_abs + half_norms.max()
            )
            is_candidate = ~(scores < (scores.max(axis=1) - tolerance)[:, None])
            rows, candidates = np.divmod(np.flatnonzero(is_candidate), len(targets))
            differences = (batch[rows] - targets[candidates]) * self.scale
            exact_distances = np.hypot.reduce(differences, axis=1, initial=0)
            order = np.lexsort((exact_distances, rows))
            best = order[np.searchsorted(rows, np.arange(len(batch)))]
            indices.append(candidates[best])
            distances.append(exact_distances[best])
        return np.concatenate(indices), np.concatenate(distances)
