"""Connect 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into m partitions and assign thresholds of at least -1 that sum to d - m + 1. Two
fingerprints within distance d are then within the threshold in at least one partition (Qin et al.,
2018). Any such allocation finds every edge, so each fingerprint uses the one with the lowest
estimated cost.

A very large cluster of near-duplicates skews every partition and would generate a quadratic number
of candidates. In that case all 64 bits form a single partition whose threshold is split between
the two fingerprints of a pair, which makes the cost linear.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.llm.components import EDGE_SCHEMA, UnionFind
from tabletwin.llm.fitting import sum_over_batches
from tabletwin.operators.joins import lookup
from tabletwin.operators.reshape import task_count
from tabletwin.sources.folders import checkpoint_and_count

N_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100

# From this fingerprint count, random collisions with three partitions cost more than probing two.
TWO_PARTITIONS_FROM = 2**31

_PIECE_BITS = 11
_BLOCK_SIZE = 500_000
_PROBES_PER_MEMBER = 16

# Each fingerprint fans out to dozens of probes, so tasks sized by input would be far too large.
_FINGERPRINTS_PER_TASK = 200_000
_MIDPOINTS_PER_TASK = 5_000_000


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    members_per_cell: int = 2048,
    dense_from: int | None = None,
) -> DataFrame:
    """Return edges that connect distinct `fingerprint` values within `max_distance`.

    The edges give the same connected components as the full set of matching pairs. Buckets are
    hashed into cells of about `members_per_cell` indexed fingerprints, and skewed cells are split
    into tiles on both the member and probe sides. Each tile verifies all its candidates but returns
    only a spanning forest, which avoids materialising every pair in a cluster.

    Cells with at least `dense_from` members fall back to `find_midpoint_edges`. The default is the
    size at which that becomes cheaper. Neither setting affects the connected components.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {N_BITS - 1}, not {max_distance}"
        )
    index = PigeonholeIndex.fit(fingerprints, max_distance)
    n_cells = math.ceil(
        len(index.partitions) * max(index.n_fingerprints, 1) / members_per_cell
    )
    n_tasks = task_count(
        fingerprints.sparkSession, index.n_fingerprints, max_rows=_FINGERPRINTS_PER_TASK
    )
    repartitioned = fingerprints.repartition(n_tasks, "fingerprint")
    entries = repartitioned.mapInArrow(
        index.entries, "bucket bigint, fingerprint bigint, is_probe boolean"
    ).withColumn("cell", F.pmod(F.xxhash64("bucket"), F.lit(n_cells)))
    skewed_cells, n_skewed = checkpoint_and_count(
        _find_skewed_cells(entries, 2 * members_per_cell)
    )
    entries_with_sizes = lookup(
        entries, skewed_cells, ["cell"], "left", n_facts=n_skewed
    )

    n_midpoints = sum(
        math.comb(N_BITS, n) for n in range(math.ceil(max_distance / 2) + 1)
    )
    is_dense = F.coalesce("n_members", F.lit(0)) >= float(
        dense_from or PROBE_COST * n_midpoints
    )
    tiles = _tile_skewed_cells(entries_with_sizes.filter(~is_dense)).groupBy(
        "cell", "tile"
    )
    edges = tiles.applyInArrow(lambda tile: _verify(tile, max_distance), EDGE_SCHEMA)
    if not n_skewed or skewed_cells.filter(is_dense).isEmpty():
        return edges
    return edges.union(
        find_midpoint_edges(entries_with_sizes.filter(is_dense), max_distance)
    )


def find_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges like `find_hamming_edges`, at a high per-fingerprint cost independent of skew.

    Each fingerprint is replicated to every value within half the distance, rounded up, so every
    matching pair shares a midpoint. Both then also match the fingerprint nearest to that midpoint,
    so only the nearest is compared with the others. The number of fingerprints per midpoint is
    bounded by the fan-out per fingerprint.
    """
    deduplicated, n_fingerprints = checkpoint_and_count(
        fingerprints.select("fingerprint").distinct()
    )
    masks = _build_flip_masks(N_BITS, math.ceil(max_distance / 2))
    n_exploded = n_fingerprints * len(masks)
    n_tasks = task_count(
        deduplicated.sparkSession, n_exploded, max_rows=_MIDPOINTS_PER_TASK
    )
    return (
        deduplicated.repartition(n_tasks, "fingerprint")
        .withColumn("flip", F.explode(F.lit(masks)))
        .selectExpr("fingerprint", "fingerprint ^ flip AS midpoint")
        .withColumn(
            "cell", F.pmod(F.xxhash64("midpoint"), F.lit(n_exploded // _BLOCK_SIZE + 1))
        )
        .repartition(n_tasks, "cell")
        .groupBy("cell")
        .applyInArrow(lambda cell: _link_to_nearest(cell, max_distance), EDGE_SCHEMA)
    )


@dataclass(frozen=True)
class PigeonholeIndex:
    """The bit positions of each partition, with fixed-size tables for estimating candidate counts.

    Each partition is split into short pieces that are assumed independent. `shares[partition, piece,
    value, d]` is the fraction of fingerprints whose piece is at distance d from that value.
    """

    max_distance: int
    n_fingerprints: int
    partitions: list[np.ndarray]
    shares: np.ndarray

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> Self:
        """Fit the bit partitions and candidate estimates in two passes over the fingerprints."""

        def compute_agreement(batch: pa.RecordBatch) -> np.ndarray:
            signs = 2.0 * _unpack_bits(batch) - 1
            return signs.T @ signs

        agreement = sum_over_batches(fingerprints, compute_agreement, (N_BITS, N_BITS))
        n_fingerprints = int(agreement[0, 0])
        n_partitions = 3 if n_fingerprints < TWO_PARTITIONS_FROM else 2
        partitions = group_correlated_bits(
            agreement, max(n_partitions, (max_distance + 1) // 2)
        )
        shape = (
            len(partitions),
            math.ceil(len(partitions[0]) / _PIECE_BITS),
            2**_PIECE_BITS,
        )

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            counts = np.zeros(shape)
            bits = _unpack_bits(batch)
            for partition, piece in np.ndindex(shape[:2]):
                values = _extract_piece(_pack_bits(bits, partitions[partition]), piece)
                counts[partition, piece] = np.bincount(values, minlength=shape[2])
            return counts

        shares = np.zeros((*shape, max_distance + 1))
        shares[..., 0] = sum_over_batches(
            fingerprints, compute_histograms, shape
        ) / max(n_fingerprints, 1)
        for bit in range(_PIECE_BITS):
            shares[..., 1:] += shares[:, :, np.arange(shape[2]) ^ (1 << bit), :-1]
        return cls(max_distance, n_fingerprints, partitions, shares)

    def costs(self, partition: int, values: np.ndarray) -> np.ndarray:
        """Estimate the cost of each value for every threshold from -1 to `max_distance`."""
        n_distances = self.max_distance + 1
        distance_pmf = np.eye(1, n_distances)
        for piece, table in enumerate(self.shares[partition]):
            piece_pmf = table[_extract_piece(values, piece)]
            prev_pmf = distance_pmf
            distance_pmf = np.zeros_like(piece_pmf)
            for distance in range(n_distances):
                distance_pmf[:, distance:] += (
                    prev_pmf[:, [distance]] * piece_pmf[:, : -distance or None]
                )
        n_probes = [
            math.comb(len(self.partitions[partition]), d) for d in range(n_distances)
        ]
        cost_by_distance = self.n_fingerprints * distance_pmf + PROBE_COST * np.array(
            n_probes, float
        )
        return np.pad(cost_by_distance.cumsum(axis=1), ((0, 0), (1, 0)))

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield member entries for each fingerprint's buckets and probes for those it searches."""
        for batch in batches:
            fingerprints, bits = batch["fingerprint"].to_numpy(), _unpack_bits(batch)
            values = [_pack_bits(bits, positions) for positions in self.partitions]
            thresholds = allocate_thresholds(
                [self.costs(*pair) for pair in enumerate(values)]
            )
            for partition, positions in enumerate(self.partitions):
                buckets = values[partition] | (partition << N_BITS // 2)
                yield _build_entry_batch(buckets, fingerprints, is_probe=False)
                for threshold in np.setdiff1d(thresholds[partition], [-1]):
                    masks = _build_flip_masks(len(positions), threshold)
                    rows = np.flatnonzero(thresholds[partition] == threshold)
                    for block in np.array_split(
                        rows, len(rows) * len(masks) // _BLOCK_SIZE + 1
                    ):
                        probed = (buckets[block, None] ^ masks).ravel()
                        yield _build_entry_batch(
                            probed,
                            fingerprints[block].repeat(len(masks)),
                            is_probe=True,
                        )


def group_correlated_bits(agreement: np.ndarray, n_partitions: int) -> list[np.ndarray]:
    """Greedily group the most correlated or anti-correlated bits into evenly sized partitions.

    Correlated bits have poor selectivity. Grouping them confines the effect to one partition,
    which the threshold allocation can then avoid.
    """
    affinity = np.abs(agreement - np.diag(np.diag(agreement)))
    remaining, partitions = list(range(N_BITS)), []
    for slots in np.array_split(np.arange(N_BITS), n_partitions):
        group: list[int] = []
        for _ in slots:
            group.append(
                remaining.pop(
                    affinity[np.ix_(remaining, group or remaining)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(group))
    return partitions


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming.

    `costs[partition][row, u]` is the cost of threshold u - 1. The u values of all partitions must
    sum to the last column index. The result has shape (partitions, rows).
    """
    n_rows, n_options = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = np.full((n_rows, n_options, n_options), np.inf)
        for units in range(n_options):
            totals[:, units:, units] = (
                min_costs[:, : n_options - units] + cost[:, [units]]
            )
        min_costs = totals.min(axis=2)
        choices.append(totals.argmin(axis=2))
    remaining = np.full(n_rows, n_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return (batch["fingerprint"].to_numpy()[:, None] >> np.arange(N_BITS)) & 1


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _extract_piece(values: np.ndarray, piece: int) -> np.ndarray:
    return (values >> piece * _PIECE_BITS) % 2**_PIECE_BITS


def _build_flip_masks(width: int, threshold: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `threshold` bits set."""
    bits = [1 << position for position in range(width)]
    masks = [
        sum(subset) for n in range(threshold + 1) for subset in combinations(bits, n)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _build_entry_batch(
    buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    probe_flags = np.full(len(fingerprints), is_probe)
    return pa.record_batch(
        {"bucket": buckets, "fingerprint": fingerprints, "is_probe": probe_flags}
    )


def _find_skewed_cells(entries: DataFrame, members_per_tile: int) -> DataFrame:
    """Return the cells that need multiple tiles, with their member counts and grid dimensions."""
    is_probe = F.col("is_probe")
    cell_sizes = entries.groupBy("cell").agg(
        F.count_if(~is_probe).alias("n_members"),
        F.ceil(F.count_if(~is_probe) / members_per_tile).alias("height"),
        F.ceil(F.count_if(is_probe) / (members_per_tile * _PROBES_PER_MEMBER)).alias(
            "width"
        ),
    )
    return cell_sizes.filter("height > 1 OR width > 1")


def _tile_skewed_cells(entries_with_sizes: DataFrame) -> DataFrame:
    """Split skewed cells into a grid in which each probe-member pair shares exactly one tile."""
    height, width = (F.greatest(name, F.lit(1)) for name in ("height", "width"))
    row, column = (F.pmod(F.xxhash64("fingerprint"), size) for size in (height, width))
    column_tiles = F.sequence(column, column + (height - 1) * width, width)
    row_tiles = F.sequence(row * width, row * width + width - 1)
    tiles = F.explode(F.when(F.col("is_probe"), column_tiles).otherwise(row_tiles))
    return entries_with_sizes.withColumn("tile", tiles).drop(
        "n_members", "height", "width"
    )


def _verify(tile: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the members of its bucket, one block of candidates at a time."""
    member_rows = tile.filter(~tile["is_probe"].to_numpy()).sort_by("bucket")
    probe_rows = tile.filter(tile["is_probe"])
    member_buckets = member_rows["bucket"].to_numpy()
    probe_buckets = probe_rows["bucket"].to_numpy()
    starts = np.searchsorted(member_buckets, probe_buckets)
    counts = np.searchsorted(member_buckets, probe_buckets, side="right") - starts
    members = member_rows["fingerprint"].to_numpy()
    probes = probe_rows["fingerprint"].to_numpy()

    hits = np.flatnonzero(counts)
    forest = UnionFind(np.concatenate([members, probes[hits]]))
    for block in np.split(
        hits, np.flatnonzero(np.diff(counts[hits].cumsum() // _BLOCK_SIZE)) + 1
    ):
        sizes = counts[block]
        offsets = np.repeat(starts[block] - (sizes.cumsum() - sizes), sizes)
        left = probes[block].repeat(sizes)
        right = members[np.arange(len(offsets)) + offsets]
        # Each edge is found from both endpoints, so keep only one direction.
        is_edge = (left < right) & (_hamming_distances(left, right) <= max_distance)
        forest.link(left[is_edge], right[is_edge])
    return forest.stars()


def _link_to_nearest(cell: pa.Table, max_distance: int) -> pa.Table:
    """Link each midpoint's fingerprints to its nearest one if they are within `max_distance`."""
    fingerprints = cell["fingerprint"].to_numpy()
    midpoints = cell["midpoint"].to_numpy()
    order = np.lexsort(
        [fingerprints, _hamming_distances(fingerprints, midpoints), midpoints]
    )
    _, starts, sizes = np.unique(
        midpoints[order], return_index=True, return_counts=True
    )
    candidates = fingerprints[order]
    nearest = fingerprints[order[starts]].repeat(sizes)
    is_edge = (candidates != nearest) & (
        _hamming_distances(candidates, nearest) <= max_distance
    )
    forest = UnionFind(fingerprints)
    forest.link(candidates[is_edge], nearest[is_edge])
    return forest.stars()


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
