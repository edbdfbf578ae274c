"""Histogram-based gradient-boosted trees for large tables, trained on packed blocks of rows.

The model matches Spark ML's `GBTClassifier` (Friedman, 2001): the same bins, log loss, variance
gain and leaf values. Spark ML visits every row at every tree level. This implementation builds a
histogram only for the smaller child of each split and gets its sibling's by histogram subtraction.
"""

import gc
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabletwin.functions.batches import (
    arrays_to_column_matrix,
    to_record_batches,
    iter_chunks,
    to_matrix,
)
from tabletwin.functions.values import columns_to_double_array
from tabletwin.layout import LABEL, SEED
from tabletwin.operators.joins import lookup
from tabletwin.operators.ranks import with_running_total
from tabletwin.operators.reshape import task_count
from tabletwin.sources.folders import checkpoint
from tabletwin.sources.tables import create_literal_table

_BIN_BITS = 5
N_BINS = 1 << _BIN_BITS

# As in Spark ML, bin edges are computed from a sample; the trees are then trained on all rows.
EDGE_ROWS_PER_CLASS = 10_000

BLOCK_ROWS = 120_000
MIN_TASK_ROWS = 750_000
MAX_TASK_ROWS = 4_000_000

# Maximum number of histograms merged by a single task or by the driver.
_REDUCE_FAN_IN = 64

# Recompute margins from scratch after this many trees to keep lineage short without checkpoints.
_TREES_PER_LINEAGE = 20

_LEAF = -1
_MODEL_SCHEMA = (
    "features array<string>, edges array<array<double>>, "
    "trees array<array<struct<node bigint, value double, feature int, last_bin int>>>, "
    "fills array<double>"
)

# Maps node n to (value, split feature, last left bin). Its left child is 2n, its right 2n + 1.
Tree = dict[int, tuple[float, int, int]]

# Rows of one class: the label, one array of bin codes per feature pair, and each row's margin.
Block = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Boosting:
    """Training hyperparameters. The loss function is always log loss."""

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    seed: int = SEED
    weigh_classes: bool = True


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble over features binned by `edges`. Leaf values sum to the prediction margin.

    `fills` holds the imputation value for each feature.
    """

    features: Sequence[str]
    edges: Sequence[Sequence[float]]
    trees: Sequence[Tree]
    fills: Sequence[float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        class_sizes: Sequence[int],
        class_weights: Sequence[float],
        settings: Boosting,
        fill_values: Sequence[float],
    ) -> Self:
        """Train on all non-label columns, given the row counts and weights of classes 0 and 1."""
        features = rows.drop(LABEL).columns
        edges = _compute_bin_edges(
            rows, fill_values, class_sizes, class_weights, settings.seed
        )
        arrays_df = rows.select(
            LABEL, columns_to_double_array(features).alias("values")
        )
        packed_df = arrays_df.mapInArrow(
            partial(_pack_blocks, edges, fill_values), "label int, codes binary"
        )
        n_tasks = task_count(
            rows.sparkSession, sum(class_sizes), MIN_TASK_ROWS, MAX_TASK_ROWS
        )
        blocks = initial_blocks = _balance_blocks(packed_df, n_tasks).rdd.map(
            partial(_unpack_block, len(features))
        )
        previous_blocks, trees = blocks, []
        try:
            for tree_no in range(settings.n_trees):
                previous_blocks = blocks
                if tree_no % _TREES_PER_LINEAGE:
                    blocks = previous_blocks.map(partial(_update_margins, trees[-1:]))
                else:
                    blocks = initial_blocks.map(partial(_update_margins, trees[:]))
                blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                # The first tree fits labels encoded as -1 and 1, which equal half its residuals.
                learning_rate = settings.learning_rate if trees else 0.5
                trees.append(
                    _grow_tree(blocks, class_weights, settings.max_depth, learning_rate)
                )
                previous_blocks.unpersist()
        finally:
            previous_blocks.unpersist()
            blocks.unpersist()
        return cls(features, edges, trees, fill_values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        trees = [{row.node: row[1:] for row in tree} for tree in saved.trees]
        # Models saved without fill values read columns that have no missing values.
        return cls(
            saved.features,
            saved.edges,
            trees,
            saved.fills or [0.0] * len(saved.features),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        trees = [
            [(node, *fields) for node, fields in tree.items()] for tree in self.trees
        ]
        model_row = self.features, self.edges, trees, self.fills
        create_literal_table(spark, [model_row], _MODEL_SCHEMA).write.parquet(path)

    def probability(self) -> Column:
        """Return the probability of class 1 from the features of a batch or streaming DataFrame."""
        edges = self.edges
        trees = self.trees
        fill_values = self.fills

        @F.arrow_udf("double")
        def predict(arrays: pa.Array) -> pa.Array:
            margins = _predict_margins(
                trees, _encode_bin_pairs(arrays, edges, fill_values)
            )
            return pa.array((1 + np.tanh(margins)) / 2)

        return predict(columns_to_double_array(self.features))


def _compute_bin_edges(
    rows: DataFrame,
    fill_values: Sequence[float],
    class_sizes: Sequence[int],
    class_weights: Sequence[float],
    seed: int,
) -> list[list[float]]:
    fractions = np.minimum(EDGE_ROWS_PER_CLASS / np.array(class_sizes), 1.0)
    sample = rows.sampleBy(LABEL, dict(enumerate(fractions.tolist())), seed).toArrow()
    row_weights = (class_weights / fractions)[sample[LABEL].to_numpy().astype(int)]
    columns = map(
        _fill_missing, to_matrix(sample, rows.drop(LABEL).columns).T, fill_values
    )
    return [_weighted_quantile_edges(values, row_weights) for values in columns]


def _fill_missing(values: np.ndarray, fill_value: float) -> np.ndarray:
    return np.where(np.isfinite(values), values, fill_value)


def _weighted_quantile_edges(values: np.ndarray, weights: np.ndarray) -> list[float]:
    """Return the midpoints between distinct values that form bins of roughly equal weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < N_BINS:
        return midpoints.tolist()
    cum_weights = np.bincount(inverse, weights).cumsum()
    edge_no = np.arange(1, N_BINS)
    nearest = np.searchsorted(
        cum_weights[:-1] + cum_weights[1:],
        2 * cum_weights[-1] * edge_no / N_BINS,
        "right",
    )
    edge_indices = np.maximum.accumulate(nearest - edge_no) + edge_no
    return midpoints[edge_indices[edge_indices < len(midpoints)]].tolist()


def _encode_bin_pairs(
    arrays: pa.Array, edges: Sequence[Sequence[float]], fill_values: Sequence[float]
) -> np.ndarray:
    """Pack each feature pair's bin indices into one code, so one histogram update covers both."""
    codes = np.zeros((math.ceil(len(edges) / 2), len(arrays)), np.uint16)
    for feature, values in enumerate(
        map(_fill_missing, arrays_to_column_matrix(arrays, len(edges)), fill_values)
    ):
        is_above = np.less.outer(edges[feature], values).view(np.uint8)
        bins = is_above.sum(axis=0, dtype=np.uint8).astype(np.uint16)
        codes[feature // 2] |= bins << (_BIN_BITS * (feature % 2))
    return codes


def _pack_blocks(
    edges: Sequence[Sequence[float]],
    fill_values: Sequence[float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = _encode_bin_pairs(batch["values"], edges, fill_values)
        return pa.record_batch(
            [batch[LABEL], *codes], [LABEL, *map(str, range(len(codes)))]
        )

    for table in iter_chunks(map(encode_batch, batches), BLOCK_ROWS):
        labels, *codes = (column.to_numpy() for column in table.columns)
        for label in np.unique(labels):
            class_codes = np.compress(labels == label, codes, axis=1)
            yield from to_record_batches(
                label=np.int32([label]), codes=pa.array([class_codes.tobytes()])
            )


def _balance_blocks(packed_df: DataFrame, n_tasks: int) -> DataFrame:
    """Partition blocks round-robin, largest first, since every pass waits for its slowest task."""
    blocks = checkpoint(
        packed_df.withColumn("block_id", F.monotonically_increasing_id())
    )
    sizes = blocks.select(
        "block_id", (-F.length("codes")).alias("size"), F.lit(1).alias("one")
    )
    ranks = with_running_total(sizes, "one", ["size", "block_id"])
    assignments = ranks.select(
        "block_id", (F.col("running_total") % n_tasks).cast("int").alias("task")
    )
    return lookup(blocks, assignments, ["block_id"]).repartitionById(n_tasks, "task")


def _unpack_block(n_features: int, row: Row) -> Block:
    codes = np.frombuffer(row.codes, np.uint16).reshape(math.ceil(n_features / 2), -1)
    return row.label, codes, np.zeros(codes.shape[1])


def _update_margins(trees: Sequence[Tree], block: Block) -> Block:
    label, codes, margins = block
    return label, codes, margins + _predict_margins(trees, codes)


def _predict_margins(trees: Sequence[Tree], codes: np.ndarray) -> np.ndarray:
    split_features = {feature for tree in trees for _, feature, _ in tree.values()} - {
        _LEAF
    }
    bins = {feature: _decode_bins(codes, feature) for feature in split_features}
    margins = np.zeros(codes.shape[1])
    for tree in trees:
        leaf_values, leaf_no = _assign_leaves(tree, bins)
        margins += np.take(leaf_values, leaf_no)
    return margins


def _decode_bins(codes: np.ndarray, feature: int) -> np.ndarray:
    return (codes[feature // 2] >> _BIN_BITS * (feature % 2)).astype(np.uint8) & (
        N_BINS - 1
    )


def _assign_leaves(
    tree: Tree, bins: Mapping[int, np.ndarray], node: int = 1, leaf_offset: int = 0
) -> tuple[list[float], np.ndarray]:
    """Return a subtree's leaf values and each row's leaf index, numbered from `leaf_offset`.

    Selecting between the children's small integer indices avoids searching for each leaf's rows.
    """
    value, feature, last_bin = tree[node]
    if feature == _LEAF:
        return [value], np.array(leaf_offset, np.min_scalar_type(len(tree)))
    left_values, left = _assign_leaves(tree, bins, 2 * node, leaf_offset)
    right_values, right = _assign_leaves(
        tree, bins, 2 * node + 1, leaf_offset + len(left_values)
    )
    return left_values + right_values, left + (bins[feature] > last_bin).view(
        np.uint8
    ) * (right - left)


def _leaves(tree: Tree, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty leaf with a boolean mask of the rows that reach it."""
    stack = [(1, np.ones(codes.shape[1], bool))]
    while stack:
        node, node_mask = stack.pop()
        _, feature, last_bin = tree[node]
        if feature == _LEAF:
            yield node, node_mask
            continue
        shift = _BIN_BITS * (feature % 2)
        left_mask = node_mask & (
            (codes[feature // 2] & ((N_BINS - 1) << shift)) <= last_bin << shift
        )
        children = enumerate([left_mask, node_mask ^ left_mask], 2 * node)
        stack += [
            (child, child_mask) for child, child_mask in children if child_mask.any()
        ]


def _build_node_histograms(
    tree: Tree, nodes: Sequence[int], blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    """Yield row counts and residual sums, indexed by node, class, statistic, feature and bin."""
    # Workers run a full garbage collection after each task, which takes about as long as this
    # task. Freezing imported modules' objects once avoids rescanning them hundreds of times.
    if gc.get_freeze_count() < len(gc.get_objects()):
        gc.freeze()
    histograms = None
    for label, codes, margins in blocks:
        if histograms is None:
            histograms = np.zeros((len(nodes), 2, 2, 2 * len(codes), N_BINS))
        for node, node_mask in _leaves(tree, codes):
            if node in nodes:
                row_indices = np.flatnonzero(node_mask)
                node_data = (
                    (codes, margins)
                    if node == 1
                    else (codes.take(row_indices, axis=1), margins[row_indices])
                )
                histograms[nodes.index(node), label] += _build_histogram(
                    label, *node_data
                )
    if histograms is not None:
        yield histograms


def _build_histogram(label: int, codes: np.ndarray, margins: np.ndarray) -> np.ndarray:
    # Pack each row's count and residual into a complex number to accumulate both in one pass.
    row_stats = np.ones(len(margins), complex)
    row_stats.imag = 2 * (2 * label - 1 - np.tanh(margins))
    sums = np.zeros((len(codes), N_BINS**2), complex)
    for pair_sums, pair_codes in zip(sums, codes):
        np.add.at(pair_sums, pair_codes.astype(np.intp), row_stats)
    joint = np.reshape([sums.real, sums.imag], (2, -1, N_BINS, N_BINS))
    return np.stack([joint.sum(axis=2), joint.sum(axis=3)], axis=2).reshape(
        2, -1, N_BINS
    )


def _grow_tree(
    blocks: RDD, class_weights: Sequence[float], max_depth: int, learning_rate: float
) -> Tree:
    """Fit one tree to the residuals, making one pass over the blocks per level."""
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _REDUCE_FAN_IN)), 1
    )
    tree: Tree = {1: (0.0, _LEAF, 0)}

    def aggregate_histograms(nodes: list[int]) -> dict[int, np.ndarray]:
        partial_histograms = blocks.mapPartitions(
            partial(_build_node_histograms, tree, nodes)
        )
        return dict(zip(nodes, partial_histograms.treeReduce(add, reduce_depth)))

    def make_leaf(bin_stats: np.ndarray) -> tuple[float, int, int]:
        weight, residual_sum = np.dot(class_weights, bin_stats.sum(axis=-1))
        return float(learning_rate * residual_sum / weight), _LEAF, 0

    level_histograms = aggregate_histograms([1])
    tree[1] = make_leaf(level_histograms[1][:, :, 0])
    for depth in range(1, max_depth + 1):
        smaller_children = []
        for node, histogram in level_histograms.items():
            if split := _find_best_split(histogram, class_weights):
                feature, last_bin = split
                left, right = np.split(
                    histogram[:, :, feature], [last_bin + 1], axis=-1
                )
                tree[node] = tree[node][0], feature, last_bin
                tree[2 * node], tree[2 * node + 1] = make_leaf(left), make_leaf(right)
                smaller_children.append(
                    2 * node + int(right[:, 0].sum() < left[:, 0].sum())
                )
        if depth == max_depth or not smaller_children:
            break
        histograms = aggregate_histograms(smaller_children)
        level_histograms = histograms | {
            node ^ 1: level_histograms[node // 2] - hist
            for node, hist in histograms.items()
        }
    return tree


def _find_best_split(
    histogram: np.ndarray, class_weights: Sequence[float]
) -> tuple[int, int] | None:
    """Return the (feature, last left bin) that most reduces weighted variance, if any does."""
    cumulative = histogram.cumsum(axis=-1)
    (left_weight, left_total), (right_weight, right_total) = (
        class_weights[0] * side[0] + class_weights[1] * side[1]
        for side in (cumulative, cumulative[..., -1:] - cumulative)
    )
    weight_product = left_weight * right_weight
    scaled_diff = (left_total * right_weight - right_total * left_weight) / (
        left_weight + right_weight
    )
    gains = (
        scaled_diff * scaled_diff / np.where(weight_product > 0, weight_product, np.inf)
    )
    return (
        divmod(int(gains.argmax()), N_BINS)
        if gains.max() > np.finfo(float).eps
        else None
    )
