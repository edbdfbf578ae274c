"""Connected components of an edge list with 64-bit node IDs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.operators.joins import spread_join
from tabletwin.sources.folders import checkpoint_and_count

EDGE_SCHEMA = "node bigint, root bigint"


class UnionFind:
    """Disjoint sets over the nodes of one task, used to reduce its edges to one per node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = np.unique(nodes)
        self.roots = np.arange(len(self.nodes))

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        pairs = self.roots[np.searchsorted(self.nodes, [src, dst])]
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(self.roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
            pairs = self.roots[pairs]

    def stars(self) -> pa.Table:
        """Return an edge from each node to the smallest node in its set, excluding self-loops."""
        roots = self.nodes[self.roots]
        return pa.table({"node": self.nodes, "root": roots}).filter(self.nodes != roots)


def connected_components(
    edges_df: DataFrame, links_per_group: int = 250_000
) -> DataFrame:
    """Reduce edges from `node` to a smaller `root` to one per node, to its component's minimum.

    Alternates the large-star and small-star operations of Kiveris et al. (2014). Edges are grouped
    by their larger endpoint only, which avoids skew from the centre of a large star. Each iteration
    is checkpointed, and the loop ends when the graph is a star forest.
    """
    edges_df, n_edges = checkpoint_and_count(edges_df)
    while n_edges:
        group_id = F.pmod(
            F.xxhash64("node"), F.lit(math.ceil(n_edges / links_per_group))
        )
        groups = edges_df.withColumn("group", group_id).groupBy("group")
        edges_df, n_edges = checkpoint_and_count(
            groups.applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            break
        edges_df = _compress_paths(edges_df)
    return edges_df


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = edges["node"].to_numpy(), edges["root"].to_numpy()
    forest = UnionFind(np.concatenate(endpoints))
    forest.link(*endpoints)
    return forest.stars()


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest parent, if it has one."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined_df = spread_join(edges_df, min_parents_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, false, root, true) AS (node, is_root)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("n"), F.every("is_root").alias("is_root")
    )
    return degrees_df.filter("n > 1 AND NOT is_root").count() == 0
