"""Audit a replica of WARC archives against the primary copy using Merkle trees.

The leaves are records, and each parent node hashes its ordered children within a fixed offset
range. Both copies therefore have trees of the same shape even if one is missing records. An audit
compares the roots and descends only into subtrees that differ. Saved trees can replace the primary
copy, so later audits read only the replica, or check the primary against an earlier snapshot.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletwin.llm.warc import read_record_digests
from tabletwin.operators.joins import lookup
from tabletwin.session import run_concurrently
from tabletwin.sources.folders import checkpoint, is_complete
from tabletwin.sources.tables import create_literal_table

# Bytes covered by a node at each level above the leaves; the last level spans a whole archive.
RANGE_BYTES = (2**16, 2**24, 2**32, 2**62)


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per archive. Each level, leaves first, has archive, offset and node_hash."""

    levels: tuple[DataFrame, ...]
    range_bytes: tuple[int, ...]

    @classmethod
    def build(
        cls, records: DataFrame, range_bytes: Sequence[int] = RANGE_BYTES
    ) -> Self:
        """Build the trees from the output of `read_record_digests`."""
        leaf_hash = F.sha2(
            F.concat_ws(" ", F.lit("leaf"), "offset", "length", "sha256"), 256
        )
        levels = [checkpoint(records.withColumn("node_hash", leaf_hash))]
        child_hashes = F.sort_array(F.collect_list(F.struct("offset", "node_hash")))[
            "node_hash"
        ]
        node_hash = F.sha2(F.concat_ws(" ", F.lit("node"), child_hashes), 256)
        for width in range_bytes:
            parents = (
                levels[-1].groupBy("archive", _parent_offset(width)).agg(node_hash)
            )
            levels.append(checkpoint(parents.toDF("archive", "offset", "node_hash")))
        return cls(tuple(levels), tuple(range_bytes))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        if not is_complete(spark, f"{folder}/ranges"):
            raise FileNotFoundError(f"There are no completely saved trees at {folder}")
        range_bytes = spark.read.parquet(f"{folder}/ranges").first().range_bytes
        paths = (f"{folder}/level-{height}" for height in range(len(range_bytes) + 1))
        return cls(tuple(map(spark.read.parquet, paths)), tuple(range_bytes))

    def save(self, folder: str) -> None:
        """Write the trees as Parquet. Existing trees are never overwritten."""
        for height, level in enumerate(self.levels):
            level.write.parquet(f"{folder}/level-{height}")
        # Write the ranges last so they also serve as a completion marker.
        spark = self.roots.sparkSession
        ranges = [(list(self.range_bytes),)]
        create_literal_table(spark, ranges, "range_bytes array<bigint>").write.parquet(
            f"{folder}/ranges"
        )

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("archive", "node_hash")

    def audit(self, archive_folder: str) -> DataFrame:
        """Audit `archive_folder` as `audit_replica` does, using these trees as the primary copy."""
        records = read_record_digests(self.roots.sparkSession, archive_folder)
        return _summarize_findings(
            self.differing_records(self.build(records, self.range_bytes))
        )

    def differing_records(self, replica: Self) -> DataFrame:
        """Return records with no exact match at the same offset, with `is_primary` as the side."""
        if replica.range_bytes != self.range_bytes:
            raise ValueError("Only trees over the same ranges can be compared")
        unmatched = _find_unmatched_nodes(
            _union_primary_and_replica(self.levels[-1], replica.levels[-1])
        )
        for height, width in reversed(list(enumerate(self.range_bytes))):
            parents = unmatched.select("archive", F.col("offset").alias("parent"))
            children = _union_primary_and_replica(
                self.levels[height], replica.levels[height]
            )
            candidates = lookup(
                children.withColumn("parent", _parent_offset(width)),
                parents,
                parents.columns,
                "left_semi",
            )
            unmatched = _find_unmatched_nodes(candidates.drop("parent"))
        return unmatched


def audit_replica(
    spark: SparkSession, primary_folder: str, replica_folder: str
) -> DataFrame:
    """Report the differences between a replica and the primary copy.

    The result has archive, finding, record_id, n_records, and the offset and length in each copy.
    It is empty if the replica is intact or both folders are empty.

    A record is `altered`, `missing` from the replica or `extra` in it; a missing archive is reported
    record by record. Intact records that have `moved` by the same offset delta are grouped into one
    row with the first record's ID. Records are matched by ID, and in file order if the ID is
    duplicated or null.
    """
    primary, replica = run_concurrently(
        spark,
        lambda: MerkleForest.build(read_record_digests(spark, primary_folder)),
        lambda: MerkleForest.build(read_record_digests(spark, replica_folder)),
    )
    return _summarize_findings(primary.differing_records(replica))


def _parent_offset(width: int) -> Column:
    return F.col("offset") - F.col("offset") % width


def _union_primary_and_replica(primary: DataFrame, replica: DataFrame) -> DataFrame:
    tagged_primary = primary.withColumn("is_primary", F.lit(True))
    return tagged_primary.unionByName(replica.withColumn("is_primary", F.lit(False)))


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that have no identical node in the other copy."""
    grouped = nodes.groupBy(nodes.drop("is_primary").columns)
    side_counts = grouped.agg(
        F.max("is_primary").alias("is_primary"), F.count("*").alias("n_sides")
    )
    return side_counts.filter("n_sides = 1").drop("n_sides")


def _summarize_findings(records: DataFrame) -> DataFrame:
    id_window = Window.partitionBy("archive", "record_id", "is_primary").orderBy(
        "offset"
    )
    metadata = F.struct("offset", "length", "sha256")
    is_primary = F.col("is_primary")
    paired = (
        records.withColumn("occurrence", F.row_number().over(id_window))
        .groupBy("archive", "record_id", "occurrence")
        .agg(
            F.max(F.when(is_primary, metadata)).alias("primary"),
            F.max(F.when(~is_primary, metadata)).alias("replica"),
        )
    )
    primary = F.col("primary")
    replica = F.col("replica")
    is_moved = (primary["sha256"] == replica["sha256"]) & (
        primary["length"] == replica["length"]
    )
    finding = (
        F.when(replica.isNull(), "missing")
        .when(primary.isNull(), "extra")
        .when(is_moved, "moved")
        .otherwise("altered")
    )
    offset = F.coalesce(primary["offset"], replica["offset"])
    group_key = F.when(is_moved, replica["offset"] - primary["offset"]).otherwise(
        offset
    )
    extents = (
        agg_fn(f"{side}.{field}").alias(f"{side}_{field}")
        for side in ("primary", "replica")
        for field, agg_fn in (("offset", F.min), ("length", F.sum))
    )
    groups = paired.groupBy(
        "archive", finding.alias("finding"), group_key.alias("together")
    )
    return groups.agg(
        F.min_by("record_id", offset).alias("record_id"),
        F.count("*").alias("n_records"),
        *extents,
    ).drop("together")
