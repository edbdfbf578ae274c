"""Nearest-neighbour search between two tables without a cross join.

Each distinct target row is indexed in one cell of a `Space`, and each query row probes a few cells.
Spark co-locates each cell's targets and queries, then keeps the best match per query. Cells in the
same region share a partition, so a query is shuffled once per region rather than once per cell.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabletwin.functions.batches import (
    to_record_batches,
    iter_chunks,
    take_key_columns,
    pack_rows,
    to_matrix,
    unpack_rows,
)
from tabletwin.functions.space import ADAPTIVE_DEPTH, Space
from tabletwin.functions.values import all_finite
from tabletwin.layout import SEED
from tabletwin.operators.joins import lookup, sparse_lookup
from tabletwin.operators.reshape import extend_schema, task_count
from tabletwin.sources.folders import checkpoint, checkpoint_and_count
from tabletwin.sources.tables import create_literal_table

CELL_ROWS = 1024
SAMPLE_ROWS_PER_CELL = 32

# Skewed cells are split into tiles to cap the targets and queries that a task holds per cell.
TILE_TARGETS = 4096
TILE_QUERIES = 16_384

# Cells probed per query in the first round; only unresolved queries continue to later rounds.
FIRST_VISITS = 4
EXPANSION_FACTOR = 4

# Beyond the exact radius, a query stops once no unprobed cell can be SLACK_FACTOR times closer, or
# once the farther half of its cells fails to cut the nearer half's distance by a MIN_GAIN fraction.
SLACK_FACTOR = 1.25
MIN_GAIN = 0.1

_TILE_KEY = ("cell", "query_tile", "target_tile")
_NEAREST_SCHEMA = "id bigint, target_id bigint, distance double"


class NeighbourSearch:
    """Nearest-neighbour and radius search over the complete rows of a target table.

    Columns are divided by their `std` in `moments`; columns that are constant there are ignored.
    Input tables must contain `columns` and a unique integer `id`. Incomplete rows are excluded.
    Pass the number of complete targets as `n_targets`, if known, to avoid an extra counting pass.
    """

    def __init__(
        self,
        targets: DataFrame,
        columns: Sequence[str],
        moments: Mapping[str, Row],
        n_targets: int | None = None,
    ):
        self._spark = targets.sparkSession
        self._columns = list(columns)
        if n_targets is None:
            n_targets = targets.filter(all_finite(columns)).count()
        self._n_targets = n_targets
        if self._n_targets:
            self._space = self._fit_space(targets, moments)
            # Deduplicate the targets so that repeated rows cannot skew a cell.
            deduped_df = (
                self._points(targets)
                .groupBy("cell", "point")
                .agg(F.min("id").alias("id"))
            )
            self._stored = checkpoint(deduped_df)

    def within(self, queries: DataFrame, radius: float) -> DataFrame:
        """Return the `id` of every query with a target at most `radius` away (exact search)."""
        is_close = F.col("distance") <= radius
        is_pending = ~is_close & (F.col("unvisited") <= radius)
        return self._widen(queries, radius, is_pending).filter(is_close).select("id")

    def nearest(self, queries: DataFrame, exact_radius: float) -> DataFrame:
        """Return the approximate nearest `target_id` and its exact `distance` for each query `id`.

        The match is exact whenever a target lies within `exact_radius`. Beyond that, each query
        probes more cells for as long as the distance improves significantly.
        """
        distance = F.col("distance")
        unvisited = F.col("unvisited")
        may_miss_exact = (distance > 0) & (
            unvisited <= F.least(distance, F.lit(exact_radius))
        )
        is_improving = distance < (1 - MIN_GAIN) * F.col("early_distance")
        may_improve = is_improving & (SLACK_FACTOR * unvisited < distance)
        return self._widen(
            queries, math.inf, F.isnull("target_id") | may_miss_exact | may_improve
        )

    def _widen(
        self, queries: DataFrame, radius: float, is_pending: Column
    ) -> DataFrame:
        """Iteratively probe more cells for pending queries, keeping their best matches so far."""
        if not self._n_targets:
            return create_literal_table(self._spark, [], _NEAREST_SCHEMA)
        is_pending &= F.col("unvisited") < math.inf
        initial_state = {
            "radius": F.lit(radius),
            "visited": F.array().cast("array<bigint>"),
        }
        points = self._points(queries).withColumns(initial_state)
        n_cells, resolved, previous = FIRST_VISITS, [], []
        routes, n_pending = checkpoint_and_count(self._routes(points, n_cells))
        while True:
            candidates = self._search(
                routes, n_pending * n_cells, is_first=not resolved
            )
            matches = checkpoint(
                _nearest_per_query(reduce(DataFrame.unionByName, previous, candidates))
            )
            if not (n_pending := matches.filter(is_pending).count()):
                return reduce(DataFrame.union, resolved, matches).select(
                    "id", "target_id", "distance"
                )
            resolved.append(matches.filter(~is_pending))
            previous = [
                matches.filter(is_pending).withColumn(
                    "early_distance", F.col("distance")
                )
            ]
            radii = previous[0].select(
                "id", F.least("distance", F.lit(radius)).alias("radius")
            )
            points = sparse_lookup(
                routes.select("id", "point", "visited"), radii, ["id"], n_pending
            )
            n_cells *= EXPANSION_FACTOR
            routes = checkpoint(self._routes(points, n_cells))

    def _fit_space(self, targets: DataFrame, moments: Mapping[str, Row]) -> Space:
        """Fit a `Space` with about CELL_ROWS targets per cell, using a bounded sample."""
        columns = self._columns
        depth = min(
            max(math.ceil(math.log2(self._n_targets / CELL_ROWS)), 1), len(columns)
        )
        sample_size = SAMPLE_ROWS_PER_CELL << min(depth, ADAPTIVE_DEPTH)
        sample_df = targets.select(*columns).sample(
            min(1.0, sample_size / self._n_targets), SEED
        )
        non_constant = [
            name for name, row in moments.items() if row.min < row.max and row.std > 0
        ]
        scale = np.array(
            [1 / moments[name].std if name in non_constant else 0.0 for name in columns]
        )
        points = to_matrix(sample_df.filter(all_finite(columns)).toArrow(), columns)
        return Space.fit(points, scale, depth)

    def _points(self, df: DataFrame) -> DataFrame:
        """Return the `id`, packed `point` and `cell` of each complete row."""
        space, columns = self._space, self._columns

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = to_matrix(batch, columns)
                is_complete = ~np.isnan(matrix).any(axis=1)
                points = np.where(space.scale > 0, matrix[is_complete], 0.0)
                ids = batch["id"].filter(is_complete)
                yield from to_record_batches(
                    id=ids, point=pack_rows(points), cell=space.cell_of(points)
                )

        input_df = df.select(F.col("id").cast("bigint"), *columns)
        return input_df.mapInArrow(assign_cells, "id bigint, point binary, cell bigint")

    def _search(self, routes: DataFrame, n_probes: int, is_first: bool) -> DataFrame:
        """Find each query's nearest target per probed cell; empty cells give infinite distance."""
        space, n_dims = self._space, len(self._columns)

        def search_tile(tile: pa.Table) -> pa.Table:
            query_rows = tile.filter(tile["is_early"].is_valid())
            target_rows = tile.filter(tile["is_early"].is_null())
            distance = np.full(query_rows.num_rows, np.inf)
            target_id = pa.nulls(len(distance), pa.int64())
            targets = target_rows.sort_by("id")
            if targets.num_rows:
                nearest_idx, distance = space.closest(
                    unpack_rows(query_rows["point"], n_dims),
                    unpack_rows(targets["point"], n_dims),
                )
                target_id = targets["id"].take(nearest_idx)
            return pa.table(
                {
                    "id": query_rows["id"],
                    "target_id": target_id,
                    "distance": distance,
                    "early_distance": np.where(
                        query_rows["is_early"], distance, np.inf
                    ),
                    "unvisited": query_rows["unvisited"],
                }
            )

        probes = routes.select(
            "*", F.posexplode("cells").alias("visit_no", "cell")
        ).selectExpr(
            "id", "point", "unvisited", "cell", "visit_no < n_early AS is_early"
        )
        index_df = self._stored
        if not is_first:
            index_df = lookup(index_df, probes.select("cell").distinct(), ["cell"])
        n_tasks = task_count(self._spark, self._n_targets + n_probes, CELL_ROWS)
        tiles = _partition_by_region(*_assign_tiles(probes, index_df), n_tasks).groupBy(
            "region", *_TILE_KEY
        )
        schema = f"{_NEAREST_SCHEMA}, early_distance double, unvisited double"
        return tiles.applyInArrow(search_tile, schema)

    def _routes(self, queries: DataFrame, n_cells: int) -> DataFrame:
        """Select the unprobed `cells` among each query's nearest `n_cells`.

        `unvisited` is a lower bound on the distance to the remaining cells. A query with no new
        cell within its `radius` falls back to its nearest cell, so it still produces a result.
        """
        space, n_dims = self._space, len(self._columns)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in iter_chunks(batches):
                for batch in table.to_batches(max(TILE_QUERIES // n_cells, 1)):
                    points = unpack_rows(batch["point"], n_dims)
                    radius = batch["radius"].to_numpy()
                    row_indices, cells, unvisited = space.cells_near(
                        points, radius, n_cells
                    )
                    offsets = np.searchsorted(
                        row_indices, np.arange(len(points) + 1)
                    ).astype(np.int32)
                    yield from to_record_batches(
                        id=batch["id"],
                        point=batch["point"],
                        visited=batch["visited"],
                        unvisited=unvisited,
                        cells=pa.ListArray.from_arrays(offsets, cells),
                    )

        passthrough_columns = ["id", "point", "visited"]
        schema = extend_schema(
            queries, passthrough_columns, "unvisited double, cells array<bigint>"
        )
        # A wider search may reorder the cells, so the visited ones do not necessarily come first.
        new_cells = F.array_except("cells", "visited")
        return queries.mapInArrow(route_queries, schema).withColumns(
            {
                "cells": F.when(F.size(new_cells) > 0, new_cells).otherwise(
                    F.slice("cells", 1, 1)
                ),
                "n_early": F.size(
                    F.array_except(F.slice("cells", 1, n_cells // 2), "visited")
                ),
                "visited": F.array_union("visited", "cells"),
            }
        )


def _assign_tiles(
    probes: DataFrame, index_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add _TILE_KEY to both sides, salting skewed cells to cover every query/target tile pair."""
    skewed_cells, n_skewed = checkpoint_and_count(
        probes.select("cell", F.lit(True).alias("is_query"))
        .unionByName(index_df.select("cell", F.lit(False).alias("is_query")))
        .groupBy("cell")
        .agg(
            F.ceil(F.count_if("is_query") / TILE_QUERIES).alias("n_query_tile"),
            F.ceil(F.count_if(~F.col("is_query")) / TILE_TARGETS).alias(
                "n_target_tile"
            ),
        )
        .filter(F.greatest("n_query_tile", "n_target_tile") > 1)
    )

    def add_salt(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        n_salts, n_replicas = (
            F.greatest(f"n_{tile}", F.lit(1)) for tile in (salt_column, replica_column)
        )
        return lookup(df, skewed_cells, ["cell"], "left", n_skewed).select(
            *df.columns,
            F.pmod(F.xxhash64("id"), n_salts).alias(salt_column),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_column),
        )

    return add_salt(probes, "query_tile", "target_tile"), add_salt(
        index_df, "target_tile", "query_tile"
    )


def _partition_by_region(
    probes: DataFrame, index_df: DataFrame, n_tasks: int
) -> DataFrame:
    """Union the tiled probes and targets, partitioned by `region`; targets have a null `is_early`.

    A region contains the cells on the same sides of the first splits, so a query's cells often
    share a region. The additional tiles of a skewed cell are hashed across all regions.
    """
    n_regions = 1 << (n_tasks - 1).bit_length()
    salt = F.expr(
        "if(query_tile + target_tile > 0, hash(cell, query_tile, target_tile), 0)"
    )
    region = F.pmod(F.col("cell") + salt, F.lit(n_regions)).cast("int").alias("region")
    tile = F.struct(*_TILE_KEY, "is_early")

    def combine_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = np.array([batch[name].to_numpy() for name in ("region", "id")])
            order = np.lexsort(keys)
            starts = np.flatnonzero(
                np.append(True, np.diff(keys[:, order]).any(axis=0))
            )
            offsets = np.append(starts, len(order)).astype(np.int32)
            yield from to_record_batches(
                **take_key_columns(
                    batch, ["region", "id", "point", "unvisited"], order[starts]
                ),
                tiles=pa.ListArray.from_arrays(
                    offsets, batch["tiles"].flatten().take(order)
                ),
            )

    projection = region, "id", "point", "unvisited", F.array(tile).alias("tiles")
    queries = probes.select(*projection)
    targets = index_df.withColumns({"unvisited": F.lit(None), "is_early": F.lit(None)})
    schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
    combined_df = queries.mapInArrow(combine_probes, schema).union(
        targets.select(*projection)
    )
    return (
        combined_df.repartitionById(n_regions, "region")
        .select("*", F.inline("tiles"))
        .drop("tiles")
    )


def _nearest_per_query(candidates: DataFrame) -> DataFrame:
    sort_key = F.when(F.isnotnull("target_id"), F.struct("distance", "target_id"))
    return candidates.groupBy("id").agg(
        F.min(sort_key)["target_id"].alias("target_id"),
        F.min("distance").alias("distance"),
        F.min("early_distance").alias("early_distance"),
        F.max("unvisited").alias("unvisited"),
    )
