"""Split a table into homogeneous strata that are large enough not to disclose individual rows.

Input rows have a `categories` struct whose first field is the class, and the class hash as FAMILY.
Intermediate results stay distributed, so the number of classes and combinations is unbounded.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import double_array_literal
from tabletwin.models.copula import FAMILY, STRATUM
from tabletwin.operators.joins import lookup
from tabletwin.operators.summaries import KNOT_LEVELS
from tabletwin.sources.folders import checkpoint

MIN_STRATUM_ROWS = 20

# Candidate quantile levels for amount band edges: evenly spaced in the middle, finer in the tails.
_TAIL_LEVELS = (1 / 4096, 1 / 1024, 1 / 256, 1 / 64)
BAND_LEVELS = sorted(
    [*_TAIL_LEVELS, *np.arange(1, 12) / 12, *(1 - tail for tail in _TAIL_LEVELS)]
)


def compute_band_edges(df: DataFrame, amount_col: str) -> DataFrame:
    """Return the upper `edges` of each FAMILY's amount bands, and the band for null amounts."""

    @F.arrow_udf("array<double>")
    def compute_edges(quantiles: pa.Array, n_values: pa.Array) -> pa.Array:
        edges = map(_edges_from_quantiles, quantiles.to_pylist(), n_values.to_pylist())
        return pa.array(list(edges), pa.list_(pa.float64()))

    class_stats = df.groupBy(FAMILY).agg(
        F.count_if(F.isnull(amount_col)).alias("n_missing"),
        F.count(amount_col).alias("n_values"),
        F.percentile_approx(amount_col, double_array_literal(KNOT_LEVELS)).alias(
            "quantiles"
        ),
    )
    middle_band = F.shiftright(F.size("edges"), 1)
    missing_band = F.when(F.col("n_missing") >= MIN_STRATUM_ROWS, -1).otherwise(
        middle_band
    )
    class_edges = class_stats.withColumn(
        "edges", compute_edges("quantiles", "n_values")
    )
    return class_edges.select(FAMILY, "edges", missing_band.alias("missing_band"))


def with_bands(df: DataFrame, amount_col: str, edges: DataFrame) -> DataFrame:
    """Add a STRATUM per class and band. A class missing from `edges` gets a single band."""
    n_below = F.size(F.filter("edges", lambda edge: edge < F.col(amount_col)))
    band = F.when(F.isnull(amount_col), F.col("missing_band")).otherwise(n_below)
    joined = lookup(df, edges, [FAMILY], "left")
    return joined.select(*df.columns, F.xxhash64(FAMILY, band).alias(STRATUM))


def stratify_by_categories(
    encoded: DataFrame, numeric_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a refined STRATUM, and the row count `n` per stratum and `categories`.

    Strata are split by each categorical column in descending order of its effect on the numeric
    columns, as long as the splits have at least MIN_STRATUM_ROWS rows. A rare combination thus
    shares a stratum with those that match it on the most informative columns.
    """
    paths = [F.col(STRATUM)]
    for category in _rank_categories_by_effect(encoded, numeric_cols):
        paths.append(F.xxhash64(paths[-1], category))
    cell_key = paths[-1].alias("cell")
    cells = checkpoint(
        encoded.groupBy(FAMILY, STRATUM, "categories").agg(F.count("*").alias("n"))
    )

    def drop_rare_paths(df: DataFrame) -> DataFrame:
        path_counts = df.groupBy("path").agg(F.sum("n").alias("n"))
        frequent_paths = path_counts.filter(F.col("n") >= MIN_STRATUM_ROWS).select(
            "path"
        )
        return lookup(df, frequent_paths, ["path"], "left_semi")

    cell_paths = cells.select(
        cell_key, "n", F.posexplode(F.array(*paths)).alias("depth", "path")
    )
    deepest_path = F.max_by("path", "depth").alias("path")
    candidates = checkpoint(
        drop_rare_paths(cell_paths).groupBy("cell", "n").agg(deepest_path)
    )
    # A path may be left with too few rows after frequent branches split off; they keep their band.
    assignments = checkpoint(drop_rare_paths(candidates).select("cell", "path"))
    n_assignments = assignments.count()

    def refine_strata(df: DataFrame) -> DataFrame:
        joined = lookup(
            df.select("*", cell_key), assignments, ["cell"], "left", n_assignments
        )
        return joined.withColumn(STRATUM, F.coalesce("path", STRATUM)).select(
            df.columns
        )

    return refine_strata(encoded), refine_strata(cells)


def _rank_categories_by_effect(
    df: DataFrame, numeric_cols: Sequence[str]
) -> list[Column]:
    """Rank non-label categorical columns by how well they separate high and low numeric values."""
    fields = df.schema["categories"].dataType.names[1:]
    categories = [F.col("categories")[field] for field in fields]
    value_hashes = F.posexplode(F.array(*map(F.xxhash64, categories))).alias(
        "place", "value"
    )
    medians = df.agg(
        *(F.percentile_approx(name, 0.5, 100) for name in numeric_cols)
    ).first()
    signs = [
        F.signum(F.col(name) - (median or 0.0))
        for name, median in zip(numeric_cols, medians)
    ]
    total, n = F.col("total"), F.col("n")
    between_group_ss = F.sum(total * total / n) - F.sum(total) ** 2 / F.sum(n)
    effects = dict(
        df.select("*", value_hashes)
        .select(
            "place", "value", F.posexplode(F.array(*signs)).alias("number_no", "side")
        )
        .dropna()
        .groupBy("place", "number_no", "value")
        .agg(F.sum("side").alias("total"), F.count("*").alias("n"))
        .groupBy("place", "number_no")
        .agg((between_group_ss / F.count("*")).alias("effect"))
        .groupBy("place")
        .sum("effect")
        .collect()
    )
    ranked_indices = sorted(
        range(len(categories)), key=lambda idx: -effects.get(idx, 0)
    )
    return [categories[idx] for idx in ranked_indices]


def _edges_from_quantiles(quantiles: list[float] | None, n_values: int) -> list[float]:
    """Return the inclusive upper edges of bands with at least MIN_STRATUM_ROWS rows.

    An amount frequent enough to span two BAND_LEVELS gets its own band.
    """
    if not n_values:
        return []
    band_quantiles = np.take(quantiles, np.searchsorted(KNOT_LEVELS, BAND_LEVELS))
    amounts, level_counts = np.unique(band_quantiles, return_counts=True)
    candidates = np.union1d(amounts, np.nextafter(amounts[level_counts > 1], -np.inf))
    cdf = np.append(0, KNOT_LEVELS)[
        np.searchsorted(quantiles, candidates, side="right")
    ]
    edges, n_below = [], 0
    for edge, n_cumulative in zip(candidates, np.ceil(cdf * n_values)):
        if min(n_cumulative - n_below, n_values - n_cumulative) >= MIN_STRATUM_ROWS:
            edges.append(float(edge))
            n_below = n_cumulative
    return edges
