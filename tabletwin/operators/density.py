"""Histograms and kernel density estimates of real and synthetic data, each over its own range."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import lookup_string
from tabletwin.layout import REAL, SYNTHETIC, is_measure
from tabletwin.operators.moments import value_moments
from tabletwin.operators.pair import TablePair
from tabletwin.operators.profile import low_cardinality_counts
from tabletwin.operators.reshape import melt
from tabletwin.session import run_concurrently
from tabletwin.sources.folders import checkpoint
from tabletwin.sources.tables import create_literal_table

HISTOGRAM = "histogram"
KDE = "kde"

HISTOGRAM_BINS = 50
CURVE_POINTS = 200

# Curve padding beyond the data range and kernel truncation radius, both in bandwidths.
CURVE_MARGIN = 3
KERNEL_RADIUS = 10
CELLS_PER_BANDWIDTH = 16

# Curve ID, unique per side and column. Tables with one row per curve or per curve point have a
# fixed size and are safe to broadcast.
_CURVE_NO = "curve_no"


def choose_plot_types(pair: TablePair, columns: Sequence[str]) -> DataFrame:
    """Choose each column's plot type, reporting distinct counts for low-cardinality sides."""
    real_counts, synthetic_counts = run_concurrently(
        pair.spark,
        lambda: low_cardinality_counts(pair.real, columns),
        lambda: low_cardinality_counts(pair.synthetic, columns),
    )
    rows = []
    for name in columns:
        is_low_cardinality = name in real_counts and name in synthetic_counts
        plot_kind = HISTOGRAM if is_low_cardinality and is_measure(name) else KDE
        rows.append(
            (
                name,
                real_counts.get(name),
                synthetic_counts.get(name),
                is_low_cardinality,
                plot_kind,
            )
        )
    schema = (
        "column_name string, real_levels int, synthetic_levels int, "
        "low_cardinality boolean, plot_kind string"
    )
    return create_literal_table(pair.spark, rows, schema)


def histograms(
    pair: TablePair, columns: Sequence[str], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms normalized to unit area, including empty bins.

    A constant column is given a range of width 1.
    """
    values = _curve_values(pair, columns)
    lo, hi = F.col("lo"), F.col("hi")
    margin = F.when(F.col("min") == F.col("max"), 0.5).otherwise(0.0)
    ranges = checkpoint(
        value_moments(values, [_CURVE_NO]).select(
            _CURVE_NO,
            F.col("n_values").alias("n_total"),
            (F.col("min") - margin).alias("lo"),
            (F.col("max") + margin).alias("hi"),
        )
    )
    bin_no = F.floor(F.try_divide(F.col("value") - lo, hi - lo) * n_bins)
    counts = (
        values.join(F.broadcast(ranges), _CURVE_NO)
        .groupBy(
            _CURVE_NO, F.least(bin_no, F.lit(n_bins - 1)).cast("int").alias("bin_no")
        )
        .count()
    )
    bin_width = (hi - lo) / n_bins
    n_values = F.coalesce("count", F.lit(0))
    return (
        ranges.withColumn("bin_no", _explode_range(n_bins))
        .join(F.broadcast(counts), [_CURVE_NO, "bin_no"], "left")
        .select(
            *_curve_names(columns),
            "bin_no",
            (lo + (F.col("bin_no") + 0.5) * bin_width).alias("bin_centre"),
            n_values.alias("n_values"),
            F.try_divide(n_values, F.col("n_total") * bin_width).alias("density"),
        )
    )


def density_curves(
    pair: TablePair, columns: Sequence[str], n_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute Gaussian KDEs with Scott's bandwidth, for sides with at least two distinct values.

    Values are first aggregated into narrow bins. Each bin acts as one kernel with the mean and
    variance of its values and is evaluated only at grid points within the kernel radius. The error
    at every point stays within a fraction of a percent of the exact curve's peak.
    """
    values = _curve_values(pair, columns)
    bandwidth, start, step, point_no = map(
        F.col, ("bandwidth", "start", "step", "point_no")
    )
    grids = checkpoint(
        value_moments(values, [_CURVE_NO])
        .filter(F.col("min") < F.col("max"))
        .withColumn("bandwidth", F.col("std") * F.pow("n_values", -0.2))
        .filter((bandwidth > 0) & (bandwidth < math.inf))
        .withColumn("start", F.col("min") - CURVE_MARGIN * bandwidth)
        .withColumn(
            "step", (F.col("max") + CURVE_MARGIN * bandwidth - start) / (n_points - 1)
        )
        .select(_CURVE_NO, "n_values", bandwidth, start, step)
    )

    # From here on, positions are measured in bandwidths from the start of the curve.
    centre = F.col("centre")
    variance = F.col("variance")
    spacing = step / bandwidth
    bin_stats = (
        values.join(F.broadcast(grids), _CURVE_NO)
        .withColumn("position", (F.col("value") - start) / bandwidth)
        .groupBy(_CURVE_NO, F.floor(F.col("position") * CELLS_PER_BANDWIDTH))
        .agg(
            F.count("*").alias("n"),
            F.avg("position").alias("centre"),
            (1 + F.var_pop("position")).alias("variance"),
        )
    )
    first_point = F.greatest(
        F.floor((centre - KERNEL_RADIUS) / spacing), F.lit(0)
    ).cast("int")
    last_point = F.least(
        F.ceil((centre + KERNEL_RADIUS) / spacing), F.lit(n_points - 1)
    ).cast("int")
    offset = point_no * spacing - centre
    kernel = F.exp(-offset * offset / (2 * variance)) / F.sqrt(2 * math.pi * variance)
    kernel_sums = (
        bin_stats.join(F.broadcast(grids), _CURVE_NO)
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy(_CURVE_NO, "point_no")
        .agg(F.sum(F.col("n") * kernel).alias("height"))
    )
    return (
        grids.withColumn("point_no", _explode_range(n_points))
        .join(F.broadcast(kernel_sums), [_CURVE_NO, "point_no"], "left")
        .select(
            *_curve_names(columns),
            point_no,
            bandwidth,
            (start + point_no * step).alias("x"),
            (F.coalesce("height", F.lit(0.0)) / (F.col("n_values") * bandwidth)).alias(
                "density"
            ),
        )
    )


def _curve_values(pair: TablePair, columns: Sequence[str]) -> DataFrame:
    """Unpivot both tables into rows of _CURVE_NO and `value`, dropping missing values."""
    melted_df = melt(pair.stacked(columns), columns, ["is_real"]).filter(
        F.isnotnull("value")
    )
    return melted_df.selectExpr(f"2 * column_no + int(is_real) AS {_CURVE_NO}", "value")


def _curve_names(columns: Sequence[str]) -> list[Column]:
    return [
        lookup_string(columns, F.shiftright(_CURVE_NO, 1)).alias("column_name"),
        lookup_string([SYNTHETIC, REAL], F.col(_CURVE_NO) % 2).alias("side"),
    ]


def _explode_range(stop: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(stop - 1)))
