"""Comparison job: report density curves of the top columns, class balance and summary stats."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.layout import AMOUNT, REAL, SUMMARY_COLUMNS, SYNTHETIC, is_measure
from tabletwin.operators.balance import compare_classes, fraud_rate_gap
from tabletwin.operators.density import (
    HISTOGRAM,
    KDE,
    density_curves,
    histograms,
    choose_plot_types,
)
from tabletwin.operators.moments import summary_table, top_columns
from tabletwin.operators.pair import TablePair
from tabletwin.operators.profile import NUMERICAL
from tabletwin.session import run_concurrently
from tabletwin.sources.folders import checkpoint, check_overwritable
from tabletwin.sources.labelled import ColumnRoles, load_table
from tabletwin.sources.outputs import format_summary, write_reports
from tabletwin.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

MAX_PLOTTED_COLUMNS = 5


def visualize(
    spark: SparkSession,
    real_path: str,
    synthetic_path: str,
    output_path: str,
    roles: ColumnRoles = ColumnRoles(),
    top_n: int = MAX_PLOTTED_COLUMNS,
) -> DataFrame:
    """Write the comparison reports, overwriting existing output, and return all curves.

    The `outputs` report lists the paths written by this run.
    """
    real = load_table(spark, real_path, REAL, roles)
    synthetic = load_table(spark, synthetic_path, SYNTHETIC, roles, like=real)
    pair = TablePair(real.rows, synthetic.rows)
    labels = TablePair(
        *(table.rows.select(table.class_label) for table in (real, synthetic))
    )
    numeric_columns = [
        name for name, column_type in real.types.items() if column_type == NUMERICAL
    ]
    # Only payment tables have a time column and anonymised measures to prioritise.
    ranking_options = (
        {"pinned": [AMOUNT], "preferred_prefix": ""} if roles.target else {}
    )
    top_columns_df = top_columns(real.rows, numeric_columns, top_n, **ranking_options)
    summary_df = summary_table(
        pair, numeric_columns if roles.target else SUMMARY_COLUMNS
    )
    (curves_df, curve_paths), table_paths = run_concurrently(
        spark,
        lambda: _write_curves(pair, checkpoint(top_columns_df), output_path),
        lambda: write_reports(
            output_path,
            class_comparison=real.with_class_names(compare_classes(labels)),
            fraud_rate_gap=fraud_rate_gap(labels),
            summary_statistics=format_summary(summary_df),
        ),
    )
    path_rows = [(path,) for path in sorted([*curve_paths, *table_paths])]
    write_reports(
        output_path, outputs=create_literal_table(spark, path_rows, "path string")
    )
    return curves_df


def read_plotted_columns(spark: SparkSession, output_path: str) -> list[str]:
    """Read the column names selected by a previous `visualize` run, in rank order."""
    schema = "place int, column_name string, sample_variance double"
    top_columns_df = spark.read.csv(
        f"{output_path}/plotted_columns", schema, header=True
    )
    return [row.column_name for row in sorted(top_columns_df.collect())]


def _write_curves(
    pair: TablePair, top_columns_df: DataFrame, output_path: str
) -> tuple[DataFrame, list[str]]:
    columns = [row.column_name for row in sorted(top_columns_df.collect())]
    missing = {
        name: F.lit(None) for name in columns if name not in pair.synthetic.columns
    }
    curves_df = checkpoint(
        _compute_distribution_curves(
            TablePair(pair.real, pair.synthetic.withColumns(missing)), columns
        )
    )
    plotted = set(
        curves_df.filter(F.col("point_no") == 0).select("column_name", "side").collect()
    )
    for name, side in product(columns, (REAL, SYNTHETIC)):
        if (name, side) not in plotted:
            logger.warning(
                "Skipping the %s curve of %s: too few distinct values.", side, name
            )

    folder = f"{output_path}/curves"
    (
        curves_df.withColumn("column", F.lower("column_name"))
        .repartition("column")
        .sortWithinPartitions("column", "side", "point_no")
        .write.partitionBy("column")
        .csv(
            check_overwritable(curves_df.sparkSession, folder, ["column=*"]),
            "overwrite",
            header=True,
        )
    )
    paths = {f"{folder}/column={name.lower()}" for name, _ in plotted}
    return curves_df, [
        *paths,
        *write_reports(output_path, plotted_columns=top_columns_df),
    ]


def _compute_distribution_curves(pair: TablePair, columns: Sequence[str]) -> DataFrame:
    """Compute a histogram or KDE curve for each column, depending on its plot type."""
    plot_types = choose_plot_types(pair, list(filter(is_measure, columns))).collect()
    histogram_columns = [
        row.column_name for row in plot_types if row.plot_kind == HISTOGRAM
    ]
    kde_columns = [name for name in columns if name not in histogram_columns]
    curves_df = density_curves(pair, kde_columns).select(
        "column_name", "side", "point_no", F.lit(KDE).alias("plot_kind"), "x", "density"
    )
    if not histogram_columns:
        return curves_df
    bins_df = histograms(pair, histogram_columns)
    return curves_df.union(
        bins_df.select(
            "column_name", "side", "bin_no", F.lit(HISTOGRAM), "bin_centre", "density"
        )
    )
