"""Writers for result tables and small CSV reports."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabletwin.functions.values import quoted
from tabletwin.session import run_concurrently
from tabletwin.sources.folders import (
    exists,
    locate,
    new_folder_path,
    check_overwritable,
)
from tabletwin.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 40

# Header of the summary CSV.
SUMMARY_HEADER = {
    "column_name": "Column",
    "real_mean": "Real Mean",
    "real_std": "Real Std",
    "real_min": "Real Min",
    "real_max": "Real Max",
    "synth_mean": "Synth Mean",
    "synth_std": "Synth Std",
    "synth_min": "Synth Min",
    "synth_max": "Synth Max",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    df.write.parquet(check_overwritable(df.sparkSession, path), mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_table(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise an intermediate table as Parquet in a new staging folder and read it back.

    The folder may contain real data, so it is deleted when the application exits.
    """
    path = new_folder_path(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    file_system, hadoop_path = locate(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def stage_partitioned(df: DataFrame, key: str) -> DataFrame:
    """Stage the table partitioned by `key`, so that filters on it use partition pruning."""
    return stage_table(df, f"by-{key}", [key])


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the schema's columns from Parquet; return an empty DataFrame if `path` is missing."""
    empty_df = create_literal_table(spark, [], schema)
    if not exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(empty_df.columns)


def write_reports(folder: str, **reports: DataFrame) -> list[str]:
    """Write each report to `folder/<name>` as a single CSV file with a header, and log it.

    Reports are small: one row per class, column, column pair or plotted point. Returns the paths.
    """
    paths = [f"{folder}/{name}" for name in reports]
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark, *(partial(_write_report, *args) for args in zip(reports.values(), paths))
    )
    return paths


def format_summary(summary: DataFrame) -> DataFrame:
    """Format summary statistics to four decimals and rename the columns using SUMMARY_HEADER."""
    name_col, *stat_cols = SUMMARY_HEADER
    formatted = [
        F.when(F.isnotnull(stat), F.format_string("%.4f", stat)) for stat in stat_cols
    ]
    return summary.select(name_col, *formatted).toDF(*SUMMARY_HEADER.values())


def _write_report(report: DataFrame, path: str) -> None:
    report.coalesce(1).write.csv(
        check_overwritable(report.sparkSession, path), "overwrite", header=True
    )
    if logger.isEnabledFor(logging.INFO):
        written = report.sparkSession.read.csv(path, report.schema, header=True)
        logger.info(
            "%s\n%s",
            path,
            written.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False),
        )
