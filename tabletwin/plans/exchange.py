"""CSV ingestion of raw payments and CSV export of synthetic payments."""

from pyspark.sql import DataFrame, SparkSession

from tabletwin.layout import RUN_ID
from tabletwin.sources import csv_lines
from tabletwin.sources.folders import resolve_output_folder
from tabletwin.sources.payments import write_payment_csv
from tabletwin.sources.tables import read_table


def csv_ingest(spark: SparkSession, data_dir: str, *, folder: str = "") -> DataFrame:
    """Parse raw CSV lines into typed payments and quarantine invalid lines with a reason."""
    folder = resolve_output_folder(spark, folder, "ingest")
    lines_df = read_table(spark, data_dir, "csv_lines")
    return csv_lines.ingest(lines_df, f"{folder}/payments", f"{folder}/quarantine")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file's shape, missing columns and rejected lines before training."""
    return csv_lines.audit_files(read_table(spark, data_dir, "csv_lines"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all of its values."""
    return csv_lines.infer_column_types(read_table(spark, data_dir, "csv_lines"))


def synthetic_csv_export(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Write the synthetic rows as CSV partitioned by run and read them back losslessly."""
    synthetic_df = read_table(spark, data_dir, "synth_txns")
    return write_payment_csv(
        synthetic_df, f"{resolve_output_folder(spark, folder, 'export')}/runs", [RUN_ID]
    )
