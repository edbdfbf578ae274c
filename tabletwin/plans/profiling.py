"""Data profiling queries: table shape, column types, class balance and summary statistics."""

from pyspark.sql import DataFrame, SparkSession

from tabletwin.functions.values import finite_columns, lookup_string
from tabletwin.jobs.train import PREVIEW_ROWS
from tabletwin.layout import FEATURES, LABEL, ROW_ID, RUN_ID, SUMMARY_COLUMNS
from tabletwin.operators import balance, moments, profile
from tabletwin.operators.pair import union_datasets
from tabletwin.operators.reshape import reindex_by_column
from tabletwin.operators.sketches import distinct_estimates
from tabletwin.plans.inputs import payments
from tabletwin.sources.folders import checkpoint, new_folder_path
from tabletwin.sources.outputs import format_summary, write_reports
from tabletwin.sources.tables import read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both payment tables: shape, missing values per column and unmatched columns."""
    return profile.profile_tables(payments(spark, data_dir))


def metadata_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the semantic type of each authorisation column. The label is always categorical."""
    return profile.describe_columns(
        read_table(spark, data_dir, "real_auths"), ids=["auth_id"]
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and percentage of each class in the real payments."""
    return balance.class_distribution(read_table(spark, data_dir, "real_txns"))


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legitimate-to-fraud ratio and fraud rate for the real table and each run."""
    pair = payments(spark, data_dir)
    return union_datasets(
        balance.class_imbalance(pair.real),
        balance.class_imbalance(pair.synthetic, [RUN_ID]),
    )


def synthetic_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each run as a preview of its output."""
    synthetic_df = read_table(spark, data_dir, "synth_txns")
    preview_df = profile.first_rows_per_group(
        synthetic_df, PREVIEW_ROWS, ROW_ID, [RUN_ID]
    )
    return preview_df.select(RUN_ID, "row_no", ROW_ID, *finite_columns(FEATURES), LABEL)


def class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class counts and percentages between the real and synthetic payments."""
    return balance.compare_classes(payments(spark, data_dir))


def fraud_rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute difference between the overall real and synthetic fraud rates."""
    return balance.fraud_rate_gap(payments(spark, data_dir))


def fraud_rate_gap_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute difference between the real and synthetic fraud rates per issuer."""
    return balance.fraud_rate_gap(payments(spark, data_dir).by("issuer_id"))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev, min and max of amount, time and class in both tables.

    Also writes the result as a CSV report.
    """
    summary_df = checkpoint(
        moments.summary_table(payments(spark, data_dir), SUMMARY_COLUMNS)
    )
    write_reports(
        new_folder_path(spark, "summary"), summary_statistics=format_summary(summary_df)
    )
    return summary_df


def class_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean and stddev per class to check fraud patterns are preserved."""
    return moments.mean_shifts(payments(spark, data_dir).by(LABEL), FEATURES)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature cardinality for the real table and each run to detect mode collapse."""
    pair = payments(spark, data_dir)
    real_counts_df = reindex_by_column(
        distinct_estimates(pair.real, FEATURES), FEATURES
    ).fillna(0)
    run_counts_df = distinct_estimates(pair.synthetic, FEATURES, [RUN_ID])
    run_counts_df = run_counts_df.withColumn(
        "column_name", lookup_string(FEATURES, "column_no")
    )
    return union_datasets(real_counts_df.drop("column_no"), run_counts_df)


def important_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five columns to plot: amount, time and the highest-variance anonymised features."""
    return moments.top_columns(read_table(spark, data_dir, "real_txns"), FEATURES)


def synthetic_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, out-of-range values and real range coverage per run and feature."""
    return moments.check_ranges(payments(spark, data_dir).by(RUN_ID), FEATURES)
