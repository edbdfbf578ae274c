"""Streaming jobs that each process all available data in a source table and then stop.

Pass the `folder` of a previous call to resume from its checkpoint and read only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from tabletwin.layout import FEATURES, LABEL
from tabletwin.models.classifier import Boosting
from tabletwin.operators.joins import lookup
from tabletwin.sources.folders import resolve_output_folder
from tabletwin.sources.tables import read_table, stream_table
from tabletwin.streaming import monitors, refresh, serving
from tabletwin.streaming.ingest import csv_line_ingest

ROWS_PER_CLASS = 5000


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Ingest CSV lines as typed payments exactly once, regardless of arrival order."""
    folder = resolve_output_folder(spark, folder, "stream-ingest")
    return csv_line_ingest(
        stream_table(spark, data_dir, "csv_lines"), folder
    ).catch_up()


def stream_class_balance(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Track class counts and fraud rate per hour of event time, including late data."""
    folder = resolve_output_folder(spark, folder, "stream-balance")
    real_stream = stream_table(spark, data_dir, "real_txns")
    return monitors.hourly_class_balance(real_stream, folder).catch_up()


def stream_summary_statistics(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Incrementally update each run's summary statistics alongside those of the real data."""
    folder = resolve_output_folder(spark, folder, "stream-summary")
    synthetic_stream = stream_table(spark, data_dir, "synth_txns")
    real_df = read_table(spark, data_dir, "real_txns")
    return monitors.run_summaries(synthetic_stream, real_df, folder).catch_up()


def stream_model_metrics(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Incrementally update each classifier's confusion counts and F1 from the score log."""
    folder = resolve_output_folder(spark, folder, "stream-metrics")
    score_stream = stream_table(spark, data_dir, "holdout_scores")
    return (
        monitors.classifier_metrics(score_stream, folder)
        .catch_up()
        .drop("trained_on_digest")
    )


def stream_shape_drift(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Monitor daily distribution drift between incoming payments and the synthetic table."""
    folder = resolve_output_folder(spark, folder, "stream-drift")
    real_stream = stream_table(spark, data_dir, "real_txns")
    synthetic_df = read_table(spark, data_dir, "synth_txns")
    return monitors.daily_shape_drift(real_stream, synthetic_df, folder).catch_up()


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "",
    settings: Boosting = Boosting()
) -> DataFrame:
    """Score incoming payments with a classifier trained only on synthetic data."""
    folder = resolve_output_folder(spark, folder, "stream-scoring")
    real_stream = stream_table(spark, data_dir, "real_txns")
    synthetic_df = read_table(spark, data_dir, "synth_txns")
    return serving.fraud_scoring(real_stream, synthetic_df, folder, settings).catch_up()


def stream_sample_requests(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Process each request for synthetic rows exactly once and return a receipt per request."""
    folder = resolve_output_folder(spark, folder, "stream-orders")
    request_stream = stream_table(spark, data_dir, "sample_requests")
    real_df = read_table(spark, data_dir, "real_txns")
    return (
        serving.order_service(request_stream, real_df, folder).catch_up().drop("reason")
    )


def stream_generator_refresh(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Incrementally train and save a generator on incoming payments, then sample each class."""
    folder = resolve_output_folder(spark, folder, "stream-refresh")
    real_stream = stream_table(spark, data_dir, "real_txns")
    counts_df = refresh.generator_refresh(real_stream, folder).catch_up()
    samples_df = refresh.load_latest_generator(spark, folder).sample_each_class(
        ROWS_PER_CLASS
    )
    return lookup(samples_df, counts_df, [LABEL]).select(
        LABEL, "sample_no", "n_learned", *FEATURES
    )
