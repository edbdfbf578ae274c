"""Evaluation job: score statistical quality and ML utility, and assign an overall status."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabletwin.experiments.utility import compare_real_vs_synthetic_training
from tabletwin.functions.ratings import RECOMMENDATIONS, joint_status
from tabletwin.layout import REAL, SYNTHETIC
from tabletwin.models.classifier import Boosting
from tabletwin.operators.metrics import (
    unpivot_confusion_matrix,
    build_classification_report,
    retention,
)
from tabletwin.operators.pair import TablePair
from tabletwin.operators.profile import type_table
from tabletwin.operators.quality import SHAPE, TREND, overall_scores, score_details
from tabletwin.operators.split import summarise_splits
from tabletwin.session import run_concurrently
from tabletwin.sources.labelled import ColumnRoles, load_tables
from tabletwin.sources.outputs import write_reports
from tabletwin.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

_METRICS_SCHEMA = (
    "n_real bigint, n_synthetic bigint, n_test bigint, quality_score double, shape_score double, "
    "trend_score double, synthetic_f1 double, real_f1 double, f1_retention double"
)


def evaluate(
    spark: SparkSession,
    real_path: str,
    synthetic_path: str,
    report_path: str,
    settings: Boosting = Boosting(),
    roles: ColumnRoles = ColumnRoles(),
) -> DataFrame:
    """Write the detailed reports, overwriting existing ones, and return a single-row assessment."""
    tables = load_tables(spark, real_path, synthetic_path, roles)
    pair = TablePair(*(table.rows for table in tables))
    types = tables[0].types
    payments = TablePair(*(table.as_payments(types) for table in tables))
    trials, quality, row_counts = run_concurrently(
        spark,
        lambda: _report_utility(payments, report_path, settings),
        lambda: _report_quality(pair, types, report_path),
        pair.row_counts().first,
    )
    synthetic_trial = trials[SYNTHETIC]
    real_trial = trials[REAL]
    metrics = (
        *(row_counts.n_real, row_counts.n_synthetic, real_trial.n_test),
        *(quality.overall_score, quality.shape_score, quality.trend_score),
        *(synthetic_trial.f1_score, real_trial.f1_score, synthetic_trial.f1_retention),
    )
    status_col = joint_status(F.col("quality_score"), F.col("f1_retention"))
    assessment_df = create_literal_table(spark, [metrics], _METRICS_SCHEMA).withColumn(
        "status", status_col
    )
    write_reports(report_path, assessment=assessment_df)
    status = assessment_df.first().status
    logger.info("The synthetic table is rated %s: %s.", status, RECOMMENDATIONS[status])
    return assessment_df


def read_assessment(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the assessment written by a previous `evaluate` run."""
    schema = f"{_METRICS_SCHEMA}, status string"
    return spark.read.csv(f"{report_path}/assessment", schema, header=True)


def _report_quality(pair: TablePair, types: Mapping[str, str], report_path: str) -> Row:
    details_df = score_details(pair, types)
    overall_df = overall_scores(details_df)
    sorted_df = details_df.coalesce(1).sortWithinPartitions(
        "score", "column_a", "column_b"
    )
    write_reports(
        report_path,
        column_types=type_table(pair.spark, types),
        quality=overall_df,
        column_shapes=sorted_df.filter(F.col("aspect") == SHAPE).drop(
            "aspect", "column_b"
        ),
        pair_trends=sorted_df.filter(F.col("aspect") == TREND).drop("aspect"),
    )
    return overall_df.first()


def _report_utility(
    pair: TablePair, report_path: str, settings: Boosting
) -> dict[str, Row]:
    trials_df = compare_real_vs_synthetic_training(pair, settings)
    write_reports(
        report_path,
        set_sizes=summarise_splits(pair),
        confusion_matrices=unpivot_confusion_matrix(trials_df, ["trained_on"]),
        class_metrics=build_classification_report(trials_df, ["trained_on"]),
        retention=retention(trials_df),
    )
    return {trial.trained_on: trial for trial in trials_df.collect()}
