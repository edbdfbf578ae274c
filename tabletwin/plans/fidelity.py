"""Fidelity metrics comparing synthetic and real tables. Scores range from 0 (worst) to 1 (best)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletwin.functions.ratings import quality_tier
from tabletwin.layout import AMOUNT, FEATURES, LABEL, RUN_ID
from tabletwin.operators import frequencies, quality
from tabletwin.operators.correlation import correlation_scores
from tabletwin.operators.profile import categorical_columns, numeric_columns
from tabletwin.operators.shapes import ks_scores
from tabletwin.plans.inputs import AUTHORISATION_TYPES, read_authorisations, payments
from tabletwin.sources.tables import read_table

QUICK_SCORE_TOLERANCE = 0.0049

_NUMERIC = numeric_columns(AUTHORISATION_TYPES)
_CATEGORICAL = categorical_columns(AUTHORISATION_TYPES)


def column_shapes_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature as 1 minus the exact two-sample Kolmogorov-Smirnov statistic."""
    return ks_scores(payments(spark, data_dir), FEATURES)


def column_shapes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shape scores per run and feature to within 0.005 to find poorly fitted features."""
    return ks_scores(
        payments(spark, data_dir).by(RUN_ID), FEATURES, QUICK_SCORE_TOLERANCE
    )


def amount_shape_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact amount shape score per issuer to find misrepresented portfolios."""
    return ks_scores(payments(spark, data_dir).by("issuer_id"), [AMOUNT]).drop(
        "column_name"
    )


def column_shapes_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each categorical authorisation column as 1 minus the total variation distance."""
    return frequencies.category_scores(
        read_authorisations(spark, data_dir), _CATEGORICAL
    )


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that appear only in the real or only in the synthetic authorisations."""
    return frequencies.find_unmatched_categories(
        read_authorisations(spark, data_dir), _CATEGORICAL
    )


def pair_trends_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity of real and synthetic Pearson correlations for each feature pair."""
    return correlation_scores(payments(spark, data_dir), FEATURES)


def pair_trends_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score contingency similarity for authorisation column pairs with a categorical column."""
    pair = quality.timestamps_to_micros(
        read_authorisations(spark, data_dir), AUTHORISATION_TYPES
    )
    return frequencies.contingency_scores(pair, _NUMERIC, _CATEGORICAL)


def quality_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the column and column-pair scores used in the payment quality report."""
    pair = payments(spark, data_dir)
    return quality.score_details(pair, quality.payment_types(pair))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shape, trend and overall scores and the quality tier for all synthetic payments."""
    return quality.quality_scores(payments(spark, data_dir))


def quality_report_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the authorisation quality report over numeric, datetime, boolean and string columns."""
    return quality.quality_scores(
        read_authorisations(spark, data_dir), AUTHORISATION_TYPES
    )


def quality_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quality per class so the majority class cannot mask low fidelity on fraud rows."""
    pair = payments(spark, data_dir).by(LABEL)
    return pair.row_counts().join(
        quality.quality_scores(pair).drop("tier"), LABEL, "left"
    )


def quality_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by quality score and include their training hyperparameters."""
    pair = payments(spark, data_dir).by(RUN_ID)
    run_params_df = read_table(spark, data_dir, "synth_runs").select(
        RUN_ID, "epochs", "batch_size"
    )
    pair = pair.with_group_sizes()
    # An unpartitioned window is safe here because there is only one row per run.
    rank_window = Window.orderBy(F.desc_nulls_last("overall_score"), RUN_ID)
    return (
        run_params_df.join(pair.group_sizes, RUN_ID, "full")
        .fillna(0, "n_rows")
        .join(quality.quality_scores(pair), RUN_ID, "left")
        .withColumn("tier", quality_tier(F.col("overall_score")))
        .withColumn("place", F.row_number().over(rank_window))
    )
