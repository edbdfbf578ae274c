"""Feature distribution queries: densities, quantiles, rank correlations and mixture modes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.layout import AMOUNT, FEATURES, LABEL, PAYMENT_COLUMNS, ROW_ID
from tabletwin.models.modes import Mode, fit_modes, with_mode
from tabletwin.operators import density
from tabletwin.operators.correlation import rank_correlations
from tabletwin.operators.sketches import percentiles
from tabletwin.plans.inputs import payments
from tabletwin.sources.tables import read_table

# Mixture components (weight, mean, stddev) for small, typical, large and extreme payment amounts.
AMOUNT_MODES = (
    Mode(0.55, 10, 8),
    Mode(0.35, 55, 30),
    Mode(0.09, 200, 110),
    Mode(0.01, 900, 1200),
)


def plot_kind_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns with at most 10 distinct values in each table and choose their plot type."""
    return density.choose_plot_types(payments(spark, data_dir), PAYMENT_COLUMNS)


def histogram_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin density histogram per feature for the real and synthetic data."""
    return density.histograms(payments(spark, data_dir), FEATURES)


def kde_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate per feature for the real and synthetic data."""
    return density.density_curves(payments(spark, data_dir), FEATURES)


def class_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature percentiles per class, the marginals a generator must preserve."""
    return percentiles(_read_labelled_txns(spark, data_dir), FEATURES, [LABEL])


def class_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pairwise rank correlations per class, which a generator must preserve."""
    return rank_correlations(_read_labelled_txns(spark, data_dir), FEATURES, [LABEL])


def mode_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian mixture with up to 10 components per feature and class."""
    return fit_modes(read_table(spark, data_dir, "real_txns"), FEATURES)


def mode_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment amount to its most likely mode and reversibly normalize it."""
    real_df = read_table(spark, data_dir, "real_txns")
    return with_mode(real_df, AMOUNT, AMOUNT_MODES).select(
        ROW_ID, "mode_no", "normalized"
    )


def _read_labelled_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "real_txns").filter(F.isnotnull(LABEL))
