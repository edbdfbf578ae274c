"""Disclosure risk queries that measure what synthetic payments reveal about real ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.experiments.attributes import run_attribute_inference
from tabletwin.experiments.membership import evaluate_membership_risk
from tabletwin.jobs.release import release
from tabletwin.layout import LABEL, ROW_ID, RUN_ID
from tabletwin.operators import privacy
from tabletwin.plans.inputs import read_authorisations, payments
from tabletwin.sources.folders import resolve_output_folder
from tabletwin.sources.tables import read_table


def exact_copy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's exact copies of real payments and the real payments they expose."""
    return privacy.count_exact_copies(payments(spark, data_dir).by(RUN_ID))


def nearest_real_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest real payment found for each complete synthetic row, with its distance."""
    return privacy.find_nearest_real(payments(spark, data_dir).by(RUN_ID))


def release_synthetic(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Publish valid synthetic rows not too close to any real row and return every row's verdict."""
    folder = resolve_output_folder(spark, folder, "release")
    verdicts_df = release(
        payments(spark, data_dir), f"{folder}/released", f"{folder}/held_back"
    )
    return verdicts_df.select(ROW_ID, RUN_ID, "verdict")


def membership_inference_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well an attacker with the synthetic rows can identify the training payments."""
    return evaluate_membership_risk(read_table(spark, data_dir, "real_txns"))


def attribute_inference_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure attribute disclosure to an attacker who knows merchant, entry mode, day and hour."""
    day = F.col("auth_ts").cast("date").alias("day")
    hour = F.hour("auth_ts").alias("hour")
    quasi_identifiers = [F.col("merchant_name"), F.col("entry_mode"), day, hour]
    sensitive_cols = ["credit_limit", "installments", LABEL]
    return run_attribute_inference(
        read_authorisations(spark, data_dir), quasi_identifiers, sensitive_cols
    )
