"""Entry points that run complete jobs on the tables in a data folder.

Each job writes to the given `folder`, overwriting its previous output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.jobs.end_to_end import EndToEndPipeline
from tabletwin.jobs.evaluate import evaluate
from tabletwin.jobs.train import train_and_generate
from tabletwin.jobs.visualize import visualize
from tabletwin.models.classifier import Boosting
from tabletwin.sources.folders import resolve_output_folder
from tabletwin.sources.labelled import ColumnRoles
from tabletwin.sources.tables import table_path

ONLINE_PAYMENTS = ColumnRoles(
    target="is_online", positive="true", ignored=("auth_id", "memo")
)


def train_generate_job(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Run the training job and return the 50,000 synthetic rows it writes."""
    real_path = table_path(data_dir, "real_txns")
    folder = resolve_output_folder(spark, folder, "train")
    return train_and_generate(
        spark,
        real_path,
        f"{folder}/generator",
        f"{folder}/synthetic",
        f"{folder}/reports",
    )


def evaluate_job(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "",
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Run the evaluation job on all synthetic payments and return its result."""
    real_path = table_path(data_dir, "real_txns")
    synthetic_path = table_path(data_dir, "synth_txns")
    return evaluate(
        spark,
        real_path,
        synthetic_path,
        resolve_output_folder(spark, folder, "evaluate"),
        settings,
    )


def visualize_job(spark: SparkSession, data_dir: str, *, folder: str = "") -> DataFrame:
    """Run the comparison job and return the real and synthetic curves for its five columns."""
    real_path = table_path(data_dir, "real_txns")
    synthetic_path = table_path(data_dir, "synth_txns")
    return visualize(
        spark,
        real_path,
        synthetic_path,
        resolve_output_folder(spark, folder, "visualize"),
    )


def end_to_end_job(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "",
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train on the real payments, evaluate and compare the output, and return the summary."""
    real_path = table_path(data_dir, "real_txns")
    folder = resolve_output_folder(spark, folder, "end-to-end")
    return EndToEndPipeline(spark, real_path, folder, settings=settings).run()


def any_table_job(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "",
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Run the pipeline on mixed-type authorisations, with online payments as the positive class."""
    real_path = table_path(data_dir, "real_auths")
    folder = resolve_output_folder(spark, folder, "any-table")
    pipeline = EndToEndPipeline(
        spark, real_path, folder, settings=settings, roles=ONLINE_PAYMENTS
    )
    summary_df = pipeline.run()
    synthetic_columns = F.lit(",".join(pipeline.twin_columns())).alias("twin_columns")
    return summary_df.select(
        *summary_df.columns[:3], synthetic_columns, *summary_df.columns[3:]
    )
