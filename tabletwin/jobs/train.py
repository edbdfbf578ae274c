"""Training job: profile the real table, fit and save a generator, and write synthetic rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.layout import REAL, ROW_ID, SEED, SYNTHETIC
from tabletwin.models.adversarial import AdversarialGenerator, Training
from tabletwin.models.generator import CopulaGenerator
from tabletwin.models.sampling import Generator, shuffle_sample
from tabletwin.operators.balance import class_distribution, class_imbalance
from tabletwin.operators.profile import table_shape, type_table
from tabletwin.session import run_concurrently
from tabletwin.sources.folders import validate_output_folders
from tabletwin.sources.labelled import (
    LabelledTable,
    ColumnRoles,
    load_table,
    write_titled_csv,
)
from tabletwin.sources.outputs import write_reports
from tabletwin.sources.payments import payments_of
from tabletwin.sources.tables import create_literal_table

SYNTHETIC_ROWS = 50_000
PREVIEW_ROWS = 5


def train_and_generate(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    report_path: str,
    n_rows: int = SYNTHETIC_ROWS,
    seed: int = SEED,
    adversarial: Training | None = None,
    roles: ColumnRoles = ColumnRoles(),
) -> DataFrame:
    """Run the training job, overwriting existing output, and return the synthetic rows as written.

    The generator is fitted on all rows with a non-null target. It is a copula based on the inferred
    column types, or an adversarial network if `adversarial` settings are given.
    """
    validate_output_folders(
        spark, [model_path, output_path], kept=[input_path, report_path]
    )
    real = load_table(spark, input_path, REAL, roles)
    profile = {
        "real_shape": table_shape(real.rows.drop(ROW_ID)),
        "column_types": type_table(spark, real.types),
    }
    generator, _ = run_concurrently(
        spark,
        lambda: _fit_generator(real, adversarial),
        lambda: write_reports(
            report_path, **profile, **_build_class_reports(real, REAL)
        ),
    )
    if not generator.n_rows:
        raise ValueError(
            f"The real table at {input_path} has no labelled rows to learn from."
        )

    sample_df = real.with_rows(
        shuffle_sample(generator.sample(spark, n_rows, seed), n_rows)
    ).rows
    preview_rows, _, synthetic_df = run_concurrently(
        spark,
        lambda: sample_df.head(PREVIEW_ROWS),
        lambda: generator.save(spark, model_path),
        lambda: write_titled_csv(sample_df, output_path),
    )
    write_reports(
        report_path,
        synthetic_preview=create_literal_table(spark, preview_rows, sample_df.schema),
        **_build_class_reports(real.with_rows(synthetic_df), SYNTHETIC),
    )
    if isinstance(generator, AdversarialGenerator):
        write_reports(report_path, losses=generator.loss_table(spark))
    return synthetic_df


def _fit_generator(real: LabelledTable, adversarial: Training | None) -> Generator:
    if adversarial:
        return AdversarialGenerator.fit(payments_of(real), adversarial)
    labelled = real.with_rows(real.rows.filter(F.isnotnull(real.target)))
    return CopulaGenerator.fit_table(labelled.rows, real.types, real.target)


def _build_class_reports(table: LabelledTable, side: str) -> dict[str, DataFrame]:
    labels_df = table.rows.select(table.class_label)
    return {
        f"{side}_classes": table.with_class_names(class_distribution(labels_df)),
        f"{side}_imbalance": class_imbalance(labels_df),
    }
