"""Sampling job: generate more rows from a saved generator without reading the real table."""

import math

from pyspark.sql import DataFrame, SparkSession

from tabletwin.layout import SEED
from tabletwin.models.generator import CopulaGenerator
from tabletwin.models.sampling import shuffle_sample
from tabletwin.models.saved import load_generator
from tabletwin.sources.folders import validate_output_folders
from tabletwin.sources.labelled import write_titled_csv

ANY_AMOUNT = (-math.inf, math.inf)


def sample_from_saved_model(
    spark: SparkSession,
    model_path: str,
    output_path: str,
    n_rows: int,
    label: int | str | None = None,
    amount_range: tuple[float, float] = ANY_AMOUNT,
    seed: int = SEED,
) -> DataFrame:
    """Write sampled rows as CSV, overwriting existing output, and return them as written.

    By default, all classes are sampled in their real proportions. If `label` is set, only that
    class is sampled, optionally restricted to the inclusive `amount_range`.
    """
    validate_output_folders(spark, [output_path], kept=[model_path])
    generator = load_generator(spark, model_path)
    if label is not None and not generator.class_size(label):
        raise ValueError(f"The generator at {model_path} has never seen class {label}.")

    if amount_range != ANY_AMOUNT:
        if label is None or not isinstance(generator, CopulaGenerator):
            raise ValueError(
                "Bounds on the amount need a class and a copula generator."
            )
        sample_df = generator.sample_scenario(spark, label, n_rows, amount_range, seed)
    elif label is not None:
        sample_df = generator.sample_classes(spark, {label: n_rows}, seed)
    else:
        sample_df = generator.sample(spark, n_rows, seed)
    return write_titled_csv(shuffle_sample(sample_df, n_rows), output_path)
