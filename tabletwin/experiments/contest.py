"""Benchmark generator quality against independent-sampling and real-data baselines."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.layout import LABEL, get_feature_columns
from tabletwin.models.baseline import sample_columns_independently
from tabletwin.models.generator import CopulaGenerator
from tabletwin.operators.pair import TablePair
from tabletwin.operators.quality import quality_scores
from tabletwin.operators.split import separate_train_test, with_stratified_split
from tabletwin.session import run_concurrently
from tabletwin.sources.outputs import stage_table


def compare_generators(real_df: DataFrame) -> DataFrame:
    """Fit each `generator` on half of the payments and score its quality on the held-out half.

    'independent' sampling is the lower bound; the training set, 'real_rows', is the upper bound.
    """
    spark = real_df.sparkSession
    columns = [*get_feature_columns(real_df.columns), LABEL]
    train_df, test_df = separate_train_test(
        with_stratified_split(real_df, Fraction(1, 2))
    )
    copula, independent_df = run_concurrently(
        spark,
        lambda: CopulaGenerator.fit(train_df),
        lambda: sample_columns_independently(train_df, columns),
    )
    samples = {
        "independent": independent_df,
        "copula": copula.sample(spark, copula.n_rows),
        "real_rows": train_df,
    }
    tagged_dfs = (
        df.select(F.lit(name).alias("generator"), *columns)
        for name, df in samples.items()
    )
    synthetic_df = stage_table(reduce(DataFrame.unionByName, tagged_dfs), "contest")
    return quality_scores(TablePair(test_df, synthetic_df).by("generator"))
