"""Membership inference attack: test whether synthetic data reveals the training payments.

The attacker has access to the synthetic data and predicts that a payment was in the training set
if its nearest synthetic neighbour is close (Chen, Yu, Zhang and Fritz, 2020).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import finite_columns
from tabletwin.layout import (
    CLASS_NAMES,
    FRAUD,
    LABEL,
    LEGITIMATE,
    ROW_ID,
    get_feature_columns,
)
from tabletwin.models.generator import CopulaGenerator
from tabletwin.operators.metrics import roc_auc
from tabletwin.operators.moments import collect_moments
from tabletwin.operators.neighbours import NeighbourSearch
from tabletwin.operators.privacy import MIN_SAFE_DISTANCE
from tabletwin.operators.split import TRAIN, separate_train_test, with_stratified_split
from tabletwin.sources.outputs import stage_table

# Two-sided z-score for the AUC's 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def evaluate_membership_risk(real_df: DataFrame) -> DataFrame:
    """Fit the generator on a random half of the payments and run the attack on its output."""
    spark = real_df.sparkSession
    split_df = with_stratified_split(real_df, Fraction(1, 2))
    generator = CopulaGenerator.fit(separate_train_test(split_df)[0])
    synthetic_df = generator.sample(spark, generator.n_rows)
    synthetic_df = stage_table(
        synthetic_df.withColumnRenamed("sample_no", ROW_ID), "twin"
    )
    return run_membership_inference(
        split_df.withColumn("is_member", F.col("split") == TRAIN).drop("split"),
        synthetic_df,
    )


def run_membership_inference(
    candidates_df: DataFrame, synthetic_df: DataFrame
) -> DataFrame:
    """Measure how well distance to the nearest synthetic row predicts a candidate's `is_member`.

    Returns one overall row and one per class, since the minority class is easier to memorise.
    An `attack_auc` of 0.5 is chance level; `is_leaking` is true if the 95% confidence interval
    [`auc_low`, `auc_high`] lies above it. Missing features are imputed with the mean.
    """
    features = get_feature_columns(candidates_df.drop("is_member").columns)
    moments = collect_moments(candidates_df, features)
    means = {name: moments[name].mean if name in moments else 0.0 for name in features}

    def impute_features(df: DataFrame) -> DataFrame:
        return df.select(F.col(ROW_ID).alias("id"), *finite_columns(features)).fillna(
            means
        )

    search = NeighbourSearch(impute_features(synthetic_df), features, moments)
    nearest_df = search.nearest(impute_features(candidates_df), MIN_SAFE_DISTANCE)
    class_name = F.when(F.col(LABEL) == FRAUD, CLASS_NAMES[FRAUD]).otherwise(
        CLASS_NAMES[LEGITIMATE]
    )
    scores_df = candidates_df.join(
        nearest_df.withColumnRenamed("id", ROW_ID), ROW_ID
    ).select(
        F.explode(F.array(F.lit("All"), class_name)).alias("population"),
        (-F.col("distance")).alias("closeness"),
        "is_member",
    )
    n_members = F.col("n_positive")
    n_non_members = F.col("n_negative")
    auc = F.col("auc")
    standard_error = F.sqrt(
        F.try_divide(n_members + n_non_members + 1, 12.0 * n_members * n_non_members)
    )
    auc_low = auc - CONFIDENCE_Z_SCORE * standard_error
    auc_high = auc + CONFIDENCE_Z_SCORE * standard_error
    return roc_auc(scores_df, "closeness", F.col("is_member"), ["population"]).select(
        "population",
        n_members.alias("n_members"),
        n_non_members.alias("n_non_members"),
        auc.alias("attack_auc"),
        standard_error.alias("standard_error"),
        F.when(auc_low < 0, 0.0).otherwise(auc_low).alias("auc_low"),
        F.when(auc_high > 1, 1.0).otherwise(auc_high).alias("auc_high"),
        (auc_low > 0.5).alias("is_leaking"),
    )
