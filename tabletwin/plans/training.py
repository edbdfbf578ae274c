"""Queries that measure the utility of synthetic payments for training fraud classifiers."""

from pyspark.sql import DataFrame, SparkSession

from tabletwin.experiments import utility
from tabletwin.experiments.detection import detectability_by_run
from tabletwin.layout import LABEL, ROW_ID, RUN_ID
from tabletwin.models.classifier import Boosting, FraudClassifier
from tabletwin.operators.balance import with_class_weights
from tabletwin.operators.split import (
    summarise_splits,
    separate_train_test,
    with_stratified_split,
)
from tabletwin.plans.inputs import payments
from tabletwin.sources.folders import resolve_output_folder, resolve_table_folder
from tabletwin.sources.tables import read_table

_PREDICTION_COLUMNS = (ROW_ID, LABEL, "fraud_prob", "predicted")
_TRIAL_COLUMNS = ("n_train", "n_train_fraud", "n_test_fraud", "tp", "fp", "f1_score")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 75/25 split of the real payments, exactly stratified by class."""
    split_df = with_stratified_split(read_table(spark, data_dir, "real_txns"))
    return split_df.select(ROW_ID, LABEL, "split")


def tstr_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise size, fraud rate and fraud weight for both training sets and the real test set."""
    return summarise_splits(payments(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each synthetic row a weight that balances the classes within its run."""
    synthetic_df = read_table(spark, data_dir, "synth_txns")
    return with_class_weights(synthetic_df.select(ROW_ID, RUN_ID, LABEL), [RUN_ID])


def real_trained_classifier(
    spark: SparkSession, data_dir: str, *, settings: Boosting = Boosting()
) -> DataFrame:
    """Train a classifier on the real training set and score the real test set."""
    train_df, test_df = separate_train_test(
        with_stratified_split(read_table(spark, data_dir, "real_txns"))
    )
    return (
        FraudClassifier.fit(train_df, settings)
        .score(test_df)
        .select(*_PREDICTION_COLUMNS)
    )


def synthetic_trained_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "",
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train and save a classifier on synthetic rows only, then score all real payments with it."""
    pair = payments(spark, data_dir)
    folder = resolve_output_folder(spark, folder, "training")
    model_path = f"{folder}/classifier"
    FraudClassifier.fit(pair.synthetic, settings).save(spark, model_path)
    return (
        FraudClassifier.load(spark, model_path)
        .score(pair.real)
        .select(*_PREDICTION_COLUMNS)
    )


def tstr_comparison(
    spark: SparkSession, data_dir: str, *, settings: Boosting = Boosting()
) -> DataFrame:
    """Compare synthetic-trained and real-trained classifiers on the same real test set."""
    return utility.compare_real_vs_synthetic_training(
        payments(spark, data_dir), settings
    ).select(
        *("trained_on", "n_train", "n_test", "n_test_fraud", "tp", "fp"),
        *("precision_score", "recall_score", "f1_score", "f1_retention"),
    )


def tstr_by_run(
    spark: SparkSession, data_dir: str, *, settings: Boosting = Boosting()
) -> DataFrame:
    """Compare run utility by evaluating one classifier per run on the same real test set."""
    trials_df = utility.compare_runs(payments(spark, data_dir), settings)
    return trials_df.select(RUN_ID, *_TRIAL_COLUMNS, "real_f1", "f1_retention")


def augmentation_gain(
    spark: SparkSession, data_dir: str, *, settings: Boosting = Boosting()
) -> DataFrame:
    """Compare synthetic fraud augmentation with unweighted and class-weighted training."""
    trials_df = utility.compare_imbalance_strategies(
        read_table(spark, data_dir, "real_txns"), settings
    )
    return trials_df.select("variant", *_TRIAL_COLUMNS, "f1_gain")


def scenario_stress_test(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "",
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Measure a real-trained classifier's recall on low-, mid- and high-amount synthetic fraud."""
    real_df = read_table(spark, data_dir, "real_txns")
    return utility.stress_test(
        real_df, resolve_table_folder(spark, folder, "stress-test"), settings=settings
    )


def real_vs_synthetic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how distinguishable each run is from real data; less detectable is more realistic."""
    return detectability_by_run(payments(spark, data_dir))
