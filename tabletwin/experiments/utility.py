"""Train on synthetic, test on real (Esteban, Hyland and Rätsch, 2017), and its variations.

An experiment's classifiers are trained concurrently and evaluated on the same held-out real rows.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import finite_or_null, finite_columns, percent
from tabletwin.layout import (
    AMOUNT,
    FRAUD,
    LABEL,
    REAL,
    ROW_ID,
    RUN_ID,
    SYNTHETIC,
    get_feature_columns,
)
from tabletwin.models.categories import target_encode
from tabletwin.models.classifier import Boosting, FraudClassifier
from tabletwin.models.generator import CopulaGenerator
from tabletwin.models.orders import MIN_MATCHES
from tabletwin.operators.balance import filter_binary_labels, class_counts
from tabletwin.operators.metrics import class_scores, is_flagged, count_outcomes
from tabletwin.operators.pair import TablePair
from tabletwin.operators.split import separate_train_test, with_stratified_split
from tabletwin.session import run_concurrently
from tabletwin.sources.outputs import stage_partitioned, write_table
from tabletwin.sources.tables import create_literal_table

# Amount range for each fraud scenario: lower bound inclusive, upper bound exclusive.
AMOUNT_SCENARIOS = {
    "low": (-math.inf, 10.0),
    "middle": (10.0, 500.0),
    "high": (500.0, math.inf),
}
SCENARIO_ROWS = 5000

_TRIAL_SCHEMA = (
    "n_train bigint, n_train_fraud bigint, tp bigint, fp bigint, fn bigint, tn bigint"
)


def oversample_with_synthetic_fraud(real: DataFrame) -> DataFrame:
    """Return the legitimate and fraud rows, plus enough synthetic fraud to balance the classes.

    `origin` marks each row as real or synthetic. Synthetic rows are numbered from 1 in `row_id`.
    """
    labelled_df = filter_binary_labels(real)
    features = get_feature_columns(real.columns)
    original_df = labelled_df.select(
        F.lit(REAL).alias("origin"), ROW_ID, *finite_columns(features), LABEL
    )
    _, n_legit, n_fraud = labelled_df.agg(*class_counts()).first()
    if not 0 < n_fraud < n_legit:
        return original_df
    generator = CopulaGenerator.fit(real, only=F.col(LABEL) == FRAUD)
    synthetic_df = generator.sample_classes(
        real.sparkSession, {FRAUD: n_legit - n_fraud}
    )
    return original_df.unionByName(
        synthetic_df.withColumnRenamed("sample_no", ROW_ID).withColumn(
            "origin", F.lit(SYNTHETIC)
        )
    )


def compare_real_vs_synthetic_training(
    pair: TablePair, settings: Boosting = Boosting()
) -> DataFrame:
    """Return dataset sizes, confusion counts, metrics and F1 retention for each `trained_on`."""
    train, test = separate_train_test(with_stratified_split(pair.real))
    train_sets = {SYNTHETIC: pair.synthetic, REAL: train}
    trials = _run_trials(train_sets.values(), test, settings)
    rows = [(source, *trial) for source, trial in zip(train_sets, trials)]
    results_df = _add_trial_metrics(
        create_literal_table(pair.spark, rows, f"trained_on string, {_TRIAL_SCHEMA}")
    )
    real_f1 = results_df.filter(F.col("trained_on") == REAL).select("f1_score").scalar()
    return results_df.withColumn("f1_retention", percent("f1_score", real_f1))


def compare_runs(pair: TablePair, settings: Boosting = Boosting()) -> DataFrame:
    """Compare a classifier trained on each synthesis run with a baseline trained on real data.

    Runs that are missing a class skip training and have null results.
    """
    train, test = separate_train_test(with_stratified_split(pair.real))
    runs = sorted(pair.synthetic.groupBy(RUN_ID).agg(*class_counts()).collect())
    trainable_run_ids = [run[RUN_ID] for run in runs if run.n_legit and run.n_fraud]
    partitioned_df = stage_partitioned(pair.synthetic, RUN_ID)
    train_sets = [
        train,
        *(
            partitioned_df.filter(F.col(RUN_ID) == run_id)
            for run_id in trainable_run_ids
        ),
    ]
    fit_tasks = (partial(FraudClassifier.fit, df, settings) for df in train_sets)
    baseline, *trials = _evaluate_classifiers(
        run_concurrently(pair.spark, *fit_tasks), test
    )

    counts_by_run = {
        run[RUN_ID]: (run.n_legit + run.n_fraud, run.n_fraud, *[None] * 4)
        for run in runs
    }
    counts_by_run.update(zip(trainable_run_ids, trials))
    rows = [(run_id, *counts) for run_id, counts in counts_by_run.items()]
    results_df = create_literal_table(
        pair.spark, rows, f"run_id bigint, {_TRIAL_SCHEMA}"
    )
    baseline_metrics = _add_trial_metrics(
        create_literal_table(pair.spark, [baseline], _TRIAL_SCHEMA)
    ).first()
    return _add_trial_metrics(results_df).withColumns(
        {
            "n_test_fraud": F.lit(baseline_metrics.n_test_fraud).cast("bigint"),
            "real_f1": F.lit(baseline_metrics.f1_score),
            "f1_retention": percent("f1_score", F.lit(baseline_metrics.f1_score)),
        }
    )


def compare_imbalance_strategies(
    real: DataFrame, settings: Boosting = Boosting()
) -> DataFrame:
    """Evaluate the plain, weighted and augmented variants, including each F1 gain over plain."""
    train, test = separate_train_test(with_stratified_split(real))
    unweighted_settings = replace(settings, weigh_classes=False)
    variants = {
        "plain": lambda: _run_trial(train, test, unweighted_settings),
        "weighted": lambda: _run_trial(
            train, test, replace(settings, weigh_classes=True)
        ),
        "augmented": lambda: _run_trial(
            oversample_with_synthetic_fraud(train).drop("origin"),
            test,
            unweighted_settings,
        ),
    }
    trials = run_concurrently(real.sparkSession, *variants.values())
    rows = [(variant, *trial) for variant, trial in zip(variants, trials)]
    results_df = _add_trial_metrics(
        create_literal_table(
            real.sparkSession, rows, f"variant string, {_TRIAL_SCHEMA}"
        )
    )
    plain_f1 = (
        results_df.filter(F.col("variant") == "plain").select("f1_score").scalar()
    )
    return results_df.withColumn("f1_gain", F.col("f1_score") - plain_f1)


def stress_test(
    real: DataFrame,
    scored_path: str,
    scenarios: Mapping[str, tuple[float, float]] = AMOUNT_SCENARIOS,
    n_rows: int = SCENARIO_ROWS,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train on real data and measure recall on synthetic fraud for each amount `scenario`.

    The generated rows are written to `scored_path` with their scores.
    """
    spark = real.sparkSession
    classifier, *scenario_results = run_concurrently(
        spark,
        lambda: FraudClassifier.fit(real, settings),
        *(
            partial(_generate_scenario_frauds, real, name, *bounds, n_rows)
            for name, bounds in scenarios.items()
        ),
    )
    real_counts, generated_dfs = zip(*scenario_results)
    scored_df = write_table(
        classifier.score(reduce(DataFrame.unionByName, generated_dfs)), scored_path
    )
    scenario_stats_df = scored_df.groupBy("scenario").agg(
        F.count("*").alias("n_generated"),
        F.min(AMOUNT).alias("min_amount"),
        F.max(AMOUNT).alias("max_amount"),
        F.count_if(is_flagged()).alias("n_flagged"),
    )
    return (
        create_literal_table(
            spark, zip(scenarios, real_counts), "scenario string, n_real_fraud bigint"
        )
        .join(F.broadcast(scenario_stats_df), "scenario", "left")
        .fillna(0, ["n_generated", "n_flagged"])
        .withColumn("recall_score", F.try_divide("n_flagged", "n_generated"))
    )


def _run_trial(
    train: DataFrame, test: DataFrame, settings: Boosting
) -> tuple[int, ...]:
    """Train a classifier and return its training and confusion counts in _TRIAL_SCHEMA order."""
    train, test = target_encode(train, test)
    return _evaluate_classifiers([FraudClassifier.fit(train, settings)], test)[0]


def _evaluate_classifiers(
    classifiers: Sequence[FraudClassifier], test: DataFrame
) -> list[tuple]:
    """Return each classifier's counts in _TRIAL_SCHEMA order, scanning the test set once."""
    scored_df = test.withColumn("scores", F.array().cast("array<double>"))
    for classifier in classifiers:
        scores = F.array_append("scores", F.col("fraud_prob"))
        scored_df = (
            classifier.score(scored_df)
            .withColumn("scores", scores)
            .select(scored_df.columns)
        )
    exploded_df = scored_df.select(
        LABEL, F.posexplode("scores").alias("model_no", "fraud_prob")
    )
    counts = {
        row.model_no: row[1:]
        for row in count_outcomes(exploded_df, ["model_no"]).collect()
    }
    return [
        (classifier.n_train, classifier.n_train_fraud, *counts.get(model_no, [0] * 4))
        for model_no, classifier in enumerate(classifiers)
    ]


def _run_trials(
    train_sets: Iterable[DataFrame], test: DataFrame, settings: Boosting
) -> list[tuple]:
    """Call `_run_trial` concurrently for each training set."""
    return run_concurrently(
        test.sparkSession,
        *(partial(_run_trial, df, test, settings) for df in train_sets),
    )


def _add_trial_metrics(trials_df: DataFrame) -> DataFrame:
    n_test_fraud = F.col("tp") + F.col("fn")
    scores = {
        name: F.when(F.isnotnull("tp"), score) for name, score in class_scores().items()
    }
    return trials_df.withColumns(
        {
            "n_test": n_test_fraud + F.col("fp") + F.col("tn"),
            "n_test_fraud": n_test_fraud,
            **scores,
        }
    )


def _generate_scenario_frauds(
    real: DataFrame, name: str, low: float, high: float, n_rows: int
) -> tuple[int, DataFrame]:
    """Return the count of real fraud rows in an amount range and samples from a fit on them."""
    is_fraud_in_range = (
        (F.col(LABEL) == FRAUD)
        & (finite_or_null(AMOUNT) >= low)
        & (finite_or_null(AMOUNT) < high)
    )
    generator = CopulaGenerator.fit(real, only=is_fraud_in_range)
    if generator.n_rows < MIN_MATCHES:
        fraud_df = generator.sample(real.sparkSession, 0)
    else:
        amount_range = low, math.nextafter(high, -math.inf)
        fraud_df = generator.sample_scenario(
            real.sparkSession, FRAUD, n_rows, amount_range
        )
    return generator.n_rows, fraud_df.select(F.lit(name).alias("scenario"), "*")
