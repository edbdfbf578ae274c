"""Tests that boosting on packed blocks matches Spark ML's trees while processing far fewer rows."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tabletwin.experiments.utility import compare_runs
from tabletwin.layout import LABEL, ROW_ID, RUN_ID
from tabletwin.models import boosting, classifier
from tabletwin.models.classifier import Boosting, FraudClassifier
from tabletwin.operators.pair import TablePair

SHALLOW_BOOSTING = Boosting(n_trees=4, max_depth=3)


@pytest.fixture(scope="module")
def payments(spark):
    """Generate rows with overlapping classes. Any median estimate imputes missing v2 as 0."""
    rng = np.random.default_rng(0)
    v1, v2, v3, noise = rng.normal(size=(4, 4001))
    columns = {
        ROW_ID: np.arange(len(v1)),
        "v1": v1,
        "v2": np.where(rng.random(len(v2)) < 0.1, np.nan, (2 * v2).round()),
        "v3": v3.round(),
        "v4": np.ones_like(v1),
        "amount": np.exp(v3).round(1),
        LABEL: np.int32(v1 * v2 + v3 + 3 * noise > 2),
    }
    return spark.createDataFrame(pa.table(columns))


def probabilities(model, df):
    return model.score(df).toArrow().sort_by(ROW_ID)["fraud_prob"].to_numpy()


@pytest.mark.parametrize("weigh_classes", [False, True])
def test_block_boosting_matches_spark_ml_probabilities(
    payments, monkeypatch, weigh_classes
):
    params = replace(SHALLOW_BOOSTING, weigh_classes=weigh_classes)
    expected = probabilities(FraudClassifier.fit(payments, params), payments)
    monkeypatch.setattr(classifier, "MAX_SPARK_ML_ROWS", 0)
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 3)
    actual = probabilities(FraudClassifier.fit(payments, params), payments)
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_large_table_bypasses_spark_ml_boosting(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("boosted row by row")
    )
    is_fraud = (F.col("id") % 7 == 3).cast("int").alias(LABEL)
    df = spark.range(140_000).select((F.col("id") % 7.0).alias("v1"), is_fraud)
    model = FraudClassifier.fit(df, SHALLOW_BOOSTING)
    assert (model.n_train, model.n_train_fraud) == (140_000, 20_000)
    assert model.score(df).filter(F.col("predicted") != F.col(LABEL)).count() == 0


def test_block_boosted_model_can_be_overwritten_and_loaded(
    spark, payments, monkeypatch, tmp_path
):
    monkeypatch.setattr(classifier, "MAX_SPARK_ML_ROWS", 0)
    model = FraudClassifier.fit(payments, replace(SHALLOW_BOOSTING, n_trees=2))
    path = f"{tmp_path}/model"
    for _ in range(2):
        model.save(spark, path)
    actual = probabilities(FraudClassifier.load(spark, path), payments)
    np.testing.assert_array_equal(actual, probabilities(model, payments))


def test_compare_runs_gives_same_results_with_mixed_boosting_backends(
    payments, monkeypatch
):
    runs_df = payments.withColumn(RUN_ID, (F.col(ROW_ID) % 4 == 0).cast("bigint"))
    pair = TablePair(payments, runs_df)
    params = Boosting(n_trees=1, max_depth=2)
    expected = sorted(compare_runs(pair, params).collect())
    monkeypatch.setattr(classifier, "MAX_SPARK_ML_ROWS", 2000)
    assert sorted(compare_runs(pair, params).collect()) == expected


def test_approx_medians_ignore_missing_values_and_weight_chunks_by_size(spark):
    df = spark.range(130_000, numPartitions=2).selectExpr(
        "double(id) AS rising",
        "if(id IN (1, 2, 129999), id, double('Infinity')) AS sparse",
        "double(NULL) AS empty",
    )
    medians = classifier.approx_medians_by_slice(df, df.columns)
    assert medians == {0: pytest.approx(65_000, abs=650), 1: 2}


def test_predict_margins_avoids_per_leaf_row_scans(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(boosting.N_BINS, size=(4, 300), dtype=np.uint16)

    def make_full_tree(n_leaves):
        features = [*rng.integers(len(bins), size=n_leaves).tolist(), *[-1] * n_leaves]
        nodes = range(1, 2 * n_leaves)
        return {
            node: (rng.normal(), features[node], int(rng.integers(31)))
            for node in nodes
        }

    def traverse(tree, row, node=1):
        value, feature, split_bin = tree[node]
        return (
            value
            if feature < 0
            else traverse(tree, row, 2 * node + int(row[feature] > split_bin))
        )

    trees = [make_full_tree(n_leaves) for n_leaves in (1, 2, 5, 64, 512)]
    monkeypatch.setattr(
        boosting, "_leaves", lambda *_: pytest.fail("searched leaf by leaf")
    )
    actual = boosting._predict_margins(trees, bins[::2] + boosting.N_BINS * bins[1::2])
    expected = [sum(traverse(tree, row) for tree in trees) for row in bins.T]
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


def test_block_boosting_imputes_missing_values_during_binning(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(classifier, "MAX_SPARK_ML_ROWS", 0)
    monkeypatch.setattr(
        classifier, "input_stages", lambda *_: pytest.fail("filled row by row")
    )
    df = spark.range(700).selectExpr(
        "double(id % 7) AS v1", f"int(id % 7 = 3) AS {LABEL}"
    )
    FraudClassifier.fit(df, Boosting(n_trees=1, max_depth=2)).save(
        spark, f"{tmp_path}/model"
    )
    values = {ROW_ID: range(6), "v1": [0.0, 3.0, None, np.nan, np.inf, -np.inf]}
    model = FraudClassifier.load(spark, f"{tmp_path}/model")
    zero_prob, median_prob, *missing_probs = probabilities(
        model, spark.createDataFrame(pa.table(values))
    )
    assert zero_prob < 0.5 < median_prob
    assert missing_probs == [median_prob] * 4
