import numpy as np
import pytest

from tabletwin.llm.fitting import Calibration
from tabletwin.llm.quality_classifier import (
    FourierFeatures,
    QualityClassifier,
    document_statistics,
    drop_low_quality,
)
from tabletwin.llm.quality_rules import RULES, RuleCascade, RuleStep
from tabletwin.sources.tables import create_literal_table
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_junk_text,
    make_doc_rows,
    prose,
)
from tests.llm.support import sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
ROWS = make_doc_rows(
    [make_junk_text(n) if n % 5 == 0 else prose(n, 60 + n) for n in range(400)]
)
MISLABELLED = range(1, 200, 47)


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels for the first half of ROWS, with a few incorrect, null and unknown entries."""
    label_rows = [(n, int((n % 5 != 0) ^ (n in MISLABELLED))) for n in range(200)]
    return create_literal_table(
        spark, [*label_rows, (200, None), (201, 7), (None, 0), (-1, 0)], LABEL_SCHEMA
    )


def test_classifier_drops_unlabelled_low_quality_text_and_keeps_prose(spark, labels):
    docs_df = make_corpus(spark, ROWS)
    filtered_df = drop_low_quality(docs_df, labels)
    assert filtered_df.columns == docs_df.columns
    misclassified_ids = {row.doc_id for row in filtered_df.collect()} ^ {
        n for n in range(400) if n % 5
    }
    assert misclassified_ids <= set(MISLABELLED)


def test_edge_case_rows_get_valid_probabilities_from_text_only(spark, labels):
    stats_df = make_corpus(spark, ROWS + EDGE_CASE_ROWS).select(
        "doc_id", document_statistics()
    )
    score_col = QualityClassifier.fit(stats_df, labels).score(document_statistics())
    scored = make_corpus(spark, EDGE_CASE_ROWS).select("text", score_col).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for _, value in scored
    )
    assert dict(scored)[None] == pytest.approx(dict(scored)[""])


def test_keeps_all_rows_when_labels_are_empty(spark):
    filtered_df = drop_low_quality(
        make_corpus(spark, EDGE_CASE_ROWS),
        create_literal_table(spark, [], LABEL_SCHEMA),
    )
    assert filtered_df.count() == len(EDGE_CASE_ROWS)


def test_fourier_features_approximate_a_gaussian_kernel():
    points = np.random.default_rng(9).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.04)


def test_calibration_pools_bins_with_decreasing_positive_rates():
    n_rows, n_positive = np.array([[4, 2, 0, 2, 4], [1, 2, 0, 0, 4]])
    calibration = Calibration.fit(np.arange(5.0), n_rows, n_positive)
    assert list(calibration(np.array([-1, 0, 2, 3, 9]))) == [0.25, 0.25, 0.5, 0.75, 1]


def test_rule_counts_match_brute_force_on_edge_cases(spark):
    texts = ["a a a a", "x y z . x y z\n\n \nq\nq\nq\r\n \n", "<é> #1 & 50%"]
    rows = make_doc_rows(texts) + EDGE_CASE_ROWS
    docs_df = make_corpus(spark, rows)
    count_columns = list(brute_force.rule_counts(""))
    actual = (
        RuleCascade.fit(docs_df)
        .apply(docs_df, count_columns)
        .select("doc_id", *count_columns)
        .collect()
    )
    expected = (
        (doc_id, *brute_force.rule_counts(text).values()) for doc_id, text, _ in rows
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_filter_result_is_independent_of_rule_order(spark):
    docs_df = make_corpus(spark, ROWS)
    fitted_cascade = RuleCascade.fit(docs_df, sample_rows=100)
    for cascade in (fitted_cascade, RuleCascade(fitted_cascade.steps[::-1])):
        passing_rows = cascade.apply(docs_df).filter("kept").collect()
        assert sorted(row.doc_id for row in passing_rows) == [
            n for n in range(400) if n % 5
        ]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def add_delay(rule):
        return lambda text: sum(range(100_000)) > 0 and rule(text)

    rules = {
        "never": lambda text: False,
        "slow_duplicate": add_delay(lambda text: text.n_words < 50),
        "slow_but_new": add_delay(lambda text: text.n_words >= 90),
        "cheap": lambda text: text.n_words < 50,
    }
    steps = RuleCascade.fit(
        make_corpus(spark, make_doc_rows(["a " * n for n in range(100)])), rules
    ).steps
    rejection_rates = [(step.name, step.rejection_rate) for step in steps]
    assert rejection_rates == [
        ("cheap", 0.5),
        ("slow_but_new", 0.2),
        ("never", 0),
        ("slow_duplicate", 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    steps = RuleStep("always", lambda text: True, 0, 1), RuleStep(
        "broken", lambda text: 1 / 0, 0, 0
    )
    (row,) = (
        RuleCascade(steps).apply(make_corpus(spark, make_doc_rows(["text"]))).collect()
    )
    assert (row.rejected_by, row.kept) == ("always", False)


def test_empty_table_preserves_default_rule_order(spark):
    docs_df = make_corpus(spark, [])
    cascade = RuleCascade.fit(docs_df)
    assert [step.name for step in cascade.steps] == list(RULES)
    assert cascade.apply(docs_df).collect() == []
