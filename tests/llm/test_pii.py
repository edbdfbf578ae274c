from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabletwin.llm.boosting import BoostedTrees
from tabletwin.llm.pii import PiiDetector
from tabletwin.llm.pii_candidates import find_candidates
from tabletwin.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, make_corpus, make_doc_rows
from tests.llm.support import sorted_rows

# All addresses and numbers below are synthetic test data.
REDACTIONS = {
    "😀 jo.b@mail.example.com, 10.0.0.255 or 10.0.0.256": "😀 [EMAIL], [IP] or 10.0.0.256",
    "pay 4111-1111-1111-1111\nor +1 (202) 555-0143.": "pay [CARD]\nor [PHONE].",
    "4111111111111111@example.org": "[EMAIL]",
    "Please call me on (202) 555-0143 today": "Please call me on [PHONE] today",
    "Your order number 2025550143 has shipped": "Your order number 2025550143 has shipped",
    "born 12/03/1984, released 12/03/1984": "born [BIRTH_DATE], released 12/03/1984",
    "SSN: 123-45-6789 at 14:25:31": "SSN: [NATIONAL_ID] at 14:25:31",
    "to DE89 3704 0044 0532 0130 00 by Friday": "to [IBAN] by Friday",
    "write to joe at example dot com": "write to [EMAIL]",
}


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_examples(spark))


def test_high_confidence_spans_match_reference_patterns():
    rng = Random(6)
    fragments = [
        *"..--  @@++()_\né٣",
        "a",
        "b.c",
        "1",
        "25",
        "0255",
        "256",
        "1.2.3",
        "4" + "1" * 15,
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        actual = [
            candidate[:3] for candidate in find_candidates(text) if candidate.is_certain
        ]
        assert sorted(actual) == sorted(brute_force.personal_spans(text)), text


def test_redacts_pii_based_on_format_and_context(spark, detector):
    docs_df = make_corpus(spark, make_doc_rows(list(REDACTIONS)) + EDGE_CASE_ROWS)
    redacted_df = detector.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = make_doc_rows(list(REDACTIONS.values())) + EDGE_CASE_ROWS
    assert sorted_rows(row[:3] for row in redacted_df.collect()) == sorted_rows(
        expected
    )


def test_edge_case_rows_and_empty_tables_have_no_spans(spark, detector):
    actual = detector.find(make_corpus(spark, EDGE_CASE_ROWS)).collect()
    assert sorted_rows(actual) == sorted_rows((row[0], []) for row in EDGE_CASE_ROWS)
    assert detector.find(make_corpus(spark, [])).collect() == []


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples_df = generate_synthetic_examples(spark, 1_500, seed=7).withColumn(
        "doc_id", F.xxhash64("text")
    )
    true_spans, predicted_spans = (
        {
            (row.doc_id, span.start, span.end)
            for row in df.collect()
            for span in row.spans
        }
        for df in (examples_df, detector.find(examples_df))
    )
    assert len(true_spans & predicted_spans) >= 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(8).integers(0, 64, (3_000, 4))
    labels = (features[:, 0] > 20) ^ (features[:, 1] > 40)
    model = BoostedTrees.fit(features[:2_000], labels[:2_000])
    assert np.mean((model.margins(features[2_000:]) > 0) == labels[2_000:]) > 0.99
