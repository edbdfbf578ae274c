"""Validate per-document reports on sample tables against brute-force results and held-out labels."""

import sys
import zlib
from hashlib import sha256

import duckdb
import pytest

from tabletwin.llm import queries, queries_sql
from tests.llm import brute_force
from tests.support import SAMPLE, assert_same_rows, with_query_result

pytestmark = pytest.mark.folders(SAMPLE)


def assert_reports_spans(report, texts, find_spans, kinds):
    """Assert that all reference spans are reported, with no extra spans for text without digits."""
    serialised_spans = [
        ",".join("{}:{}:{}".format(*span) for span in find_spans(text))
        for text in texts
    ]
    assert any(serialised_spans)
    for text, expected, actual in zip(
        texts, serialised_spans, report.spans, strict=True
    ):
        assert set(expected.split(",")) - {""} <= set(actual.split(","))
        assert actual == expected or any(map(str.isdigit, text))
    assert list(report.base_sha256) == [
        sha256(spans.encode()).hexdigest() for spans in serialised_spans
    ]
    for kind in kinds:
        assert list(report[f"n_{kind}"]) == [
            spans.count(f"{kind}:") for spans in serialised_spans
        ]


@with_query_result(queries.source_mix)
def test_sampled_tokens_per_source_are_within_half_a_document_of_target(
    report, documents
):
    assert list(report["size"]) == [
        len(brute_force.whitespace_tokens(t)) for t in documents.text
    ]
    report = report.fillna({"source": chr(sys.maxunicode)})
    by_source = report.groupby("source")
    targets = brute_force.mix_targets(by_source["size"].sum().to_dict())
    assert list(report.target) == pytest.approx(list(report.source.map(targets)))
    assert list(report.source_size) == list(by_source["size"].transform("sum"))
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (report.taken <= 3 * report["size"]).all()


@with_query_result(queries.simhash_groups)
def test_simhash_groups_match_brute_force(report, documents):
    fingerprints = [brute_force.simhash(text) for text in documents.text]
    roots = brute_force.hamming_groups(fingerprints, 4)
    min_id_by_root = {}
    expected = [
        min_id_by_root.setdefault(roots[fp], doc_id)
        for doc_id, fp in zip(report.index, fingerprints)
    ]
    assert list(report.fingerprint) == [f"{fp:016x}" for fp in fingerprints]
    assert list(report.component_id) == expected
    assert len(min_id_by_root) < len(set(fingerprints))


@with_query_result(queries.secret_findings)
def test_detects_secrets_without_false_positives_in_prose(report, documents):
    kinds = ["assign", "access", "hex"]
    assert_reports_spans(report, documents.text, brute_force.secret_spans, kinds)


@with_query_result(queries.pii_findings)
def test_detects_pii_without_false_positives_in_prose(report, documents):
    kinds = ["email", "ip", "card", "phone"]
    assert_reports_spans(report, documents.text, brute_force.personal_spans, kinds)


@with_query_result(queries.licence_findings)
def test_detects_licence_phrases_and_notices(report, documents):
    for row, text in zip(report.fillna(-1).itertuples(), documents.text, strict=True):
        matches = brute_force.find_licence_phrases(text)
        starts = [start for _, start in matches] or [-1]
        assert (row.n_words, row.n_base) == (
            len(brute_force.normalised_tokens(text)),
            len(matches),
        )
        assert (row.first_word, row.last_word) == (min(starts), max(starts))
        assert row.base_labels == ",".join(sorted({label for label, _ in matches}))
        assert ("mit" in row.labels) == ("MIT License" in text)
        assert ("apache-2.0" in row.labels) == ("Apache License" in text)
        assert (0.5 <= row.score <= 1) if row.labels else row.score == 0


@with_query_result(queries.quality_scores)
def test_quality_classifier_recall_on_held_out_labels(report, documents):
    assert list(report.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in documents.index
    ]
    assert (
        report.score.between(0, 1).all()
        and (report.predicted == (report.score >= 0.5)).all()
    )
    holdout_df = (
        report[report.held_out].join(documents.quality[documents.text != ""]).dropna()
    )
    recalls = (
        (holdout_df.predicted == holdout_df.quality).groupby(holdout_df.quality).mean()
    )
    assert recalls[1] >= 0.97 and recalls[0] >= 0.7


@with_query_result(queries.rule_verdicts)
def test_rule_counts_match_brute_force_and_high_quality_documents_pass(
    report, documents
):
    expected_counts = [brute_force.rule_counts(text) for text in documents.text]
    assert report[list(expected_counts[0])].to_dict("records") == expected_counts
    assert not (report.base_failed & report.kept).any()
    assert report.kept[~report.base_failed & (documents.quality == 1)].mean() >= 0.98
    assert report.kept[documents.quality == 0].mean() <= 0.2


@with_query_result(queries.contamination)
def test_contamination_matches_reference_sql(result, folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(folder.file(name)).create_view(name)
        assert_same_rows(
            result, connection.sql(queries_sql.CONTAMINATION).to_arrow_table()
        )
    assert any(result["contaminated"].to_pylist())
