import pytest

from tabletwin.llm.licence_templates import NOTICES, PHRASES
from tabletwin.llm.licences import LicenceIndex, LicenceTemplate
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, make_corpus, make_doc_rows, prose
from tests.llm.support import sorted_rows


def scan(spark, rows):
    docs_df = make_corpus(spark, rows)
    return LicenceIndex.fit(docs_df).scan(docs_df).orderBy("doc_id").collect()


def test_finds_all_occurrences_of_fixed_phrases(spark):
    texts = [
        "CC cc BY by cc-by_CC\nby",
        "by rights reserved; all rights, RESERVED. all rights",
        "general public public license, Général Public License, general public license",
        "All rights reserved " * 3_000,
    ]
    rows = make_doc_rows(texts) + EDGE_CASE_ROWS
    actual = (
        (
            doc_id,
            n_words,
            [match[:2] for match in matches if match.template < len(PHRASES)],
        )
        for doc_id, n_words, matches in scan(spark, rows)
    )
    expected = (
        (
            doc_id,
            len(brute_force.normalised_tokens(text)),
            brute_force.find_licence_phrases(text),
        )
        for doc_id, text, _ in rows
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_locates_each_notice_in_surrounding_text(spark):
    results = scan(
        spark,
        make_doc_rows([f"{prose(1, 30)} {text} {prose(2)}" for _, text in NOTICES]),
    )
    for (label, notice), row in zip(NOTICES, results, strict=True):
        end = 30 + len(brute_force.normalised_tokens(notice))
        assert (label, 30, end, 1.0) in [match[:4] for match in row.matches]


def test_key_phrases_are_mandatory_but_other_words_may_vary(spark):
    prefix = "Redistribution and use in source and binary forms"
    suffix = "provided that the following conditions are met"
    reworded, negated, fragmented = scan(
        spark,
        make_doc_rows(
            [
                f"{prefix} of it, with or without changes, are permitted {suffix}",
                f"{prefix}, with or without modification, are not permitted {suffix}",
                f"{prefix}, with or without modification, {prose(3, 20)} are permitted {suffix}",
            ]
        ),
    )
    assert [match.label for match in reworded.matches] == ["bsd"]
    assert 0.5 < reworded.matches[0].score < 1
    assert negated.matches == fragmented.matches == []


@pytest.mark.parametrize(
    ("notice", "label"),
    [
        ("MIT License", "mit"),
        ("Apache License, Version 2.0", "apache-2.0"),
        ("CC0 1.0", "cc0-1.0"),
    ],
)
def test_short_notice_is_labelled_despite_high_document_frequency(spark, notice, label):
    results = scan(spark, make_doc_rows([notice] * 30 + ["plain words"] * 60))
    assert [[match.label for match in row.matches] for row in results] == [
        [label]
    ] * 30 + [[]] * 60
    assert all(0 < row.matches[0].score < 0.5 for row in results[:30])


def test_index_uses_rarest_corpus_tokens_as_anchors(spark):
    docs_df = make_corpus(spark, make_doc_rows(["all of it", "all rights", "all"]))
    index = LicenceIndex.fit(docs_df, [("reserved", "[all rights reserved]")])
    assert index.anchors == [[2, 1]] and set(index.postings) == {b"reserved", b"rights"}


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        LicenceTemplate.of("vague", "do as you like")


def test_empty_table_has_no_findings(spark):
    assert scan(spark, []) == []
