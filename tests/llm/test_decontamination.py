from random import Random

import pytest

from tabletwin.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tabletwin.operators import joins
from tabletwin.sources.tables import create_literal_table
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, make_corpus, make_doc_rows, prose
from tests.llm.support import sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = " ".join(f"w{n}" for n in range(30))
WINDOW = " ".join(PASSAGE.split()[5:18])
ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE),
    (9, PASSAGE),
    (1, "One!"),
    (2, "été İ"),
    (3, "a row without an id"),
    (4, "a short item of just seven words"),
    (5, None),
    (6, "..."),
    (None, "that lacks"),
]
TEXTS = [
    PASSAGE.upper().replace(" ", ", "),
    WINDOW.removesuffix(" w17"),
    f"{WINDOW} {prose(1, 247)}",
    f"{prose(1, 248)} {WINDOW}",
    f"{WINDOW} x {WINDOW} a short item of just seven words",
    "a short item of just seven",
    f"{PASSAGE} " * 500,
]
ROWS = make_doc_rows(TEXTS) + EDGE_CASE_ROWS


def assert_matches_brute_force(spark, rows, items, window_words=13):
    benchmark = create_literal_table(spark, items, ITEM_SCHEMA)
    actual = compute_benchmark_overlap(
        make_corpus(spark, rows), benchmark, window_words
    ).collect()
    expected = (
        (row[0], *brute_force.overlap(row[1], items, window_words)) for row in rows
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_overlap_handles_short_duplicate_and_null_items_on_edge_case_rows(spark):
    assert_matches_brute_force(spark, ROWS, ITEMS)


def test_overlap_handles_frequent_shingles_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = Random(10)
    texts = [" ".join(rng.choices("ab", k=n)) for n in range(300)]
    items = [(n, " ".join(rng.choices("ab", k=7 + n))) for n in range(10)]
    assert_matches_brute_force(spark, make_doc_rows(texts), items, window_words=9)


def test_overlap_handles_template_shared_by_many_items_and_documents(spark):
    items = [(n, f"{PASSAGE} topic{n % 3} question{n}") for n in range(150)]
    suffixes = ["", "topic0", "topic1 question1", f"topic2 {PASSAGE} topic0 question3"]
    texts = [f"{prose(n, 20)} {PASSAGE} {suffixes[n % 4]}" for n in range(40)]
    assert_matches_brute_force(
        spark, make_doc_rows(texts), [*items, (None, PASSAGE), (900, WINDOW)]
    )


@pytest.mark.parametrize(
    "rows, items", [([], ITEMS), (ROWS[:3], [])], ids=["corpus", "benchmark"]
)
def test_overlap_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_corpus(spark, ROWS)
    decontaminated = drop_contaminated(
        docs, create_literal_table(spark, ITEMS, ITEM_SCHEMA)
    )
    expected = [row for row in ROWS if not brute_force.overlap(row[1], ITEMS)[-1]]
    assert decontaminated.columns == docs.columns
    assert sorted_rows(row[:3] for row in decontaminated.collect()) == sorted_rows(
        expected
    )
    assert ROWS[3] in expected and ROWS[2] not in expected
