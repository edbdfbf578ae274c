from collections import Counter

import pytest

from tabletwin.llm.mixing import (
    MixingConfig,
    assign_cyclic_weights,
    mix_corpus,
    plan_mix,
)
from tabletwin.sources.tables import create_literal_table
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, make_corpus
from tests.llm.support import sorted_rows

# Skew the rows towards one source so the smaller sources hit their upsampling caps.
ROWS = [
    (n, "word " * (1 + n % 40), f"s{n % 9 if n % 3 == 0 else 0}") for n in range(800)
]
ROWS += EDGE_CASE_ROWS
DEEP_TREE = MixingConfig(fan_in=16)


@pytest.fixture(scope="module")
def docs(spark):
    return make_corpus(spark, ROWS)


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, assign_cyclic_weights(docs), DEEP_TREE).collect()


def test_targets_are_capped_redistributed_and_met(plan):
    expected_sizes = [
        (doc_id, source, len(brute_force.whitespace_tokens(text)))
        for doc_id, text, source in ROWS
    ]
    assert sorted_rows(row[:3] for row in plan) == sorted_rows(expected_sizes)
    targets = brute_force.mix_targets({row.source: row.source_size for row in plan})
    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        assert rows[0].source_size == sum(row.size for row in rows)
        assert rows[0].target == pytest.approx(target)
        sampled_tokens = sum(row.size * row.copies for row in rows)
        assert abs(sampled_tokens - target) <= max(row.size for row in rows) / 2
    assert max(row.copies for row in plan) == 3
    assert all(row.copies == 0 for row in plan if row.size == 0)


def test_mix_matches_plan_regardless_of_partitioning(docs, plan):
    mixed_df = mix_corpus(docs.repartition(7), assign_cyclic_weights(docs), DEEP_TREE)
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "source").collect()))
        == expected_counts
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "word " * (1, 10, 100)[n % 3], "web") for n in range(9_000)] + [
        (-1, "a", "other")
    ]
    weights_df = create_literal_table(
        spark, [("web", 1.0)], "source string, weight double"
    )
    plan = plan_mix(
        make_corpus(spark, rows), weights_df, MixingConfig(share=1.3)
    ).toPandas()
    copies = plan[plan.source == "web"].groupby("size").copies
    assert list(copies.mean()) == pytest.approx([1.3] * 3, abs=0.03)
    assert set(plan.copies[plan.source == "web"]) == {1, 2}
    assert list(plan.copies[plan.source == "other"]) == [0]


def test_empty_table_produces_empty_plan(spark):
    docs_df = make_corpus(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df)).count() == 0
