from pyspark.sql import functions as F

from tabletwin.llm.fitting import bounded_sample
from tests.llm.made_up import make_corpus, make_doc_rows, prose
from tests.llm.support import sorted_rows, find_plan_nodes


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 50_000, 1, n), 300, 1).collect() for n in (1, 7)
    )
    assert len(first) == 300 and first == second


def test_sample_applies_projection_before_merging_into_one_partition(spark):
    docs = make_corpus(
        spark, make_doc_rows([prose(seed) for seed in range(100)])
    ).select("doc_id", "text")
    projected = bounded_sample(docs, 10, 1, ["doc_id", F.length("text")])
    expected = (
        (doc_id, len(text)) for doc_id, text in bounded_sample(docs, 10, 1).collect()
    )
    (top_k_node,) = find_plan_nodes(projected, "TakeOrderedAndProject.*")
    assert "text#" not in top_k_node
    assert sorted_rows(projected.collect()) == sorted_rows(expected)
