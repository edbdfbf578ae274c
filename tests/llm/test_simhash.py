from itertools import product

import numpy as np
import pytest

from tabletwin.llm import hamming
from tabletwin.llm.components import EDGE_SCHEMA, connected_components
from tabletwin.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tabletwin.sources.tables import create_literal_table
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, make_corpus, make_doc_rows, prose
from tests.llm.support import sorted_rows, find_plan_nodes

NEAR_DUPLICATES = [prose(1, 600) + f"ending {n}" for n in range(12)]
ROWS = (
    make_doc_rows(
        [*NEAR_DUPLICATES, prose(2), prose(2).upper(), *map(prose, range(3, 20))]
    )
    + EDGE_CASE_ROWS
)


@pytest.fixture(scope="module")
def expected():
    """Return (doc ID, fingerprint, minimum ID in component) rows and the number of components."""
    doc_fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text, _ in ROWS]
    roots = brute_force.hamming_groups([fp for _, fp in doc_fingerprints], 4)
    min_id_by_root = {}
    for doc_id, fp in sorted(pair for pair in doc_fingerprints if pair[0] is not None):
        min_id_by_root.setdefault(roots[fp], doc_id)
    rows = [
        (doc_id, fp, min_id_by_root.get(roots[fp])) for doc_id, fp in doc_fingerprints
    ]
    return rows, len(set(roots.values()))


def test_groups_match_brute_force_including_edge_cases(spark, expected):
    actual = find_near_duplicate_groups(make_corpus(spark, ROWS)).collect()
    unsigned_rows = (
        (doc_id, fp % 2**64, component) for doc_id, fp, component in actual
    )
    assert sorted_rows(unsigned_rows) == sorted_rows(expected[0])


def test_deduplication_keeps_one_row_per_group(spark, expected):
    docs_df, (rows, n_groups) = make_corpus(spark, ROWS), expected
    deduplicated_df = drop_near_duplicates(docs_df)
    ids = [row.doc_id for row in deduplicated_df.collect()]
    assert deduplicated_df.columns == docs_df.columns
    assert len(ids) == n_groups and set(ids) == {component for _, _, component in rows}


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize(
    "max_distance, two_partitions_from, dense_from",
    [(4, 2**31, None), (3, 0, None), (4, 2**31, 150)],
)
def test_hamming_edges_preserve_connectivity_in_dense_clusters(
    spark, monkeypatch, max_distance, two_partitions_from, dense_from
):
    monkeypatch.setattr(hamming, "TWO_PARTITIONS_FROM", two_partitions_from)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2, (60, 64))
    centres[:, :16] = centres[:, [0]]
    bits = centres[rng.integers(-30, 60, 1500).clip(0)] ^ (
        rng.random((1500, 64)) < 0.05
    )
    fingerprints = np.unique(np.packbits(bits, axis=1).view(np.int64)).tolist()
    fingerprints_df = create_literal_table(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    edges_df = hamming.find_hamming_edges(
        fingerprints_df, max_distance, members_per_cell=48, dense_from=dense_from
    )
    assert bool(find_plan_nodes(edges_df, "midpoint")) == bool(dense_from)
    roots = brute_force.hamming_groups(fingerprints, max_distance)
    expected = {node: root for node, root in roots.items() if node != root}
    assert dict(connected_components(edges_df).collect()) == expected


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_midpoint_edge_components_match_brute_force(spark, max_distance):
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 2, (40, 64)).repeat(5, axis=0) ^ (
        rng.random((200, 64)) < 0.03
    )
    fingerprints = np.packbits(bits, axis=1).view(np.int64).ravel().tolist()
    fingerprints_df = create_literal_table(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    roots = brute_force.hamming_groups(sorted(set(fingerprints)), max_distance)
    components_df = connected_components(
        hamming.find_midpoint_edges(fingerprints_df, max_distance)
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_resolves_chain_and_star_components_across_edge_groups(spark):
    chain = np.random.default_rng(2).permutation(120).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(node, 1_000) for node in range(1_001, 1_100)]
    components_df = connected_components(
        create_literal_table(spark, edges, EDGE_SCHEMA), links_per_group=80
    )
    expected = [(node, 0) for node in range(1, 120)] + edges[119:]
    assert sorted(map(tuple, components_df.collect())) == expected


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(3).exponential(size=(3, 40, 6)).cumsum(axis=2))
    valid_options = [
        option for option in product(range(-1, 5), repeat=3) if sum(option) == 4 - 3 + 1
    ]
    for row, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        total_costs = {
            option: sum(cost[row, t + 1] for cost, t in zip(costs, option))
            for option in valid_options
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    signs = np.random.default_rng(4).choice([-1.0, 1.0], (500, 64))
    signs[:, ::4] = signs[:, [0]]
    partitions = hamming.group_correlated_bits(signs.T @ signs, 3)
    assert sorted(np.concatenate(partitions)) == list(range(64))
    assert set(range(0, 64, 4)) <= set(partitions[0])
