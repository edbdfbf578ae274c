"""Force the code paths for large or skewed tables on small data; check results and query plans."""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabletwin.experiments.membership import run_membership_inference
from tabletwin.layout import AMOUNT, LABEL, ROW_ID
from tabletwin.models.baseline import sample_columns_independently
from tabletwin.models.generator import CopulaGenerator
from tabletwin.operators import correlation, joins, neighbours, summaries
from tabletwin.operators.buckets import Buckets
from tabletwin.operators.metrics import roc_auc
from tabletwin.operators.moments import collect_moments
from tabletwin.operators.pair import TablePair
from tabletwin.operators.ranks import mid_ranks, with_running_total
from tabletwin.operators.reshape import repeat_rows
from tabletwin.operators.shapes import ks_scores
from tabletwin.operators.split import (
    with_random_split,
    with_split_per_group,
    with_stratified_split,
)
from tabletwin.plans import fidelity, profiling, score_log, training
from tabletwin.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return multi-partition data where a third of rows share a group and another third a value."""
    return spark.range(30_000, numPartitions=7).selectExpr(
        "id",
        "if(id % 3 = 0, 0, pmod(hash(id), 9)) AS grp",
        "if(id % 3 = 1, 0.5d, round(randn(1), 3)) AS x",
        "exp(3 * randn(2)) AS y",
    )


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_uses_salted_join_above_broadcast_row_limit(
    spark, skewed, how, monkeypatch, capsys
):
    lookup_df = spark.range(7).selectExpr("id AS grp", "id * 10 AS fact")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    joined_df = joins.lookup(skewed, lookup_df, ["grp"], how)
    assert "Broadcast" not in get_query_plan(joined_df, capsys)
    assert_same_rows(joined_df.toArrow(), skewed.join(lookup_df, "grp", how).toArrow())


@pytest.mark.parametrize("n_facts", [None, 7])
@pytest.mark.parametrize(
    "fact, is_broadcast",
    [
        ("id", True),
        ("if(id = 0, NULL, 'short')", True),
        ("if(id = 0, repeat('é', 600), NULL)", False),
        ("sequence(1, 50)", False),
        ("named_struct('a.b', array(NULL, repeat('x', 200)))", False),
        ("map(id, repeat('x', 200))", False),
    ],
)
def test_lookup_broadcasts_only_within_byte_limit(
    spark, skewed, fact, is_broadcast, n_facts, monkeypatch, capsys
):
    lookup_df = spark.range(7).selectExpr("id AS grp", f"{fact} AS `the.fact`")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    joined_df = joins.lookup(skewed, lookup_df, ["grp"], n_facts=n_facts)
    assert ("Broadcast" in get_query_plan(joined_df, capsys)) == is_broadcast
    assert joined_df.count() == skewed.join(lookup_df, "grp").count()


def test_salted_join_replicates_lookup_rows_only_for_hot_keys(spark, skewed, capsys):
    lookup_df = spark.range(30_000).selectExpr("id", "id AS grp", "id * 10 AS fact")
    assert "Generate" in get_query_plan(
        joins.spread_join(skewed, lookup_df.drop("id"), ["grp"]), capsys
    )
    assert "Generate" not in get_query_plan(
        joins.spread_join(skewed, lookup_df.drop("grp"), ["id"]), capsys
    )


def test_frequent_value_gets_own_bucket_and_other_buckets_stay_small(skewed):
    counts = Buckets.fine(skewed, ["x", "y"]).count(skewed).toPandas()
    assert counts[counts.bucket % 2 == 1].n.max() >= 10_000
    assert counts[counts.bucket % 2 == 0].n.max() < 600


def test_ks_scores_are_exact_per_group(skewed):
    real_df = skewed.where("id < 20000")
    synthetic_df = skewed.where("id >= 20000")
    scores = ks_scores(TablePair(real_df, synthetic_df).by("grp"), ["x", "y"]).collect()
    grouped_tables = [df.toPandas().groupby("grp") for df in (real_df, synthetic_df)]
    assert len(scores) == 18
    for row in scores:
        values = (
            grouped.get_group(row.grp)[row.column_name] for grouped in grouped_tables
        )
        assert row.score == pytest.approx(
            1 - brute_force.ks_distance(*values), abs=1e-12
        )


def test_correlations_merge_exactly_across_chunks_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(correlation, "MAX_HELD_GROUPS", 3)
    df = spark.range(400_000, numPartitions=2).selectExpr(
        "if(id < 330000, id % 2, id % 5) AS grp",
        "1e6 + id / 1e5 + randn(1) AS drifting",
        "if(id % 7 = 0, NULL, id / 1e5 + randn(2)) AS gappy",
        "if(id < 100000, NULL, 0.1d) AS constant",
    )
    actual = correlation.correlations(df, df.columns[1:], ["grp"]).collect()
    groups = df.toPandas().groupby("grp")
    assert {
        (row.grp, row.b): row.correlation
        for row in actual
        if row.correlation is not None
    } == {
        (grp, 1): pytest.approx(group.drifting.corr(group.gappy), abs=1e-9)
        for grp, group in groups
    }


def test_merged_summaries_are_deterministic_with_accurate_tail_quantiles(
    spark, monkeypatch
):
    monkeypatch.setattr(summaries, "PARTITIONS_PER_LANE", 4)
    df = spark.range(300_000, numPartitions=10).selectExpr(
        "0 AS grp", "if(id < 40000, NULL, exp(3 * randn(1) + id / 1e5)) AS x", "id"
    )
    first, second = (
        summaries.summarise(df, ["x", "id"], ["grp"]).toArrow() for _ in range(2)
    )
    summary = summaries.Summary.read(first, 0)
    pdf = df.toPandas()
    values = np.sort(pdf.x.dropna())
    knots = summary.knots[0]
    levels = summaries.KNOT_LEVELS
    assert first["points"] == second["points"]
    assert (summary.n_rows, summary.n_values[0]) == (300_000, 260_000)
    assert (knots[0], knots[-1]) == (values[0], values[-1])
    rank_errors = np.abs(np.searchsorted(values, knots, "right") - levels * len(values))
    tail_counts = np.minimum(levels, 1 - levels) * len(values)
    assert (
        rank_errors <= 2 + 0.03 * tail_counts
    ).all() and rank_errors.max() < 0.005 * len(values)
    assert summary.correlation[0, 1] == pytest.approx(
        pdf.corr("spearman").x["id"], abs=0.03
    )


def test_mid_ranks_preserve_row_alignment(skewed):
    actual = mid_ranks(
        skewed, Buckets.of_size(skewed, ["x", "y"], 4000), ["grp"]
    ).toPandas()
    pdf = skewed.toPandas()
    expected = pdf.groupby("grp")[["x", "y"]].rank().assign(grp=pdf.grp)[actual.columns]
    np.testing.assert_array_equal(
        *(df.sort_values(["grp", "y"]) for df in (actual, expected))
    )


def test_mid_ranks_shuffle_values_twice_regardless_of_bucket_count(
    skewed, monkeypatch, capsys
):
    monkeypatch.setattr("tabletwin.operators.joins.MAX_BROADCAST_ROWS", 0)
    ranked_df = mid_ranks(skewed, Buckets.of_size(skewed, ["x", "y"], 500), ["grp"])
    plan_nodes = get_query_plan(ranked_df, capsys).split("\n\n")
    assert (
        sum(") Exchange" in node and "positions#" in node for node in plan_nodes) == 2
    )


def test_hot_value_bucket_is_split_for_ranking(spark, skewed):
    buckets = Buckets.of_size(skewed, ["y", "x"], 1000)
    (hot_bucket,) = buckets.crowded(spark).collect()
    assert hot_bucket == (
        1,
        buckets.locate(1, np.array([0.5]))[0],
        pytest.approx(10, abs=2),
    )


def test_running_totals_continue_across_partitions(skewed):
    pdf = with_running_total(skewed, "id", ["y"], ["grp"]).toPandas().sort_values("y")
    assert list(pdf.running_total) == list(pdf.groupby("grp").id.cumsum())


def test_running_totals_do_not_reshuffle_range_partitioned_rows(skewed, capsys):
    totals_df = with_running_total(skewed, "id", ["y"], ["grp"])
    assert "hashpartitioning" not in get_query_plan(totals_df, capsys)


def test_roc_auc_gives_ties_half_weight(skewed):
    df = skewed.where("id < 3000").withColumn("is_positive", F.expr("x + ln(y) > 1"))
    pdf = df.toPandas()
    actual = roc_auc(df, "x", F.col("is_positive")).first().auc
    assert actual == pytest.approx(brute_force.roc_auc(pdf.x, pdf.is_positive))


def test_repeat_rows_distributes_large_request_across_partitions(spark):
    requests_df = spark.createDataFrame(
        [(1, 200_000), (2, 3), (3, 0)], "request_id int, n_rows int"
    )
    df = repeat_rows(requests_df, "n_rows", "copy", 200_003)
    assert (
        df.count()
        == df.where("copy BETWEEN 1 AND n_rows").distinct().count()
        == 200_003
    )
    assert largest_partition_share(df) < 2 / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_skewed_cells_are_tiled_without_losing_neighbours(spark, monkeypatch):
    for name, value in {
        "CELL_ROWS": 50,
        "TILE_TARGETS": 20,
        "TILE_QUERIES": 60,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    monkeypatch.setattr(neighbours, "FIRST_VISITS", 1)
    rng = np.random.default_rng(3)
    columns = list("abcdef")
    targets, queries = (
        pd.DataFrame(rng.normal(size=(900, 6)), columns=columns) for _ in "tq"
    )
    targets[:300], queries[:300] = 0.3, 0.31
    scaled_diffs = (
        queries.to_numpy()[:, None] - targets.to_numpy()
    ) / targets.std().to_numpy()
    exact_distances = np.linalg.norm(scaled_diffs, axis=2).min(axis=1)

    targets, queries = (
        spark.createDataFrame(df.assign(id=df.index)) for df in (targets, queries)
    )
    search = neighbours.NeighbourSearch(
        targets, columns, collect_moments(targets, columns)
    )
    matched_ids = sorted(row.id for row in search.within(queries, 1.0).collect())
    assert matched_ids == list(np.flatnonzero(exact_distances <= 1.0))
    distances = (
        search.nearest(queries, 1.0).toPandas().sort_values("id").distance.to_numpy()
    )
    np.testing.assert_allclose(distances[matched_ids], exact_distances[matched_ids])
    assert (distances <= neighbours.SLACK_FACTOR * exact_distances).mean() >= 0.9


def test_query_is_shuffled_once_per_region(spark, monkeypatch):
    tile_exprs = "x'00' AS point", "0L AS query_tile", "0L AS target_tile"
    targets_df = spark.range(8, numPartitions=1).selectExpr(
        "id", "id AS cell", *tile_exprs
    )
    query_cols = {
        "id": F.lit(9).cast("bigint"),
        "unvisited": F.lit(1.0),
        "is_early": F.lit(True),
    }
    shuffled_counts = []
    repartition = type(targets_df).repartitionById

    def spy_repartition(df, *args):
        shuffled_counts.append(df.where("id = 9").count())
        return repartition(df, *args)

    monkeypatch.setattr(type(targets_df), "repartitionById", spy_repartition)
    partitioned_df = neighbours._partition_by_region(
        targets_df.withColumns(query_cols), targets_df, n_tasks=2
    )
    assert shuffled_counts == [2]
    assert sorted(
        row.cell for row in partitioned_df.where("is_early").collect()
    ) == list(range(8))


def test_sparse_lookup_filters_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    input_df = spark.range(-5000, 5000)
    lookup_df = spark.range(-50, 50).selectExpr("int(id * 7) AS id")
    shuffled_counts = []
    spread_join = joins.spread_join

    def spy_spread_join(df, *args):
        shuffled_counts.append(df.count())
        return spread_join(df, *args)

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "spread_join", spy_spread_join)
    joined_df = joins.sparse_lookup(input_df, lookup_df, ["id"], n_facts=100)
    assert sorted(row.id for row in joined_df.collect()) == list(range(-350, 350, 7))
    assert shuffled_counts[0] < 110


def test_random_results_are_independent_of_partitioning_and_row_order(spark, awkward):
    real_df = read_table(spark, awkward.path, "real_txns")
    shuffled_df = real_df.repartition(5).sortWithinPartitions("v1")
    for transform in (
        lambda df: with_stratified_split(df).select(ROW_ID, "split"),
        lambda df: sample_columns_independently(df, [AMOUNT, "v4", LABEL]),
    ):
        assert_same_rows(transform(shuffled_df).toArrow(), transform(real_df).toArrow())

    generator = CopulaGenerator.fit(real_df)
    first, second = (
        replace(generator, cells=cells)
        .sample(spark, 350)
        .toArrow()
        .sort_by("sample_no")
        for cells in (generator.cells, generator.cells.repartition(5))
    )
    assert first.equals(second)


def test_scenario_sampling_does_not_reproduce_heavily_duplicated_payment(
    spark, awkward
):
    generator = CopulaGenerator.fit(read_table(spark, awkward.path, "real_txns"))
    synthetic_pdf = generator.sample_scenario(spark, 0, 1000, (3.0, 3.0)).toPandas()
    assert (synthetic_pdf[AMOUNT] == 3).all()
    brute_force.assert_few_duplicates(synthetic_pdf, awkward.table("real_txns"))


@pytest.mark.parametrize(
    "make",
    [
        lambda df: mid_ranks(df, Buckets.of_size(df, ["x", "y"], 4000), ["grp"]),
        lambda df: sample_columns_independently(df, ["x", "y"], key="id"),
        lambda df: with_running_total(df, "id", ["y"], ["grp"]).repartition("id"),
    ],
    ids=["ranks", "baseline", "running_total"],
)
def test_lost_shuffle_output_is_recomputed_deterministically(spark, skewed, make):
    sc = spark._jsc.sc()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    df = make(skewed)
    first_shuffle_id = sc.newShuffleId()
    expected = sorted(df.collect())
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId()))
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    assert shuffle_ids and sorted(df.collect()) == expected


def test_random_split_size_is_exact_for_large_input(spark):
    df = spark.range(1_000_003).toDF(ROW_ID)
    holdout_df = with_random_split(df, Fraction(1, 3)).where("split = 'test'")
    assert holdout_df.count() == 333_335


def test_per_group_split_sizes_are_exact_for_many_groups(spark):
    df = spark.range(60_000).selectExpr(
        f"id AS {ROW_ID}", "if(id % 3 = 0, 0, id % 5003) AS grp"
    )
    groups = with_split_per_group(df, "grp").toPandas().groupby("grp").split
    assert (
        groups.agg(lambda splits: (splits == "test").sum())
        == np.ceil(groups.size() / 4)
    ).all()


def test_random_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="repeats"):
        with_random_split(spark.range(8).selectExpr(f"1 AS {ROW_ID}"))


def test_membership_inference_detects_copied_training_rows(spark, sample):
    candidates_df = read_table(spark, sample.path, "real_txns")
    candidates_df = candidates_df.withColumn("is_member", F.hash(ROW_ID) > 0)
    results = run_membership_inference(
        candidates_df, candidates_df.where("is_member")
    ).collect()
    assert len(results) == 3 and all(
        row.is_leaking and row.attack_auc > 0.95 for row in results
    )


def test_stratified_split_is_a_pruned_scan_without_shuffle(spark, sample, capsys):
    plan = get_query_plan(training.stratified_split(spark, sample.path), capsys)
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<row_id:bigint,class_label:int>" in plan
    )


def test_preview_limits_each_partition_before_shuffle(spark, sample, capsys):
    assert "5, Partial" in get_query_plan(
        profiling.synthetic_preview(spark, sample.path), capsys
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    plan = get_query_plan(score_log.binary_metrics(spark, sample.path), capsys)
    assert "In(class_label, [0,1])" in plan and "scored_at" not in plan
    assert "memo" not in get_query_plan(
        fidelity.pair_trends_contingency(spark, sample.path), capsys
    )
