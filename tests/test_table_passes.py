"""Check how often reports scan their tables, and that shared scans preserve edge-case rows."""

from math import inf, nan

import pytest

from tabletwin.jobs.release import release
from tabletwin.layout import LABEL, RUN_ID
from tabletwin.operators import joins
from tabletwin.operators.frequencies import (
    category_scores,
    contingency_scores,
    precompute_joint_counts,
)
from tabletwin.operators.pair import TablePair
from tabletwin.plans import fidelity, score_log
from tabletwin.sources.tables import create_literal_table
from tests.support import assert_same_rows

N_ROWS = 600


class ScanCountingTable:
    """A test table of N_ROWS payments that tracks its scan count with an accumulator."""

    def __init__(self, spark, seed, *extra_columns):
        self._n_read = n_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                n_read.add(batch.num_rows)
                yield batch

        df = spark.range(N_ROWS, numPartitions=2).selectExpr(
            "id AS row_id",
            *extra_columns,
            f"randn({seed}) AS v1",
            f"exp(randn({seed + 10})) AS amount",
            f"int(id % 10 = 0) AS {LABEL}",
        )
        self.rows = df.mapInArrow(count_rows, df.schema)

    @property
    def n_passes(self):
        return self._n_read.value / N_ROWS


@pytest.fixture
def real(spark):
    return ScanCountingTable(spark, 100)


@pytest.fixture
def synthetic(spark):
    return ScanCountingTable(spark, 200, f"1 + id % 3 AS {RUN_ID}")


def test_quality_by_run_computes_run_ids_once(
    spark, sample, real, synthetic, monkeypatch
):
    monkeypatch.setattr(
        fidelity, "payments", lambda *_: TablePair(real.rows, synthetic.rows)
    )
    ranked = fidelity.quality_by_run(spark, sample.path).collect()
    assert {row.run_id: row.n_rows for row in ranked if row.n_rows} == {
        1: 200,
        2: 200,
        3: 200,
    }
    assert synthetic.n_passes <= 8


@pytest.mark.parametrize("max_broadcast", [joins.MAX_BROADCAST_ROWS, 0])
@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(1, 0), (1, 0), (2, None), (None, 1)], {1: (2, 2, 0.5), 2: (2, 0, None)}),
        ([], {}),
    ],
    ids=["nulls_and_repeats", "empty"],
)
def test_each_run_joins_real_table_once(
    spark, rows, expected, max_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    real = create_literal_table(spark, [(0,), (1,), (None,)], f"{LABEL} int")
    synthetic = create_literal_table(spark, rows, f"{RUN_ID} bigint, {LABEL} int")
    scores = category_scores(TablePair(real, synthetic).by(RUN_ID), [LABEL]).collect()
    assert {
        row.run_id: (row.n_real, row.n_synthetic, row.score) for row in scores
    } == expected


def test_assessment_reuses_joint_counts_for_row_and_class_counts(
    spark, sample, real, synthetic, monkeypatch
):
    monkeypatch.setattr(
        score_log, "payments", lambda *_: TablePair(real.rows, synthetic.rows)
    )
    assessments = score_log.final_assessment_by_run(spark, sample.path).collect()
    assert {row.run_id for row in assessments if row.quality_score} == {1, 2, 3}
    assert real.n_passes <= 6 and synthetic.n_passes <= 6


@pytest.mark.parametrize("key, n_compared", [(None, 12), (RUN_ID, 11), ("bank", 10)])
def test_shared_counts_keep_rows_with_missing_values(spark, key, n_compared):
    rows = [
        (1, 7, 0.5, 0, "a"),
        (1, 7, 0.5, 0, "a"),
        (1, 7, None, 1, "b"),
        (1, 8, nan, 1, None),
        (2, 8, inf, None, ""),
        (None, None, 2.0, 0, "a"),
    ]
    schema = f"{RUN_ID} bigint, bank int, amount double, {LABEL} int, shop string"
    synthetic = create_literal_table(spark, rows, schema)
    categorical = [LABEL, "shop"]
    pair = TablePair(synthetic.drop(RUN_ID), synthetic)
    pair = pair.by(key) if key else pair
    joint, n_rows = precompute_joint_counts(pair, ["amount"], categorical)
    assert n_rows == n_compared
    shared = category_scores(pair, categorical, joint)
    direct = category_scores(pair, categorical)
    assert_same_rows(shared.toArrow(), direct.toArrow())


@pytest.mark.parametrize(
    "rows, score", [([(1.0, 0), (None, 1), (nan, 1), (2.0, None)], 0.5), ([], None)]
)
def test_contingency_scores_exclude_missing_values(spark, rows, score):
    inputs = [(1.0, 0), (2.0, 1), (None, None)], rows
    pair = TablePair(
        *(
            create_literal_table(spark, data, f"amount double, {LABEL} int")
            for data in inputs
        )
    )
    joint, _ = precompute_joint_counts(pair, ["amount"], [LABEL])
    assert contingency_scores(pair, ["amount"], [LABEL], joint).first().score == score


def test_release_computes_verdicts_once(real, synthetic, tmp_path):
    pair = TablePair(real.rows, synthetic.rows)
    verdicts = release(pair, f"{tmp_path}/released", f"{tmp_path}/held_back")
    assert len(verdicts.collect()) == N_ROWS
    assert real.n_passes <= 3 and synthetic.n_passes <= 2


@pytest.mark.parametrize(
    "known, of_copy",
    [
        (
            [(1, 0.0, 0.0, 0), (1, 0.0, 0.0, 0), (2, 9.0, 9.0, None), (3, 5.0, nan, 0)],
            "too_close",
        ),
        ([(1, 0.0, None, 0), (2, 9.0, inf, 0)], "released"),
        ([], "released"),
    ],
    ids=["some_complete", "none_complete", "empty"],
)
def test_release_does_not_drop_invalid_or_duplicate_rows(
    spark, known, of_copy, tmp_path
):
    rows = [(1, 0.0, 0.0, 0)] * 2 + [
        (2, 5.0, 5.0, 1),
        (3, None, 1.0, 0),
        (4, 1.0, 1.0, None),
    ]
    schema = f"row_id bigint, v1 double, amount double, {LABEL} int"
    pair = TablePair(
        *(create_literal_table(spark, data, schema) for data in (known, rows))
    )
    verdicts = release(pair, f"{tmp_path}/released", f"{tmp_path}/held_back")
    expected = [of_copy, of_copy, "released", "incomplete", "bad_label"]
    assert [row.verdict for row in verdicts.orderBy("row_id").collect()] == expected
    n_released = spark.read.csv(f"{tmp_path}/released", header=True).count()
    assert n_released == expected.count("released")
    assert spark.read.parquet(f"{tmp_path}/held_back").count() == len(rows) - n_released
