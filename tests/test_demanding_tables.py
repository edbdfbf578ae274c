"""Generator edge cases: high cardinality, duplicates, narrow request ranges and sparse numerics."""

import numpy as np
import pandas as pd
import pytest

from tabletwin.layout import AMOUNT, FEATURES, LABEL
from tabletwin.models.generator import CopulaGenerator
from tabletwin.models.mixed import generate_like
from tabletwin.models.orders import OrderGenerator
from tabletwin.operators.profile import detect_types
from tabletwin.operators.summaries import Summary
from tabletwin.sources.outputs import write_table
from tabletwin.sources.tables import create_literal_table
from tabletwin.streaming.serving import order_service
from tests.brute_force import (
    assert_same_dependence,
    assert_same_marginals,
    ks_distance,
    row_keys,
)

ORDER_SCHEMA = (
    f"request_id bigint, {LABEL} int, n_rows int, min_amount double, max_amount double"
)


@pytest.fixture(scope="module")
def many_classes():
    rng = np.random.default_rng(1)
    labels = np.arange(30_000, dtype=np.int32) % 300
    return pd.DataFrame(
        {
            "few": rng.integers(0, 25, len(labels)).astype(float),
            "many": rng.integers(0, 200, len(labels)).astype(float),
            AMOUNT: (labels + rng.exponential(size=len(labels))).round(2),
            LABEL: labels,
        }
    )


def test_generator_preserves_300_classes_and_column_precision(spark, many_classes):
    generator = CopulaGenerator.fit(spark.createDataFrame(many_classes))
    synthetic = generator.sample(spark, generator.n_rows).toPandas()
    assert synthetic[LABEL].value_counts().to_dict() == dict.fromkeys(range(300), 100)
    assert synthetic.equals(synthetic.round({"few": 0, "many": 0, AMOUNT: 2}))
    for (_, generated), (_, real) in zip(
        synthetic.groupby(LABEL), many_classes.groupby(LABEL)
    ):
        assert (
            max(ks_distance(generated[name], real[name]) for name in real)
            <= 0.05 + 2 / 10
        )


def test_rare_category_combinations_preserve_conditional_distributions(spark):
    rng = np.random.default_rng(2)
    real = pd.DataFrame({"shop": rng.integers(0, 400, 6000).astype(str)})
    real["plan"] = rng.choice([1, 3, 6], len(real), p=[0.94, 0.03, 0.03])
    real["balance"] = (rng.lognormal(size=len(real)) * real.plan**2).round(2)
    real_df = spark.createDataFrame(real)
    synth = generate_like(real_df, detect_types(real_df)).toPandas()
    for plan, rows in real.groupby("plan"):
        assert (
            ks_distance(synth.balance[synth.plan == plan], rows.balance)
            <= 2 / len(rows) ** 0.5
        )


def test_narrow_range_requests_follow_distribution_of_matching_rows(spark, tmp_path):
    rng = np.random.default_rng(3)
    amounts = rng.lognormal(2, 1, 60_000).round(2)
    amounts[::50], amounts[1::200] = 14.99, 1.99
    is_shifted = (amounts == 14.99) | (amounts >= 60) & (amounts <= 63)
    v1 = rng.normal(size=len(amounts)) + 5 * is_shifted
    real = pd.DataFrame({"v1": v1, AMOUNT: amounts, LABEL: np.int32(0)})
    generator = OrderGenerator.fit(spark.createDataFrame(real))
    ranges = [(14.98, 15.0), (1.98, 2.0), (60.0, 63.0), (0.0, 1e9)]
    records = [
        (request_id, 0, 2000, *bounds) for request_id, bounds in enumerate(ranges)
    ]
    requests = write_table(
        create_literal_table(spark, records, ORDER_SCHEMA), f"{tmp_path}/orders"
    )

    generator.save(spark, f"{tmp_path}/generator")
    request_stream = spark.readStream.schema(ORDER_SCHEMA).parquet(f"{tmp_path}/orders")
    order_service(request_stream, None, str(tmp_path)).catch_up()
    batch_result = generator.fill(generator.match(requests)).toPandas()
    for rows in (batch_result, pd.read_parquet(tmp_path / "rows")):
        for bounds, (_, generated) in zip(
            ranges, rows.groupby("request_id"), strict=True
        ):
            matches = real[real[AMOUNT].between(*bounds)]
            assert (
                max(
                    ks_distance(generated[name], matches[name])
                    for name in ("v1", AMOUNT)
                )
                < 0.2
            )


def test_heavily_duplicated_payment_yields_no_near_copies(spark, sample):
    real = sample.table("real_txns").query(f"{LABEL} == 0")[list(FEATURES)].dropna()
    payment = real.iloc[0].to_numpy().copy()
    real.iloc[::3] = payment
    generator = CopulaGenerator.fit(spark.createDataFrame(real.assign(**{LABEL: 0})))
    synthetic = generator.sample(spark, generator.n_rows).toPandas()
    n_unchanged = (synthetic[list(FEATURES)] == payment).sum(axis=1)
    assert n_unchanged.max() <= len(FEATURES) / 2
    assert_same_marginals(synthetic, real)
    assert_same_dependence(synthetic, real)


def test_sparse_numeric_rows_have_low_exact_copy_rate(spark, sample):
    real = spark.read.parquet(sample.file("real_auths")).selectExpr(
        "cast(NULL AS timestamp_ntz) AS auth_ts",
        "if(auth_id % 5 < 2, NULL, amount) AS amount",
        "credit_limit",
        "entry_mode",
        LABEL,
    )
    synthetic = generate_like(real, detect_types(real)).toPandas()
    assert sorted(synthetic.sample_no) == list(range(1, real.count() + 1))
    keys = row_keys(
        synthetic.dropna(subset=[AMOUNT, "credit_limit"], how="all"), real.columns
    )
    assert keys.isin(set(row_keys(real.toPandas(), real.columns))).mean() < 0.002


def test_merged_summaries_capture_between_partition_correlation():
    trend = np.linspace(0, 1, 4000)[:, None]
    matrix = trend * [1, -1] + np.random.default_rng(4).normal(size=(4000, 2)) / 10
    merged = Summary.merged(
        [Summary.of(part) for part in np.split(matrix, [3, 50, 900, 2500])]
    )
    np.testing.assert_allclose(
        merged.correlation, Summary.of(matrix).correlation, atol=0.02
    )
