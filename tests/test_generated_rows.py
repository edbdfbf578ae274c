"""Generated tables match the real distributions without duplicating real rows."""

import numpy as np
import pandas as pd
import pytest

from tabletwin.layout import AMOUNT, LABEL, PAYMENT_COLUMNS
from tabletwin.plans import streams, whole_jobs
from tests.brute_force import (
    assert_few_duplicates,
    assert_same_dependence,
    assert_same_marginals,
    assert_within_real_range,
    ks_distance,
)
from tests.support import SAMPLE, with_query_result


def assert_sequential(numbers, n_rows):
    assert sorted(numbers) == list(range(1, n_rows + 1))


def assert_class_distributions_match(generated, real):
    assert set(generated[LABEL]) <= set(real[LABEL].dropna())
    assert_within_real_range(generated, real)
    assert_few_duplicates(generated, real)
    for label, rows in generated.groupby(LABEL):
        assert_same_marginals(rows, real[real[LABEL] == label])
        assert_same_dependence(rows, real[real[LABEL] == label])


def orders_with_matches(folder):
    """Yield each distinct request, with null bounds set to infinity, and its matching real rows."""
    real = folder.table("real_txns").dropna(subset=[LABEL, AMOUNT])
    requests = pd.read_parquet(folder.file("sample_requests")).drop_duplicates(
        "request_id"
    )
    for request in requests.fillna(
        {"min_amount": -np.inf, "max_amount": np.inf}
    ).itertuples():
        in_class = np.isnan(request.class_label) | (real[LABEL] == request.class_label)
        yield request, real[
            in_class & real[AMOUNT].between(request.min_amount, request.max_amount)
        ]


@pytest.mark.folders(SAMPLE, "awkward", "scant")
@with_query_result(whole_jobs.train_generate_job)
def test_training_job_preserves_class_proportions(result, folder):
    real = folder.table("real_txns")
    generated = result.to_pandas()
    assert result.column_names == list(PAYMENT_COLUMNS)
    assert len(generated) == 50_000
    for label, proportion in real[LABEL].value_counts(normalize=True).items():
        assert abs((generated[LABEL] == label).sum() - 50_000 * proportion) <= 1
    assert_class_distributions_match(generated, real)


@with_query_result(streams.stream_sample_requests)
def test_stream_emits_one_receipt_per_request(result, folder):
    receipts = {row.request_id: row for row in result.to_pandas().itertuples()}
    assert len(receipts) == result.num_rows
    for request, matches in orders_with_matches(folder):
        receipt = receipts.pop(request.request_id)
        lowest = receipt.lowest_amount
        highest = receipt.highest_amount
        if request.n_rows > 0 and len(matches) >= 2:
            assert (receipt.status, receipt.n_delivered) == ("filled", request.n_rows)
            assert request.min_amount <= lowest <= highest <= request.max_amount
        else:
            assert receipt.status == (
                "unreachable" if request.n_rows > 0 else "invalid"
            )
            assert receipt.n_delivered == 0 and np.isnan([lowest, highest]).all()
    assert not receipts


@with_query_result(streams.stream_generator_refresh)
def test_stream_trained_generator_matches_per_class_distributions(result, folder):
    real = folder.table("real_txns")
    rows = result.to_pandas()
    assert (
        dict(zip(rows[LABEL], rows.n_learned)) == real[LABEL].value_counts().to_dict()
    )
    for _, class_rows in rows.groupby(LABEL):
        assert_sequential(class_rows.sample_no, 5000)
    assert_class_distributions_match(rows, real)
