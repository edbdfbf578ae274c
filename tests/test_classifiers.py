"""Splits and training trials: exact set sizes, consistent counts, and held-out accuracy."""

import math

import numpy as np
import pytest

from tabletwin.layout import AMOUNT, FEATURES, LABEL, ROW_ID, RUN_ID
from tabletwin.plans import disclosure, streams, training, whole_jobs
from tabletwin.plans.fidelity_sql import QUALITY_REPORT
from tabletwin.plans.profiling_sql import IMPORTANT_COLUMNS
from tabletwin.plans.training_sql import SET_SUMMARY
from tests.brute_force import f1_score, ks_distance, row_keys, roc_auc
from tests.support import FEW_TREES, SAMPLE, with_query_result


def set_sizes(folder):
    return {
        row.set_name: row for row in folder.sql(SET_SUMMARY).to_pandas().itertuples()
    }


def join_with_real(result, folder):
    rows = result.to_pandas()
    joined = rows.merge(folder.table("real_txns"), validate="one_to_one")
    assert len(joined) == len(rows)
    return joined


def assert_scores_detect_fraud(scored, folder):
    assert scored.fraud_prob.between(0, 1).all()
    assert (scored.predicted == (scored.fraud_prob > 0.5)).all()
    assert (
        scored.groupby(row_keys(scored).astype(str)).fraud_prob.nunique() == 1
    ).all()
    if folder.is_typical:
        labelled = scored.dropna(subset=LABEL)
        assert f1_score(labelled[LABEL], labelled.predicted) >= 0.5
        assert roc_auc(labelled.fraud_prob, labelled[LABEL] == 1) >= 0.8


def assert_f1_matches_counts(trials, folder):
    test = set_sizes(folder)["real_test"]
    assert (trials.n_test_fraud == test.n_fraud).all()
    assert (trials.tp <= test.n_fraud).all() and (trials.fp <= test.n_legit).all()
    f1 = 2 * trials.tp / (trials.tp + trials.fp + trials.n_test_fraud)
    np.testing.assert_allclose(trials.f1_score, f1.fillna(0))


def assert_retention(actual, f1, real_f1):
    np.testing.assert_allclose(
        actual, 100 * f1 / np.where(real_f1 > 0, real_f1, np.nan)
    )


@with_query_result(training.real_trained_classifier)
def test_full_size_classifier_detects_fraud_in_holdout(result, folder):
    scored = join_with_real(result, folder)
    test = set_sizes(folder)["real_test"]
    assert (len(scored), scored[LABEL].sum()) == (test.n_rows, test.n_fraud)
    assert_scores_detect_fraud(scored, folder)


@with_query_result(training.stratified_split)
def test_stratified_split_preserves_class_proportions(result, folder):
    rows = join_with_real(result, folder)
    sizes = set_sizes(folder)
    for split in ("train", "test"):
        labels = rows[rows.split == split][LABEL]
        expected = sizes[f"real_{split}"]
        assert (len(labels), labels.sum()) == (expected.n_rows, expected.n_fraud)
    holdout = rows[rows.split == "test"]
    for name in (ROW_ID, "time_s", AMOUNT):
        assert not ks_distance(holdout[name], rows[name]) * len(holdout) ** 0.5 > 2


@with_query_result(training.synthetic_trained_classifier, settings=FEW_TREES)
def test_saved_synthetic_trained_classifier_scores_every_payment(result, folder):
    assert result.num_rows == len(folder.table("real_txns"))
    assert_scores_detect_fraud(join_with_real(result, folder), folder)


@with_query_result(streams.stream_fraud_scoring, settings=FEW_TREES)
def test_stream_scores_every_payment(result, folder):
    assert result.num_rows == len(folder.table("real_txns"))
    assert_scores_detect_fraud(join_with_real(result, folder), folder)


@with_query_result(training.tstr_comparison, settings=FEW_TREES)
def test_tstr_evaluates_both_classifiers_on_same_test_set(result, folder):
    trials = result.to_pandas().set_index("trained_on")
    sizes = set_sizes(folder)
    expected = {
        source: sizes[f"{source}_train"].n_rows for source in ("synthetic", "real")
    }
    assert trials.n_train.to_dict() == expected
    assert (trials.n_test == sizes["real_test"].n_rows).all()
    assert_f1_matches_counts(trials, folder)
    assert_retention(trials.f1_retention, trials.f1_score, trials.f1_score["real"])
    assert not folder.is_typical or trials.f1_score.min() >= 0.5


@with_query_result(training.tstr_by_run, settings=FEW_TREES)
def test_tstr_trains_one_classifier_per_run_with_both_classes(result, folder):
    trials = result.to_pandas().set_index(RUN_ID)
    labels = dict(list(folder.table("synth_txns").groupby(RUN_ID)[LABEL]))
    assert sorted(trials.index) == sorted(labels)
    for run_id, trial in trials.iterrows():
        n_legit, n_fraud = ((labels[run_id] == label).sum() for label in (0, 1))
        assert (trial.n_train, trial.n_train_fraud) == (n_legit + n_fraud, n_fraud)
        has_results = trial[["tp", "fp", "f1_score"]].notna()
        assert (has_results == bool(n_legit and n_fraud)).all()
    assert_f1_matches_counts(trials.dropna(subset="tp"), folder)
    assert_retention(trials.f1_retention, trials.f1_score, trials.real_f1)
    assert (
        not folder.is_typical or min(trials.f1_score.max(), trials.real_f1.min()) >= 0.5
    )


@with_query_result(training.augmentation_gain, settings=FEW_TREES)
def test_only_augmented_variant_adds_fraud_rows(result, folder):
    trials = result.to_pandas().set_index("variant")
    train = set_sizes(folder)["real_train"]
    n_augmented = max(train.n_legit, train.n_fraud) if train.n_fraud else 0
    expected = {
        "plain": train.n_fraud,
        "weighted": train.n_fraud,
        "augmented": n_augmented,
    }
    assert trials.n_train_fraud.to_dict() == expected
    assert (trials.n_train - trials.n_train_fraud == train.n_legit).all()
    assert_f1_matches_counts(trials, folder)
    np.testing.assert_allclose(
        trials.f1_gain, trials.f1_score - trials.f1_score["plain"]
    )
    assert not folder.is_typical or trials.f1_score.min() >= 0.4


@with_query_result(training.scenario_stress_test, settings=FEW_TREES)
def test_stress_scenarios_stay_within_amount_bands(result, folder):
    scenarios = result.to_pandas().set_index("scenario")
    real = folder.table("real_txns")
    bands = {"low": (-math.inf, 10), "middle": (10, 500), "high": (500, math.inf)}
    assert sorted(scenarios.index) == sorted(bands)
    for name, (low, high) in bands.items():
        row = scenarios.loc[name]
        assert (
            row.n_real_fraud
            == real[real[LABEL] == 1][AMOUNT].between(low, high, "left").sum()
        )
        if row.n_real_fraud < 2:
            assert row.n_generated == row.n_flagged == 0
            assert row[["min_amount", "max_amount", "recall_score"]].isna().all()
        else:
            assert (
                row.n_generated == 5000
                and low <= row.min_amount <= row.max_amount < high
            )
            assert row.recall_score == row.n_flagged / 5000
            assert not folder.is_typical or row.recall_score >= 0.5


@with_query_result(training.real_vs_synthetic_detection)
def test_detector_auc_meets_single_column_baseline(result, folder):
    metrics = result.to_pandas().set_index(RUN_ID)
    real = folder.table("real_txns")
    synthesis_runs = dict(list(folder.table("synth_txns").groupby(RUN_ID)))
    assert sorted(metrics.index) == sorted(synthesis_runs)
    for run_id, run in synthesis_runs.items():
        row = metrics.loc[run_id]
        n_test = math.ceil(len(run) / 4)
        assert (row.n_real, row.n_synthetic, row.n_test_synthetic) == (
            len(real),
            len(run),
            n_test,
        )
        assert np.isnan(row.auc) == (min(len(real), len(run)) < 20)
        if folder.is_typical:
            max_ks = max(ks_distance(real[name], run[name]) for name in FEATURES)
            assert row.auc >= 0.45 + max_ks / 2 - 2 / n_test**0.5
    assert not folder.is_typical or metrics.auc.min() < 0.8


@with_query_result(disclosure.membership_inference_risk)
def test_default_generator_resists_membership_inference(result, folder):
    populations = result.to_pandas().set_index("population")
    assert populations.attack_auc.dropna().between(0, 1).all()
    if n_labelled := folder.table("real_txns")[LABEL].isin([0, 1]).sum():
        overall = populations.loc["All"]
        assert (
            overall.n_members == n_labelled - overall.n_non_members == n_labelled // 2
        )
        assert not folder.is_typical or overall.attack_auc == pytest.approx(
            0.5, abs=0.05
        )
    if folder.is_typical:
        fraud = populations.loc["Fraud"]
        assert fraud.auc_low < fraud.attack_auc < fraud.auc_high
        assert fraud.is_leaking == (fraud.auc_low > 0.5) and fraud.attack_auc < 0.7


@with_query_result(whole_jobs.evaluate_job, settings=FEW_TREES)
def test_evaluation_combines_quality_and_retention(result, folder):
    (row,), (quality,) = (
        table.to_pandas().itertuples() for table in (result, folder.sql(QUALITY_REPORT))
    )
    assert row.n_real == len(folder.table("real_txns"))
    assert row.n_synthetic == len(folder.table("synth_txns"))
    assert row.n_test == set_sizes(folder)["real_test"].n_rows
    np.testing.assert_allclose(
        [row.quality_score, row.shape_score, row.trend_score],
        [quality.overall_score, quality.shape_score, quality.trend_score],
    )
    assert_retention(row.f1_retention, row.synthetic_f1, row.real_f1)
    min_score = np.minimum(100 * row.quality_score, row.f1_retention)
    n_thresholds_met = sum(min_score >= threshold for threshold in (65, 75, 85))
    assert (
        row.status
        == ("NEEDS IMPROVEMENT", "ACCEPTABLE", "GOOD", "EXCELLENT")[n_thresholds_met]
    )


@pytest.mark.folders(SAMPLE)
@with_query_result(whole_jobs.evaluate_job)
def test_both_classifiers_detect_fraud_with_default_settings(result, folder):
    assert min(result["synthetic_f1"][0].as_py(), result["real_f1"][0].as_py()) >= 0.5


@pytest.mark.folders(SAMPLE, "scant")
@with_query_result(whole_jobs.any_table_job, settings=FEW_TREES)
def test_mixed_type_synthesis_preserves_columns_and_utility(result, folder):
    (row,), real = result.to_pandas().itertuples(), folder.table("real_auths")
    assert (row.n_real, row.n_synthetic) == (len(real), 50_000)
    assert row.n_test == math.ceil(real.is_online.count() / 4)
    assert row.twin_columns.split(",") == list(real.columns.drop(["auth_id", "memo"]))
    if folder.is_typical:
        assert row.plotted_columns == "amount,credit_limit"
        assert row.quality_score >= 0.85 and min(row.synthetic_f1, row.real_f1) >= 0.7


@pytest.mark.folders(SAMPLE, "scant")
@with_query_result(whole_jobs.end_to_end_job, settings=FEW_TREES)
def test_end_to_end_job_meets_fidelity_and_utility_thresholds(result, folder):
    (row,) = result.to_pandas().itertuples()
    assert (row.n_real, row.n_synthetic) == (len(folder.table("real_txns")), 50_000)
    expected_columns = folder.sql(IMPORTANT_COLUMNS).sort_by("place")["column_name"]
    assert row.plotted_columns.split(",") == expected_columns.to_pylist()
    if folder.is_typical:
        assert row.quality_score >= 0.85 and min(row.synthetic_f1, row.real_f1) >= 0.5
