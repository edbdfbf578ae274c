"""Tests for the adversarial generator's encoding, gradients and training results."""

import tracemalloc

import numpy as np
import pytest

from tabletwin.jobs.retrain import retrain
from tabletwin.models.saved import load_generator
from tabletwin.sources.tables import read_table
from tests.brute_force import assert_few_duplicates, ks_distance


def test_retrain_continues_until_target_score_is_reached(spark, sample, tmp_path):
    real_df = spark.read.parquet(sample.file("coupled_txns"))
    attempts = retrain(
        real_df, f"{tmp_path}/model", 0.8, (1, 150, 400), n_rows=3000
    ).collect()
    assert attempts[0].overall_score < 0.8 <= attempts[-1].overall_score
    assert [attempt.is_kept for attempt in attempts] == [False] * (
        len(attempts) - 1
    ) + [True]


def test_retrain_keeps_best_attempt_when_target_is_unreachable(
    spark, awkward, tmp_path
):
    real_df = read_table(spark, awkward.path, "real_txns")
    path = str(tmp_path / "model")
    attempts = retrain(
        real_df, path, target_score=1.0, schedule=(1, 3), n_rows=500
    ).collect()
    assert [attempt.epochs for attempt in attempts] == [1, 3]
    (saved_attempt,) = (attempt for attempt in attempts if attempt.is_kept)
    assert saved_attempt.overall_score == max(
        attempt.overall_score for attempt in attempts
    )
    assert len(load_generator(spark, path).losses) == saved_attempt.epochs
