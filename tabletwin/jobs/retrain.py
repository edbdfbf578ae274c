"""Retraining job: train for more epochs until the synthetic data reaches a target quality score."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tabletwin.functions.ratings import QUALITY_THRESHOLDS
from tabletwin.jobs.train import SYNTHETIC_ROWS
from tabletwin.models.adversarial import AdversarialGenerator, Trainer, Training
from tabletwin.operators.pair import TablePair
from tabletwin.operators.quality import quality_scores
from tabletwin.sources.folders import checkpoint
from tabletwin.sources.tables import create_literal_table

ACCEPTABLE_SCORE = QUALITY_THRESHOLDS[-1]

# Cumulative epoch counts at which to evaluate the generator. Each attempt resumes the previous one.
EPOCH_SCHEDULE = (25, 100, 200, 300, 500)

_ATTEMPT_SCHEMA = (
    "attempt_no int, epochs int, shape_score double, trend_score double, overall_score double, "
    "tier string, is_kept boolean"
)


class _Attempt(NamedTuple):
    generator: AdversarialGenerator
    quality: Row

    @property
    def score(self) -> float:
        return self.quality.overall_score or 0.0


def retrain(
    real_df: DataFrame,
    model_path: str,
    target_score: float = ACCEPTABLE_SCORE,
    schedule: Sequence[int] = EPOCH_SCHEDULE,
    settings: Training = Training(),
    n_rows: int = SYNTHETIC_ROWS,
) -> DataFrame:
    """Train, sample and score until the quality reaches the target or the schedule ends.

    Saves the best generator. Returns one row per attempt, with the best one flagged by `is_kept`.
    """
    spark = real_df.sparkSession
    trainer = Trainer(real_df, settings)
    attempts: list[_Attempt] = []
    for completed_epochs, target_epochs in zip([0, *schedule], schedule):
        generator = trainer.train(target_epochs - completed_epochs)
        synthetic_df = checkpoint(generator.sample(spark, n_rows, settings.seed))
        attempts.append(
            _Attempt(
                generator, quality_scores(TablePair(real_df, synthetic_df)).first()
            )
        )
        if attempts[-1].score >= target_score:
            break

    best = max(attempts, key=lambda attempt: attempt.score)
    best.generator.save(spark, model_path)
    rows = [
        (attempt_no, epochs, *attempt.quality, attempt is best)
        for attempt_no, (epochs, attempt) in enumerate(zip(schedule, attempts), 1)
    ]
    return create_literal_table(spark, rows, _ATTEMPT_SCHEMA)
