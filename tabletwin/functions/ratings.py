"""Rating tiers for quality scores and F1 retention. A null score gets the lowest rating."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ratings from best to worst, and the inclusive lower bounds of the first three.
RATINGS = ("EXCELLENT", "GOOD", "ACCEPTABLE", "NEEDS IMPROVEMENT")
QUALITY_THRESHOLDS = (0.9, 0.8, 0.7)
RETENTION_THRESHOLDS = (90, 80, 70)
QUALITY_AND_RETENTION_THRESHOLDS = ((0.85, 85), (0.75, 75), (0.65, 65))

# Recommendation for a synthetic table at each rating.
RECOMMENDATIONS = {
    "EXCELLENT": "it can stand in for the real table in most uses",
    "GOOD": "it suits development and testing",
    "ACCEPTABLE": "it is usable; check the lowest column and pair scores first",
    "NEEDS IMPROVEMENT": "train longer, or generate more rows of the rare class",
}

# Count ratios often equal a threshold; round so floating-point error cannot lower their rating.
COMPARISON_DECIMALS = 6


def _first_matching_rating(conditions: Iterable[Column]) -> Column:
    candidates = [
        F.when(condition, rating) for condition, rating in zip(conditions, RATINGS)
    ]
    return F.coalesce(*candidates, F.lit(RATINGS[-1]))


def quality_tier(score: Column) -> Column:
    """Return the rating for a quality score between 0 and 1."""
    return _first_matching_rating(
        score >= threshold for threshold in QUALITY_THRESHOLDS
    )


def retention_tier(retention_pct: Column) -> Column:
    """Return the rating for the percentage of F1 retained when training on synthetic data."""
    retention_pct = F.round(retention_pct, COMPARISON_DECIMALS)
    return _first_matching_rating(
        retention_pct >= threshold for threshold in RETENTION_THRESHOLDS
    )


def joint_status(score: Column, retention_pct: Column) -> Column:
    """Return the highest rating whose quality and retention thresholds are both met."""
    score = F.round(score, COMPARISON_DECIMALS)
    retention_pct = F.round(retention_pct, COMPARISON_DECIMALS)
    return _first_matching_rating(
        (score >= min_score) & (retention_pct >= min_retention)
        for min_score, min_retention in QUALITY_AND_RETENTION_THRESHOLDS
    )
