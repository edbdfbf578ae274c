"""A quality classifier: kernel ridge regression over document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the normal
equations have a fixed size and are summed over the partitions of all labelled rows. Isotonic
regression then calibrates leave-one-out ridge scores into probabilities.
"""

import math
import operator
from dataclasses import dataclass
from functools import partial
from string import digits, punctuation
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.llm.fitting import Calibration, sum_over_batches
from tabletwin.llm.measures import SYMBOLS, TextMetrics
from tabletwin.llm.text import map_texts
from tabletwin.operators.joins import spread_join
from tabletwin.sources.folders import checkpoint_and_count

THRESHOLD = 0.5

# Statistics computed from the text only, each scaled to roughly [0, 1].
STATISTICS = {
    "length": lambda text: text.n_words / (text.n_words + 100),
    "word_length": lambda text: min(text.per_word(text.word_chars) / 20, 1),
    "upper_case": lambda text: text.upper_case_share,
    "digits": lambda text: text.character_share(digits),
    "symbols": lambda text: min(text.per_word(text.count(SYMBOLS)), 1),
    "punctuation": lambda text: text.character_share(punctuation),
    "exclamations": lambda text: min(text.per_word(text.count("!?")), 1),
    "stops_and_commas": lambda text: text.character_share(".,"),
    "line_breaks": lambda text: text.per_word(len(text.lines)),
    "repeated_lines": lambda text: text.dup_line_text_share,
    "vocabulary": lambda text: math.log(len(text.word_counts) + 2, text.n_words + 2),
    "commonest_word": lambda text: text.per_word(
        max(text.word_counts.values(), default=1) - 1
    ),
    "stutter": lambda text: text.per_word(
        sum(map(operator.eq, text.words, text.words[1:]))
    ),
}

# Lower bound on the standard deviation, so scaling does not over-amplify near-constant statistics.
_MIN_SPREAD = 0.1

# Ridge scores are binned on this grid for calibration.
_SCORE_GRID = np.linspace(-0.5, 1.5, 401)

_ROWS_PER_TASK = 25_000


def document_statistics() -> Column:
    """Compute the STATISTICS of the `text` column as an array column named `statistics`."""

    def compute_statistics(text: bytes) -> list[float]:
        metrics = TextMetrics(text)
        return [statistic(metrics) for statistic in STATISTICS.values()]

    return map_texts(partial(map, compute_statistics), "array<float>").alias(
        "statistics"
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, n_features: int, seed: int) -> Self:
        """Sample random features for a Gaussian kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityClassifier:
    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        doc_stats: DataFrame,
        labels: DataFrame,
        n_features: int = 256,
        penalty: float = 0.3,
        seed: int = 42,
    ) -> Self:
        """Train on every (doc_id, `statistics`) row whose `quality` label is 0 or 1.

        Null ids and other labels are ignored, and duplicate rows each count. With only one class
        every score equals that class, and with no labelled rows every score is 0.5.
        """
        valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
            "doc_id", "quality"
        )
        joined = spread_join(
            doc_stats.select("doc_id", "statistics"), valid_labels, ["doc_id"]
        )
        train, n_rows = checkpoint_and_count(joined.drop("doc_id"))
        train = train.coalesce(n_rows // _ROWS_PER_TASK + 1)

        def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
            values = np.column_stack(
                [_to_feature_matrix(batch["statistics"]), batch["quality"]]
            )
            return np.array([values.sum(axis=0), (values**2).sum(axis=0)])

        means, mean_squares = sum_over_batches(
            train, sum_moments, (2, len(STATISTICS) + 1)
        ) / max(n_rows, 1)
        stddevs = np.sqrt(np.maximum(mean_squares - means**2, _MIN_SPREAD**2))[:-1]
        features = FourierFeatures.draw(
            stddevs * np.sqrt(len(stddevs)), n_features, seed
        )
        base_rate = float(means[-1])

        def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            mapped = features(_to_feature_matrix(batch["statistics"]))
            return mapped.T @ np.column_stack(
                [mapped, batch["quality"].to_numpy() - base_rate]
            )

        sums = sum_over_batches(
            train, build_normal_equations, (n_features, n_features + 1)
        )
        # Avoid `inv`: OpenBLAS can deadlock in it after a fork, such as the one that starts the JVM.
        inverse = np.linalg.pinv(
            sums[:, :-1] + penalty * np.eye(n_features), hermitian=True
        )
        weights = inverse @ sums[:, -1]

        def bin_leave_one_out_scores(batch: pa.RecordBatch) -> np.ndarray:
            mapped = features(_to_feature_matrix(batch["statistics"]))
            quality = batch["quality"].to_numpy()
            leverage = (mapped @ inverse * mapped).sum(axis=1)
            scores = quality - (quality - base_rate - mapped @ weights) / (1 - leverage)
            bins = np.searchsorted(_SCORE_GRID[:-1], scores)
            return np.array(
                [np.bincount(bins, w, len(_SCORE_GRID)) for w in (None, quality)]
            )

        counts = sum_over_batches(
            train, bin_leave_one_out_scores, (2, len(_SCORE_GRID))
        )
        return cls(features, weights, base_rate, Calibration.fit(_SCORE_GRID, *counts))

    def score(self, statistics: Column) -> Column:
        """Predict the probability that quality is 1. Null and empty texts count as zero words."""

        @F.arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            ridge_scores = (
                self.base_rate
                + self.features(_to_feature_matrix(values)) @ self.weights
            )
            return pa.array(self.calibration(ridge_scores))

        return predict_probability(statistics)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit a classifier on the labelled documents and keep rows that score at least `threshold`.

    The score depends only on the text, so null ids and duplicate rows get no special handling.
    All columns are preserved. Without labels every row is kept, and empty input gives empty output.
    """
    model = QualityClassifier.fit(docs.select("doc_id", document_statistics()), labels)
    return docs.filter(model.score(document_statistics()) >= threshold)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return (
        statistics.flatten().to_numpy().astype(np.float64).reshape(-1, len(STATISTICS))
    )
