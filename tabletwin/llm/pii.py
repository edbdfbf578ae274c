"""Detect and redact PII using gradient boosting over candidate spans.

High-recall recognizers produce overlapping candidates. Those that pass strict format validation
are always accepted. Boosted trees score the rest on format and context, and a per-kind threshold
is applied to the calibrated probability. Scanning is a single pass over the texts, with no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.llm.boosting import BoostedTrees
from tabletwin.llm.fitting import Calibration, bounded_sample
from tabletwin.llm.pii_candidates import (
    KINDS,
    Candidate,
    extract_features,
    find_candidates,
)
from tabletwin.llm.text import map_texts

_SPAN_SCHEMA = "struct<kind: string, start: bigint, end: bigint, score: double, is_certain: boolean>"
_LABELLED_SCHEMA = "text_hash bigint, kind string, features array<bigint>, label boolean, held_out boolean"

# Approximate amount of text whose candidates are scored in one batch.
_CHARACTERS_PER_BATCH = 1_000_000

# Invalid UTF-8 bytes count as one character each and are preserved during redaction.
_ENCODING = ("utf-8", "surrogateescape")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    is_certain: bool


@dataclass(frozen=True)
class PiiDetector:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        min_precision: float = 0.95,
        max_candidates: int = 20_000,
        seed: int = 42,
    ) -> Self:
        """Train on rows of `text` and ground-truth `spans` (kind, start, end).

        At most `max_candidates` labelled candidates are sampled and split 75/25 by text into
        training and holdout sets. The holdout set is used to calibrate the trees and to find each
        kind's lowest threshold (at least 0.5) that reaches `min_precision`. If there is no such
        threshold, model-scored spans of that kind are never accepted.
        """
        held_out = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(4)) == 0
        texts = annotated.filter(F.col("text").isNotNull())
        labelled = texts.select(
            "text", "spans", held_out, F.xxhash64("text")
        ).mapInArrow(_label_candidates, _LABELLED_SCHEMA)
        sample = bounded_sample(labelled, max_candidates, seed).toArrow()
        if not sample.num_rows:
            raise ValueError(
                "The annotated texts hold no candidate spans to learn from"
            )
        kinds, features, labels, is_holdout = (
            sample[name].to_numpy() for name in labelled.columns[1:]
        )
        features = np.stack(features)

        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        margins, kinds, labels = (
            trees.margins(features[is_holdout]),
            kinds[is_holdout],
            labels[is_holdout],
        )
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        calibration = Calibration.fit(
            unique_margins, np.bincount(inverse), np.bincount(inverse, labels)
        )
        scores = calibration(margins)
        thresholds = {
            kind: _find_lowest_threshold(
                scores[kinds == kind], labels[kinds == kind], min_precision
            )
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id and detected `spans` (kind, start, end, score, is_certain).

        Offsets are in code points, end exclusive. Spans are sorted by start, then in KINDS order.
        Only `is_certain` spans may overlap. Conflicts between model-scored spans are resolved by
        highest score, then longest span, then earliest start. Null or empty texts have no spans.
        Null ids and duplicate rows are processed normally, other columns are ignored, and empty
        input returns an empty result.
        """

        def detect_spans(texts: Iterator[bytes]) -> Iterator[list[Span]]:
            return (spans for _, spans in self._scan(texts))

        return docs.select(
            "doc_id", map_texts(detect_spans, f"array<{_SPAN_SCHEMA}>").alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span detected by `find` with a placeholder for its kind, such as [EMAIL].

        All rows and columns are preserved. Overlapping spans are merged into one placeholder. Null
        texts and texts without spans are unchanged.
        """

        def redact_texts(texts: Iterator[bytes]) -> Iterator[bytes | None]:
            for text, spans in self._scan(texts):
                yield _replace(text, spans).encode(*_ENCODING) if spans else None

        redacted = map_texts(redact_texts, "binary").cast("string")
        return docs.withColumn("text", F.coalesce(redacted, "text"))

    def _scan(self, texts: Iterator[bytes]) -> Iterator[tuple[str, list[Span]]]:
        for batch in _iter_decoded_batches(texts):
            text_candidates = [(text, list(find_candidates(text))) for text in batch]
            features = [
                extract_features(text, candidate)
                for text, candidates in text_candidates
                for candidate in candidates
                if not candidate.is_certain
            ]
            margins = self.trees.margins(np.array(features)) if features else []
            scores = iter(self.calibration(margins))
            for text, candidates in text_candidates:
                scored = [
                    (1.0 if candidate.is_certain else next(scores), candidate)
                    for candidate in candidates
                ]
                yield text, self._select(scored, len(text)) if scored else []

    def _select(
        self, scored: list[tuple[float, Candidate]], n_characters: int
    ) -> list[Span]:
        eligible = [
            Span(
                candidate.kind,
                candidate.start,
                candidate.end,
                score,
                candidate.is_certain,
            )
            for score, candidate in scored
            if candidate.is_certain or score >= self.thresholds[candidate.kind]
        ]
        eligible.sort(
            key=lambda span: (
                -span.is_certain,
                -span.score,
                span.start - span.end,
                span.start,
            )
        )
        is_covered = np.zeros(n_characters, bool)
        selected = []
        for span in eligible:
            if span.is_certain or not is_covered[span.start : span.end].any():
                is_covered[span.start : span.end] = True
                selected.append(span)
        return sorted(selected, key=lambda span: (span.start, KINDS.index(span.kind)))


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each candidate that needs scoring by whether it exactly matches an annotated span."""
    for batch in batches:
        rows = []
        for text, spans, held_out, text_hash in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            true_spans = {
                (span["kind"], span["start"], span["end"]) for span in spans or ()
            }
            rows += [
                {
                    "text_hash": text_hash,
                    "kind": candidate.kind,
                    "features": extract_features(text, candidate),
                    "label": (candidate.kind, candidate.start, candidate.end)
                    in true_spans,
                    "held_out": held_out,
                }
                for candidate in find_candidates(text)
                if not candidate.is_certain
            ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _find_lowest_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 51):
        selected = labels[scores >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _iter_decoded_batches(texts: Iterator[bytes]) -> Iterator[list[str]]:
    batch, n_bytes = [], 0
    for text in texts:
        batch.append(text.decode(*_ENCODING))
        n_bytes += len(text)
        if n_bytes >= _CHARACTERS_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    yield batch


def _replace(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
