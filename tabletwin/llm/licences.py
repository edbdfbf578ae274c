"""Detect licence notices in documents using a positional index of their rarest words.

Every key phrase of a template is required, so it is enough to index each phrase's words with the
highest inverse document frequency (IDF). Each occurrence of an indexed word implies a candidate
start position. The text is compared with a template only where all of its postings agree.
"""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.llm.licence_templates import NOTICES, PHRASES
from tabletwin.llm.text import map_texts, split_plain_words

# Maximum distance, in words, between part of a notice and the position its rarest word implies.
POSITION_TOLERANCE = 4

_ANCHORS_PER_PHRASE = 2
_MATCH_SCHEMA = (
    "struct<label: string, start: bigint, end: bigint, score: double, template: int>"
)


class LicenceTemplate(NamedTuple):
    label: str
    words: list[bytes]
    key_phrases: list[range]

    @classmethod
    def of(cls, label: str, text: str) -> Self:
        words, key_phrases = [], []
        for i, part in enumerate(re.split(r"[\[\]]", text)):
            start = len(words)
            words += split_plain_words(part.encode())
            if i % 2 and len(words) > start:
                key_phrases.append(range(start, len(words)))
        if not key_phrases:
            raise ValueError(
                f"The template for {label} has no key phrase in square brackets"
            )
        return cls(label, words, key_phrases)


@dataclass(frozen=True)
class LicenceIndex:
    """A positional inverted index of licence templates.

    `postings` maps each indexed word to (template ID, offset) pairs, where the ID is an index into
    `templates`. `anchors` holds the indexed offsets of each template, rarest word first.
    """

    templates: list[LicenceTemplate]
    idf: Mapping[bytes, float]
    anchors: list[list[int]]
    postings: Mapping[bytes, list[tuple[int, int]]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        template_specs: Sequence[tuple[str, str]] = PHRASES + NOTICES,
    ) -> Self:
        """Build the index from (label, text) pairs, choosing anchor words by their IDF in `docs`."""
        templates = [LicenceTemplate.of(*spec) for spec in template_specs]
        idf = _compute_idf(
            docs, {word for template in templates for word in template.words}
        )
        anchors, postings = [], defaultdict(list)
        for template_id, template in enumerate(templates):
            sort_by_idf = partial(
                sorted, key=[-idf[word] for word in template.words].__getitem__
            )
            rarest = (
                sort_by_idf(phrase)[:_ANCHORS_PER_PHRASE]
                for phrase in template.key_phrases
            )
            anchors.append(
                sort_by_idf(offset for offsets in rarest for offset in offsets)
            )
            for offset in anchors[-1]:
                postings[template.words[offset]].append((template_id, offset))
        return cls(templates, idf, anchors, dict(postings))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words` and `matches` (label, start, end, score, template) per row.

        A template matches wherever all its key phrases occur. The score is the IDF-weighted
        fraction of template words found, and is never used to filter matches.

        Positions are zero-based offsets in normalised words, with an exclusive end. All matches,
        including overlapping ones, are returned sorted by label and start. Null or empty text has
        no words and no matches. Null IDs and duplicate rows are processed like any other row, other
        columns are ignored, and an empty input produces an empty result.
        """

        def scan_text(text: bytes) -> tuple[int, list[tuple]]:
            words = split_plain_words(text)
            verified = (
                self._verify(words, *candidate) for candidate in self._candidates(words)
            )
            return len(words), sorted(filter(None, verified))

        result_type = f"struct<n_words: bigint, matches: array<{_MATCH_SCHEMA}>>"
        scan_result = map_texts(partial(map, scan_text), result_type)
        return docs.select("doc_id", scan_result.alias("found")).select(
            "doc_id", "found.*"
        )

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield (template ID, start) pairs where all the template's postings agree on the start."""
        if self.postings.keys().isdisjoint(words):
            return
        starts = defaultdict(list)
        for position, word in enumerate(words):
            for template_id, offset in self.postings.get(word, ()):
                starts[template_id, offset].append(position - offset)
        for template_id in {template_id for template_id, _ in starts}:
            rarest_starts, *other_starts = (
                starts[template_id, offset] for offset in self.anchors[template_id]
            )
            for start in rarest_starts:
                if all(
                    _has_nearby_position(positions, start) for positions in other_starts
                ):
                    yield template_id, start

    def _verify(self, words: list[bytes], template_id: int, start: int) -> tuple | None:
        label, template_words, key_phrases = self.templates[template_id]

        def occurs(offsets: range, tolerance: int) -> bool:
            phrase = template_words[offsets.start : offsets.stop]
            expected_start = start + offsets.start
            positions = range(
                max(expected_start - tolerance, 0), expected_start + tolerance + 1
            )
            return any(
                words[position : position + len(phrase)] == phrase
                for position in positions
            )

        anchor = self.anchors[template_id][0]
        if not all(
            occurs(phrase, 0 if anchor in phrase else POSITION_TOLERANCE)
            for phrase in key_phrases
        ):
            return None
        weights = [self.idf[word] for word in template_words]
        matched = (
            weight
            for i, weight in enumerate(weights)
            if occurs(range(i, i + 1), POSITION_TOLERANCE)
        )
        score = math.fsum(matched) / math.fsum(weights)
        return (
            label,
            max(start, 0),
            min(start + len(template_words), len(words)),
            score,
            template_id,
        )


def _compute_idf(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, float]:
    """Compute the smoothed inverse document frequency of each word. Values are always positive."""

    def extract_terms(text: bytes) -> list[bytes]:
        return list(vocabulary.intersection(split_plain_words(text)))

    word_col = F.explode(map_texts(partial(map, extract_terms), "array<binary>")).alias(
        "word"
    )
    count_rows = docs.select(word_col).groupBy("word").count().collect()
    doc_freqs = Counter({bytes(word): count for word, count in count_rows})
    n_docs = docs.count()
    return {word: math.log((n_docs + 2) / (doc_freqs[word] + 1)) for word in vocabulary}


def _has_nearby_position(sorted_positions: list[int], position: int) -> bool:
    index = bisect_left(sorted_positions, position - POSITION_TOLERANCE)
    return (
        index < len(sorted_positions)
        and sorted_positions[index] <= position + POSITION_TOLERANCE
    )
