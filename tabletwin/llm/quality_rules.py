"""Heuristic quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects the cost but not which documents
are kept. The order is learned from a sample: most rejections per second first.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.llm.fitting import bounded_sample
from tabletwin.llm.measures import TextMetrics
from tabletwin.llm.text import map_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

Rule = Callable[[TextMetrics], bool]

# Each rule returns True to reject a text. Most follow Rae et al. (2021), with thresholds relaxed
# for languages other than English.
RULES: Mapping[str, Rule] = {
    "too_short": lambda text: text.n_words < MIN_WORDS,
    "repeated_phrases": lambda text: 100 * text.n_repeat_words
    > MAX_REPEAT_PERCENT * text.n_words,
    "repeated_lines": lambda text: text.dup_line_text_share > 0.3,
    "many_symbols": lambda text: text.per_word(text.n_symbols) > 0.25,
    "odd_word_length": lambda text: not 2 <= text.per_word(text.word_chars) <= 15,
    "few_letters": lambda text: text.letterless_share > 0.3,
    "shouting": lambda text: text.upper_case_share > 0.6,
    "bullet_list": lambda text: text.bullet_line_share > 0.9,
    "cut_off_lines": lambda text: text.ellipsis_line_share > 0.3,
}


@dataclass(frozen=True)
class RuleStep:
    """A rule, its cost in seconds per text, and its rejection rate on the texts that reach it."""

    name: str
    rejects: Rule
    cost: float
    rejection_rate: float


@dataclass(frozen=True)
class RuleCascade:
    steps: tuple[RuleStep, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Mapping[str, Rule] = RULES,
        sample_rows: int = 2_000,
        seed: int = 42,
    ) -> Self:
        """Profile every rule on at most `sample_rows` texts, and order the rules greedily.

        Rules overlap, so each rejection rate is measured on the texts that pass the earlier rules.
        Ties go to the cheaper rule. Empty input leaves the rules in their original order.
        """
        profile = map_texts(
            partial(map, partial(_profile_rules, list(rules.values()))),
            "struct<verdicts: array<boolean>, seconds: array<double>>",
        ).alias("trial")
        sample = bounded_sample(
            docs.select("doc_id", "text"), sample_rows, seed, [profile]
        )
        seconds = (F.sum(F.col("trial.seconds")[index]) for index in range(len(rules)))
        grouped = sample.groupBy("trial.verdicts")
        stats = grouped.agg(
            F.count("*").alias("n"), F.array(*seconds).alias("seconds")
        ).collect()

        shape = (len(stats), len(rules))
        rejections = np.array([row.verdicts for row in stats], bool).reshape(shape)
        n_remaining = np.array([row.n for row in stats])
        total_seconds = np.reshape([row.seconds for row in stats], shape).sum(axis=0)
        costs = np.maximum(total_seconds / max(n_remaining.sum(), 1), 1e-9)
        pending = dict(enumerate(rules.items()))
        steps = []
        while pending:
            rates = n_remaining @ rejections / max(n_remaining.sum(), 1)
            best = next(
                index
                for index in np.lexsort([costs, -rates / costs])
                if index in pending
            )
            steps.append(
                RuleStep(*pending.pop(best), float(costs[best]), float(rates[best]))
            )
            n_remaining = n_remaining * ~rejections[:, best]
        return cls(tuple(steps))

    def apply(self, docs: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
        """Return doc_id, the `TextMetrics` named in `counts`, `rejected_by` and `kept` per row.

        `rejected_by` names the first rule that fired; later rules are not evaluated. A null or
        empty text has no words and is rejected. Null ids and duplicate rows get no special
        handling, other columns are ignored, and empty input gives empty output.
        """

        def evaluate_rules(text: bytes) -> tuple:
            metrics = TextMetrics(text)
            rejected_by = next(
                (step.name for step in self.steps if step.rejects(metrics)), None
            )
            return (
                *(getattr(metrics, name) for name in counts),
                rejected_by,
                rejected_by is None,
            )

        fields = [
            *(f"{name}: bigint" for name in counts),
            "rejected_by: string",
            "kept: boolean",
        ]
        result = map_texts(partial(map, evaluate_rules), f"struct<{', '.join(fields)}>")
        return docs.select("doc_id", result.alias("verdict")).select(
            "doc_id", "verdict.*"
        )


def _profile_rules(
    rules: Sequence[Rule], text: bytes
) -> tuple[list[bool], list[float]]:
    """Return each rule's result and CPU time, without sharing cached metrics between rules."""
    rejections, seconds = [], []
    for rule in rules:
        start_time = time.thread_time()
        rejections.append(bool(rule(TextMetrics(text))))
        seconds.append(time.thread_time() - start_time)
    return rejections, seconds
