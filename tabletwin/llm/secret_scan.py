"""Secret detection in text: known formats, and tokens that look more random than an identifier.

Two character-level Markov chains, one for random strings and one for ordinary identifiers, are
compared by log-likelihood ratio. Training and scanning use only built-in Spark functions, and the
scan needs no shuffle.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from string import ascii_letters, digits
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import double_array_literal, lookup_string
from tabletwin.llm.arrays import let, cumulative_sums
from tabletwin.llm.fitting import bounded_sample
from tabletwin.llm.text import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match is valid if its `group` is at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def accepts(self, match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, self.pattern, self.group))
            >= self.min_length
        )


_KEYWORD = "(?i)(password|passwd|secret|token|api_?key)"
FORMATS = (
    SecretPattern(
        "assign", _KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"

# Valid token characters. Markov state 0 represents the start of a token or any other character.
ALPHABET = ascii_letters + digits + "+/_-"
_N_STATES = len(ALPHABET) + 1
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Words common in source code identifiers, which a prose corpus may lack.
CODE_WORDS = """
abstract access account action adapter add address api application array async attribute auth base
batch buffer build builder byte cache callback channel check class click client code column command
common component config connection content context control controller convert count create current
cursor data database date debug default define delete description dialog directory display document
download element empty encode engine entry error event exception execute export factory field file
filter find format frame function get global group handle handler header height helper home html
http id image impl import index info init input instance interface internal invalid item java json
key label layout length lib library list listener load local location lock log main manager map max
message method min model module name network next node null number object offset option output
package page param parse parser path player policy pool position process product project property
provider public query queue read reader record register remove render request resource response
result runtime schema search server service session set settings size socket source sql src start
state static status storage stream string style system table target task template test text thread
time timeout type update url user util validate value version view widget width window write xml
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """log P(next | prev, random) - log P(next | prev, ordinary) for every state transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> Self:
        """Fit on the transition counts of (`token`, `is_random`) rows, skipping rows with nulls."""
        transitions = samples.dropna(subset=["token", "is_random"]).select(
            "is_random", F.explode(_encode_transitions(F.col("token"))).alias("step")
        )
        counts, state_totals = Counter(), Counter()
        for is_random, index, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random, index] = count
            state_totals[is_random, index // _N_STATES] += count

        def estimate_prob(is_random: bool, index: int) -> float:
            total = state_totals[is_random, index // _N_STATES] + smoothing * _N_STATES
            return (counts[is_random, index] + smoothing) / total

        ratios = (
            estimate_prob(True, i) / estimate_prob(False, i)
            for i in range(_N_STATES**2)
        )
        return cls(tuple(round(math.log(ratio), 4) for ratio in ratios))

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio in nats; positive values favour the random chain."""
        log_ratios = double_array_literal(self.log_ratios)
        return F.aggregate(
            _encode_transitions(token), F.lit(0.0), lambda acc, i: acc + log_ratios[i]
        )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Return each row's doc_id and `spans` (kind, start, end), in code points with end exclusive.

    Every format yields its leftmost non-overlapping matches. A token of at least `min_length`
    characters is reported as RANDOM_KIND if its log-likelihood ratio reaches `min_log_ratio`,
    unless it fully matches a known format. Spans of different kinds may overlap; they are sorted by
    start, then by kind in declaration order. A null or empty text has no spans. Null ids and
    duplicate rows get no special handling, other columns are ignored, and empty input gives empty
    output.
    """
    known_regex = "|".join(f"(?:^{fmt.pattern}$)" for fmt in FORMATS)

    def is_random(token: Column) -> Column:
        return ~token.rlike(known_regex) & (
            model.log_likelihood_ratio(token) >= min_log_ratio
        )

    token_regex = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}"
    matchers = [
        *((fmt.pattern, fmt.accepts) for fmt in FORMATS),
        (token_regex, is_random),
    ]
    kinds = [*(fmt.kind for fmt in FORMATS), RANDOM_KIND]
    spans = F.concat(
        *(_find_match_spans(rank, *matcher) for rank, matcher in enumerate(matchers))
    )

    def label_span(span: Column) -> Column:
        kind = lookup_string(kinds, span["rank"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return docs.select(
        "doc_id", F.transform(F.sort_array(spans), label_span).alias("spans")
    )


def build_labelled_tokens(
    docs: DataFrame, n_samples: int = 5_000, seed: int = 42
) -> DataFrame:
    """Generate (`token`, `is_random`) training rows for a corpus with no labelled secrets.

    Random tokens are `n_samples` digests, each in common key encodings. Ordinary tokens are
    identifiers built from `n_samples` sequences of CODE_WORDS, plus one word sequence from each of
    at most `n_samples` documents to avoid false positives on long words in the corpus's languages.
    """
    ids = docs.sparkSession.range(n_samples)
    digest = F.sha2(F.concat_ws(" ", F.lit(seed), "id"), 256)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    base62 = F.translate(base64, "+/", "")
    encodings = [digest, F.upper(digest), base64, F.translate(base64, "+/", "-_")]
    keys = F.explode(F.array(*encodings, F.lower(base62), F.upper(base62)))

    indices = (
        F.pmod(F.hash(F.lit(seed), "id", F.lit(n)), F.lit(len(CODE_WORDS)))
        for n in range(4)
    )
    code_phrases = ids.select(
        F.array(*(lookup_string(CODE_WORDS, i) for i in indices)).alias("words")
    )
    doc_words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<!\S)[a-z]{2,24}(?![^\s.,])"), 0
    )
    excerpt = let(
        doc_words, lambda words: F.slice(words, (F.size(words) / 2 + 1).cast("int"), 8)
    )
    phrases = code_phrases.union(
        bounded_sample(docs.select("doc_id", "text"), n_samples, seed, [excerpt])
    )
    identifiers = phrases.select(
        F.explode(_generate_identifiers(F.col("words"))), F.lit(False)
    )
    return ids.select(keys, F.lit(True)).union(identifiers).toDF("token", "is_random")


def _generate_identifiers(words: Column) -> Column:
    """Join the words using several naming conventions, some with a version or a date."""
    title_case = F.transform(words, lambda word: F.initcap(word))
    styles = [
        F.array_join(*style)
        for style in product([words, title_case], ["", "_", "-", "/"])
    ]
    number = F.pmod(F.hash(words), F.lit(20_000))
    numbered = [
        F.concat(styles[0], number % 100),
        F.concat(styles[1], F.lit("_v"), number % 10),
        F.concat_ws("-", F.date_from_unix_date(number), styles[2]),
        F.concat_ws("/", styles[3], number),
    ]
    return F.array(*styles, *map(F.upper, styles[:2]), *numbered)


def _encode_transitions(token: Column) -> Column:
    """Encode each state transition in the token as an index into the flattened transition matrix."""

    def encode_states(states: Column) -> Column:
        def encode_transition(state: Column, position: Column) -> Column:
            return F.coalesce(F.get(states, position - 1), F.lit(0)) * _N_STATES + state

        return F.transform(states, encode_transition)

    return let(
        F.transform(F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char)),
        encode_states,
    )


def _find_match_spans(
    rank: int, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return (start, `rank`, end) for each valid match, using cumulative match and gap lengths."""

    def to_span(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        return F.when(
            is_valid(match),
            F.struct(start, F.lit(rank).alias("rank"), end.alias("end")),
        )

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text_or_empty(), pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.filter(
            F.zip_with(matches, cumulative_sums(lengths), to_span), F.isnotnull
        )
        return F.when(F.exists(matches, is_valid), spans).otherwise(F.array())

    return let(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0), build_spans)
