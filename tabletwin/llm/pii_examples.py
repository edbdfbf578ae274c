"""Synthetic sentences with PII annotations, for training when no labelled data is available."""

from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabletwin.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    KINDS,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Template placeholders: # is a digit, % a digit 1-8, ^ uppercase, ~ lowercase and * a hex digit.
_PLACEHOLDER_CHARSETS = {
    "#": digits,
    "%": "12345678",
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "*": digits + "abcdef",
}

# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~~~~~ at ~~~~~~ dot com",
        "~~~.~~~~~~# [at] ~~~~ [dot] org",
        "~~ (at) ~~~ (dot) de",
    ],
    "ip": [
        "2001:db8::***:****",
        "2001:db8:**:****:****:***:****:****",
        "fe80::****:**:****:****",
    ],
    "card": [
        "%### #### #### ####",
        "%###-####-####-####",
        "%###.####.####.####",
        "%" + "#" * 15,
    ],
    "phone": [
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0% ## ## ## ##",
        "0%# #### ####",
    ],
    "national_id": ["%##-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "NL## ^^^^ #### #### ##",
    ],
    "address": [
        "%# ^~~~~~ Street",
        "%## ^~~~ ^~~~~~ Avenue",
        "% ^~~~~~~~ Rd",
        "%### ^~~~ Lane",
    ],
}

# Formats that are PII only when the context indicates it.
_AMBIGUOUS_TEMPLATES = {
    "card": ["#### #### #### ####", "####-####-####-####", "#" * 16],
    "phone": ["%#########", "0%### ######", "%## ### ####", "0%########"],
    "national_id": ["%########", "%## ## ####"],
    "birth_date": ["1#/0%/19##", "%.%.19##", "19##-0%-2%", "0%-1#-200#"],
}

# Formats that cause recognizer false positives: times, amounts, versions and product codes.
_HARD_NEGATIVE_TEMPLATES = [
    "1#:%#:%#",
    "**:**:**",
    "%## ### ###",
    "%#####.####",
    "0.#########",
    "9##.##.%###.##",
    "978-%-###-#####-#",
    "19##-20##",
    "^^-%##-###-####-^#",
    "^^##^^^^####^^##",
    "%# %# %# %# %# %# %#",
    "+%.#####",
    "%############",
]

_CONNECTORS = [" ", ": ", " is ", " number ", " no. ", " me on ", " at "]
_EXAMPLES_PER_TASK = 2_000


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8_000, seed: int = 42
) -> DataFrame:
    """Generate rows of `text` and its PII `spans`; about half are hard negatives with no spans."""
    schema = StructType.fromDDL(
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _generate_example(Random(f"{seed} {row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    row_ids = spark.range(
        n_examples, numPartitions=n_examples // _EXAMPLES_PER_TASK + 1
    )
    return row_ids.mapInArrow(generate_batches, schema)


def _generate_example(rng: Random) -> dict:
    kind = rng.choice(KINDS)
    context = rng.choice(["own", "own", "none", "none", "impersonal"])
    if rng.random() < 0.25:
        value = _fill_template(rng, _HARD_NEGATIVE_TEMPLATES)
        is_pii = False
    elif kind in _UNAMBIGUOUS_TEMPLATES and (
        kind not in _AMBIGUOUS_TEMPLATES or rng.random() < 0.5
    ):
        value = _with_check_digits(
            kind, _fill_template(rng, _UNAMBIGUOUS_TEMPLATES[kind])
        )
        is_pii = context != "impersonal" or kind not in ("phone", "national_id")
    else:
        value = _fill_template(rng, _AMBIGUOUS_TEMPLATES[kind])
        is_pii = context == "own"

    keywords = {"own": CONTEXT_KEYWORDS[kind], "impersonal": NON_PII_KEYWORDS}.get(
        context
    )
    keyword_phrase = (
        rng.choice(keywords.split()) + rng.choice(_CONNECTORS) if keywords else ""
    )
    prefix = _generate_filler_text(rng) + keyword_phrase
    text = (
        prefix
        + value
        + rng.choice([" ", ". ", ", ", "\n"])
        + _generate_filler_text(rng)
    )
    span = kind, len(prefix), len(prefix) + len(value)
    return {"text": text, "spans": [span] if is_pii else []}


def _fill_template(rng: Random, templates: list[str]) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))
        for char in rng.choice(templates)
    )


def _generate_filler_text(rng: Random) -> str:
    lengths = (rng.randint(2, 8) for _ in range(rng.randint(0, 8)))
    return "".join(_fill_template(rng, ["~" * length + " "]) for length in lengths)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"
    if kind == "card":
        candidates = (value[:-1] + digit for digit in digits)
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    return value
