"""Pattern recognizers for candidate PII spans, and the features used to score them.

No pattern matches across lines, and each runs in linear time: a run of characters is only matched
from its start, without backtracking.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from tabletwin.llm.boosting import N_LEVELS

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "national_id", "iban", "birth_date", "address")


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    is_valid: bool
    is_certain: bool


def extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def passes_luhn(number: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid (ISO 13616)."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_card(value: str) -> bool:
    return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


class PatternRecognizer(NamedTuple):
    """A regex and validator. If `is_certain`, valid matches skip the model; the rest are scored."""

    kind: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool] = bool
    is_certain: bool = False


def _compile_ascii(pattern: str) -> regex.Pattern:
    return regex.compile(pattern, regex.ASCII)


_STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Place|Way"
)
_EMAIL = r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_OBFUSCATED_EMAIL = (
    r"(?<![\w.])[\w.]++ [\[(]?at[\])]? [\w-]++(?: [\[(]?dot[\])]? [a-z]{2,24}\b)+"
)
_LOCAL_PHONE = (
    r"(?:\(\d{2,5}\) ?|\d{2,5}[ .-]?)\d{3,4}[ .-]?\d{3,5}|\d\d(?:[ .]\d\d){4}"
)

RECOGNIZERS = (
    PatternRecognizer("email", _compile_ascii(_EMAIL), is_certain=True),
    PatternRecognizer(
        "ip", _compile_ascii(r"(?<!\d)\d++(?:\.\d++){3}"), _is_ipv4, is_certain=True
    ),
    PatternRecognizer(
        "card", _compile_ascii(r"\d(?:[ -]?\d++)++"), _is_card, is_certain=True
    ),
    PatternRecognizer(
        "phone", _compile_ascii(r"\+\d[ ().\d-]+\d"), _is_phone, is_certain=True
    ),
    PatternRecognizer("email", _compile_ascii(_OBFUSCATED_EMAIL)),
    PatternRecognizer(
        "ip",
        _compile_ascii(r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])"),
        lambda value: value.count("::") == 1 or value.count(":") == 7,
    ),
    PatternRecognizer(
        "card", _compile_ascii(r"\b\d{4}([ .-]?)\d{4}\1\d{4}\1\d{4}\b"), _is_card
    ),
    PatternRecognizer(
        "phone", _compile_ascii(rf"(?<![\w+])(?:{_LOCAL_PHONE})\b"), _is_phone
    ),
    PatternRecognizer(
        "national_id",
        _compile_ascii(r"\b\d{3}([ -]?)\d\d\1\d{4}\b"),
        lambda value: not value.startswith(("000", "666", "9")),
    ),
    PatternRecognizer(
        "iban",
        _compile_ascii(r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b"),
        lambda value: iban_remainder(value) == 1,
    ),
    PatternRecognizer(
        "birth_date",
        _compile_ascii(r"\b(?:\d\d?([./-])\d\d?\1\d{4}|\d{4}-\d\d-\d\d)\b"),
    ),
    PatternRecognizer(
        "address",
        _compile_ascii(
            rf"\b\d{{1,5}}(?: [A-Z][a-z]++){{1,3}} (?:{_STREET_SUFFIXES})\b"
        ),
    ),
)

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "email mail write contact",
    "ip": "ip ipv6 host client login connected",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone call tel mobile cell fax dial telefon téléphone teléfono",
    "national_id": "ssn social security taxpayer insurance",
    "iban": "iban bank account transfer konto compte cuenta",
    "birth_date": "born birth birthday dob geboren naissance nacimiento",
    "address": "address lives live home deliver resides",
}
NON_PII_KEYWORDS = """order invoice serial version isbn sku ticket build total price part receipt
tracking model released published updated population item"""

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_PREFILTER = regex.compile(r"[0-9@]|dot[ \])]")
_WORD = regex.compile(r"\w+")
_CONTEXT_CHARS = 48

# A match that fails validation is still a candidate if its length is plausible for PII.
_PLAUSIBLE_LENGTHS = range(7, 41)


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield each recognizer's leftmost non-overlapping matches; different recognizers may overlap."""
    line_end = 0
    while prefilter_match := _PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) + 1 or len(text)
        for kind, pattern, validator, is_certain in RECOGNIZERS:
            for match in pattern.finditer(text, line_start, line_end):
                is_valid = validator(match[0])
                if is_valid or len(match[0]) in _PLAUSIBLE_LENGTHS:
                    yield Candidate(
                        kind, *match.span(), is_valid, is_valid and is_certain
                    )


def extract_features(text: str, candidate: Candidate) -> list[int]:
    """Return a span's format and context features as integers below N_LEVELS."""
    kind, start, end, is_valid, _ = candidate
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    digits = extract_digits(value)
    group_sizes = [len(group) for group in _WORD.findall(value)]
    context_words = _WORD.findall(before.lower())[::-1], _WORD.findall(after.lower())
    features = [
        *(kind == known_kind for known_kind in KINDS),
        is_valid,
        len(value),
        len(digits),
        len(set(digits)),
        digits.startswith("0"),
        len(group_sizes),
        group_sizes[0],
        group_sizes[-1],
        *map(value.count, " -./:([+"),
        _is_part_of_longer_token(before[:-3:-1]),
        _is_part_of_longer_token(after[:2]),
        *(
            _keyword_distance(words, _CONTEXT_KEYWORD_SETS[kind])
            for words in context_words
        ),
        *(_keyword_distance(words, _NON_PII_KEYWORD_SET) for words in context_words),
    ]
    return [min(int(feature), N_LEVELS - 1) for feature in features]


def _is_part_of_longer_token(adjacent_chars: str) -> bool:
    """Check if the two adjacent characters (nearest first) extend a span into a longer token."""
    return (
        len(adjacent_chars) == 2
        and adjacent_chars[0] in "-./,_"
        and adjacent_chars[1].isalnum()
    )


def _keyword_distance(words: list[str], keywords: frozenset[str]) -> int:
    return next(
        (distance for distance, word in enumerate(words) if word in keywords), N_LEVELS
    )
