"""Brute-force reference implementations of the operators, without Spark."""

import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import xxhash

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised_tokens(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def ngrams(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def mix_targets(sizes: dict, max_repeats: int = 3) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            name
            for name in weights
            if scale * weights[name] > max_repeats * sizes[name]
        ]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = max_repeats * sizes[name]
            del weights[name]


def simhash(text: str | None) -> int:
    words = whitespace_tokens((text or "").translate(_LOWER_CASE))
    shingles = ngrams(words, min(4, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def hamming_groups(fingerprints: list[int], max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the smallest one in its Hamming-distance connected component."""
    roots, unvisited = {}, set(fingerprints)
    for root in sorted(unvisited):
        queue = [root] if root in unvisited else []
        for u in queue:
            neighbours = {
                v for v in unvisited if ((u ^ v) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            queue += neighbours
            roots[u] = root
    return roots


def _find_spans(text: str | None, rules: list[tuple]) -> list[tuple]:
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def secret_spans(text: str | None) -> list[tuple]:
    keyword_pattern = "(?i)(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, lambda match: len(match[2]) >= 8),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 32),
    ]
    return _find_spans(text, rules)


def personal_spans(text: str | None) -> list[tuple]:
    def get_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_card_number(match: re.Match) -> bool:
        digits = get_digits(match)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    ]
    return _find_spans(text, rules)


def find_licence_phrases(text: str | None) -> list[tuple[str, int]]:
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    return [
        (label, start)
        for phrase, label in phrases.items()
        for start, ngram in enumerate(
            ngrams(normalised_tokens(text), len(phrase.split()))
        )
        if " ".join(ngram) == phrase
    ]


def rule_counts(text: str | None) -> dict[str, int]:
    words = whitespace_tokens(text)
    lines = [line for line in (text or "").split("\n") if whitespace_tokens(line)]
    counts = Counter(ngrams(words, 3))
    repeated = [
        start for start, ngram in enumerate(ngrams(words, 3)) if counts[ngram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeated for offset in range(3)}
        ),
    }


def overlap(text: str | None, items: list[tuple], window_words: int = 13) -> tuple:
    """Return the word count, matched word count, matching item ids and contamination flag."""
    words = normalised_tokens(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        if length := min(window_words, len(normalised_tokens(item_text))):
            item_ngrams = set(ngrams(normalised_tokens(item_text), length))
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + length))
                    item_ids.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        words
    )
    return (
        len(words),
        len(matched_positions),
        sorted(item_ids - {None}),
        is_contaminated,
    )
