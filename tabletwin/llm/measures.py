"""Surface-level text metrics, shared by the quality rules and the quality classifier."""

from collections import Counter
from functools import cached_property
from string import ascii_letters, ascii_uppercase, digits, punctuation, whitespace

import numpy as np

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# UTF-8 byte ranges: continuation bytes, and the leading bytes of non-ASCII characters.
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_LEADING_BYTES = slice(0xC0, 0x100)

_NOT_LETTERS = (digits + punctuation).encode()


class TextMetrics:
    """Lazily computed text metrics. Words are split on whitespace; ratios are 0 for empty text."""

    def __init__(self, text: bytes) -> None:
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def word_counts(self) -> Counter:
        return Counter(self.words)

    @cached_property
    def _byte_counts(self) -> list[int]:
        return np.bincount(np.frombuffer(self.text, np.uint8), minlength=256).tolist()

    def count(self, ascii_characters: str) -> int:
        return sum(map(self._byte_counts.__getitem__, ascii_characters.encode()))

    def per_word(self, count: float) -> float:
        return count / max(self.n_words, 1)

    def per_line(self, count: float) -> float:
        return count / max(len(self.lines), 1)

    def character_share(self, ascii_characters: str) -> float:
        return self.count(ascii_characters) / max(self.word_chars, 1)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return (
            len(self.text)
            - sum(self._byte_counts[_CONTINUATION_BYTES])
            - self.count(whitespace)
        )

    @property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated n-gram of REPEAT_WINDOW words."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        is_repeated = np.fromiter(map(counts.__getitem__, ngrams), np.int64) > 1
        return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))

    @property
    def upper_case_share(self) -> float:
        """Fraction of letters that are A-Z; every non-ASCII character counts as a letter."""
        n_letters = self.count(ascii_letters) + sum(self._byte_counts[_LEADING_BYTES])
        return self.count(ascii_uppercase) / max(n_letters, 1)

    @property
    def letterless_share(self) -> float:
        """Fraction of words that contain only digits and punctuation."""
        return self.per_word(
            self.n_words - len(self.text.translate(None, _NOT_LETTERS).split())
        )

    @property
    def dup_line_text_share(self) -> float:
        """Fraction of line bytes in lines that duplicate an earlier line."""
        n_bytes = sum(map(len, self.lines))
        return (n_bytes - sum(map(len, set(self.lines)))) / max(n_bytes, 1)

    @property
    def bullet_line_share(self) -> float:
        bullets = (b"- ", b"* ", "•".encode())
        return self.per_line(
            sum(line.lstrip().startswith(bullets) for line in self.lines)
        )

    @property
    def ellipsis_line_share(self) -> float:
        ellipses = (b"...", "…".encode())
        return self.per_line(
            sum(line.rstrip().endswith(ellipses) for line in self.lines)
        )
