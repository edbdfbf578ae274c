"""Small test corpora. All texts, keys and personal data in them are fictitious."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.sources.tables import create_literal_table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """_row _unit _copies _salt row group unit size copies target weight fingerprint root
spans words position width shingle n_words statistics score kept found verdict piece pair
a.b""".split()


def prose(seed: int, n_words: int = 120) -> str:
    rng = Random(seed)
    syllables = "ka lo mi ren tus the an or ve di sol ne".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


# Nulls, blanks, duplicate rows and ids, unusual whitespace and Unicode, and very long texts.
EDGE_CASE_ROWS = [
    (900, None, "web"),
    (901, "", None),
    (902, " \t\n\x0b\x0c\r", ""),
    (None, "a row without an id", "web"),
    (None, "another row that lacks one", None),
    (903, "One", "books"),
    (904, prose(904), "books"),
    (904, prose(904), "books"),
    (904, prose(905), "Books"),
    (-5, "ÉTÉ été İ K no break\x1cfile\x85next 😀 \x00 end\r\n", "é"),
    (906, prose(906, 60_000), "web"),
    (907, "a" * 300_000 + " " + "1" * 300_000, "😀"),
]


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition corpus from (id, text, source) rows and add CONFLICTING_COLUMNS."""
    docs = create_literal_table(
        spark, rows, "doc_id bigint, text string, source string"
    )
    return docs.repartition(3).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )


def make_doc_rows(texts: list[str | None], source: str = "web") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def make_junk_text(seed: int) -> str:
    words = prose(seed).split()
    variants = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[0]} " * 90,
    ]
    return variants[seed % len(variants)]
