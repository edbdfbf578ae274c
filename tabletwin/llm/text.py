"""Helpers for tokenisation, document row keys and Arrow UDFs over batches of texts."""

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A token delimited by ASCII whitespace, matching `bytes.split` on UTF-8 exactly.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

# A normalised token: A-Z lowercased, delimited by any non-alphanumeric ASCII character.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PLAIN_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def count_spaced_words() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(SPACED_WORD)).cast("bigint")


def plain_words() -> Column:
    """Split the `text` column into normalised tokens (see PLAIN_WORD)."""
    lower_case = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lower_case, F.lit(PLAIN_WORD), 0)


def split_plain_words(text: bytes) -> list[bytes]:
    """Tokenise a single UTF-8 text the same way as `plain_words`."""
    return text.translate(_PLAIN_BYTES).split()


def row_key() -> Column:
    """Build a compact join key that distinguishes documents even with duplicate or null ids.

    The key is never null and sorts by `doc_id`, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def map_texts(func: Callable[[Iterator[bytes]], Iterable], result_type: str) -> Column:
    """Apply `func` to each Arrow batch of the `text` column, producing one value per row.

    Texts are streamed as UTF-8 bytes, so only the batch and the current text are held in memory.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(text.as_py() for text in texts)), arrow_type)

    return map_batch(text_or_empty().cast("binary"))
