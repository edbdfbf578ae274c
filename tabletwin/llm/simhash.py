"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, which does not use the texts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import make_unique_name
from tabletwin.llm.components import connected_components
from tabletwin.llm.hamming import N_BITS, find_hamming_edges
from tabletwin.llm.text import map_texts, row_key
from tabletwin.operators.joins import spread_join
from tabletwin.sources.folders import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_536


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, 64-bit `fingerprint` and `component_id` (its group's smallest id).

    Groups are connected components over all fingerprint pairs within Hamming distance
    `max_distance`; the search is exact. A null or empty text has fingerprint zero and is matched
    normally. Duplicate rows are all returned. Rows with a null id still connect other rows, and a
    group with only null ids has a null `component_id`. Other columns are ignored, and empty input
    gives empty output.
    """
    members = checkpoint(_assign_components(docs, shingle_words, max_distance))
    min_ids = members.groupBy("root").agg(F.min("row.doc_id").alias("component_id"))
    return spread_join(members, min_ids, ["root"]).select(
        "row.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash,
    and arbitrarily between rows with the same id and text.
    """
    key = make_unique_name("_row", docs.columns)
    members = _assign_components(docs, shingle_words, max_distance)
    keys_to_keep = members.groupBy("root").agg(F.min("row").alias(key)).select(key)
    deduplicated = docs.withColumn(key, row_key()).dropDuplicates([key])
    return deduplicated.join(keys_to_keep.hint("merge"), key, "left_semi").drop(key)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer: the bitwise majority of XXH64 shingle hashes.

    Shingles are n-grams of whitespace-delimited words with A-Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle.
    """
    shingles = _iter_shingles(text.lower().split(), shingle_words)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch).reshape(-1, N_BITS).sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _iter_shingles(words: list[bytes], length: int) -> Iterator[bytes]:
    shifted = (islice(words, offset, None) for offset in range(min(length, len(words))))
    return map(b" ".join, zip(*shifted))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and `root`, the smallest fingerprint in its component."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")
    simhash = map_texts(
        partial(map, partial(fingerprint, shingle_words=shingle_words)), "bigint"
    )
    fingerprints = checkpoint(
        docs.select(row_key().alias("row"), simhash.alias("fingerprint"))
    )
    distinct = checkpoint(fingerprints.select("fingerprint").distinct())
    roots = connected_components(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    joined = spread_join(fingerprints, roots, ["fingerprint"], "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))
