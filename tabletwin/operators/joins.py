"""Joins between per-group lookup tables and large tables with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tabletwin.functions.values import quoted, make_unique_name
from tabletwin.sources.folders import checkpoint

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Only the most frequent keys are salted. Any key beyond this limit has under 0.1% of the rows.
MAX_SALTED_KEYS = 1_000
MIN_SALTED_ROWS = 1_000

_FIELD_BYTES = 8

# Bloom filter size in 64-bit words; the false positive rate is about 3% per million keys inserted.
_BLOOM_FILTER_WORDS = 500_000


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_facts: int | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join `rows` to a lookup table that grows with the group count.

    `lookup_df` is checkpointed unless its row count is passed as `n_facts`, which marks it as
    already materialized. If it fits within MAX_BROADCAST_ROWS and MAX_BROADCAST_BYTES, it is
    broadcast to avoid shuffling `rows`. Otherwise this falls back to `spread_join`.
    """
    if n_facts is None:
        lookup_df = checkpoint(lookup_df)
    if _fits_broadcast(lookup_df, n_facts):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return spread_join(rows, lookup_df, on, how)


def sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], n_facts: int
) -> DataFrame:
    """Inner join `rows` to a materialized lookup table in which most rows have no match.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead,
    and only the rows that pass the filter are shuffled.
    """
    if _fits_broadcast(lookup_df, n_facts):
        return rows.join(F.broadcast(lookup_df), list(on))
    key_hash = F.xxhash64(
        *(F.col(quoted(name)).cast(rows.schema[name].dataType) for name in on)
    )
    word_no = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = lookup_df.groupBy(word_no.alias("_word_no")).agg(
        F.bit_or(bit_mask).alias("_word")
    )
    might_match = (word_no == F.col("_word_no")) & (
        bit_mask.bitwiseAND(F.col("_word")) != 0
    )
    return spread_join(
        rows.join(F.broadcast(bloom_filter), might_match, "left_semi"), lookup_df, on
    )


def spread_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join, salting hot keys to distribute their rows across shuffle partitions.

    Key frequencies in `rows` are counted first. Only lookup rows for hot keys are replicated, so a
    join on a unique key stays unsalted.
    """
    key_hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    key_counts = rows.groupBy(F.expr(key_hash_sql).alias("key")).count()
    hot_keys = key_counts.filter(F.col("count") >= MIN_SALTED_ROWS).orderBy(
        F.desc("count")
    )
    hot_key_hashes = [f"{row.key}L" for row in hot_keys.take(MAX_SALTED_KEYS)]
    if not hot_key_hashes:
        return rows.join(lookup_df.hint("merge"), list(on), how)

    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.expr(
        f"if({key_hash_sql} IN ({', '.join(hot_key_hashes)}), {n_partitions}, 1)"
    )
    salt_col = make_unique_name("_salt", [*rows.columns, *lookup_df.columns])
    hashable_cols = [
        quoted(name) for name, dtype in rows.dtypes if not _is_unhashable(dtype)
    ]
    salted_df = rows.withColumn(salt_col, F.pmod(F.hash(*hashable_cols), n_salts))
    # A join key must have the same type on both sides to produce the same hash.
    cast_lookup_df = lookup_df.withColumns(
        {name: lookup_df[name].cast(rows.schema[name].dataType) for name in on}
    )
    replicated_df = cast_lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, salt_col], how).drop(
        salt_col
    )


def _fits_broadcast(lookup_df: DataFrame, n_facts: int | None) -> bool:
    """Check the broadcast limits, scanning the table only if its row count or width is unknown."""
    row_bytes = _estimate_bytes(F.struct("*"), lookup_df.schema)
    if n_facts is not None and isinstance(row_bytes, int):
        n_bytes = n_facts * row_bytes
    else:
        n_facts, n_bytes = lookup_df.agg(F.count("*"), F.sum(F.lit(row_bytes))).first()
    return n_facts <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size, as an int for fixed-width types or a Column otherwise."""
    zero = F.lit(0).cast("bigint")
    match data_type:
        case StructType():
            return sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
        case StringType() | BinaryType() | MapType() | VariantType():
            payload_bytes = F.octet_length(value.cast("string"))
        case _:
            return _FIELD_BYTES
    return F.coalesce(payload_bytes, zero) + _FIELD_BYTES


def _is_unhashable(type_name: str) -> bool:
    return "map<" in type_name or "variant" in type_name
