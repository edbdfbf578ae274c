"""Exact-size random train/test splits that never shuffle or sort the rows.

The hash of each row's key defines a random order. The test set is the rows whose hash is at or
below a threshold, so a split is a plain filter that is stable across repartitioning and retries.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletwin.layout import FRAUD, LABEL, LEGITIMATE, ROW_ID, SEED
from tabletwin.operators.balance import filter_binary_labels, fraud_rate_pct
from tabletwin.operators.joins import lookup
from tabletwin.operators.pair import TablePair
from tabletwin.sources.tables import create_literal_table

TRAIN = "train"
TEST = "test"
TEST_FRACTION = Fraction(1, 4)

# Radix selection: each pass over the keys resolves up to 12 more threshold bits, high bits first.
_REMAINING_BITS_AFTER_PASS = (52, 40, 28, 16, 4, 0)

# Maps row counts per stratum to test row counts per stratum.
QuotaAllocator = Callable[[Mapping[int, int]], dict[int, int]]


def apportion(total: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate `total` in proportion to `sizes` using the largest remainder method.

    Ties are broken in favour of the lower label.
    """
    total_size = max(sum(sizes.values()), 1)
    quotas = {label: size * total // total_size for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * total % total_size), label)
    )
    for label in by_remainder[: total - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def held_out_counts(
    sizes: Mapping[int, int], share: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Return test row counts per class: `share` of all rows, rounded up, allocated by size."""
    return apportion(math.ceil(sum(sizes.values()) * share), sizes)


def with_stratified_split(
    df: DataFrame, share: Fraction = TEST_FRACTION, seed: int = SEED, key: str = ROW_ID
) -> DataFrame:
    """Return the legitimate and fraud rows with a `split` column stratified exactly by class.

    `key` must be a unique integer column.
    """
    allocate_quotas = partial(held_out_counts, share=share)
    return _with_split(
        filter_binary_labels(df), F.col(LABEL), allocate_quotas, seed, key
    )


def with_random_split(
    df: DataFrame, share: Fraction = TEST_FRACTION, seed: int = SEED, key: str = ROW_ID
) -> DataFrame:
    """Add an unstratified `split` column that holds out exactly `share` of the rows, rounded up."""
    return _with_split(df, F.lit(0), partial(held_out_counts, share=share), seed, key)


def with_split_per_group(
    df: DataFrame,
    group_col: str,
    share: Fraction = TEST_FRACTION,
    seed: int = SEED,
    key: str = ROW_ID,
) -> DataFrame:
    """Split each non-null group independently, as in `with_random_split`.

    Thresholds stay in a DataFrame, so this scales to any number of groups. Hashes are counted in
    4,096 ranges by their leading bits, and only the range where a group meets its quota is sorted.
    """
    key_hash = _draw(seed, key)
    group_window = Window.partitionBy(group_col)
    leading_bits = F.shiftright(key_hash, _REMAINING_BITS_AFTER_PASS[0])
    hashes_df = df.select(
        group_col, key_hash.alias("draw"), leading_bits.alias("range")
    )
    numerator, denominator = share.as_integer_ratio()
    quota = F.expr(f"(n_rows * {numerator} + {denominator - 1}) div {denominator}")
    n_before = F.sum("count").over(group_window.orderBy("range")) - F.col("count")
    boundary_ranges = (
        hashes_df.groupBy(group_col, "range")
        .count()
        .withColumn("n_rows", F.sum("count").over(group_window))
        .withColumn("n_wanted", quota - n_before)
        .filter(F.col("n_wanted").between(1, F.col("count")))
    )
    thresholds = (
        lookup(hashes_df, boundary_ranges, [group_col, "range"])
        .withColumn("place", F.row_number().over(group_window.orderBy("draw")))
        .filter("place = n_wanted")
        .select(group_col, F.col("draw").alias("_highest"))
    )
    split = F.when(key_hash <= F.col("_highest"), TEST).otherwise(TRAIN).alias("split")
    return lookup(df, thresholds, [group_col], "left").select(*df.columns, split)


def separate_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames defined by the `split` column."""
    train, test = (
        df.filter(F.col("split") == name).drop("split") for name in (TRAIN, TEST)
    )
    return train, test


def summarise_splits(pair: TablePair) -> DataFrame:
    """Report the size, fraud rate and fraud weight of both training sets and the real test set."""
    labelled = TablePair(
        filter_binary_labels(pair.real), filter_binary_labels(pair.synthetic)
    )
    counts = labelled.by(LABEL).row_counts().collect()
    real_counts = {row[LABEL]: row.n_real for row in counts}
    test_counts = held_out_counts(real_counts)
    counts_by_split = {
        "synthetic_train": {row[LABEL]: row.n_synthetic for row in counts},
        "real_train": {
            label: real_counts[label] - test_counts[label] for label in real_counts
        },
        "real_test": test_counts,
    }
    rows = [
        (name, sum(sizes.values()), sizes.get(LEGITIMATE, 0), sizes.get(FRAUD, 0))
        for name, sizes in counts_by_split.items()
    ]
    weight = F.when(
        F.col("set_name") != "real_test", F.try_divide("n_legit", "n_fraud")
    )
    schema = "set_name string, n_rows bigint, n_legit bigint, n_fraud bigint"
    return create_literal_table(pair.spark, rows, schema).select(
        "*", fraud_rate_pct(), weight.alias("fraud_weight")
    )


def _draw(seed: int, key: str) -> Column:
    # For a fixed seed this hash is one-to-one on 64-bit keys, so unique keys never collide.
    return F.xxhash64(F.lit(seed), F.col(key).cast("bigint"))


def _with_split(
    df: DataFrame, stratum: Column, allocate_quotas: QuotaAllocator, seed: int, key: str
) -> DataFrame:
    key_hash, is_test = _draw(seed, key), F.lit(False)
    for label, threshold in _find_test_thresholds(
        df, stratum, key_hash, allocate_quotas
    ).items():
        is_test |= (stratum == label) & (key_hash <= threshold)
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def _find_test_thresholds(
    df: DataFrame, stratum: Column, key_hash: Column, allocate_quotas: QuotaAllocator
) -> dict[int, int]:
    """Find the inclusive hash threshold that exactly fills each stratum's nonzero test quota.

    Each pass counts the candidate hashes by their leading bits (at most 4,096 counts per stratum)
    and narrows the search to the range in which the quota is reached.
    """
    thresholds: dict[int, int] = {}
    remaining_quotas: dict[int, int] | None = None
    is_candidate = F.lit(True)
    for remaining_bits in _REMAINING_BITS_AFTER_PASS:
        histograms: dict[int, list[tuple[int, int]]] = {}
        leading_bits = F.shiftright(key_hash, remaining_bits)
        counts = (
            df.filter(is_candidate)
            .groupBy(stratum.alias("stratum"), leading_bits)
            .count()
        )
        for label, prefix, n_hashes in sorted(counts.collect()):
            histograms.setdefault(label, []).append(
                (prefix << remaining_bits, n_hashes)
            )
        if remaining_quotas is None:
            remaining_quotas = allocate_quotas(
                {label: sum(n for _, n in bins) for label, bins in histograms.items()}
            )

        is_candidate = F.lit(False)
        for label, bins in histograms.items():
            for lower_bound, n_hashes in bins:
                upper_bound = lower_bound + (1 << remaining_bits) - 1
                if n_hashes > remaining_quotas[label]:
                    is_candidate |= (stratum == label) & key_hash.between(
                        lower_bound, upper_bound
                    )
                    break
                remaining_quotas[label] -= n_hashes
                thresholds[label] = upper_bound
        if not any(remaining_quotas.values()):
            return thresholds
    raise ValueError(
        "The split cannot be exact because the key column repeats a value."
    )
