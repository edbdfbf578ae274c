"""Privacy checks for synthetic payments: exact copies, nearest records and release validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabletwin.functions.values import all_finite, quoted, make_unique_name
from tabletwin.layout import FRAUD, LABEL, LEGITIMATE, ROW_ID, get_feature_columns
from tabletwin.operators.joins import lookup
from tabletwin.operators.moments import collect_moments
from tabletwin.operators.neighbours import NeighbourSearch
from tabletwin.operators.pair import TablePair

# A synthetic row at most this many standard deviations from a real row counts as disclosing it.
MIN_SAFE_DISTANCE = 0.1

RELEASED = "released"

# Two 64-bit hashes per row. Between two tables of a trillion rows each, the probability of any
# collision on both hashes is about 1 in 10^14.
_FINGERPRINT_COLUMNS = ("first_hash", "second_hash")


def count_exact_copies(pair: TablePair) -> DataFrame:
    """Count exact copies of real rows, and the real rows they expose, per synthetic group.

    Missing values compare equal, but a row with no values never counts as a copy. Both sides are
    aggregated by fingerprint before the join, so duplicate rows do not cause join fan-out.
    """
    columns = get_feature_columns(pair.real.columns)
    real = (
        _fingerprints(pair.real, columns, [LABEL])
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.count("*").alias("n_real"),
            F.count_if(F.col(LABEL) == FRAUD).alias("n_fraud"),
        )
    )
    synthetic = _fingerprints(pair.synthetic, columns, pair.keys)
    synthetic = synthetic.groupBy(
        *pair.keys, *_FINGERPRINT_COLUMNS, "has_values"
    ).count()
    is_copy = F.isnotnull("n_real") & F.col("has_values")

    def sum_over_copies(name: str) -> Column:
        return F.sum(F.when(is_copy, F.col(name)).otherwise(0))

    return (
        synthetic.join(real.hint("merge"), list(_FINGERPRINT_COLUMNS), "left")
        .groupBy(*pair.keys)
        .agg(
            F.sum("count").alias("n_rows"),
            sum_over_copies("count").alias("n_copies"),
            (sum_over_copies("count") / F.sum("count")).alias("copy_rate"),
            sum_over_copies("n_real").alias("n_real_exposed"),
            sum_over_copies("n_fraud").alias("n_fraud_exposed"),
        )
    )


def find_nearest_real(pair: TablePair) -> DataFrame:
    """Find the nearest `real_row_id` and its `distance` for each complete synthetic row.

    Distance is measured in real standard deviations. The match is exact within MIN_SAFE_DISTANCE
    and approximate beyond it; see `NeighbourSearch.nearest`.
    """
    columns = get_feature_columns(pair.real.columns)
    search = NeighbourSearch(
        _with_id(pair.real), columns, collect_moments(pair.real, columns)
    )
    matches = search.nearest(_with_id(pair.synthetic), MIN_SAFE_DISTANCE)
    matches = matches.withColumnsRenamed({"id": ROW_ID, "target_id": "real_row_id"})
    return pair.synthetic.select(ROW_ID, *pair.keys).join(matches, ROW_ID)


def with_release_verdict(pair: TablePair) -> DataFrame:
    """Add a `verdict` to each synthetic row: its first rejection reason, or RELEASED."""
    columns = get_feature_columns(pair.real.columns)
    moments, n_complete = _collect_moments_and_count(pair.real, columns)
    rejection_reason = (
        F.when(F.isnull(LABEL) | ~F.col(LABEL).isin(LEGITIMATE, FRAUD), "bad_label")
        .when(~all_finite(columns), "incomplete")
        .when(_is_out_of_range(moments), "out_of_range")
    )
    search = NeighbourSearch(_with_id(pair.real), columns, moments, n_complete)
    matches = search.within(
        _with_id(pair.synthetic.filter(rejection_reason.isNull())), MIN_SAFE_DISTANCE
    )
    matches = matches.select(
        F.col("id").alias(ROW_ID), F.lit("too_close").alias("verdict")
    )
    return lookup(pair.synthetic, matches, [ROW_ID], "left").withColumn(
        "verdict", F.coalesce(rejection_reason, "verdict", F.lit(RELEASED))
    )


def _collect_moments_and_count(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, Row], int]:
    """Run `collect_moments` and count the rows with no missing values in the same pass."""
    indicator = make_unique_name("complete", df.columns)
    moments = collect_moments(
        df.withColumn(indicator, F.when(all_finite(columns), 1)), [*columns, indicator]
    )
    n_complete = moments.pop(indicator).n_values if indicator in moments else 0
    return moments, n_complete


def _fingerprints(
    df: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return the passthrough columns, plus _FINGERPRINT_COLUMNS and `has_values` for `columns`."""
    # x - x + x normalizes infinities to NaN and -0.0 to 0.0, so equal rows are bitwise identical.
    values_sql = ", ".join(
        f"coalesce({x} - {x} + {x}, double('NaN'))" for x in map(quoted, columns)
    )
    hashes = (
        F.xxhash64(F.lit(name), "record").alias(name) for name in _FINGERPRINT_COLUMNS
    )
    has_values = ~F.isnan(F.array_min("record"))
    records = df.withColumn("record", F.expr(f"array({values_sql})"))
    return records.select(*passthrough_columns, *hashes, has_values.alias("has_values"))


def _with_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id", F.col(ROW_ID))


def _is_out_of_range(ranges: Mapping[str, Row]) -> Column:
    predicates = [
        f"{quoted(name)} NOT BETWEEN {row.min!r}d AND {row.max!r}d"
        for name, row in ranges.items()
    ]
    return F.expr(" OR ".join(["false", *predicates]))
