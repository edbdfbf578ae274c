"""Synthetic versions of mixed-type tables, checked for exact matches with real rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import to_number, quoted
from tabletwin.layout import LABEL, SEED
from tabletwin.models.generator import CopulaGenerator
from tabletwin.operators.joins import lookup, spread_join
from tabletwin.operators.profile import categorical_columns, numeric_columns
from tabletwin.sources.folders import checkpoint, checkpoint_and_count

# Stop resampling when a pass eliminates less than this share of the remaining exact matches.
MIN_PROGRESS = 0.25


def generate_like(
    real: DataFrame, types: Mapping[str, str], label: str = LABEL, seed: int = SEED
) -> DataFrame:
    """Generate as many rows as `real`, with a 1-based `sample_no` and the non-ID `types` columns.

    With few or low-precision numeric columns, a sampled row may match a real one by chance. Such
    rows are resampled. Rows with only categorical values are exempt, as they have nothing to vary.
    """
    spark = real.sparkSession
    generator = CopulaGenerator.fit_table(real, types, label)
    numeric_cols = [
        to_number(name, real.schema[name].dataType) for name in numeric_columns(types)
    ]
    hash_cols = [
        *numeric_cols,
        *(F.col(quoted(name)) for name in categorical_columns(types)),
    ]
    row_hash = F.xxhash64(*map(F.xxhash64, hash_cols)).alias("record")
    has_number = F.isnotnull(F.coalesce(*numeric_cols, F.lit(None)))
    real_hashes = checkpoint(real.filter(has_number).select(row_hash).distinct())

    synthetic = sampled = checkpoint(generator.sample(spark, generator.n_rows, seed))
    n_sampled = generator.n_rows
    while True:
        sampled_hashes = sampled.select("sample_no", row_hash)
        matches = spread_join(sampled_hashes, real_hashes, ["record"], "left_semi")
        match_ids, n_matches = checkpoint_and_count(matches.select("sample_no"))
        if not 0 < n_matches <= (1 - MIN_PROGRESS) * n_sampled:
            return synthetic
        seed, n_sampled = seed + 1, n_matches
        resampled = generator.sample(spark, generator.n_rows, seed)
        sampled = checkpoint(
            lookup(resampled, match_ids, ["sample_no"], "left_semi", n_matches)
        )
        synthetic = lookup(
            synthetic, match_ids, ["sample_no"], "left_anti", n_matches
        ).union(sampled)
