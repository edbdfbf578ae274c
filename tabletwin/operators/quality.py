"""Statistical quality report: column shapes, column pair trends and the overall score."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.ratings import quality_tier
from tabletwin.functions.values import to_number
from tabletwin.layout import LABEL, get_feature_columns
from tabletwin.operators.correlation import correlation_scores
from tabletwin.operators.frequencies import (
    category_scores,
    contingency_scores,
    precompute_joint_counts,
)
from tabletwin.operators.pair import TablePair
from tabletwin.operators.profile import (
    CATEGORICAL,
    DATETIME,
    NUMERICAL,
    categorical_columns,
    numeric_columns,
)
from tabletwin.operators.shapes import ks_scores
from tabletwin.session import run_concurrently
from tabletwin.sources.folders import checkpoint

SHAPE = "shape"
TREND = "trend"


def payment_types(pair: TablePair) -> dict[str, str]:
    """Map payment features to NUMERICAL, and the label to CATEGORICAL unless it is a grouping key."""
    types = dict.fromkeys(get_feature_columns(pair.real.columns), NUMERICAL)
    return types if LABEL in pair.keys else {**types, LABEL: CATEGORICAL}


def timestamps_to_micros(pair: TablePair, types: Mapping[str, str]) -> TablePair:
    """Convert the datetime columns of both tables to microseconds since the Unix epoch."""
    schema = pair.real.schema
    datetime_columns = [name for name, kind in types.items() if kind == DATETIME]
    return pair.with_columns(
        {name: to_number(name, schema[name].dataType) for name in datetime_columns}
    )


def score_details(pair: TablePair, types: Mapping[str, str]) -> DataFrame:
    """Return the `aspect`, `metric` and `score` of every column and column pair, per group.

    `types` maps columns to semantic types; ids and unlisted columns are ignored. Single-column
    scores have a null `column_b`. Undefined scores are null or, in grouped comparisons, omitted.
    """
    numeric = numeric_columns(types)
    categorical = categorical_columns(types)
    pair = timestamps_to_micros(pair, types).with_group_sizes()
    joint_counts = n_rows = None
    if numeric and categorical:
        joint_counts, n_rows = precompute_joint_counts(pair, numeric, categorical)

    def build_details(aspect: str, metric: str, scores: DataFrame) -> DataFrame:
        if aspect == SHAPE:
            name_columns = {
                "column_a": F.col("column_name"),
                "column_b": F.lit(None).cast("string"),
            }
            scores = scores.withColumns(name_columns)
        labels = [F.lit(aspect).alias("aspect"), F.lit(metric).alias("metric")]
        return checkpoint(
            scores.select(*pair.keys, *labels, "column_a", "column_b", "score")
        )

    jobs = []
    if numeric:
        jobs.append(
            lambda: build_details(
                SHAPE, "kolmogorov_smirnov", ks_scores(pair, numeric, n_rows=n_rows)
            )
        )
    if categorical:
        jobs.append(
            lambda: build_details(
                SHAPE,
                "total_variation",
                category_scores(pair, categorical, joint_counts),
            )
        )
    if len(numeric) > 1:
        jobs.append(
            lambda: build_details(
                TREND, "correlation", correlation_scores(pair, numeric)
            )
        )
    if categorical and len(numeric) + len(categorical) > 1:
        jobs.append(
            lambda: build_details(
                TREND,
                "contingency",
                contingency_scores(pair, numeric, categorical, joint_counts),
            )
        )
    if not jobs:
        raise ValueError("There is no numeric or categorical column to compare.")
    return reduce(DataFrame.unionByName, run_concurrently(pair.spark, *jobs))


def overall_scores(details: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Average each group's scores into `shape_score` and `trend_score`.

    `overall_score` is the mean of the two and determines the quality `tier`.
    """

    def average_score(aspect: str) -> Column:
        return F.avg(F.when(F.col("aspect") == aspect, F.col("score"))).alias(
            f"{aspect}_score"
        )

    return (
        details.groupBy(*keys)
        .agg(average_score(SHAPE), average_score(TREND))
        .withColumn("overall_score", (F.col("shape_score") + F.col("trend_score")) / 2)
        .withColumn("tier", quality_tier(F.col("overall_score")))
    )


def quality_scores(
    pair: TablePair, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute the overall quality scores per group. `types` defaults to `payment_types`."""
    return overall_scores(score_details(pair, types or payment_types(pair)), pair.keys)
