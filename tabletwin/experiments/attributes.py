"""Attribute inference attack: test whether synthetic data reveals a record's sensitive values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import quoted
from tabletwin.operators.joins import spread_join
from tabletwin.operators.pair import TablePair
from tabletwin.operators.reshape import reindex_by_column
from tabletwin.session import run_concurrently
from tabletwin.sources.folders import checkpoint


def run_attribute_inference(
    pair: TablePair,
    quasi_identifiers: Sequence[Column],
    sensitive_columns: Sequence[str],
) -> DataFrame:
    """Measure how often a synthetic data lookup predicts each sensitive column's real value.

    The attacker matches real to synthetic rows on all `quasi_identifiers`, which must be non-null,
    and predicts the mode of the matches. The baseline is the mode of all synthetic rows, and ties
    resolve to the lowest value. `advantage` is the accuracy gain over the baseline on the
    `n_matched` real rows. Sensitive columns must have a common type; null values are excluded.
    """
    join_key = F.when(
        F.least(F.lit(True), *map(F.isnotnull, quasi_identifiers)),
        F.struct(*quasi_identifiers),
    )

    def count_values(df: DataFrame) -> DataFrame:
        exploded = F.posexplode(F.array(*map(quoted, sensitive_columns))).alias(
            "column_no", "value"
        )
        values_df = df.select(join_key.alias("known"), exploded).filter(
            F.isnotnull("value")
        )
        return checkpoint(
            values_df.groupBy(values_df.columns).agg(F.count("*").alias("n"))
        )

    real_counts_df, synthetic_counts_df = run_concurrently(
        pair.spark,
        lambda: count_values(pair.real),
        lambda: count_values(pair.synthetic),
    )
    mode_value = F.min(F.struct(-F.col("n"), "value"))["value"]
    matchable_df = synthetic_counts_df.filter(F.isnotnull("known"))
    predictions_df = matchable_df.groupBy("column_no", "known").agg(
        mode_value.alias("guess")
    )
    overall_counts_df = synthetic_counts_df.groupBy("column_no", "value").agg(
        F.sum("n").alias("n")
    )
    baselines_df = overall_counts_df.groupBy("column_no").agg(
        mode_value.alias("baseline")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")))

    is_matched = F.isnotnull("guess")
    value = F.col("value")
    totals_df = (
        spread_join(real_counts_df, predictions_df, ["column_no", "known"], "left")
        .join(F.broadcast(baselines_df), "column_no", "left")
        .groupBy("column_no")
        .agg(
            F.sum("n").alias("n_real"),
            count_rows_where(is_matched).alias("n_matched"),
            count_rows_where(value == F.col("guess")).alias("n_right"),
            count_rows_where(is_matched & (value == F.col("baseline"))).alias(
                "n_baseline_right"
            ),
        )
    )
    advantage = F.try_divide(F.col("n_right") - F.col("n_baseline_right"), "n_matched")
    reindexed_df = (
        reindex_by_column(totals_df, sensitive_columns).fillna(0).drop("column_no")
    )
    return reindexed_df.withColumn("advantage", advantage)
