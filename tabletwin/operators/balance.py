"""Class counts, imbalance ratios and fraud rates for a single table or a real/synthetic pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import percent
from tabletwin.layout import CLASS_NAMES, FRAUD, LABEL, LEGITIMATE
from tabletwin.operators.joins import lookup
from tabletwin.operators.pair import TablePair


def filter_binary_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the rows labelled legitimate or fraud."""
    return df.filter(F.col(label).isin(LEGITIMATE, FRAUD))


def class_counts(label: str = LABEL) -> list[Column]:
    """Return the aggregates `n_rows` (including unlabelled rows), `n_legit` and `n_fraud`."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(F.col(label) == LEGITIMATE).alias("n_legit"),
        F.count_if(F.col(label) == FRAUD).alias("n_fraud"),
    ]


def fraud_rate_pct() -> Column:
    """Compute the fraud rate as a percentage from the `class_counts` columns."""
    return percent("n_fraud", "n_rows").alias("fraud_rate_pct")


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each label's row count and percentage; the total includes unlabelled rows."""
    class_name = F.when(F.col(label) == FRAUD, CLASS_NAMES[FRAUD]).otherwise(
        CLASS_NAMES[LEGITIMATE]
    )
    return (
        df.filter(F.isnotnull(label))
        .groupBy(label)
        .agg(F.count("*").alias("n_rows"))
        .select(
            label,
            class_name.alias("class_name"),
            "n_rows",
            _row_count(df).alias("n_total"),
        )
        .withColumn("pct", percent("n_rows", "n_total"))
        .orderBy(label)
    )


def class_imbalance(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute class counts, the fraud rate and the legitimate-to-fraud ratio per group.

    The ratio is null unless exactly those two classes are present.
    """
    n_rows, n_legit, n_fraud = class_counts(label)
    is_binary = (F.col("n_classes") == 2) & (F.least("n_legit", "n_fraud") > 0)
    return (
        df.groupBy(*by)
        .agg(n_rows, F.count_distinct(label).alias("n_classes"), n_legit, n_fraud)
        .withColumn(
            "imbalance_ratio", F.when(is_binary, F.try_divide("n_legit", "n_fraud"))
        )
        .select("*", fraud_rate_pct())
    )


def compare_classes(pair: TablePair, label: str = LABEL) -> DataFrame:
    """Return each label's real and synthetic counts, percentages and absolute percentage gap."""
    class_name = F.coalesce(
        *(F.when(F.col(label) == code, name) for code, name in CLASS_NAMES.items())
    )
    return (
        pair.by(label)
        .row_counts()
        .select(
            label,
            class_name.alias("class_name"),
            "n_real",
            "n_synthetic",
            percent("n_real", _row_count(pair.real)).alias("real_pct"),
            percent("n_synthetic", _row_count(pair.synthetic)).alias("synthetic_pct"),
        )
        .withColumn("gap_pct", F.abs(F.col("real_pct") - F.col("synthetic_pct")))
        .orderBy(label)
    )


def fraud_rate_gap(pair: TablePair, label: str = LABEL) -> DataFrame:
    """Compute the real and synthetic fraud rates and their absolute difference per group."""
    is_real = F.col("is_real")
    is_synthetic = ~F.col("is_real")
    is_fraud = F.col(label) == FRAUD

    def compute_fraud_rate(side_filter: Column) -> Column:
        return percent(F.count_if(side_filter & is_fraud), F.count_if(side_filter))

    return (
        pair.stacked([label])
        .groupBy(*pair.keys)
        .agg(
            F.count_if(is_real).alias("n_real"),
            F.count_if(is_synthetic).alias("n_synthetic"),
            compute_fraud_rate(is_real).alias("real_rate_pct"),
            compute_fraud_rate(is_synthetic).alias("synthetic_rate_pct"),
        )
        .withColumn(
            "gap_pct", F.abs(F.col("real_rate_pct") - F.col("synthetic_rate_pct"))
        )
    )


def with_class_weights(
    df: DataFrame, by: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return legitimate and fraud rows with a `row_weight` that balances each group's classes."""
    labelled_df = filter_binary_labels(df, label)
    ratios = (
        labelled_df.groupBy(*by)
        .agg(*class_counts(label))
        .select(*by, F.try_divide("n_legit", "n_fraud").alias("row_weight"))
    )
    weight = F.when(F.col(label) == FRAUD, F.col("row_weight")).otherwise(1.0)
    return lookup(labelled_df, ratios, by).select(
        *df.columns, weight.alias("row_weight")
    )


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
