"""Target encoding for string features: replace each category with its training fraud rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.layout import FRAUD, LABEL, ROW_ID, get_feature_columns
from tabletwin.operators.balance import filter_binary_labels
from tabletwin.operators.joins import lookup
from tabletwin.sources.folders import checkpoint_and_count

N_FOLDS = 5

# Smooth each category's rate by adding this many pseudo-observations at the global rate.
PRIOR_ROWS = 10


def target_encode(
    train_df: DataFrame, test_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Target-encode every string feature in both DataFrames, treating null as its own category.

    Rates are computed out-of-fold on the training data, so a row's own label never leaks into its
    encoding. The rates stay in a DataFrame, so there is no limit on cardinality.
    """
    string_features = get_feature_columns(
        [name for name, dtype in train_df.dtypes if dtype == "string"]
    )
    if not string_features:
        return train_df, test_df
    labelled_df = filter_binary_labels(train_df)
    is_fraud = F.col(LABEL) == FRAUD
    global_rate = labelled_df.agg(F.avg(is_fraud.cast("int"))).first()[0] or 0.0
    fold = F.pmod(F.hash(ROW_ID), F.lit(N_FOLDS))
    out_of_fold_rates = (
        (F.count_if(is_fraud & (fold != holdout_fold)) + PRIOR_ROWS * global_rate)
        / (F.count_if(fold != holdout_fold) + PRIOR_ROWS)
        for holdout_fold in range(N_FOLDS)
    )
    join_keys = {name: F.xxhash64(F.lit(name), name) for name in string_features}
    exploded_df = labelled_df.withColumn(
        "category", F.explode(F.array(*join_keys.values()))
    )
    category_rates = exploded_df.groupBy("category").agg(
        F.array(*out_of_fold_rates).alias("rates")
    )
    rates_df, n_rates = checkpoint_and_count(category_rates)

    def encode(df: DataFrame) -> DataFrame:
        for name, key in join_keys.items():
            joined_df = lookup(
                df.withColumn("category", key), rates_df, ["category"], "left", n_rates
            )
            rate = F.coalesce(F.get("rates", fold), F.lit(global_rate))
            df = joined_df.withColumn(name, rate).select(df.columns)
        return df

    return encode(train_df), encode(test_df)
