"""Classifier two-sample test: measure how distinguishable synthetic rows are from real rows."""

from functools import partial, reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.layout import RUN_ID, SEED
from tabletwin.models.classifier import MIN_TRAINING_TASK_ROWS, input_stages
from tabletwin.operators.metrics import roc_auc
from tabletwin.operators.pair import TablePair
from tabletwin.operators.reshape import task_count
from tabletwin.operators.split import (
    held_out_counts,
    separate_train_test,
    with_random_split,
    with_split_per_group,
)
from tabletwin.session import run_concurrently
from tabletwin.sources.folders import checkpoint
from tabletwin.sources.outputs import stage_partitioned
from tabletwin.sources.tables import create_literal_table

# A small random forest detects distribution shifts and broken column dependencies. Unlike boosted
# trees, its trees train in parallel, so it scans the data only once per depth level.
DETECTOR_TREES = 24
DETECTOR_DEPTH = 5

MIN_SIDE_ROWS = 20

_SIZES_SCHEMA = (
    "run_id bigint, n_real bigint, n_synthetic bigint, n_test_synthetic bigint"
)


def detectability_by_run(pair: TablePair) -> DataFrame:
    """Return the detector's held-out `auc` per run: 0.5 is indistinguishable, 1 fully separable.

    The AUC is null if the real table or the synthetic run has fewer than MIN_SIDE_ROWS rows.
    """
    n_real, run_sizes, real_df, synthetic_df = run_concurrently(
        pair.spark,
        pair.real.count,
        lambda: dict(pair.synthetic.groupBy(RUN_ID).count().collect()),
        lambda: with_random_split(pair.real),
        lambda: stage_partitioned(with_split_per_group(pair.synthetic, RUN_ID), RUN_ID),
    )
    rows = [
        (run, n_real, n, held_out_counts({run: n})[run]) for run, n in run_sizes.items()
    ]
    sizes_df = create_literal_table(pair.spark, rows, _SIZES_SCHEMA)
    eligible_runs = [
        run for run, n_rows in run_sizes.items() if min(n_real, n_rows) >= MIN_SIDE_ROWS
    ]
    if not eligible_runs:
        return sizes_df.withColumn("auc", F.lit(None).cast("double"))
    feature_pipeline = input_stages(separate_train_test(real_df)[0])

    def assemble_features(df: DataFrame, n_rows: int, is_real: bool) -> DataFrame:
        features_df = feature_pipeline.transform(df).select("split", "features")
        literals = {
            "is_real": is_real,
            "label": int(not is_real),
            "weight": n_real / n_rows,
        }
        labelled_df = features_df.withColumns(
            {name: F.lit(value) for name, value in literals.items()}
        )
        return checkpoint(
            labelled_df.coalesce(task_count(pair.spark, n_rows, MIN_TRAINING_TASK_ROWS))
        )

    real_features_df = assemble_features(real_df, n_real, is_real=True)

    def train_and_score(run_id: int) -> DataFrame:
        run_df = assemble_features(
            synthetic_df.filter(F.col(RUN_ID) == run_id),
            run_sizes[run_id],
            is_real=False,
        )
        train_df, test_df = separate_train_test(real_features_df.union(run_df))
        detector = RandomForestClassifier(
            weightCol="weight",
            numTrees=DETECTOR_TREES,
            maxDepth=DETECTOR_DEPTH,
            seed=SEED,
        ).fit(train_df)
        return detector.transform(test_df).select(
            F.lit(run_id).cast("bigint").alias(RUN_ID),
            "is_real",
            vector_to_array(F.col("probability"))[1].alias("suspicion"),
        )

    score_dfs = run_concurrently(
        pair.spark, *(partial(train_and_score, run_id) for run_id in eligible_runs)
    )
    auc_df = roc_auc(
        reduce(DataFrame.union, score_dfs), "suspicion", ~F.col("is_real"), [RUN_ID]
    )
    return sizes_df.join(auc_df.select(RUN_ID, "auc"), RUN_ID, "left")
