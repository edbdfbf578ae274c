"""Streaming monitors: class balance, summary statistics, classifier metrics and distribution drift.

None of them uses a watermark, so late rows are always counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import lookup_string
from tabletwin.layout import AMOUNT, MEASURE_COLUMNS, RUN_ID, SUMMARY_COLUMNS, TIME
from tabletwin.operators.balance import class_counts, fraud_rate_pct
from tabletwin.operators.metrics import (
    MODEL_KEY,
    class_scores,
    count_outcomes,
    clean_score_log,
)
from tabletwin.operators.moments import column_moments
from tabletwin.operators.ranks import exact_quantiles
from tabletwin.operators.reshape import melt
from tabletwin.sources.folders import checkpoint
from tabletwin.sources.tables import create_literal_table
from tabletwin.streaming.job import StreamJob, build_upsert_job, drop_local_duplicates

SECONDS_PER_HOUR = 3600
MAX_TIME = 1e15
DRIFT_BINS = 10


def hourly_class_balance(payments: DataFrame, folder: str) -> StreamJob:
    """Track class counts and fraud rate per `hour_no` of payment time."""
    hourly_counts = (
        payments.filter(F.abs(TIME) <= MAX_TIME)
        .groupBy(F.floor(F.col(TIME) / SECONDS_PER_HOUR).alias("hour_no"))
        .agg(*class_counts())
        .select("*", fraud_rate_pct())
    )
    return build_upsert_job(hourly_counts, folder, ["hour_no"])


def run_summaries(
    synthetic: DataFrame,
    real: DataFrame,
    folder: str,
    columns: Sequence[str] = SUMMARY_COLUMNS,
) -> StreamJob:
    """Track each run's mean, std, min and max, joined with the static real table's mean and std."""
    real_moments = checkpoint(column_moments(real, columns))
    real_moments = real_moments.selectExpr(
        "column_no", "mean AS real_mean", "std AS real_std"
    )

    def join_with_real(updates: DataFrame) -> DataFrame:
        return updates.join(F.broadcast(real_moments), "column_no", "left").select(
            RUN_ID,
            lookup_string(columns, "column_no").alias("column_name"),
            "n_values",
            *(
                F.col(name).alias(f"synth_{name}")
                for name in ("mean", "std", "min", "max")
            ),
            "real_mean",
            "real_std",
        )

    return build_upsert_job(
        column_moments(synthetic, columns, [RUN_ID]), folder, [RUN_ID], join_with_real
    )


def classifier_metrics(score_log: DataFrame, folder: str) -> StreamJob:
    """Track confusion counts and F1 for each logged classifier, counting duplicate entries once.

    Partitions use a hash of `trained_on`, because not every string is a valid folder name.
    """
    scores = clean_score_log(drop_local_duplicates(score_log.drop("scored_at")))
    metrics = count_outcomes(scores, MODEL_KEY).withColumns(
        {
            "f1_score": class_scores()["f1_score"],
            "trained_on_digest": F.md5("trained_on"),
        }
    )
    return build_upsert_job(
        metrics, folder, [RUN_ID, "trained_on_digest"], has_large_state=True
    )


def daily_shape_drift(
    payments: DataFrame,
    synthetic: DataFrame,
    folder: str,
    columns: Sequence[str] = (*MEASURE_COLUMNS, AMOUNT),
) -> StreamJob:
    """Compare each column's distribution per `arrival_day` with the static synthetic table.

    The `score` is 1 minus the total variation distance over the synthetic deciles.
    """
    edges = exact_quantiles(synthetic, columns, DRIFT_BINS)
    expected = checkpoint(
        _compute_bin_proportions(synthetic, columns, edges, []).selectExpr(
            "column_no", "shares AS expected"
        )
    )
    differences = F.zip_with("shares", "expected", lambda p, q: F.abs(p - q))
    distance = F.aggregate(differences, F.lit(0.0), lambda acc, x: acc + x) / 2

    def compute_scores(updates: DataFrame) -> DataFrame:
        return (
            updates.filter(F.col("n_values") > 0)
            .join(F.broadcast(expected), "column_no", "left")
            .withColumn("column_name", lookup_string(columns, "column_no"))
            .select(
                "arrival_day", "column_name", "n_values", (1 - distance).alias("score")
            )
            .repartition("arrival_day")
        )

    with_arrival_day = payments.withColumn(
        "arrival_day", F.col("arrived_at").cast("date")
    )
    daily_proportions = _compute_bin_proportions(
        with_arrival_day, columns, edges, ["arrival_day"]
    )
    return build_upsert_job(daily_proportions, folder, ["arrival_day"], compute_scores)


def _compute_bin_proportions(
    df: DataFrame,
    columns: Sequence[str],
    edges: Mapping[str, list[float]],
    group_by: Sequence[str],
) -> DataFrame:
    """Compute `n_values` and the proportion in each bin (`shares`) per group and `column_no`.

    Bin k holds the values greater than exactly k bin edges. Missing values fall in no bin but are
    not filtered out, so every input row updates the aggregate of every column.
    """
    rows = [
        (column_no, edges[name])
        for column_no, name in enumerate(columns)
        if name in edges
    ]
    edges_df = create_literal_table(
        df.sparkSession, rows, "column_no int, cuts array<double>"
    )
    when_clauses = " ".join(
        f"WHEN value <= cuts[{k}] THEN {k}" for k in range(DRIFT_BINS - 1)
    )
    bin_no = F.expr(
        f"CASE {when_clauses} WHEN value IS NOT NULL THEN {DRIFT_BINS - 1} END"
    )
    proportions = (
        F.expr(f"try_divide(count_if(bin = {k}), count(bin))")
        for k in range(DRIFT_BINS)
    )
    return (
        melt(df, columns, group_by)
        .join(F.broadcast(edges_df), "column_no", "left")
        .select(*group_by, "column_no", bin_no.alias("bin"))
        .groupBy(*group_by, "column_no")
        .agg(F.count("bin").alias("n_values"), F.array(*proportions).alias("shares"))
    )
