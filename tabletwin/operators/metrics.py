"""Evaluation of fraud scores against true labels, for any number of classifiers at once.

Scored rows contain the label and `fraud_prob`; `by` lists the columns that identify a classifier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletwin.functions.ratings import retention_tier
from tabletwin.functions.values import percent, divide_or_zero
from tabletwin.layout import (
    CLASS_NAMES,
    FRAUD,
    LABEL,
    LEGITIMATE,
    REAL,
    RUN_ID,
    SYNTHETIC,
)
from tabletwin.operators.balance import filter_binary_labels
from tabletwin.operators.ranks import with_running_total

ALERT_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15

# Columns that identify a classifier in the score log.
MODEL_KEY = (RUN_ID, "trained_on")


def clean_score_log(score_log: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a valid probability; deduplicate by case and classifier."""
    return (
        filter_binary_labels(score_log)
        .filter(F.col("fraud_prob").between(0, 1))
        .select("case_id", *MODEL_KEY, LABEL, "fraud_prob")
        .dropDuplicates(["case_id", *MODEL_KEY])
    )


def is_flagged() -> Column:
    return F.col("fraud_prob") > ALERT_THRESHOLD


def outcome_counts() -> list[Column]:
    """Return the aggregates `tp`, `fp`, `fn` and `tn`, with fraud as the positive class."""
    is_fraud = F.col(LABEL) == FRAUD
    flagged = is_flagged()
    return [
        F.count_if(is_fraud & flagged).alias("tp"),
        F.count_if(~is_fraud & flagged).alias("fp"),
        F.count_if(is_fraud & ~flagged).alias("fn"),
        F.count_if(~is_fraud & ~flagged).alias("tn"),
    ]


def count_outcomes(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of `outcome_counts` per classifier, the input to most reports below."""
    return predictions.groupBy(*by).agg(*outcome_counts())


def class_scores(
    tp_col: str = "tp", fp_col: str = "fp", fn_col: str = "fn"
) -> dict[str, Column]:
    """Compute one class's precision, recall and F1 from its count columns; 0 where undefined."""
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision_score": divide_or_zero(tp, tp + fp),
        "recall_score": divide_or_zero(tp, tp + fn),
        "f1_score": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def fraud_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute case and fraud counts, precision, recall, F1 and log loss per classifier."""
    probability = F.col("fraud_prob")
    true_class_prob = F.when(F.col(LABEL) == FRAUD, probability).otherwise(
        1 - probability
    )
    log_loss = F.avg(-F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY))))
    scores = class_scores()
    return (
        predictions.groupBy(*by)
        .agg(
            *outcome_counts(), F.count("*").alias("n_cases"), log_loss.alias("log_loss")
        )
        .withColumns({"n_fraud": F.col("tp") + F.col("fn"), **scores})
        .select(*by, "n_cases", "n_fraud", *scores, "log_loss")
    )


def unpivot_confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot `count_outcomes` into four (`actual`, `predicted`, `n_cases`) rows per classifier."""
    labels_by_outcome = {
        "tn": (LEGITIMATE, LEGITIMATE),
        "fp": (LEGITIMATE, FRAUD),
        "fn": (FRAUD, LEGITIMATE),
        "tp": (FRAUD, FRAUD),
    }
    rows = [
        _named_struct(
            actual=F.lit(actual), predicted=F.lit(predicted), n_cases=F.col(outcome)
        )
        for outcome, (actual, predicted) in labels_by_outcome.items()
    ]
    return counts.select(*by, F.inline(F.array(*rows)))


def build_classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a classification report from the output of `count_outcomes`.

    Each classifier has five rows: one per class, accuracy, macro average and weighted average.
    """
    fraud_scores = class_scores("tp", "fp", "fn")
    legit_scores = class_scores("tn", "fn", "fp")
    n_fraud = F.col("tp") + F.col("fn")
    n_legit = F.col("tn") + F.col("fp")
    n_cases = n_fraud + n_legit
    accuracy = dict.fromkeys(fraud_scores, F.lit(None).cast("double"))
    accuracy["f1_score"] = divide_or_zero(F.col("tp") + F.col("tn"), n_cases)
    macro_avg = {
        name: (legit_scores[name] + fraud_scores[name]) / 2 for name in fraud_scores
    }
    weighted_avg = {
        name: divide_or_zero(
            legit_scores[name] * n_legit + fraud_scores[name] * n_fraud, n_cases
        )
        for name in fraud_scores
    }
    report_rows = [
        _named_struct(
            line_name=F.lit(CLASS_NAMES[LEGITIMATE]), **legit_scores, support=n_legit
        ),
        _named_struct(
            line_name=F.lit(CLASS_NAMES[FRAUD]), **fraud_scores, support=n_fraud
        ),
        _named_struct(line_name=F.lit("accuracy"), **accuracy, support=n_cases),
        _named_struct(line_name=F.lit("macro avg"), **macro_avg, support=n_cases),
        _named_struct(line_name=F.lit("weighted avg"), **weighted_avg, support=n_cases),
    ]
    return counts.select(*by, F.inline(F.array(*report_rows)))


def retention(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute F1, precision and recall retention when training on synthetic data, and the F1 tier.

    `counts` is the output of `count_outcomes` per group and `trained_on`. Groups missing either
    the real or the synthetic side are dropped.
    """
    scores = class_scores()

    def get_metric(metric: str, side: str) -> Column:
        return F.max(F.when(F.col("trained_on") == side, scores[f"{metric}_score"]))

    metric_rows = [
        _named_struct(
            metric=F.lit(name),
            synthetic_value=get_metric(name, SYNTHETIC),
            real_value=get_metric(name, REAL),
        )
        for name in ("f1", "precision", "recall")
    ]
    tier = retention_tier(percent(get_metric("f1", SYNTHETIC), get_metric("f1", REAL)))
    gap = F.col("real_value") - F.col("synthetic_value")
    return (
        counts.groupBy(*by)
        .agg(F.array(*metric_rows).alias("lines"), tier.alias("tier"))
        .select(*by, F.inline("lines"), "tier")
        .filter(gap.isNotNull())
        .select(
            *by,
            "metric",
            "synthetic_value",
            "real_value",
            gap.alias("gap"),
            percent("synthetic_value", "real_value").alias("retention_pct"),
            percent(gap, "real_value").alias("gap_pct"),
            "tier",
        )
    )


def sweep_thresholds(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts and scores at each alert threshold from 1% to 99%, and flag the best F1.

    Each row is counted once, at the highest threshold it exceeds. Cumulative sums then give the
    totals at every threshold.
    """
    probability = F.col("fraud_prob")
    threshold = F.col("threshold_pct")
    nearest_pct = F.rint(probability * 100)
    highest_exceeded = F.when(probability > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    counts = predictions.groupBy(
        *by, highest_exceeded.cast("int").alias("threshold_pct")
    ).agg(
        F.struct(
            F.count_if(F.col(LABEL) == FRAUD).alias("fraud"),
            F.count_if(F.col(LABEL) == LEGITIMATE).alias("legit"),
        ).alias("here")
    )
    model_window = Window.partitionBy(*by)
    cumulative_window = model_window.orderBy(threshold.desc())
    f1_rank_window = model_window.orderBy(F.desc("f1_score"), threshold)
    n_fraud = F.coalesce("here.fraud", F.lit(0))
    n_legit = F.coalesce("here.legit", F.lit(0))
    return (
        counts.groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(threshold, "here"))).alias(
                "counts"
            )
        )
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(-1), F.lit(99))))
        .withColumn("here", F.try_element_at("counts", threshold))
        .select(
            *by,
            threshold,
            F.sum(n_fraud).over(cumulative_window).alias("tp"),
            F.sum(n_legit).over(cumulative_window).alias("fp"),
            (
                F.sum(n_fraud).over(model_window)
                - F.sum(n_fraud).over(cumulative_window)
            ).alias("fn"),
        )
        .filter(threshold >= 1)
        .withColumns(class_scores())
        .withColumn("is_best", F.row_number().over(f1_rank_window) == 1)
    )


def roc_auc(
    df: DataFrame, score_col: str, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and the exact area under the ROC curve (`auc`) per group.

    AUC is the probability that a positive row scores above a negative one, counting ties as half.
    """
    score_counts = df.groupBy(*by, score_col).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    negatives_below = F.col("running_total") - F.col("negatives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        with_running_total(score_counts, "negatives", [score_col], by)
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.try_divide(F.sum(F.col("positives") * negatives_below), n_pairs).alias(
                "auc"
            ),
        )
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
