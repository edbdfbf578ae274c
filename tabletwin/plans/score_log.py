"""Reports on logged holdout scores from each run's real- and synthetic-trained classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.functions.ratings import joint_status
from tabletwin.layout import FRAUD, LABEL, RUN_ID
from tabletwin.operators import metrics
from tabletwin.operators.metrics import MODEL_KEY
from tabletwin.operators.quality import quality_scores
from tabletwin.plans.inputs import payments
from tabletwin.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's 2x2 confusion matrix of actual versus predicted class."""
    return metrics.unpivot_confusion_matrix(_read_outcomes(spark, data_dir), MODEL_KEY)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's log loss and fraud-class precision, recall and F1."""
    return metrics.fraud_metrics(_read_scores(spark, data_dir), MODEL_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's per-class metrics and support, plus accuracy and averages."""
    return metrics.build_classification_report(
        _read_outcomes(spark, data_dir), MODEL_KEY
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate classifiers at every decision threshold so each can be compared at its optimum."""
    return metrics.sweep_thresholds(_read_scores(spark, data_dir), MODEL_KEY)


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC AUC with fraud as the positive class."""
    is_fraud = F.col(LABEL) == FRAUD
    auc_df = metrics.roc_auc(
        _read_scores(spark, data_dir), "fraud_prob", is_fraud, MODEL_KEY
    )
    return auc_df.withColumnsRenamed({"n_positive": "n_fraud", "n_negative": "n_legit"})


def retention_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's synthetic-trained F1, precision and recall to the real-trained values."""
    return metrics.retention(_read_outcomes(spark, data_dir), [RUN_ID])


def final_assessment_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run in `synth_runs` a status from its quality score and logged F1 retention."""
    quality_df = quality_scores(payments(spark, data_dir).by(RUN_ID))
    f1_retention_df = retention_by_run(spark, data_dir).filter(F.col("metric") == "f1")
    return (
        read_table(spark, data_dir, "synth_runs")
        .join(quality_df, RUN_ID, "left")
        .join(f1_retention_df, RUN_ID, "left")
        .select(
            RUN_ID,
            F.col("overall_score").alias("quality_score"),
            F.col("synthetic_value").alias("synthetic_f1"),
            F.col("real_value").alias("real_f1"),
            F.col("retention_pct").alias("f1_retention"),
            joint_status(F.col("overall_score"), F.col("retention_pct")).alias(
                "status"
            ),
        )
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.clean_score_log(read_table(spark, data_dir, "holdout_scores"))


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_outcomes(_read_scores(spark, data_dir), MODEL_KEY)
