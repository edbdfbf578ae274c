"""Fraud classifier using gradient-boosted trees, with class weights to handle imbalance."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.functions.batches import (
    arrays_to_column_matrix,
    to_record_batches,
    iter_chunks,
)
from tabletwin.functions.values import columns_to_double_array
from tabletwin.layout import FRAUD, LABEL, get_feature_columns
from tabletwin.models.boosting import BoostedTrees, Boosting
from tabletwin.operators.balance import filter_binary_labels, class_counts
from tabletwin.operators.metrics import is_flagged
from tabletwin.operators.reshape import melt, task_count
from tabletwin.sources.folders import (
    checkpoint,
    is_complete,
    check_overwritable,
    get_shared_folder,
)
from tabletwin.sources.tables import create_literal_table

# Boosting runs hundreds of short jobs, so very small tasks only add overhead.
MIN_TRAINING_TASK_ROWS = 25_000

# Spark ML jobs start faster, but above this row count passes over packed blocks are cheaper.
MAX_SPARK_ML_ROWS = 100_000

# Keeps the imputed value within half a percentile of the true median.
MEDIAN_ACCURACY = 200

_SIZES_SCHEMA = "n_train bigint, n_train_fraud bigint"


@dataclass(frozen=True)
class FraudClassifier:
    """A fitted Spark ML pipeline with the total and fraud row counts of its training set.

    For large training sets, `trees` replaces all pipeline stages.
    """

    stages: PipelineModel
    n_train: int
    n_train_fraud: int
    trees: BoostedTrees | None = None

    @classmethod
    def fit(
        cls, payments: DataFrame, settings: Boosting = Boosting()
    ) -> "FraudClassifier":
        """Train on legitimate and fraud rows. Given only one class, always predict that class.

        Missing feature values are imputed with the training median during training and scoring.
        """
        spark = payments.sparkSession
        features = get_feature_columns(payments.columns)
        train_df = filter_binary_labels(payments).select(*features, LABEL)
        n_rows, n_legit, n_fraud = train_df.agg(*class_counts()).first()
        if not (n_legit and n_fraud):
            statement = f"SELECT *, {int(n_fraud > 0)}d AS fraud_prob FROM __THIS__"
            return cls(
                PipelineModel([SQLTransformer(statement=statement)]), n_rows, n_fraud
            )

        fraud_weight = n_legit / n_fraud if settings.weigh_classes else 1.0
        if n_rows > MAX_SPARK_ML_ROWS:
            medians = approx_medians_by_slice(train_df, features)
            fill_values = [medians.get(index) or 0.0 for index in range(len(features))]
            trees = BoostedTrees.fit(
                train_df, (n_legit, n_fraud), (1.0, fraud_weight), settings, fill_values
            )
            return cls(PipelineModel([]), n_rows, n_fraud, trees)

        preprocessor = input_stages(train_df)
        weight = F.when(F.col(LABEL) == FRAUD, fraud_weight).otherwise(1.0)
        repartitioned_df = repartition_for_training(train_df, n_rows)
        gbt = GBTClassifier(
            labelCol=LABEL,
            weightCol="weight",
            lossType="logistic",
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            seed=settings.seed,
        )
        # GBTClassifier truncates lineage with checkpoints only if a checkpoint directory is set.
        get_shared_folder(spark)
        trees = gbt.fit(
            preprocessor.transform(repartitioned_df).withColumn("weight", weight)
        )
        return cls(PipelineModel([*preprocessor.stages, trees]), n_rows, n_fraud)

    @classmethod
    def is_saved(cls, spark: SparkSession, path: str) -> bool:
        return is_complete(spark, f"{path}/training_set")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudClassifier":
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(
                f"There is no completely saved classifier at {path}"
            )
        counts = (
            spark.read.schema(_SIZES_SCHEMA).parquet(f"{path}/training_set").first()
        )
        has_trees = is_complete(spark, f"{path}/trees")
        trees = BoostedTrees.load(spark, f"{path}/trees") if has_trees else None
        return cls(PipelineModel.load(path), *counts, trees)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a folder, overwriting any existing model."""
        check_overwritable(spark, path, ["metadata", "stages", "trees", "training_set"])
        self.stages.write().overwrite().save(path)
        if self.trees:
            self.trees.save(spark, f"{path}/trees")
        # Written last, so it also serves as a success marker for the whole save.
        counts_df = create_literal_table(
            spark, [(self.n_train, self.n_train_fraud)], _SIZES_SCHEMA
        )
        counts_df.write.parquet(f"{path}/training_set")

    def score(self, payments: DataFrame) -> DataFrame:
        """Add `fraud_prob` and the `predicted` class to a batch or streaming DataFrame."""
        scored = self.stages.transform(payments)
        if self.trees:
            scored = scored.withColumn("fraud_prob", self.trees.probability())
        elif "probability" in scored.columns:
            scored = scored.withColumn(
                "fraud_prob", vector_to_array(F.col("probability"))[FRAUD]
            )
        predicted = is_flagged().cast("int").alias("predicted")
        return scored.select(*payments.columns, "fraud_prob", predicted)


def approx_medians(rows: DataFrame, features: Sequence[str]) -> dict[int, float]:
    """Return the approximate median of each feature's finite values, keyed by feature index."""
    by_feature = melt(rows, features).groupBy("column_no")
    return dict(
        by_feature.agg(F.percentile_approx("value", 0.5, MEDIAN_ACCURACY)).collect()
    )


def approx_medians_by_slice(
    rows: DataFrame, features: Sequence[str]
) -> dict[int, float]:
    """Like `approx_medians` for large tables: reduce each slice of a sorted chunk to its median."""

    def summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_chunks(batches):
            for column_no, values in enumerate(
                arrays_to_column_matrix(table["values"], len(features))
            ):
                sorted_values = np.sort(values[np.isfinite(values)])
                bounds = np.unique(
                    np.linspace(0, len(sorted_values), MEDIAN_ACCURACY + 1, dtype=int)
                )
                yield from to_record_batches(
                    column_no=np.full(len(bounds) - 1, column_no),
                    value=sorted_values[(bounds[:-1] + bounds[1:]) // 2],
                    n=np.diff(bounds),
                )

    arrays_df = rows.select(columns_to_double_array(features).alias("values"))
    slices_df = arrays_df.mapInArrow(
        summarize_chunks, "column_no bigint, value double, n bigint"
    )
    return dict(
        slices_df.groupBy("column_no")
        .agg(F.percentile("value", 0.5, F.col("n")))
        .collect()
    )


def input_stages(rows: DataFrame) -> PipelineModel:
    """Build stages that impute missing values with medians from `rows` and assemble `features`."""
    features = get_feature_columns(rows.columns)
    medians = approx_medians(rows, features)
    impute_exprs = ", ".join(
        f"if(abs({name}) < double('Infinity'), {name}, {medians.get(index) or 0.0!r}d)"
        f" AS filled_{name}"
        for index, name in enumerate(features)
    )
    imputer = SQLTransformer(statement=f"SELECT *, {impute_exprs} FROM __THIS__")
    imputed_columns = [f"filled_{name}" for name in features]
    return PipelineModel(
        [imputer, VectorAssembler(inputCols=imputed_columns, outputCol="features")]
    )


def repartition_for_training(rows: DataFrame, n_rows: int) -> DataFrame:
    """Partition the rows to balance cluster load during iterative training.

    A table large enough for several tasks per core is returned unchanged. A smaller one is
    repartitioned evenly and checkpointed, because Spark ML would otherwise repeat the shuffle.
    """
    spark = rows.sparkSession
    n_tasks = task_count(spark, n_rows, MIN_TRAINING_TASK_ROWS)
    if n_tasks > 2 * spark.sparkContext.defaultParallelism:
        return rows
    return checkpoint(rows.repartition(n_tasks))
