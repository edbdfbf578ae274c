"""Streaming model serving: scoring payments and fulfilling orders for synthetic rows.

Each model is fitted and saved on the first start, then reloaded on every restart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.layout import AMOUNT, ROW_ID
from tabletwin.models.classifier import Boosting, FraudClassifier
from tabletwin.models.orders import OrderGenerator, order_statuses
from tabletwin.sources.folders import is_complete
from tabletwin.sources.outputs import write_table
from tabletwin.streaming.job import (
    StreamJob,
    build_append_job,
    batch_path,
    result_path,
    drop_local_duplicates,
)

_RECEIPT_SCHEMA = (
    "request_id bigint, status string, reason string, n_delivered bigint, "
    "lowest_amount double, highest_amount double"
)


def fraud_scoring(
    payments: DataFrame, train_df: DataFrame, folder: str, params: Boosting = Boosting()
) -> StreamJob:
    """Append the `fraud_prob` and `predicted` class of each payment to the result table."""
    spark = payments.sparkSession
    model_path = f"{folder}/classifier"
    if not FraudClassifier.is_saved(spark, model_path):
        FraudClassifier.fit(train_df, params).save(spark, model_path)
    classifier = FraudClassifier.load(spark, model_path)
    scores = classifier.score(payments).select(ROW_ID, "fraud_prob", "predicted")
    writer = scores.writeStream.format("parquet").option("path", result_path(folder))
    return StreamJob(spark, writer, folder, scores.schema)


def order_service(orders: DataFrame, real: DataFrame, folder: str) -> StreamJob:
    """Fulfil each order once, writing its rows to `rows` and a receipt to the result table."""
    spark = orders.sparkSession
    generator_path = f"{folder}/generator"
    if not is_complete(spark, generator_path):
        OrderGenerator.fit(real).save(spark, generator_path)
    generator = OrderGenerator.load(spark, generator_path)

    def process_orders(batch: DataFrame, batch_id: int) -> None:
        matched = generator.match(batch)
        rows_path = batch_path(f"{folder}/rows", batch_id)
        generated = write_table(generator.fill(matched), rows_path)
        order_stats = generated.groupBy("request_id").agg(
            F.count("*").alias("n_delivered"),
            F.min(AMOUNT).alias("lowest_amount"),
            F.max(AMOUNT).alias("highest_amount"),
        )
        receipts = order_statuses(matched).join(order_stats, "request_id", "left")
        write_table(
            receipts.fillna(0, "n_delivered"), batch_path(result_path(folder), batch_id)
        )

    deduplicated = drop_local_duplicates(orders).dropDuplicates(["request_id"])
    return build_append_job(deduplicated, folder, process_orders, _RECEIPT_SCHEMA)
