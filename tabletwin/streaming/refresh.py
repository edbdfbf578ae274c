"""Incremental updates to a saved generator from a stream of real payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.layout import LABEL
from tabletwin.models.generator import (
    CopulaGenerator,
    summarise_by_class,
    payment_columns,
)
from tabletwin.operators.summaries import compact_summaries, merge_summaries
from tabletwin.sources.folders import checkpoint, list_complete_folders
from tabletwin.sources.outputs import write_table
from tabletwin.streaming.job import StreamJob, batch_path, result_path


def generator_refresh(payments: DataFrame, folder: str) -> StreamJob:
    """Save a new generator version after every batch, reporting training rows as `n_learned`.

    Each batch is aggregated to one summary per class and merged with the previous batch's saved
    summaries, so no payment is read twice and a replayed batch starts from the same state.
    """
    spark = payments.sparkSession
    columns = payment_columns(payments)

    def update_generator(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        state_path = f"{folder}/summaries"
        partial_summaries = summarise_by_class(columns, batch)
        if batch_id:
            previous_state = session.read.parquet(batch_path(state_path, batch_id - 1))
            partial_summaries = compact_summaries(
                partial_summaries.union(previous_state)
            )
        state = write_table(partial_summaries, batch_path(state_path, batch_id))
        summaries = checkpoint(merge_summaries(state))
        version_path = batch_path(f"{folder}/generator", batch_id)
        CopulaGenerator.of(columns, summaries).save(session, version_path)
        row_counts = summaries.select("categories.label", "n_rows").toDF(
            LABEL, "n_learned"
        )
        write_table(row_counts, result_path(folder))

    writer = payments.filter(F.isnotnull(LABEL)).writeStream.foreachBatch(
        update_generator
    )
    return StreamJob(spark, writer, folder, f"{LABEL} int, n_learned bigint")


def load_latest_generator(spark: SparkSession, folder: str) -> CopulaGenerator:
    """Load the latest generator version that `generator_refresh` has finished writing."""
    versions = list_complete_folders(spark, f"{folder}/generator/batch_id=*")
    if not versions:
        raise FileNotFoundError(f"There is no completely saved generator in {folder}")
    latest_batch_id = max(int(name.removeprefix("batch_id=")) for name in versions)
    return CopulaGenerator.load(
        spark, batch_path(f"{folder}/generator", latest_batch_id)
    )
