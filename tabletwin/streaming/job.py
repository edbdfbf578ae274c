"""Shared utilities for starting streaming jobs, processing backlogs and writing exactly once.

A job stores all of its data, including its checkpoint, under one folder and resumes when restarted
on that folder. Writes are idempotent: a batch replayed after a crash overwrites its own output.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabletwin.functions.batches import iter_chunks
from tabletwin.session import cached
from tabletwin.sources.outputs import read_parquet_or_empty
from tabletwin.sources.tables import create_literal_table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and the result table that it maintains.

    `has_large_state` marks jobs that store a state key per input row. They use RocksDB to keep
    state on disk instead of the heap, unless the session configures a state store provider.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result_schema: StructType | str
    has_large_state: bool = False

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the query, passing any options to `DataStreamWriter.trigger`."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        if not self.has_large_state or self.spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, None
        ):
            return writer.start()
        self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_PROVIDER_KEY)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result table."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Read the current contents of the result table."""
        return read_parquet_or_empty(
            self.spark, result_path(self.folder), self.result_schema
        )


def drop_local_duplicates(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each chunk of a partition, without a shuffle.

    Streaming `dropDuplicates` shuffles every row, so on its own it would send every copy of a
    frequently redelivered row to the same task, causing skew.
    """

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            grouped = chunk.group_by(chunk.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_chunks, stream.schema)


def result_path(folder: str) -> str:
    """Return the path of a job's result table."""
    return f"{folder}/result"


def batch_path(table_path: str, batch_id: int) -> str:
    """Return the path of a batch's partition in an append-only table."""
    return f"{table_path}/batch_id={batch_id}"


def build_upsert_job(
    aggregated: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    has_large_state: bool = False,
) -> StreamJob:
    """Build a job that upserts a streaming aggregation into a plain partitioned Parquet table.

    Each batch overwrites only the partitions with updated groups, so all groups in a partition
    must be updated together. `transform` converts the updated groups into result rows.
    """

    def upsert(updates: DataFrame, _batch_id: int) -> None:
        writer = transform(updates).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            result_path(folder), mode="overwrite", partitionBy=list(partition_by)
        )

    spark = aggregated.sparkSession
    schema = transform(create_literal_table(spark, [], aggregated.schema)).schema
    writer = aggregated.writeStream.outputMode("update").foreachBatch(upsert)
    return StreamJob(spark, writer, folder, schema, has_large_state)


def build_append_job(
    deduplicated: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    result_schema: str,
) -> StreamJob:
    """Build a job that caches each batch of a deduplicated stream and passes it to `write_batch`.

    `write_batch` may read the batch repeatedly, and must write only under `batch_path`.
    """

    def write_cached(batch: DataFrame, batch_id: int) -> None:
        # Caching also evaluates every partition, which is required to commit its state.
        with cached(batch):
            write_batch(batch, batch_id)

    writer = deduplicated.writeStream.foreachBatch(write_cached)
    return StreamJob(
        deduplicated.sparkSession, writer, folder, result_schema, has_large_state=True
    )
