"""Exactly-once ingestion of CSV lines, including lines that arrive before their file's header."""

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabletwin.operators.joins import lookup
from tabletwin.session import cached, run_concurrently
from tabletwin.sources.csv_lines import (
    ACCEPTED_SCHEMA,
    LINE_KEY,
    NO_HEADER,
    filter_data_lines,
    extract_headers,
    parse_lines,
    write_parsed_lines,
)
from tabletwin.streaming.job import (
    StreamJob,
    build_append_job,
    batch_path,
    result_path,
    drop_local_duplicates,
)

_STATE_SCHEMA = "header string, waited_in array<bigint>"
_HEADER_SCHEMA = (
    "file_id bigint, line_no bigint, line_text string, waited_in array<bigint>"
)


def csv_line_ingest(lines: DataFrame, folder: str) -> StreamJob:
    """Append accepted lines to the result table and rejected lines to `quarantine`.

    Stream state holds the deduplication keys and, per file, either its header or the ids of the
    batches with lines pending that header. Pending lines are buffered in a table partitioned by
    batch, and the relevant partitions are read only when the header arrives. This keeps the work
    per batch from growing with the length of the stream.
    """
    pending_path = f"{folder}/waiting"

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        body = filter_data_lines(batch)
        late_headers = batch.where(F.size("waited_in") > 0)
        if (
            pending_batch_ids := late_headers.select(F.explode("waited_in"))
            .distinct()
            .collect()
        ):
            paths = [
                batch_path(pending_path, pending_id)
                for (pending_id,) in pending_batch_ids
            ]
            pending = spark.read.schema(body.schema).parquet(*paths)
            body = body.unionByName(
                lookup(pending, late_headers.select("file_id"), ["file_id"])
            )
        is_missing_header = F.col("reason").eqNullSafe(NO_HEADER)
        with cached(
            parse_lines(body, extract_headers(batch, keep_blank=True))
        ) as parsed:
            new_pending = parsed.where(is_missing_header).select(body.columns)
            run_concurrently(
                spark,
                lambda: new_pending.write.parquet(
                    batch_path(pending_path, batch_id), "overwrite"
                ),
                lambda: write_parsed_lines(
                    parsed.where(~is_missing_header),
                    batch_path(result_path(folder), batch_id),
                    batch_path(f"{folder}/quarantine", batch_id),
                ),
            )

    deduplicated = drop_local_duplicates(filter_data_lines(lines)).dropDuplicates(
        LINE_KEY
    )
    header = F.when(F.col("line_no") == 1, F.coalesce("line_text", F.lit(""))).alias(
        "header"
    )
    grouped_by_file = drop_local_duplicates(lines.select("file_id", header)).groupBy(
        "file_id"
    )
    headers = grouped_by_file.applyInPandasWithState(
        _track_file_header,
        _HEADER_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    with_headers = deduplicated.unionByName(headers, allowMissingColumns=True)
    return build_append_job(with_headers, folder, ingest_batch, ACCEPTED_SCHEMA)


def _track_file_header(
    key: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a file's header, once known, in every batch that contains lines from the file.

    The first emitted row also lists the ids of the earlier batches with pending lines.
    """
    header, batch_ids = state.get if state.exists else (None, [])
    for pdf in pdf_iter:
        header = next(iter(pdf.header.dropna()), header)
    if header is None:
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        state.update((None, [*batch_ids, batch_id]))
    else:
        state.update((header, []))
        line = {
            "file_id": key[0],
            "line_no": 1,
            "line_text": header,
            "waited_in": list(batch_ids),
        }
        yield pd.DataFrame([line])
