"""Parallel record boundary detection for multiline CSV, using multiple tasks per file.

A task cannot know whether its split starts inside a quoted field, so it evaluates both cases. One
summary row per split then resolves the actual state. A quote opens a quoted field only at the start
of the field, so simply counting quotes would fail on a value such as 5" disk.
"""

import re

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tabletwin.functions.values import quoted
from tabletwin.operators.joins import lookup
from tabletwin.sources.folders import checkpoint_and_count, locate

_OPEN_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,\r\n]*+'
_ENDS_IN_QUOTES = rf"\A(?:{_FIELD}[,\r\n])*+{_OPEN_QUOTED_FIELD}\z"
_RECORD = rf"(?:{_FIELD},)*+(?:{_FIELD}|{_OPEN_QUOTED_FIELD})"

_HEAD_BYTES = 2**20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` in file order, with an `is_header` flag and partition values (`folders`).

    Line breaks inside quoted fields are preserved. Blank lines between records are dropped.
    """
    line_sep = _detect_line_ending(spark, path)
    lines_df = _read_lines(spark, path, line_sep)
    splits_df, n_splits = checkpoint_and_count(_resolve_split_boundaries(lines_df))
    split_window = Window.partitionBy("file", "split").orderBy("order")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    ends_in_quotes = F.when(F.col("starts_open"), F.col("if_open")).otherwise(
        F.col("if_closed")
    )
    n_completed = F.count_if(~ends_in_quotes).over(preceding_window)
    is_continuation = F.col("starts_open") & (n_completed == 0)
    is_first_nonblank = F.col("has_text") & (
        F.count_if("has_text").over(preceding_window) == 0
    )
    assigned_df = lookup(
        lines_df, splits_df, ["file", "split"], n_facts=n_splits
    ).select(
        F.when(is_continuation, F.col("carried.task"))
        .otherwise(F.col("task"))
        .alias("task"),
        F.when(is_continuation, F.col("carried.number"))
        .otherwise(n_completed)
        .alias("number"),
        F.struct("split", "order", "value").alias("line"),
        (F.col("has_header") & is_first_nonblank).alias("is_header"),
        "folders",
    )
    record_text = F.array_join(F.sort_array(F.collect_list("line"))["value"], line_sep)
    assembled_df = (
        assigned_df.repartitionById(max(n_splits, 1), "task")
        .groupBy("task", "number", "folders")
        .agg(record_text.alias("text"), F.bool_or("is_header").alias("is_header"))
        .sortWithinPartitions("task", "number")
    )
    # Outside quotes, both CR and LF terminate a record, whichever separator was detected.
    matches = F.regexp_extract_all("text", F.lit(_RECORD), 0)
    records = F.posexplode(F.filter(matches, lambda record: record.rlike(r"\S"))).alias(
        "place", "record"
    )
    return assembled_df.select("is_header", "folders", records).select(
        "record",
        (F.col("is_header") & (F.col("place") == 0)).alias("is_header"),
        "folders",
    )


def _read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both possible initial states.

    `if_closed` assumes the split starts outside quotes; `if_open` assumes it starts inside them.
    """
    raw_df = spark.read.text(path, lineSep=line_sep)
    value = F.col("value")
    lines_df = raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        F.struct(*map(quoted, raw_df.columns[1:])).alias("folders"),
        value,
        value.rlike(r"\S").alias("has_text"),
        value.rlike(_ENDS_IN_QUOTES).alias("if_closed"),
        F.concat(F.lit('"'), value).rlike(_ENDS_IN_QUOTES).alias("if_open"),
    )
    return _accumulate_quote_states(
        lines_df, Window.partitionBy("file", "split").orderBy("order")
    )


def _accumulate_quote_states(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose per-row `if_closed` and `if_open` transitions into cumulative quote states.

    A transition preserves the state, toggles it, or resets it regardless of the previous state.
    """
    toggle = F.col("if_closed").cast("int")
    n_toggles = F.sum(toggle).over(window)
    reset_offset = F.when(
        F.col("if_closed") == F.col("if_open"), F.col("n_turns") - toggle
    )
    states = {
        name: (
            F.col("n_turns")
            - F.coalesce(F.max(reset_offset).over(window), F.lit(-initial_state))
        )
        % 2
        for initial_state, name in enumerate(("if_closed", "if_open"))
    }
    counted_df = transitions_df.withColumn("n_turns", n_toggles)
    return counted_df.withColumns(
        {name: state == 1 for name, state in states.items()}
    ).drop("n_turns")


def _resolve_split_boundaries(lines_df: DataFrame) -> DataFrame:
    """Return each split's task, initial state (`starts_open`) and continued record (`carried`)."""
    summaries_df = lines_df.groupBy("file", "split").agg(
        *(F.max_by(name, "order").alias(name) for name in ("if_closed", "if_open")),
        *(
            F.count_if(~F.col(name)).alias(f"n_{name}")
            for name in ("if_closed", "if_open")
        ),
        F.bool_or("has_text").alias("has_text"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    starts_in_quotes = F.col("starts_open")
    splits_df = _accumulate_quote_states(summaries_df, file_window).withColumns(
        {
            "starts_open": F.lag("if_closed", default=False).over(file_window),
            "has_header": F.count_if("has_text").over(file_window) == 1,
            "task": F.row_number().over(Window.orderBy("file", "split")) - 1,
        }
    )
    n_completed = F.when(starts_in_quotes, F.col("n_if_open")).otherwise(
        F.col("n_if_closed")
    )
    last_record_key = F.when(
        ~starts_in_quotes | (n_completed > 0),
        F.struct("task", n_completed.alias("number")),
    )
    continued_record_key = F.max(last_record_key).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits_df.select(
        "file",
        "split",
        "task",
        "starts_open",
        "has_header",
        continued_record_key.alias("carried"),
    )


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    """Detect the line separator (CR or LF) from a file's first record.

    Either separator yields the same records, but the wrong one produces very long lines.
    """
    hadoop = spark._jvm.org.apache.hadoop
    codec_factory = hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    for uri in spark.read.text(path).inputFiles():
        file_system, file_path = locate(
            spark, hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()
        )
        codec = codec_factory.getCodec(file_path)
        stream = file_system.open(file_path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            head = bytes(stream.readNBytes(_HEAD_BYTES)).decode("utf-8-sig", "replace")
        finally:
            stream.close()
        if record_match := re.match(rf"(?>{_RECORD})(\r\n|\r|\n)", head):
            return record_match[1][-1]
    return "\n"
