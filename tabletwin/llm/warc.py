"""Write web pages as WARC archives (ISO 28500) and list the records in existing archives."""

import gzip
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabletwin.llm.gzip_members import iter_decompressed_segments
from tabletwin.operators.joins import lookup, spread_join
from tabletwin.sources.folders import checkpoint, locate

_NEW_LINE = "\r\n"
_RECORD_START = "WARC/1."
_RECORD_END = _NEW_LINE * 2
_BOUNDARY = _RECORD_END + _RECORD_START
_GZIP_LEVEL = 1

# The range join between a split record and its segments uses blocks of 2**16 bytes.
_BLOCK_BITS = 16

# Bypass Hadoop's gzip codec and local file checksums, which both fail at the first corrupt byte.
_PASSTHROUGH_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same setting, under the key used by Spark's shaded Hadoop client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Recovering from corruption requires seeking backwards, so larger archives spill to local disk.
_IN_MEMORY_BYTES = 2**26
_BATCH_BYTES = 2**22
_DECOMPRESSED_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "value": pa.binary(),
        "length": pa.int64(),
        "stored_sha256": pa.string(),
    }
)


def build_response_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """Return each page_id with a WARC response `record` built from the page's `url` and `html`.

    `captured_at` is a timestamp such as 2024-01-31T12:00:00Z. The record ID is derived from the
    page ID and URL. Null HTML becomes an empty body and a null URL becomes about:blank.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "%20")
    id_hash = F.md5(F.concat_ws(" ", "page_id", url))
    uuid = F.regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    response = _format_message(
        [F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8")],
        F.coalesce("html", F.lit("")),
    )
    header = [
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), uuid, F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit("Content-Type: application/http; msgtype=response"),
    ]
    return pages.select("page_id", _format_message(header, response).alias("record"))


def write_archives(records: DataFrame, folder: str, compress: bool = True) -> None:
    """Write each partition's `record` values, in order, as one archive in a new folder.

    Archives are named 00000.warc.gz and so on. Each record is a separate gzip member, so WARC
    readers can seek to it. Null records are skipped.
    """
    records = records.where(F.isnotnull("record"))
    if compress:
        write_members(
            records.select(gzip_member(F.col("record")).alias("member")), folder
        )
    else:
        _write_lines(
            records.select(F.col("record").cast("string")), folder, _RECORD_END, ".warc"
        )


def gzip_member(record: Column) -> Column:
    """Compress a non-null record for `write_members`."""
    return F.arrow_udf(_gzip_members, "binary")(record.cast("binary"))


def write_members(members: DataFrame, folder: str) -> None:
    """Write archives like `write_archives`, from a `member` column compressed by `gzip_member`."""
    _write_lines(
        members.select(F.col("member").cast("string")), folder, "\0", ".warc.gz"
    )


def read_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive, offset, length, record_id and sha256 of every record under a folder.

    `archive` is the relative path of a .warc or .warc.gz file, and offsets are in uncompressed
    bytes. Files are streamed, and uncompressed files are read in parallel. They are split at
    record boundaries rather than by declared length, so every byte belongs to exactly one row
    and a corrupt record does not hide the next one. An empty file has no records, and an
    unreadable ID is null.

    After a corrupt gzip member, reading resumes at the next member. The raw bytes up to that point
    become a row with their own length and digest. That row replaces the record in which the
    corruption was detected and takes its ID. Later offsets continue from that row.

    A record whose body embeds other records is reassembled if its declared length ends on a
    segment boundary. It is never fully materialized, so its `sha256` is the hash of its segments'
    digests in order.
    """
    segments, decompressed = (
        checkpoint(read(spark, folder))
        for read in (_read_uncompressed_segments, _read_compressed_segments)
    )
    stride = F.col("n_bytes") + len(_BOUNDARY)
    archive_window = Window.partitionBy("archive")
    split_bytes = F.col("split_bytes")
    split_offsets = (
        segments.groupBy("archive", "split")
        .agg(F.sum(stride).alias("split_bytes"))
        .select(
            "archive",
            "split",
            (
                F.sum(split_bytes).over(archive_window.orderBy("split")) - split_bytes
            ).alias("before"),
        )
    )
    split_window = Window.partitionBy("archive", "split").orderBy("order")
    end = F.col("before") + F.sum(stride).over(split_window) - len(_RECORD_START)
    offset = F.greatest(F.col("end") - stride, F.lit(0))
    length = F.least("end", "size") - offset
    with_end_offsets = lookup(segments, split_offsets, ["archive", "split"]).withColumn(
        "end", end
    )
    uncompressed = with_end_offsets.withColumns({"offset": offset, "length": length})
    records = decompressed.union(uncompressed.select(decompressed.columns))
    if not records.where("stated_length > length").isEmpty():
        records = _merge_split_records(records)
    return records.select("archive", "offset", "length", "record_id", "sha256")


def _write_lines(lines: DataFrame, folder: str, line_sep: str, suffix: str) -> None:
    lines.write.text(folder, compression="none", lineSep=line_sep)
    spark = lines.sparkSession
    file_system, part_glob = locate(spark, f"{folder}/part-*")
    for part in (status.getPath() for status in file_system.globStatus(part_glob)):
        _, archive = locate(spark, f"{folder}/{part.getName().split('-')[1]}{suffix}")
        if file_system.exists(archive) or not file_system.rename(part, archive):
            raise OSError(f"Could not give {part} the name {archive}")


def _gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record, omitting the final zero byte that Spark writes as the line separator.

    That byte is the most significant byte of the gzip size field. It is nonzero for records of
    16 MiB or more, so an empty member is appended to supply the zero.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record + _RECORD_END.encode(), _GZIP_LEVEL, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    return pa.array(
        [compress_record(record.as_py()) for record in records], pa.binary()
    )


def _merge_split_records(segments: DataFrame) -> DataFrame:
    """Merge the segments of each record whose declared end matches the end of a later segment."""
    offset = F.col("offset")
    length = F.col("length")
    stated_length = F.col("stated_length")
    declared_ranges = segments.where(stated_length > length).select(
        "archive", offset.alias("start"), (offset + stated_length - 1).alias("last")
    )
    segment_ends = segments.select("archive", (offset + length - 1).alias("last"))
    blocks = F.sequence(
        *(F.shiftright(bound, _BLOCK_BITS) for bound in ("start", "last"))
    )
    ranges_by_block = (
        lookup(segment_ends, declared_ranges, ["archive", "last"])
        .withColumn("block", F.explode(blocks))
        .groupBy("archive", "block")
        .agg(F.collect_list(F.struct("start", "last")).alias("wholes"))
    )
    enclosing_ranges = F.filter(
        "wholes", lambda span: offset.between(span["start"], span["last"])
    )
    assigned_segments = spread_join(
        segments.withColumn("block", F.shiftright(offset, _BLOCK_BITS)),
        ranges_by_block,
        ["archive", "block"],
        "left",
    ).withColumn("owner", F.coalesce(F.array_min(enclosing_ranges["start"]), offset))
    digests = F.sort_array(F.collect_list(F.struct(offset, "sha256")))["sha256"]
    digest = F.when(F.count("*") == 1, digests[0]).otherwise(
        F.sha2(F.array_join(digests, ""), 256)
    )
    return assigned_segments.groupBy("archive", "owner").agg(
        F.min(offset).alias("offset"),
        F.sum(length).alias("length"),
        F.min_by("record_id", offset).alias("record_id"),
        digest.alias("sha256"),
    )


def _read_raw_bytes(
    spark: SparkSession, folder: str, pattern: str, separator: str
) -> DataFrame:
    """Read the raw bytes between separators as `value`, with their archive, split and file size."""
    reader = spark.read.options(recursiveFileLookup=True, **_PASSTHROUGH_READ_OPTIONS)
    prefix_pattern = f"^[^/]*(//[^/]*)?(/[^/]+){{{locate(spark, folder)[1].depth()}}}/"
    return reader.text(folder, lineSep=separator, pathGlobFilter=pattern).select(
        F.regexp_replace("_metadata.file_path", prefix_pattern, "").alias("archive"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"),
        "value",
    )


def _read_uncompressed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read and hash the segments of uncompressed archives, with their order within each split."""
    segments = _read_raw_bytes(spark, folder, "*.warc", _BOUNDARY)
    n_bytes = F.octet_length("value").cast("bigint")
    return _hash_segments(
        segments.withColumns(
            {"order": F.monotonically_increasing_id(), "n_bytes": n_bytes}
        )
    )


def _read_compressed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read and hash the segments of compressed archives, with their offsets and lengths."""
    lines = _read_raw_bytes(spark, folder, "*.warc.gz", "\n")
    compressed = lines.select("archive", "size", F.col("value").cast("binary"))
    segments = compressed.mapInArrow(
        _decompress_archives, from_arrow_schema(_DECOMPRESSED_SCHEMA)
    )
    return _hash_segments(
        segments.withColumn("value", F.col("value").cast("string"))
    ).select(
        "archive",
        "offset",
        "length",
        F.when(F.isnull("stored_sha256"), F.col("stated_length")).alias(
            "stated_length"
        ),
        "record_id",
        F.coalesce("stored_sha256", "sha256").alias("sha256"),
    )


def _decompress_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the segments of a task's archives. Files are never split, so lines arrive in order."""

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=_DECOMPRESSED_SCHEMA)

    for (archive, size), blocks in groupby(_iter_raw_blocks(batches), itemgetter(0, 1)):
        with SpooledTemporaryFile(_IN_MEMORY_BYTES) as buffer:
            for *_, block in blocks:
                # Only the file size shows whether the last line had a trailing newline.
                buffer.write(block[: size - buffer.tell()])
            rows, offset, batch_bytes = [], 0, 0
            for segment in iter_decompressed_segments(
                buffer, _RECORD_START.encode(), _RECORD_END.encode()
            ):
                rows.append((archive, offset, *segment))
                offset, batch_bytes = offset + segment.length, batch_bytes + len(
                    segment.value
                )
                if batch_bytes >= _BATCH_BYTES:
                    yield to_batch(rows)
                    rows, batch_bytes = [], 0
            if rows:
                yield to_batch(rows)


def _iter_raw_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    for batch in batches:
        for archive in batch["archive"].unique():
            lines = batch.filter(pc.equal(batch["archive"], archive))
            block = b"\n".join([*lines["value"].to_numpy(zero_copy_only=False), b""])
            yield archive.as_py(), lines["size"][0].as_py(), block


def _hash_segments(segments: DataFrame) -> DataFrame:
    """Hash each segment after restoring the record start and end markers removed by splitting."""
    value = F.col("value")
    prefix = F.when(value.startswith(_RECORD_START), "").otherwise(_RECORD_START)
    header = F.concat(prefix, F.substring_index(value, _RECORD_END, 1))
    body_length = F.regexp_extract(
        header, r"(?im)^Content-Length:[ \t]*(\d{1,18})\b", 1
    )
    stated_length = (
        F.octet_length(header) + body_length.try_cast("bigint") + 2 * len(_RECORD_END)
    )
    # Only a file's last segment keeps its end marker, but a body may end in the same bytes.
    missing_bytes = stated_length - F.octet_length(prefix) - F.octet_length(value)
    has_end_marker = value.endswith(_RECORD_END) & ~missing_bytes.eqNullSafe(
        len(_RECORD_END)
    )
    record = F.concat(prefix, value, F.when(has_end_marker, "").otherwise(_RECORD_END))
    record_id = F.regexp_extract(header, r"(?im)^WARC-Record-ID:[ \t]*(\S+)", 1)
    return segments.select(
        *segments.drop("value").columns,
        stated_length.alias("stated_length"),
        F.nullif(record_id, F.lit("")).alias("record_id"),
        F.sha2(record, 256).alias("sha256"),
    )


def _format_message(header: list[Column], body: Column) -> Column:
    content_length = F.concat(F.lit("Content-Length: "), F.octet_length(body))
    return F.concat_ws(_NEW_LINE, *header, content_length, F.lit(""), body)
