"""Shared storage, checkpoint and path helpers for any Hadoop-compatible file system."""

import logging
import re
import tempfile
import uuid
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

_SPARK_OUTPUT_PATTERNS = ("part-*", "_SUCCESS", "_temporary", ".*.crc")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="tabletwin-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder so that runs never overwrite each other."""
    return f"{get_shared_folder(spark)}/tabletwin/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return `folder` if given; otherwise generate and log a new path."""
    if not folder:
        folder = new_folder_path(spark, prefix)
        logger.warning("No folder was named, so the output goes to %s", folder)
    return folder


def resolve_table_folder(spark: SparkSession, folder: str, prefix: str) -> str:
    """Resolve a table's output folder and check that it contains only previous output."""
    return check_overwritable(spark, resolve_output_folder(spark, folder, prefix))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its row count."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df, checkpointed_df.count()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    return _count_matches(spark, pattern) > 0


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of folders that match a glob pattern and have a `_SUCCESS` marker."""
    file_system, path = locate(spark, f"{pattern}/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(path) or []
    ]


def fingerprint_files(spark: SparkSession, path: str) -> int | None:
    """Hash file paths, sizes and modification times under `path` without reading the contents."""
    if not exists(spark, path):
        return None
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def validate_output_folders(
    spark: SparkSession, outputs: Sequence[str], kept: Sequence[str]
) -> None:
    """Raise if an output folder contains unrelated files, another output or a path in `kept`."""
    paths = [*outputs, *kept]
    prefixes = [locate(spark, path)[1].toString().rstrip("/") + "/" for path in paths]
    for output_index, other_index in product(range(len(outputs)), range(len(paths))):
        if output_index != other_index and prefixes[other_index].startswith(
            prefixes[output_index]
        ):
            raise ValueError(
                f"Writing to {paths[output_index]} would replace {paths[other_index]}"
            )
    for folder in outputs:
        check_overwritable(spark, folder)


def check_overwritable(
    spark: SparkSession, folder: str, subfolders: Sequence[str] = ()
) -> str:
    """Return `folder`, or raise if it contains anything but Spark output files and `subfolders`."""
    file_system, path = locate(spark, folder)
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    allowed_patterns = ",".join([*_SPARK_OUTPUT_PATTERNS, *subfolders])
    n_allowed = _count_matches(spark, f"{escaped_folder}/{{{allowed_patterns}}}")
    if (
        file_system.isFile(path)
        or _count_matches(spark, f"{escaped_folder}/*") > n_allowed
    ):
        raise ValueError(f"Writing to {folder} would replace files that no job wrote")
    return folder


def _count_matches(spark: SparkSession, pattern: str) -> int:
    file_system, path = locate(spark, pattern)
    return len(file_system.globStatus(path) or [])


def locate(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop file system and fully qualified path for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)
