"""Helpers for creating a Spark session, caching DataFrames and running concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8

# These settings do not affect results; the library runs in any session.
JOB_SETTINGS = {
    # Recording the Python call site of every expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark delete its checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and folders come from spark-submit or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**JOB_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for reuse across actions, and unpersist it on exit."""
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Iterative work such as boosting leaves executors idle between its short jobs, so
    training two models concurrently takes only slightly longer than training one.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
