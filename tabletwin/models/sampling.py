"""The generator interface, and persistence for generators made up of several tables."""

import json
from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.layout import SEED
from tabletwin.operators.reshape import task_count
from tabletwin.sources.outputs import write_table
from tabletwin.sources.tables import create_literal_table

SETTINGS = "settings"


class Generator(ABC):
    """A fitted model of a table. Sampling is deterministic for a given generator and seed."""

    @property
    @abstractmethod
    def n_rows(self) -> int:
        """The number of training rows."""

    @abstractmethod
    def class_size(self, label: Hashable) -> int:
        """Return the number of training rows in the given class."""

    @abstractmethod
    def sample(self, spark: SparkSession, n_rows: int, seed: int = SEED) -> DataFrame:
        """Sample `n_rows` rows with a 1-based `sample_no`, keeping class shares within one row."""

    @abstractmethod
    def sample_classes(
        self, spark: SparkSession, counts: Mapping[Hashable, int], seed: int = SEED
    ) -> DataFrame:
        """Sample the given number of rows per label. Unseen labels produce no rows."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the generator to a directory, overwriting any existing one."""


def shuffle_sample(sample: DataFrame, n_rows: int) -> DataFrame:
    """Shuffle rows so that any slice of an output file is representative, and drop `sample_no`."""
    repartitioned = sample.repartition(
        task_count(sample.sparkSession, n_rows), "sample_no"
    )
    return repartitioned.sortWithinPartitions("sample_no").drop("sample_no")


def save_parts(
    spark: SparkSession, path: str, settings: Mapping, **tables: DataFrame
) -> None:
    """Write settings and tables as columns of a single Parquet table, so the save is atomic."""
    combined = create_literal_table(
        spark, [(json.dumps(settings),)], f"{SETTINGS} string"
    )
    for name, df in tables.items():
        combined = combined.unionByName(
            df.select(F.struct("*").alias(name)), allowMissingColumns=True
        )
    write_table(combined, path)


def load_parts(spark: SparkSession, path: str) -> tuple[dict, dict[str, DataFrame]]:
    """Load the settings and named tables written by `save_parts`."""
    combined = spark.read.parquet(path)
    settings = json.loads(combined.select(SETTINGS).dropna().collect()[0][0])
    names = combined.drop(SETTINGS).columns
    return settings, {
        name: combined.filter(F.isnotnull(name)).select(f"{name}.*") for name in names
    }
