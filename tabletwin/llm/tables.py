"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from SCHEMAS, ignoring any extra columns in its files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return true for the third of ids held out as the test set; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
