"""Schemas and readers for the Parquet tables in a data folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabletwin.layout import FEATURES, LABEL

PAYMENT_SCHEMA = ", ".join([*(f"{name} double" for name in FEATURES), f"{LABEL} int"])

_AUTHORISATION_SCHEMA = (
    "auth_id bigint, auth_ts timestamp_ntz, amount double, credit_limit int, installments int, "
    "merchant_name string, merchant_category string, entry_mode string, is_online boolean"
)

SCHEMAS = {
    "real_txns": f"row_id bigint, issuer_id bigint, arrived_at timestamp_ntz, {PAYMENT_SCHEMA}",
    "synth_txns": f"row_id bigint, run_id bigint, issuer_id bigint, {PAYMENT_SCHEMA}",
    "synth_runs": (
        "run_id bigint, epochs int, batch_size int, embedding_dim int, "
        "finished_at timestamp_ntz, remark string"
    ),
    "csv_lines": "file_id bigint, file_name string, line_no bigint, line_text string",
    "holdout_scores": (
        "case_id bigint, run_id bigint, trained_on string, class_label int, "
        "fraud_prob double, scored_at timestamp_ntz"
    ),
    "real_auths": f"{_AUTHORISATION_SCHEMA}, memo string, class_label int",
    "synth_auths": f"{_AUTHORISATION_SCHEMA}, class_label int",
    "sample_requests": (
        "request_id bigint, requested_at timestamp_ntz, class_label int, n_rows int, "
        "min_amount double, max_amount double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in SCHEMAS, stored as a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read a table declared in SCHEMAS as a streaming file source."""
    # A streaming source path must be a folder or a glob; the braces make a single file a glob.
    glob_pattern = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
        glob_pattern
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(fields)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(fields)), fields
    )
