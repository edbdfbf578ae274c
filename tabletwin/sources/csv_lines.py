"""Ingestion, auditing and type inference for raw CSV exports delivered as numbered lines.

The input has `file_id`, `line_no` and `line_text`. Line 1 is the file's header, lines may be
unordered or duplicated, and fields contain no commas. No step collects a file into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import string_array_literal
from tabletwin.layout import CSV_HEADER, FEATURES, FRAUD, LABEL, LEGITIMATE
from tabletwin.operators.joins import lookup
from tabletwin.session import cached, run_concurrently
from tabletwin.sources.csv_tables import MISSING_MARKERS
from tabletwin.sources.outputs import write_table
from tabletwin.sources.tables import PAYMENT_SCHEMA

LINE_KEY = ["file_id", "line_no"]
ACCEPTED_SCHEMA = f"file_id bigint, line_no bigint, {PAYMENT_SCHEMA}"
NO_HEADER = "no_header"

# Space, tab, carriage return and byte order mark.
PADDING = " \t\r\ufeff"
INTEGER = r"\A[+-]?[0-9]{1,18}\z"
DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Field type codes: integer (i), decimal (d), missing (m) and any other text (t).
_TYPE_CODES = "idmt"


def extract_headers(lines_df: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Return `file_id` and the `header` fields for every file that has a line 1."""
    first_lines_df = lines_df.filter(F.col("line_no") == 1)
    first_lines_df = (
        first_lines_df.fillna("", "line_text")
        if keep_blank
        else first_lines_df.filter(_has_text())
    )
    return first_lines_df.select("file_id", _fields().alias("header")).distinct()


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-blank lines after the header."""
    return lines_df.filter((F.col("line_no") > 1) & _has_text()).select(
        *LINE_KEY, "line_text"
    )


def parse_lines(data_lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse and validate each distinct data line against its file's header.

    Accepted lines have their `numbers` in CSV_HEADER order; rejected lines keep their `line_text`
    and get a rejection `reason`.
    """
    header, fields, raw_values, numbers = map(
        F.col, ("header", "fields", "texts", "numbers")
    )
    required_columns = string_array_literal(CSV_HEADER)
    matched_columns = F.filter(
        header, lambda name: F.array_contains(required_columns, name)
    )
    positions = F.transform(
        required_columns, lambda name: F.array_position(header, name).cast("int")
    )
    layouts_df = headers_df.select(
        "file_id",
        F.size(header).alias("n_columns"),
        positions.alias("places"),
        (F.sort_array(matched_columns) == F.sort_array(required_columns)).alias(
            "is_usable"
        ),
    )
    invalid_flags = F.zip_with(
        raw_values,
        numbers,
        lambda text, number: ~_is_finite(number) & ~_is_missing(text),
    )
    rejection_reason = (
        F.when(F.isnull("n_columns"), NO_HEADER)
        .when(~F.col("is_usable"), "bad_header")
        .when(F.size(fields) != F.col("n_columns"), "field_count")
        .when(F.array_contains(invalid_flags, True), "bad_number")
        .when(~F.get(numbers, len(FEATURES)).isin(LEGITIMATE, FRAUD), "bad_label")
    )
    return (
        lookup(data_lines_df, layouts_df, ["file_id"], "left")
        .withColumn("fields", _fields())
        .withColumn(
            "texts", F.transform("places", lambda position: F.get(fields, position - 1))
        )
        .withColumn("numbers", F.transform(raw_values, _parse_decimal))
        .withColumn("reason", rejection_reason)
        .select(
            *LINE_KEY,
            "reason",
            F.when(F.isnull("reason"), numbers).alias("numbers"),
            F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
        )
    )


def write_parsed_lines(
    parsed_df: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Write accepted lines as typed payments and quarantine rejected lines with their reason."""
    accepted_df = parsed_df.filter(F.isnull("reason")).selectExpr(
        *LINE_KEY,
        *(f"numbers[{position}] AS {name}" for position, name in enumerate(FEATURES)),
        f"int(numbers[{len(FEATURES)}]) AS {LABEL}",
    )
    rejected_df = parsed_df.filter(F.isnotnull("reason")).drop("numbers")
    run_concurrently(
        parsed_df.sparkSession,
        lambda: write_table(accepted_df, table_path),
        lambda: write_table(rejected_df, quarantine_path),
    )


def ingest(lines_df: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Deduplicate and load all lines, overwriting previous output, and return the typed table."""
    with cached(
        parse_lines(filter_data_lines(lines_df).distinct(), extract_headers(lines_df))
    ) as parsed_df:
        write_parsed_lines(parsed_df, table_path, quarantine_path)
    return lines_df.sparkSession.read.schema(ACCEPTED_SCHEMA).parquet(table_path)


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Report each file's column count, missing required columns and expected `ingest` counts."""
    headers_df = extract_headers(lines_df)
    is_fraud = F.get("numbers", len(FEATURES)) == FRAUD
    # Deduplicate after parsing to shuffle only the validation results, not the raw text.
    counts_df = (
        parse_lines(filter_data_lines(lines_df), headers_df)
        .select(
            *LINE_KEY,
            F.isnull("reason").alias("is_accepted"),
            is_fraud.alias("is_fraud"),
        )
        .distinct()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_accepted").alias("n_accepted"),
            F.count_if(~F.col("is_accepted")).alias("n_rejected"),
            F.count_if("is_fraud").alias("n_fraud"),
        )
    )
    missing_columns = F.array_except(
        string_array_literal(CSV_HEADER), F.coalesce("header", F.array())
    )
    return (
        lines_df.select("file_id")
        .distinct()
        .join(headers_df, "file_id", "left")
        .join(counts_df, "file_id", "left")
        .select(
            "file_id",
            F.array_size("header").alias("n_columns"),
            F.array_join(missing_columns, ",").alias("lacking_columns"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in counts_df.columns[1:]),
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file.

    Lines whose field count differs from the header's are ignored. An integer column with missing
    values is inferred as double.
    """
    headers_df = extract_headers(lines_df)
    column_counts_df = headers_df.select("file_id", F.size("header").alias("n_columns"))
    # Shuffle one type code per field, and aggregate lines with identical codes before exploding.
    type_counts_df = (
        lookup(filter_data_lines(lines_df), column_counts_df, ["file_id"])
        .filter(F.regexp_count("line_text", F.lit(",")) + 1 == F.col("n_columns"))
        .select(
            *LINE_KEY,
            F.array_join(F.transform(_fields(), _infer_type_code), "").alias("kinds"),
        )
        .distinct()
        .groupBy("file_id", "kinds")
        .count()
        .select("*", F.posexplode(F.split("kinds", "")).alias("position", "kind"))
        .groupBy("file_id", "position")
        .pivot("kind", list(_TYPE_CODES))
        .sum("count")
    )
    n_integer, n_decimal, n_missing, n_text = (
        F.coalesce(code, F.lit(0)) for code in _TYPE_CODES
    )
    return (
        headers_df.select(
            "file_id", F.posexplode("header").alias("position", "column_name")
        )
        .join(type_counts_df, ["file_id", "position"], "left")
        .select(
            "file_id",
            (F.col("position") + 1).alias("ordinal"),
            "column_name",
            F.when(n_text > 0, "string")
            .when((n_integer > 0) & (n_decimal + n_missing == 0), "bigint")
            .otherwise("double")
            .alias("inferred_type"),
            (n_integer + n_decimal + n_text).alias("n_values"),
            n_missing.alias("n_missing"),
        )
    )


def _has_text() -> Column:
    return F.btrim("line_text", F.lit(PADDING)) != ""


def _fields() -> Column:
    """Split a line into trimmed, unquoted fields. Most lines need no cleaning and are only split."""
    fields = F.split("line_text", ",")
    trimmed = F.transform(fields, lambda field: F.btrim(field, F.lit(PADDING)))
    needs_cleaning = F.col("line_text").rlike(f'["{PADDING}]')
    return F.when(needs_cleaning, F.transform(trimmed, _unquote)).otherwise(fields)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(is_quoted, F.substring(field, 2, F.length(field) - 2)).otherwise(
        field
    )


def _infer_type_code(text: Column) -> Column:
    integer_code, decimal_code, missing_code, text_code = _TYPE_CODES
    return (
        F.when(text.rlike(INTEGER), integer_code)
        .when(text.rlike(DECIMAL), decimal_code)
        .when(_is_missing(text), missing_code)
        .otherwise(text_code)
    )


def _is_missing(text: Column) -> Column:
    return F.lower(text).isin(*MISSING_MARKERS)


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def _is_finite(number: Column) -> Column:
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))
