"""Read CSV with a header as strings, cast it with Spark expressions, and write it losslessly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tabletwin.functions.values import quoted
from tabletwin.sources.csv_records import read_records
from tabletwin.sources.folders import check_overwritable

# Lowercase markers treated as null in non-string columns.
MISSING_MARKERS = ("", "na", "n/a", "nan", "null", "none")

# Candidate column types, narrowest first, and the patterns their values must match.
_TYPE_PATTERNS = {
    LongType(): r"^[+-]?\d+$",
    DoubleType(): r"(?i)^[+-]?([\d.]+(e[+-]?\d+)?|inf|infinity)$",
    BooleanType(): r"(?i)^(true|false)$",
    DateType(): r"^\d{4}-\d\d-\d\d$",
    TimestampNTZType(): r"^\d{4}-\d\d-\d\d",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# With a null marker that never occurs, an empty field is null but a quoted one is an empty string.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "\0",
    "enforceSchema": False,
    "mode": "FAILFAST",
}

_QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'


def write_csv(
    df: DataFrame, path: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as CSV with a header, overwriting previous output, and read it back."""
    check_overwritable(
        df.sparkSession, path, [f"{name}=*" for name in partition_columns]
    )
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_columns).csv(
        path, mode="overwrite"
    )
    has_strings = any(data_type == "string" for _, data_type in df.dtypes)
    written_df = df.sparkSession.read.options(**_CSV_READ_OPTIONS).csv(
        path, df.schema, multiLine=has_strings
    )
    return written_df.select(*map(quoted, df.columns))


def read_csv_as_strings(
    spark: SparkSession, path: str, has_line_breaks: bool
) -> DataFrame:
    """Read all fields as strings. Files are split across tasks; multiline fields add shuffles."""
    raw_df = spark.read.options(**_CSV_READ_OPTIONS).csv(
        path, multiLine=has_line_breaks
    )
    if has_line_breaks:
        raw_df = _fields(read_records(spark, path), raw_df.columns)
    return raw_df.toDF(*(header.strip() for header in raw_df.columns))


def may_have_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check in parallel whether any line has a quote outside a complete quoted field."""
    unquoted = F.regexp_replace("value", _QUOTED_FIELD_PATTERN, "")
    return not spark.read.text(path).filter(unquoted.contains('"')).isEmpty()


def infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, DataType]:
    """Infer the narrowest type that fits all values in each of the given columns."""

    def find_type_position(name: str) -> Column:
        text = _null_if_missing(name)
        type_checks = (
            text.isNull() | text.rlike(pattern) & text.try_cast(data_type).isNotNull()
            for data_type, pattern in _TYPE_PATTERNS.items()
        )
        return F.array_position(F.array(*map(F.every, type_checks), F.lit(True)), True)

    positions = raw_df.agg(*map(find_type_position, columns)).first() if columns else ()
    return {
        name: [*_TYPE_PATTERNS, StringType()][position - 1]
        for name, position in zip(columns, positions)
    }


def parse_column(name: str, data_type: DataType, header: str) -> Column:
    """Cast a string column to `data_type`. Invalid values raise an error that names `header`."""
    if isinstance(data_type, StringType):
        return F.col(name)
    text = _null_if_missing(name)

    def require_parsed(value: Column, expected_type: str) -> Column:
        error = F.raise_error(
            F.concat(F.lit(f"{header} is not a {expected_type}: "), text)
        )
        return F.when(text.isNotNull(), F.coalesce(value, error))

    if not isinstance(data_type, NumericType):
        return require_parsed(text.try_cast(data_type), data_type.simpleString())
    if not isinstance(data_type, IntegralType):
        return require_parsed(text.try_cast(data_type), "number")
    double_value = require_parsed(text.try_cast("double"), "number")
    integer_value = F.when(double_value % 1 == 0, double_value.try_cast(data_type))
    return require_parsed(
        F.coalesce(text.try_cast(data_type), integer_value), "whole number"
    )


def _fields(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse non-header records into columns. A file with a mismatched header fails the job."""
    data_columns = columns[: len(columns) - len(records_df.schema["folders"].dataType)]
    schema = ", ".join(f"c{index} string" for index in range(len(data_columns)))
    options = {name: str(value) for name, value in _CSV_READ_OPTIONS.items()}
    fields = F.from_csv("record", schema, options)

    def is_expected_header(header: Column) -> Column:
        actual_columns = F.array(
            *(F.lower(header[f"c{index}"]) for index in range(len(data_columns)))
        )
        return actual_columns == F.transform(
            F.lit(data_columns), lambda column_name: F.lower(column_name)
        )

    error = F.raise_error(F.concat(F.lit("A CSV header has other titles: "), "record"))
    header_filter = F.when(
        F.forall(F.array(fields), is_expected_header), False
    ).otherwise(error)
    data_df = records_df.filter(
        F.when(F.col("is_header"), header_filter).otherwise(True)
    )
    parsed_df = data_df.select(fields.alias("fields"), "folders")
    return parsed_df.select("fields.*", "folders.*").toDF(*columns)


def _null_if_missing(name: str) -> Column:
    text = F.btrim(name, F.lit(" \t\r"))
    return F.when(~F.lower(text).isin(*MISSING_MARKERS), text)
