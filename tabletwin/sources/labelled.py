"""Load job input: any table with a target column, stored as CSV with a header or as Parquet."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    NumericType,
)

from tabletwin import layout
from tabletwin.functions.values import to_number, quoted, make_unique_name
from tabletwin.layout import CLASS_NAMES, FRAUD, LABEL, LEGITIMATE, REAL, ROW_ID
from tabletwin.operators.profile import (
    categorical_columns,
    detect_types,
    numeric_columns,
)
from tabletwin.sources import csv_tables
from tabletwin.sources.folders import exists
from tabletwin.sources.outputs import stage_table

# Column metadata key that stores the column's CSV header name.
TITLE = "title"

# Column names reserved by the operators; conflicting input columns get an underscore prefix.
_RESERVED_COLUMNS = (
    *(ROW_ID, "sample_no", "side", "is_real", "column_no", "value", "categories"),
    *("bucket", "n", "a", "b"),
)


@dataclass(frozen=True)
class ColumnRoles:
    """A table's `target`, its `positive` value, and the `ignored` columns; all others are features.

    Without a target, the payments schema is assumed: the target is Class or class_label, the
    payment columns are numeric, and `layout.ID_COLUMNS` are also ignored.
    """

    target: str | None = None
    positive: str | None = None
    ignored: tuple[str, ...] = ()

    def plain_names(self, headers: Sequence[str]) -> dict[str, str]:
        """Map each non-ignored header to a unique name of letters, digits and underscores."""
        name_map: dict[str, str] = {}
        for header in headers:
            if header not in (
                *self.ignored,
                *(() if self.target else layout.ID_COLUMNS),
            ):
                name = header if self.target else layout.header_to_column_name(header)
                sanitised_name = re.sub(
                    r"\W+|^(?=\d)", "_", name.lower(), flags=re.ASCII
                )
                name_map[header] = make_unique_name(
                    sanitised_name, [*_RESERVED_COLUMNS, *name_map.values()]
                )
        return name_map


@dataclass(frozen=True)
class LabelledTable:
    """A labelled dataset whose `rows` contain a `row_id`, the features and the `target`.

    `titles` maps column names to the header names used in files.
    """

    rows: DataFrame
    target: str
    titles: Mapping[str, str]
    roles: ColumnRoles

    @cached_property
    def types(self) -> dict[str, str]:
        """The semantic type of the target and of every feature."""
        return detect_types(self.rows.drop(ROW_ID), label=self.target)

    @property
    def class_label(self) -> Column:
        """The target as 1 if positive and 0 otherwise; cast as is when no positive value is set."""
        target = F.col(self.target)
        positive = self.roles.positive
        if positive is not None:
            target = target == F.lit(positive).cast(
                self.rows.schema[self.target].dataType
            )
        return target.cast("int").alias(LABEL)

    def as_payments(self, types: Mapping[str, str]) -> DataFrame:
        """Convert rows to classifier input: numeric features, string categoricals and the label."""
        feature_types = {
            name: semantic_type
            for name, semantic_type in types.items()
            if name != self.target
        }
        schema = self.rows.schema
        feature_columns = [
            *(
                to_number(name, schema[name].dataType)
                for name in numeric_columns(feature_types)
            ),
            *(
                F.col(name).cast("string")
                for name in categorical_columns(feature_types)
            ),
        ]
        aliased_columns = (
            column.alias(f"v{index}") for index, column in enumerate(feature_columns, 1)
        )
        return self.rows.select(ROW_ID, *aliased_columns, self.class_label)

    def with_class_names(self, report_df: DataFrame) -> DataFrame:
        """Replace a report's default class names with names based on this table's target."""
        if not self.roles.target:
            return report_df
        positive = self.roles.positive or FRAUD
        replacements = {
            CLASS_NAMES[FRAUD]: f"{self.target} is {positive}",
            CLASS_NAMES[LEGITIMATE]: f"{self.target} is not {positive}",
        }
        return report_df.replace(replacements, subset="class_name")

    def with_rows(self, rows: DataFrame) -> Self:
        """Return a copy with `rows` conformed to this table's schema and headers, without IDs."""
        columns = (
            F.col(name).cast(data_type).alias(name, metadata={TITLE: self.titles[name]})
            for name, data_type in self.rows.drop(ROW_ID).dtypes
        )
        return replace(self, rows=rows.select(*columns))


def write_titled_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV using each column's header name, overwriting previous output, and read it back."""
    headers = [
        field.metadata.get(TITLE) or layout.csv_title(field.name)
        for field in rows.schema
    ]
    return csv_tables.write_csv(rows.toDF(*headers), path).toDF(*rows.columns)


def load_table(
    spark: SparkSession,
    path: str,
    side: str = REAL,
    roles: ColumnRoles = ColumnRoles(),
    like: LabelledTable | None = None,
) -> LabelledTable:
    """Load a job's input table. Columns shared with `like` are cast to its types.

    A path that ends in `.parquet` or contains such files is read as Parquet; anything else is read
    as CSV with a header, with undeclared types inferred from all rows. Input without row IDs is
    assigned IDs and staged once in the shared folder, which keeps the IDs stable across retries
    and avoids reparsing the text in later passes.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"The {side} table was not found at {path}")
    is_parquet = path.rstrip("/").endswith(".parquet") or exists(
        spark, f"{path}/*.parquet"
    )
    source_df = spark.read.parquet(path) if is_parquet else _read_raw_csv(spark, path)
    name_map = roles.plain_names(source_df.columns)
    target = name_map.get(roles.target) if roles.target else LABEL
    if target not in name_map.values() or len(name_map) < 2:
        requirement = f"the target column {roles.target}" if roles.target else "a class"
        raise ValueError(
            f"The {side} table at {path} needs {requirement} and at least one feature"
        )

    has_ids = is_parquet and not roles.target and ROW_ID in source_df.columns
    row_id = F.col(ROW_ID) if has_ids else F.monotonically_increasing_id().alias(ROW_ID)
    renamed_df = source_df.select(
        row_id, *(F.col(quoted(header)).alias(name_map[header]) for header in name_map)
    )
    standard_columns = (
        [] if roles.target else layout.get_standard_columns(name_map.values())
    )
    types = {
        name: IntegerType() if name == LABEL else DoubleType()
        for name in standard_columns
    }
    types |= {
        field.name: field.dataType for field in (like.rows.schema if like else ())
    }
    typed_df = (
        _cast_columns(renamed_df, types)
        if is_parquet
        else _parse_columns(renamed_df, types, name_map)
    )
    is_target_castable = isinstance(
        typed_df.schema[target].dataType, NumericType | BooleanType
    )
    if roles.positive is None and not is_target_castable:
        raise ValueError(f"Name the positive value of the target column {roles.target}")

    headers = {name: header for header, name in name_map.items()}
    headers |= {name: layout.csv_title(name) for name in standard_columns}
    rows = typed_df.select(
        ROW_ID,
        *(standard_columns if len(standard_columns) == len(name_map) else headers),
    )
    # Planning a filter over many renamed columns takes exponential time, so they are staged too.
    if not has_ids or any(header != name for header, name in name_map.items()):
        rows = stage_table(rows, f"staged-{side}")
    return LabelledTable(rows, target, headers, roles)


def load_tables(
    spark: SparkSession,
    real_path: str,
    synthetic_path: str,
    roles: ColumnRoles = ColumnRoles(),
) -> tuple[LabelledTable, LabelledTable]:
    """Load both evaluation inputs; the synthetic table must have all the real table's features."""
    real = load_table(spark, real_path, REAL, roles)
    synthetic = load_table(spark, synthetic_path, layout.SYNTHETIC, roles, like=real)
    if missing_columns := [
        name for name in real.rows.columns if name not in synthetic.rows.columns
    ]:
        raise ValueError(
            f"The synthetic table at {synthetic_path} lacks {', '.join(missing_columns)}"
        )
    return real, replace(synthetic, rows=synthetic.rows.select(real.rows.columns))


def _cast_columns(rows: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    current_types = {field.name: field.dataType for field in rows.schema}
    columns_to_cast = [
        name
        for name in current_types
        if name in types and current_types[name] != types[name]
    ]
    return rows.withColumns(
        {name: F.col(name).cast(types[name]) for name in columns_to_cast}
    )


def _parse_columns(
    raw_df: DataFrame, types: Mapping[str, DataType], name_map: Mapping[str, str]
) -> DataFrame:
    """Parse the string columns in `name_map` to their declared types, inferring undeclared ones."""
    inferred_types = csv_tables.infer_types(
        raw_df, [name for name in name_map.values() if name not in types]
    )
    types = {**types, **inferred_types}
    return raw_df.withColumns(
        {
            name: csv_tables.parse_column(name, types[name], header)
            for header, name in name_map.items()
        }
    )


def _read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as strings, detecting multiline fields, which never occur in payment columns."""
    raw_df = csv_tables.read_csv_as_strings(spark, path, has_line_breaks=False)
    columns = [
        layout.header_to_column_name(header).lower() for header in raw_df.columns
    ]
    if len(layout.get_standard_columns(columns)) == len(columns):
        return raw_df
    return csv_tables.read_csv_as_strings(
        spark, path, csv_tables.may_have_line_breaks(spark, path)
    )
