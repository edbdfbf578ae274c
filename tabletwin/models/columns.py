"""Encode a table for a copula model as one struct of categorical values plus numeric columns."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabletwin.functions.values import to_number, from_number, quoted
from tabletwin.models.copula import FAMILY
from tabletwin.operators.profile import (
    DATETIME,
    ID,
    categorical_columns,
    numeric_columns,
)


@dataclass(frozen=True)
class ModelledColumns:
    """The columns to generate and their semantic types. Without a `label`, all rows are one class.

    Models use positional column names, so source names never collide with internal ones.
    """

    schema: StructType
    types: Mapping[str, str]
    label: str | None

    @classmethod
    def of(cls, real_df: DataFrame, types: Mapping[str, str], label: str) -> Self:
        non_id_types = {
            name: semantic_type
            for name, semantic_type in types.items()
            if semantic_type != ID
        }
        schema = StructType([real_df.schema[name] for name in non_id_types])
        return cls(
            schema,
            non_id_types,
            label if label in categorical_columns(non_id_types) else None,
        )

    @classmethod
    def from_settings(cls, settings: Mapping) -> Self:
        return cls(
            StructType.fromJson(settings["schema"]),
            settings["types"],
            settings["label"],
        )

    def as_settings(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "types": self.types,
            "label": self.label,
        }

    @property
    def numbers(self) -> dict[str | None, str]:
        """Internal name of each numeric or datetime column, or one all-null placeholder if none."""
        names = numeric_columns(self.types) or [None]
        return {name: f"number_{index}" for index, name in enumerate(names)}

    @property
    def times(self) -> list[str]:
        return [
            alias
            for name, alias in self.numbers.items()
            if self.types.get(name) == DATETIME
        ]

    @property
    def categories(self) -> dict[str | None, str]:
        """Field name in the `categories` struct for each categorical column, with `label` first."""
        feature_names = [
            name for name in categorical_columns(self.types) if name != self.label
        ]
        return {self.label: "label"} | {
            name: f"category_{index}" for index, name in enumerate(feature_names)
        }

    def encode(self, real_df: DataFrame) -> DataFrame:
        """Encode rows as a `categories` struct, numeric columns and a label hash in FAMILY."""
        category_fields = [
            (F.col(quoted(name)) if name else F.lit(0)).alias(field, metadata={})
            for name, field in self.categories.items()
        ]
        null_double = F.lit(None).cast("double")
        numeric_exprs = [
            (
                to_number(name, self.schema[name].dataType) if name else null_double
            ).alias(alias)
            for name, alias in self.numbers.items()
        ]
        encoded_df = real_df.select(
            F.struct(*category_fields).alias("categories"), *numeric_exprs
        )
        return encoded_df.withColumn(FAMILY, F.xxhash64("categories.label"))

    def decoded(self) -> list[Column]:
        """Return expressions that invert `encode`, restoring original names, types and metadata."""
        columns = {
            name: F.col("categories")[field] for name, field in self.categories.items()
        }
        for name in numeric_columns(self.types):
            columns[name] = from_number(self.numbers[name], self.schema[name].dataType)
        return [
            columns[field.name].alias(field.name, metadata=field.metadata)
            for field in self.schema
        ]
