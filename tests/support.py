"""Test helpers for reading a data folder without Spark and comparing tables."""

from dataclasses import dataclass
from functools import partial

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabletwin.models.classifier import Boosting
from tabletwin.sources.tables import SCHEMAS, table_path

SAMPLE = "sample"

# Enough trees to learn the sample's fraud pattern; tests needing full settings pass them explicitly.
FEW_TREES = Boosting(n_trees=4, max_depth=4, learning_rate=0.5)


@dataclass(frozen=True)
class DataFolder:
    """A folder of Parquet tables. `is_typical` marks data with patterns a model can learn."""

    path: str
    is_typical: bool

    def file(self, name: str) -> str:
        return table_path(self.path, name)

    def table(self, name: str) -> pd.DataFrame:
        """Read a table into pandas, with missing and infinite numbers as NaN."""
        return pd.read_parquet(self.file(name)).replace([np.inf, -np.inf], np.nan)

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(self.file(name)).create_view(name)
            return connection.sql(statement).to_arrow_table()


def with_query_result(query, **options):
    """Parametrize a test so that its `result` fixture holds the output of `query`."""
    bound_query = partial(query, **options) if options else query
    return pytest.mark.parametrize("query", [bound_query], ids=[query.__name__])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-7, atol=1e-9, err_msg=field.name
            )
            actual_col = actual_col.is_null()
            expected_col = expected_col.is_null()
        assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
