"""Helpers for comparing rows and inspecting physical query plans."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_plan_nodes(df: DataFrame, pattern: str) -> list[str]:
    return re.findall(pattern, df._jdf.queryExecution().executedPlan().toString())
