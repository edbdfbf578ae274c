"""Container and helpers for comparing a real table with a synthetic table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.layout import REAL, RUN_ID, SYNTHETIC
from tabletwin.operators.joins import lookup
from tabletwin.sources.folders import checkpoint_and_count

CellCounter = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class TablePair:
    """A real and a synthetic table, compared as a whole or grouped by `keys`.

    A key present in both tables, such as the class, compares matching groups. A key present only
    in the synthetic table, such as the run, compares each group with the entire real table.
    `with_group_sizes` materializes those groups once for reuse by downstream steps.
    """

    real: DataFrame
    synthetic: DataFrame
    keys: tuple[str, ...] = ()
    group_sizes: DataFrame | None = None
    n_groups: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.real.sparkSession

    @property
    def real_keys(self) -> tuple[str, ...]:
        return tuple(key for key in self.keys if key in self.real.columns)

    @property
    def sides(self) -> list[tuple[str, DataFrame, tuple[str, ...]]]:
        """The name, DataFrame and grouping keys of each side."""
        return [
            (REAL, self.real, self.real_keys),
            (SYNTHETIC, self.synthetic, self.keys),
        ]

    def by(self, key: str) -> "TablePair":
        """Return a pair grouped by `key`, dropping rows where the key is null."""
        real = (
            self.real.filter(F.isnotnull(key))
            if key in self.real.columns
            else self.real
        )
        return TablePair(real, self.synthetic.filter(F.isnotnull(key)), (key,))

    def with_columns(self, columns: dict[str, Column]) -> "TablePair":
        """Add or replace the same columns on both sides."""
        real, synthetic = (
            df.withColumns(columns) for df in (self.real, self.synthetic)
        )
        if any(key in columns for key in self.keys):
            return TablePair(real, synthetic, self.keys)
        return replace(self, real=real, synthetic=synthetic)

    def with_group_sizes(self) -> "TablePair":
        """Checkpoint group keys and `n_rows` as `group_sizes` if groups share the real table."""
        if self.group_sizes is not None or self.real_keys == self.keys:
            return self
        sizes = self.synthetic.groupBy(*self.keys).agg(F.count("*").alias("n_rows"))
        sizes, n_groups = checkpoint_and_count(sizes)
        return replace(self, group_sizes=sizes, n_groups=n_groups)

    def stacked(self, columns: Sequence[str]) -> DataFrame:
        """Union both tables, returning `side`, the shared keys, the given columns and `is_real`."""
        real, synthetic = (
            df.select(F.lit(side).alias("side"), *self.real_keys, *columns)
            for side, df, _ in self.sides
        )
        return real.unionByName(synthetic).withColumn("is_real", F.col("side") == REAL)

    def row_counts(self) -> DataFrame:
        """Return the `n_real` and `n_synthetic` row counts, grouped by the shared keys."""
        groups = self.stacked([]).groupBy(*self.real_keys)
        is_real = F.col("is_real")
        return groups.agg(
            F.count_if(is_real).alias("n_real"),
            F.count_if(~is_real).alias("n_synthetic"),
        )

    def cell_counts(
        self, count_fn: CellCounter, columns: Sequence[str], n_tables: int
    ) -> DataFrame:
        """Build combined frequency tables with `n_real` and `n_synthetic` per group and cell.

        `count_fn(df, keys)` reads the columns and returns the keys, the table index `column_no`,
        any columns that identify a cell, and counts `n` that may be partially aggregated. When
        groups share the real table, its counts are replicated per group rather than its rows.
        """
        if self.real_keys == self.keys:
            counts = count_fn(self.stacked(columns), ["is_real", *self.keys])
        else:
            real = count_fn(self.real, self.real_keys)
            real = real.groupBy(real.drop("n").columns).agg(F.sum("n").alias("n"))
            column_no = F.explode(F.sequence(F.lit(0), F.lit(n_tables - 1)))
            sized_pair = self.with_group_sizes()
            groups = sized_pair.group_sizes.select(
                *self.keys, column_no.alias("column_no")
            )
            real = lookup(
                real, groups, ["column_no"], n_facts=sized_pair.n_groups * n_tables
            )
            real = real.withColumn("is_real", F.lit(True))
            synthetic = count_fn(self.synthetic, self.keys).withColumn(
                "is_real", F.lit(False)
            )
            counts = real.unionByName(synthetic)
        return counts.groupBy(counts.drop("is_real", "n").columns).agg(
            F.expr("sum(if(is_real, n, 0)) AS n_real"),
            F.expr("sum(if(is_real, 0, n)) AS n_synthetic"),
        )


def side_value(side: str, column_name: str) -> Column:
    """Return an aggregate that selects one side's value from a result with one row per `is_real`."""
    return F.max(F.when(F.col("is_real") == (side == REAL), F.col(column_name)))


def union_datasets(real: DataFrame, runs: DataFrame) -> DataFrame:
    """Union the real table's result with the per-run results, labelled by a `dataset` column."""
    run_name = F.concat(F.lit("run_"), F.col(RUN_ID).cast("string"))
    return real.select(F.lit(REAL).alias("dataset"), *real.columns).unionByName(
        runs.select(run_name.alias("dataset"), *real.columns)
    )
