"""The default synthetic data generator, for tables of numbers, times, booleans and strings."""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.layout import AMOUNT, LABEL, SEED, get_feature_columns
from tabletwin.models.columns import ModelledColumns
from tabletwin.models.copula import FAMILY, MAX_ROWS_PER_PART, STRATUM, Copulas
from tabletwin.models.labels import permute_position
from tabletwin.models.sampling import Generator, load_parts, save_parts
from tabletwin.models.strata import (
    MIN_STRATUM_ROWS,
    compute_band_edges,
    stratify_by_categories,
    with_bands,
)
from tabletwin.operators.joins import lookup
from tabletwin.operators.profile import CATEGORICAL, NUMERICAL
from tabletwin.operators.ranks import with_running_total
from tabletwin.operators.summaries import summarise
from tabletwin.session import run_concurrently
from tabletwin.sources.folders import checkpoint, checkpoint_and_count

# A band would disclose any single record that makes up more than this share of its rows.
MAX_ALIKE_SHARE = 0.5

# Fixed-point scale: fractional cell weights are stored in thousandths of a row.
_ROW_FRACTIONS = 1000


@dataclass(frozen=True)
class CopulaGenerator(Generator):
    """Generator that preserves joint category frequencies and samples numbers from copulas.

    Each class has its own copulas, so the majority class does not dominate a rare one. Stratifying
    by amount band and frequent categories does the same for patterns within a class, such as card
    testing versus high-value fraud. Numbers and times keep their real range and precision.

    `cells` holds the real row count `n` per stratum and `categories`, with a `running_total` in
    which each class and each stratum is contiguous. Nothing that scales with the number of
    classes, categories or strata is collected to the driver.
    """

    columns: ModelledColumns
    copulas: Copulas
    cells: DataFrame

    @classmethod
    def fit(cls, payments: DataFrame, only: Column | None = None) -> Self:
        """Fit on labelled payments, optionally filtered by the `only` condition."""
        labelled = payments.filter(F.isnotnull(LABEL))
        types = payment_columns(payments).types
        generator = cls.fit_table(
            labelled if only is None else labelled.filter(only), types
        )
        domain = generator.copulas.domain
        if only is None or any(
            low < high for low, high in zip(domain.lowest, domain.highest)
        ):
            return generator
        # A single distinct record leaves no range for jitter, so use the full table's domain.
        table_copulas = Copulas.of(
            summarise_by_class(generator.columns, payments), domain.columns
        )
        return replace(
            generator, copulas=replace(generator.copulas, domain=table_copulas.domain)
        )

    @classmethod
    def fit_table(
        cls, real: DataFrame, types: Mapping[str, str], label: str = LABEL
    ) -> Self:
        """Fit the non-ID columns in `types` on all rows; null is a valid class or category."""
        columns = ModelledColumns.of(real, types, label)
        encoded = columns.encode(real)
        amount_col = columns.numbers.get(AMOUNT)
        if not amount_col:
            return cls.of(
                columns,
                *_summarise_strata(columns, encoded.withColumn(STRATUM, F.col(FAMILY))),
            )

        edges = compute_band_edges(encoded, amount_col)
        summaries, cells = _summarise_strata(
            columns, with_bands(encoded, amount_col, edges)
        )
        has_dominant_record = F.col("alike_share") > MAX_ALIKE_SHARE
        at_risk = summaries.filter(
            has_dominant_record & (F.col("n_rows") >= MIN_STRATUM_ROWS)
        )
        if len(columns.numbers) > 1 and not at_risk.isEmpty():
            # Disable banding so that the dominant record's values are spread across its class.
            edges = edges.join(at_risk.select(FAMILY), FAMILY, "left_anti")
            summaries, cells = _summarise_strata(
                columns, with_bands(encoded, amount_col, edges)
            )
        return cls.of(columns, summaries, cells)

    @classmethod
    def of(
        cls,
        columns: ModelledColumns,
        summaries: DataFrame,
        cells: DataFrame | None = None,
    ) -> Self:
        """Build from stored summaries, which must include `categories` if `cells` is omitted."""
        if cells is None:
            cells = summaries.select(
                FAMILY, STRATUM, "categories", F.col("n_rows").alias("n")
            )
        numeric_cols = list(columns.numbers.values())
        copulas, cells = run_concurrently(
            summaries.sparkSession,
            lambda: Copulas.of(
                summaries.drop("categories"), numeric_cols, columns.times
            ),
            lambda: _with_cumulative_counts(cells),
        )
        return cls(columns, copulas, cells)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings, tables = load_parts(spark, path)
        copulas = Copulas.from_settings(tables["strata"], settings)
        return cls(ModelledColumns.from_settings(settings), copulas, tables["cells"])

    def save(self, spark: SparkSession, path: str) -> None:
        settings = self.columns.as_settings() | self.copulas.as_settings()
        save_parts(spark, path, settings, strata=self.copulas.strata, cells=self.cells)

    @property
    def n_rows(self) -> int:
        return self.copulas.n_rows

    def class_size(self, label: Hashable) -> int:
        return len(_cumulative_range(self._cells_of(label)))

    def sample(self, spark: SparkSession, n_rows: int, seed: int = SEED) -> DataFrame:
        return self._draw(
            _build_sample_runs(self.cells, range(self.n_rows), range(n_rows), seed),
            n_rows,
        )

    def sample_classes(
        self, spark: SparkSession, counts: Mapping[Hashable, int], seed: int = SEED
    ) -> DataFrame:
        runs, n_total = [], 0
        for label, n_rows in counts.items():
            if source_range := _cumulative_range(cells := self._cells_of(label)):
                runs.append(
                    _build_sample_runs(
                        cells, source_range, range(n_total, n_total + n_rows), seed
                    )
                )
                n_total += n_rows
        return (
            self._draw(reduce(DataFrame.union, runs), n_total)
            if runs
            else self.sample(spark, 0)
        )

    def sample_each_class(self, n_rows: int, seed: int = SEED) -> DataFrame:
        """Sample `n_rows` rows for each of any number of classes; `sample_no` restarts at 1."""
        classes = self.cells.groupBy(FAMILY).agg(
            F.min(F.expr("running_total - n")).alias("n_before"),
            F.sum("n").alias("n_learned"),
        )
        classes, n_classes = checkpoint_and_count(classes)
        cells = lookup(self.cells, classes, [FAMILY], n_facts=n_classes)
        runs = _allocate_rows_to_cells(cells, range(n_rows), seed)
        return self._draw(runs, n_rows, n_total=n_rows * n_classes)

    def sample_scenario(
        self,
        spark: SparkSession,
        label: Hashable,
        n_rows: int,
        amount_range: tuple[float, float],
        seed: int = SEED,
    ) -> DataFrame:
        """Sample one class within an inclusive amount range, which must overlap its amounts.

        Rows come from the bands that overlap the range; use `orders` for finer resolution.
        """
        low, high = map(float, amount_range)
        if not (amount_col := self.columns.numbers.get(AMOUNT)):
            raise ValueError(f"The generator has no numeric column called {AMOUNT}.")
        shares = self.copulas.shares_between(amount_col, low, high)
        weight = F.ceil(F.col("n") * F.col("share") * _ROW_FRACTIONS)
        cells = _with_cumulative_counts(
            self._cells_of(label).join(shares, STRATUM).withColumn("n", weight)
        )
        if not (source_range := _cumulative_range(cells)):
            raise ValueError(
                f"Class {label} has no amounts from {low} to {high} to imitate."
            )
        bounds = {"low": F.lit(low), "high": F.lit(high)}
        runs = _build_sample_runs(cells, source_range, range(n_rows), seed).withColumns(
            bounds
        )
        return self._draw(runs, n_rows, amount_col)

    def _cells_of(self, label: Hashable) -> DataFrame:
        label_type = self.cells.schema["categories"].dataType["label"].dataType
        return self.cells.filter(
            F.col("categories.label") == F.lit(label).try_cast(label_type)
        )

    def _draw(
        self, runs: DataFrame, n_rows: int, bounded: str | None = None, n_total: int = 0
    ) -> DataFrame:
        sampled = self.copulas.draw(
            runs, ["first", "categories"], n_total or n_rows, bounded
        )
        sample_no = permute_position(F.col("first") + F.col("copy"), n_rows) + 1
        return sampled.select(sample_no.alias("sample_no"), *self.columns.decoded())


def payment_columns(payments: DataFrame) -> ModelledColumns:
    """Model all feature columns as numerical and the label as categorical."""
    types = dict.fromkeys(get_feature_columns(payments.columns), NUMERICAL) | {
        LABEL: CATEGORICAL
    }
    return ModelledColumns.of(payments, types, LABEL)


def summarise_by_class(columns: ModelledColumns, real: DataFrame) -> DataFrame:
    """Summarise each class for `CopulaGenerator.of`. Only the label may be categorical."""
    encoded = columns.encode(real).withColumn(STRATUM, F.col(FAMILY))
    return summarise(
        encoded, list(columns.numbers.values()), [STRATUM, FAMILY, "categories"]
    )


def _summarise_strata(
    columns: ModelledColumns, df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    numeric_cols = list(columns.numbers.values())
    if len(columns.categories) == 1:
        return (
            checkpoint(summarise(df, numeric_cols, [STRATUM, FAMILY, "categories"])),
            None,
        )
    df, cells = stratify_by_categories(df, numeric_cols)
    return checkpoint(summarise(df, numeric_cols, [STRATUM, FAMILY])), cells


def _with_cumulative_counts(cells: DataFrame) -> DataFrame:
    sort_keys = [FAMILY, STRATUM, "categories"]
    return with_running_total(cells.select(*sort_keys, "n"), "n", sort_keys)


def _cumulative_range(cells: DataFrame) -> range:
    """Return the range of the running total covered by these consecutive cells."""
    start, stop = cells.agg(
        F.min(F.expr("running_total - n")), F.max("running_total")
    ).first()
    return range(start or 0, stop or 0)


def _build_sample_runs(
    cells: DataFrame, source_range: range, output_range: range, seed: int
) -> DataFrame:
    """Build runs for the row numbers in `output_range` from the cells covering `source_range`."""
    range_cols = {
        "n_before": F.lit(source_range.start),
        "n_learned": F.lit(max(len(source_range), 1)),
    }
    return _allocate_rows_to_cells(cells.withColumns(range_cols), output_range, seed)


def _allocate_rows_to_cells(
    cells: DataFrame, output_range: range, seed: int
) -> DataFrame:
    """Allocate rows to each source range's cells by systematic sampling, in size-limited runs."""

    def row_number_at(total_expr: str) -> Column:
        scaled = (
            f"cast({total_expr} - n_before AS decimal(19, 0)) * {len(output_range)}"
        )
        offset = f"pmod(xxhash64({seed}), n_learned)"
        return F.expr(f"({scaled} + {offset}) div n_learned + {output_range.start}")

    parts = F.expr(
        f"sequence(start div {MAX_ROWS_PER_PART}, (stop - 1) div {MAX_ROWS_PER_PART})"
    )
    start = F.col("start")
    stop = F.col("stop")
    part = F.col("part")
    run_start = F.greatest(start, part * MAX_ROWS_PER_PART)
    return (
        cells.withColumn("start", row_number_at("running_total - n"))
        .withColumn("stop", row_number_at("running_total"))
        .filter(start < stop)
        .withColumn("part", F.explode(parts))
        .select(
            STRATUM,
            part,
            "categories",
            run_start.alias("first"),
            (F.least(stop, (part + 1) * MAX_ROWS_PER_PART) - run_start).alias(
                "n_copies"
            ),
            F.xxhash64(F.lit(seed), FAMILY, run_start).alias("random_key"),
        )
    )
