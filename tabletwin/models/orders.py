"""Orders for synthetic rows of a given class and amount range, such as high-amount fraud.

An order has `request_id`, `n_rows`, a label (null for any) and inclusive `min_amount` and
`max_amount` (null or NaN for unbounded). It is filled only if enough real rows match it.

Each generated row takes its amount from a random matching row, and its other features from a copula
of the real rows at or near that amount. Even a narrow order thus reflects its matching rows.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletwin.functions.values import finite_or_null
from tabletwin.layout import AMOUNT, LABEL, SEED, get_feature_columns
from tabletwin.models.copula import FAMILY, MAX_ROWS_PER_PART, STRATUM, Copulas
from tabletwin.models.sampling import load_parts, save_parts
from tabletwin.models.strata import MIN_STRATUM_ROWS
from tabletwin.operators.joins import lookup
from tabletwin.operators.ranks import with_running_totals
from tabletwin.operators.reshape import repeat_rows
from tabletwin.operators.summaries import summarise
from tabletwin.sources.folders import checkpoint, checkpoint_and_count

MIN_MATCHES = 2

# Rows per pooled copula of adjacent rare amounts. An amount with MIN_STRATUM_ROWS gets its own.
POOLED_ROWS = 40

# A class's rows are numbered by ascending amount and bucketed into slots of about this many amounts.
_AMOUNTS_PER_SLOT = 16

FILLED = "filled"
INVALID = "invalid"
UNREACHABLE = "unreachable"

_RANGE_KEY = ["wanted_class", "min_amount", "max_amount"]


@dataclass(frozen=True)
class OrderGenerator:
    """Fine-grained copulas with a two-level index of the real amounts, sorted only once.

    `amounts` holds, per label and amount, the row count `n`, the offset `n_before` within the
    class, the STRATUM and the `page`. `pages` holds each page's amount range; a class with d
    distinct amounts has about sqrt(d) pages.
    """

    copulas: Copulas
    amounts: DataFrame
    pages: DataFrame

    @classmethod
    def fit(cls, real: DataFrame) -> Self:
        """Fit on all payments with a label and a finite amount."""
        features = get_feature_columns(real.columns)
        valid_rows = real.withColumn(AMOUNT, finite_or_null(AMOUNT)).dropna(
            subset=[LABEL, AMOUNT]
        )
        amounts, n_amounts = checkpoint_and_count(_build_amount_index(valid_rows))
        strata = amounts.select(LABEL, AMOUNT, STRATUM, F.col(LABEL).alias(FAMILY))
        stratified = lookup(valid_rows, strata, [LABEL, AMOUNT], n_facts=n_amounts)
        summaries = checkpoint(summarise(stratified, features, [STRATUM, FAMILY]))
        pages = amounts.groupBy(LABEL, "page").agg(
            F.min(AMOUNT).alias("lowest"), F.max(AMOUNT).alias("highest")
        )
        return cls(Copulas.of(summaries, features), amounts, pages)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings, tables = load_parts(spark, path)
        copulas = Copulas.from_settings(tables["strata"], settings)
        return cls(copulas, tables["amounts"], tables["pages"])

    def save(self, spark: SparkSession, path: str) -> None:
        tables = {
            "strata": self.copulas.strata,
            "amounts": self.amounts,
            "pages": self.pages,
        }
        save_parts(spark, path, self.copulas.as_settings(), **tables)

    def match(self, orders: DataFrame) -> DataFrame:
        """Add `status` and `reason` to distinct orders, returning one row per matching class.

        `n_matches` counts the matching real rows of that class, and `n_all_matches` of all classes.
        """
        bounds = _bound_or_default("min_amount", -math.inf), _bound_or_default(
            "max_amount", math.inf
        )
        orders = orders.select(
            "request_id", "n_rows", F.struct(LABEL).alias(_RANGE_KEY[0]), *bounds
        )
        any_class = F.struct(F.lit(None).cast("int").alias(LABEL))
        pages = self.pages.withColumn(
            _RANGE_KEY[0], F.explode(F.array(F.struct(LABEL), any_class))
        )
        known_classes = pages.select(
            _RANGE_KEY[0], F.lit(True).alias("is_known")
        ).distinct()

        is_valid = F.coalesce(F.col("n_rows") > 0, F.lit(False))
        reason = (
            F.when(~is_valid, "no_rows_wanted")
            .when(F.col("n_all_matches") >= MIN_MATCHES, F.lit(None))
            .when(
                (F.col(_RANGE_KEY[0]) != any_class) & F.isnull("is_known"),
                "unknown_class",
            )
            .when(F.col("min_amount") > F.col("max_amount"), "reversed_bounds")
            .otherwise("too_few_real_rows")
        )
        status = (
            F.when(F.isnull("reason"), FILLED)
            .when(is_valid, UNREACHABLE)
            .otherwise(INVALID)
        )
        matches = self._matches(orders.select(_RANGE_KEY).distinct(), pages)
        return checkpoint(
            lookup(
                lookup(orders, known_classes, _RANGE_KEY[:1], "left"),
                matches,
                _RANGE_KEY,
                "left",
            )
            .withColumn(
                "n_all_matches",
                F.sum("n_matches").over(Window.partitionBy("request_id")),
            )
            .withColumn("reason", reason)
            .withColumn("status", status)
        )

    def fill(self, matched: DataFrame, seed: int = SEED) -> DataFrame:
        """Generate rows, with a 1-based `sample_no`, for each FILLED order returned by `match`."""
        positions, n_rows = _sample_match_positions(
            matched.filter(F.col("status") == FILLED), seed
        )
        slot_ids = F.expr(
            "sequence(n_before div slot_rows, (n_before + n - 1) div slot_rows)"
        )
        slots = self.amounts.withColumn("slot", F.explode(slot_ids))
        slots = lookup(
            slots,
            positions.select(LABEL, "slot").distinct(),
            [LABEL, "slot"],
            "left_semi",
        )
        key_columns = ["request_id", "sample_no", LABEL]
        stratified = checkpoint(
            lookup(positions, slots, [LABEL, "slot"])
            .filter("position >= n_before AND position < n_before + n")
            .select(*key_columns, STRATUM, "random_key", F.col(AMOUNT).alias("low"))
        )
        part_counts = stratified.groupBy(STRATUM).agg(
            F.ceil(F.count("*") / MAX_ROWS_PER_PART).alias("n_parts")
        )
        runs = lookup(stratified, part_counts, [STRATUM]).withColumns(
            {
                "part": F.pmod("random_key", "n_parts"),
                "n_copies": F.lit(1),
                "high": F.col("low"),
            }
        )
        sampled = self.copulas.draw(runs, key_columns, n_rows, bounded=AMOUNT)
        return sampled.select(
            "request_id", "sample_no", *self.copulas.domain.columns, LABEL
        )

    def _matches(self, ranges: DataFrame, pages: DataFrame) -> DataFrame:
        """Return the offset of the first match and the match count, per range and class.

        Reads only the first and last page of each range, to avoid joining it to all of its rows.
        """
        boundary_pages = F.array_distinct(F.array(F.min("page"), F.max("page")))
        pages_to_scan = (
            lookup(ranges, pages, _RANGE_KEY[:1])
            .filter("lowest <= max_amount AND highest >= min_amount")
            .groupBy(*_RANGE_KEY, LABEL)
            .agg(F.explode(boundary_pages).alias("page"))
        )
        return (
            lookup(self.amounts, pages_to_scan, [LABEL, "page"])
            .filter(F.col(AMOUNT).between(F.col("min_amount"), F.col("max_amount")))
            .groupBy(*_RANGE_KEY, LABEL, "slot_rows")
            .agg(
                F.min("n_before").alias("first_match"),
                F.expr("max(n_before + n) - min(n_before) AS n_matches"),
            )
        )


def order_statuses(matched: DataFrame) -> DataFrame:
    """Return one row per matched order with its `status` and, if not filled, the `reason`."""
    return matched.select("request_id", "status", "reason").distinct()


def _bound_or_default(name: str, default: float) -> Column:
    return F.coalesce(F.nanvl(name, F.lit(default)), F.lit(default)).alias(name)


def _build_amount_index(df: DataFrame) -> DataFrame:
    n = F.col("n")
    is_rare = F.col("n") < MIN_STRATUM_ROWS
    counts = df.groupBy(LABEL, AMOUNT).agg(F.count("*").alias("n"))
    counts = counts.withColumns(
        {"n_rare": F.when(is_rare, n).otherwise(0), "one": F.lit(1)}
    )
    totals = {"n_up_to": "n", "rare_up_to": "n_rare", "rank": "one"}
    ranked = with_running_totals(counts, totals, [AMOUNT], [LABEL])
    class_stats = ranked.groupBy(LABEL).agg(
        F.ceil(F.sqrt(F.count("*"))).alias("page_size"),
        F.ceil(_AMOUNTS_PER_SLOT * F.avg(n)).alias("slot_rows"),
        F.floor(F.sum("n_rare") / POOLED_ROWS).alias("n_pools"),
    )
    pool = F.least(
        F.floor((F.col("rare_up_to") - n) / POOLED_ROWS), F.col("n_pools") - 1
    )
    return lookup(ranked, class_stats, [LABEL]).select(
        LABEL,
        AMOUNT,
        n,
        (F.col("n_up_to") - n).alias("n_before"),
        F.expr("rank div page_size AS page"),
        "slot_rows",
        F.xxhash64(
            LABEL, is_rare, F.when(is_rare, pool).otherwise(F.col("rank"))
        ).alias(STRATUM),
    )


def _sample_match_positions(
    filled_orders: DataFrame, seed: int
) -> tuple[DataFrame, int]:
    """Return a random match `position` for each row to generate, and the approximate row count.

    An order for any class is split across classes in proportion to their matches. A random offset
    makes the rounding unbiased, so a rare class gets its share over many small orders.
    """
    offset = F.pmod(F.xxhash64(F.lit(seed), "request_id"), F.lit(1 << 20)) / (1 << 20)

    def allocate_rows(n_matches: Column) -> Column:
        return F.floor(F.col("n_rows") * (n_matches / F.col("n_all_matches")) + offset)

    running_total = F.sum("n_matches").over(
        Window.partitionBy("request_id").orderBy(LABEL)
    )
    n_earlier = allocate_rows(running_total - F.col("n_matches"))
    quotas = filled_orders.withColumns(
        {"n_earlier": n_earlier, "quota": allocate_rows(running_total) - n_earlier}
    )
    n_total = (
        filled_orders.agg(F.sum(allocate_rows(F.col("n_matches")))).first()[0] or 0
    )
    position = F.col("first_match") + F.pmod(F.xxhash64("random_key"), "n_matches")
    positions = (
        repeat_rows(quotas, "quota", "copy", n_total)
        .withColumn("sample_no", F.col("n_earlier") + F.col("copy"))
        .withColumn("random_key", F.xxhash64(F.lit(seed), "request_id", "sample_no"))
        .withColumn("position", position)
        .withColumn("slot", F.expr("position div slot_rows"))
        .select("request_id", "sample_no", LABEL, "random_key", "position", "slot")
    )
    return positions, n_total
