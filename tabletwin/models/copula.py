"""Gaussian copulas, one per stratum of a table (Patki, Wedge and Veeramachaneni, 2016).

A copula preserves each column's marginal distribution and the rank correlations between columns.
The copulas are stored as a distributed table of summaries, so the number of strata is unbounded.
Sampling cogroups each stratum's summary with the sample requests for that stratum.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.batches import to_record_batches, from_matrix, take_key_columns
from tabletwin.functions.precision import (
    INTEGER_PRECISION,
    grid_steps,
    round_to_precision,
)
from tabletwin.functions.randomness import (
    derive_copy_keys,
    normal_cdf,
    normal_quantile,
    draw_normal,
    draw_uniform,
)
from tabletwin.operators.joins import lookup
from tabletwin.operators.reshape import double_fields, extend_schema, task_count
from tabletwin.operators.summaries import (
    KNOT_LEVELS,
    KNOT_SCORES,
    KNOT_WEIGHTS,
    Summary,
    knot_ranks,
    mid_levels,
)

STRATUM = "stratum"
FAMILY = "family"

# Approximate limit on the rows of a stratum that are sampled in one group.
MAX_ROWS_PER_PART = 20_000

# Prior weight, in pseudo-rows per column, for shrinking stratum correlations towards the family's.
PRIOR_ROWS_PER_COLUMN = 8

# Correlations within this many standard errors of 0 are treated as noise. Keeping them would only
# make the source rows easier to re-identify.
NOISE_STD_ERRORS = 1

# Maximum jitter for values that could disclose a real record, as a fraction of the stratum spread.
JITTER_SCALE = 0.05

# A record repeated in a larger share of a stratum cannot be masked without distorting the columns.
MAX_HIDDEN_SHARE = 0.4


class Domain(NamedTuple):
    """Column names, ranges and precisions shared by all strata."""

    columns: list[str]
    lowest: list[float]
    highest: list[float]
    precision: list[int]


@dataclass(frozen=True)
class Copulas:
    """Per-stratum copulas. `strata` holds each summary and its FAMILY's pooled correlations."""

    strata: DataFrame
    domain: Domain
    n_rows: int

    @classmethod
    def of(
        cls,
        summaries: DataFrame,
        columns: Sequence[str],
        time_columns: Sequence[str] = (),
    ) -> Self:
        """Build from stored summaries. Only `time_columns` may be rounded to steps above 1."""
        column_idx = F.col("column_no")
        n_points = (F.size("points") / len(columns)).cast("int")
        points = F.slice("points", column_idx * n_points + 1, n_points)
        points = F.filter(points, lambda point: ~F.isnan(point))
        min_max = F.min(F.array_min(points)), F.max(F.array_max(points))
        column_stats = (
            summaries.select("*", F.posexplode("precision").alias("column_no", "own"))
            .groupBy(column_idx)
            .agg(*min_max, F.max("own"), F.sum("n_rows"))
            .collect()
        )
        empty_stats = [(0, None, None, 0, 0)] * len(columns)
        _, mins, maxs, precision, n_rows = zip(*sorted(column_stats) or empty_stats)
        min_precision = [
            0 if name in time_columns else INTEGER_PRECISION for name in columns
        ]
        ranges = np.array([mins, maxs], float).tolist()
        domain = Domain(
            list(columns), *ranges, list(map(max, precision, min_precision))
        )
        return cls(
            summaries.join(_pool_family_correlations(summaries), FAMILY),
            domain,
            n_rows[0],
        )

    @classmethod
    def from_settings(cls, strata: DataFrame, settings: Mapping) -> Self:
        return cls(strata, Domain(*settings["domain"]), settings["n_rows"])

    def as_settings(self) -> dict:
        return {"domain": self.domain, "n_rows": self.n_rows}

    def draw(
        self,
        runs: DataFrame,
        key_columns: Sequence[str],
        n_rows: int,
        bounded: str | None = None,
    ) -> DataFrame:
        """Sample `n_copies` rows per run, with `key_columns` and a 0-based `copy` index.

        Each run also needs a STRATUM, a `random_key`, and a `part` that splits the stratum's runs
        into groups of about MAX_ROWS_PER_PART rows. A row depends only on its random key and copy
        index, so task retries are deterministic. The `bounded` column is restricted to the run's
        [`low`, `high`] range, and the other columns are conditioned on it.
        """
        domain = self.domain
        group_keys = [STRATUM, "part"]

        def sample_group(group_runs: pa.Table, stratum: pa.Table) -> pa.Table:
            run_sizes = group_runs["n_copies"].to_numpy()
            run_idx = np.repeat(np.arange(len(run_sizes)), run_sizes)
            copy_idx = (
                np.arange(len(run_idx)) - (run_sizes.cumsum() - run_sizes)[run_idx]
            )
            keys = derive_copy_keys(
                group_runs["random_key"].to_numpy()[run_idx], copy_idx
            )
            bounds = None
            if bounded:
                low, high = (
                    group_runs[name].to_numpy()[run_idx] for name in ("low", "high")
                )
                bounds = domain.columns.index(bounded), low, high
            sampled = from_matrix(_draw(stratum, domain, keys, bounds), domain.columns)
            return pa.table(
                {
                    **take_key_columns(group_runs, key_columns, run_idx),
                    "copy": copy_idx,
                    **sampled,
                }
            )

        # toDF re-aliases the columns so that Spark can distinguish them from those of `runs`.
        strata = lookup(
            self.strata,
            runs.select(*group_keys).distinct().toDF(*group_keys),
            [STRATUM],
        )
        n_tasks = task_count(runs.sparkSession, n_rows)
        requests, models = (
            df.repartition(n_tasks, *group_keys).groupBy(*group_keys)
            for df in (runs, strata)
        )
        schema = extend_schema(
            runs, key_columns, f"copy bigint, {double_fields(domain.columns)}"
        )
        return requests.cogroup(models).applyInArrow(sample_group, schema)

    def shares_between(self, column: str, low: float, high: float) -> DataFrame:
        """Return each STRATUM overlapping [`low`, `high`] and the `share` of its rows in range."""
        domain = self.domain
        column_idx = self.domain.columns.index(column)

        def share_in_range(summary: Summary) -> float:
            marginal = _Marginal.of(summary, domain, column_idx)
            if not np.maximum(low, marginal.values[0]) <= np.minimum(
                high, marginal.values[-1]
            ):
                return 0.0
            start, end = marginal.level_range(low, high)
            return (
                max((end - start) * summary.n_values[column_idx], 1.0) / summary.n_rows
            )

        def compute_shares(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shares = [
                    share_in_range(Summary.read(batch, row))
                    for row in range(batch.num_rows)
                ]
                yield from to_record_batches(stratum=batch[STRATUM], share=shares)

        return self.strata.mapInArrow(
            compute_shares, f"{STRATUM} bigint, share double"
        ).filter("share > 0")


def _pool_family_correlations(summaries: DataFrame) -> DataFrame:
    weight = F.when(~F.isnan("value"), F.col("n_rows"))
    mean = F.coalesce(F.sum(weight * F.col("value")) / F.sum(weight), F.lit(0.0))
    return (
        summaries.select(
            FAMILY, "n_rows", F.posexplode("correlation").alias("cell", "value")
        )
        .groupBy(FAMILY, "cell")
        # Round so that floating-point summation order does not affect the sampled rows.
        .agg(F.round(mean, 6).alias("mean"), F.sum("n_rows").alias("n_rows"))
        .groupBy(FAMILY)
        .agg(
            F.max("n_rows").alias("family_rows"),
            F.sort_array(F.collect_list(F.struct("cell", "mean"))).mean.alias(
                "family_correlation"
            ),
        )
    )


class _Marginal(NamedTuple):
    """A column's quantile function, extrapolated one knot interval past the stratum's range."""

    levels: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, summary: Summary, domain: Domain, column_idx: int) -> Self:
        n_values = summary.n_values[column_idx]
        ranks, first_idx = np.unique(knot_ranks(n_values), return_index=True)
        knots = summary.knots[column_idx, first_idx]
        endpoints = 2 * knots[[0, -1]] - (knots[:2][-1], knots[-2:][0])
        low, high = endpoints.clip(
            domain.lowest[column_idx], domain.highest[column_idx]
        )
        return cls(
            np.hstack([0, ranks / (n_values + 1), 1]), np.hstack([low, knots, high])
        )

    def level_range(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative probabilities P(X < `low`) and P(X <= `high`)."""
        start = np.interp(-low, -self.values[::-1], self.levels[::-1])
        return start, np.interp(high, self.values, self.levels)

    def at(self, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantiles at `levels` and the nearest real values.

        Does not interpolate between two repeated values, such as two prices or codes.
        """
        position = np.interp(levels, self.levels, np.arange(len(self.levels)))
        low_idx = np.minimum(position.astype(int), len(self.levels) - 2)
        low = self.values[low_idx]
        high = self.values[low_idx + 1]
        fraction = position - low_idx
        nearest = np.where(fraction < 0.5, low, high)
        equals_next = np.hstack(
            [False, False, np.diff(self.values[1:-1]) == 0, False, False]
        )
        is_between_ties = equals_next[low_idx] & equals_next[low_idx + 2]
        interpolated = np.minimum(low + fraction * (high - low), high)
        return np.where(is_between_ties, nearest, interpolated), nearest


def _draw(
    stratum: pa.Table, domain: Domain, keys: np.ndarray, bounds: tuple | None
) -> np.ndarray:
    """Sample one row per random key, with NaN for missing values."""
    summary = Summary.read(stratum, 0)
    n_columns = len(domain.columns)
    marginals = [
        _Marginal.of(summary, domain, column_idx) for column_idx in range(n_columns)
    ]
    factor = np.linalg.cholesky(
        _to_normal_correlation(summary, _shrink_rank_correlation(summary, stratum))
    )
    # Unlike a BLAS product, einsum gives bit-identical rows regardless of batch size.
    scores = np.einsum("rk,ck->cr", draw_normal(keys, "scores", n_columns), factor)
    is_missing = (
        draw_uniform(keys, "missing", n_columns) * summary.n_rows >= summary.n_values
    )
    can_jitter = np.less(domain.lowest, domain.highest)
    if bounds:
        bounded_idx, low, high = bounds
        start, end = marginals[bounded_idx].level_range(low, high)
        target_scores = normal_quantile(
            start + draw_uniform(keys, "bounded")[:, 0] * (end - start)
        )
        scores += np.outer(
            factor @ factor[bounded_idx], target_scores - scores[bounded_idx]
        )
        is_missing[:, bounded_idx] = can_jitter[bounded_idx] = False

    unrounded, nearest = np.transpose(
        list(map(_Marginal.at, marginals, normal_cdf(scores))), (1, 2, 0)
    )
    values = np.where(
        is_missing, np.nan, round_to_precision(unrounded, domain.precision)
    )
    risk_mask = _disclosure_risk_mask(
        values, values == nearest, can_jitter & ~is_missing, keys, summary, domain
    )
    row_mask = risk_mask.any(axis=1)
    values[risk_mask] = _jitter_values(
        values[row_mask], keys[row_mask], summary, domain
    )[risk_mask[row_mask]]
    if bounds:
        bounded_values = values[:, bounded_idx]
        precision = domain.precision[bounded_idx]
        correction = grid_steps(precision) * np.sign(
            bounded_values.clip(low, high) - bounded_values
        )
        values[:, bounded_idx] = round_to_precision(
            bounded_values + correction, precision
        ).clip(low, high)
    return values


def _shrink_rank_correlation(summary: Summary, stratum: pa.Table) -> np.ndarray:
    """Shrink the stratum's correlations towards its family's, more strongly for small strata."""

    def denoise(correlation: np.ndarray, n_rows: int) -> np.ndarray:
        noise = np.square(NOISE_STD_ERRORS * (1 - correlation**2)) / n_rows
        return correlation * (1 - noise / np.square(correlation).clip(1e-12)).clip(0)

    pooled = (
        stratum["family_correlation"][0]
        .values.to_numpy()
        .reshape(summary.correlation.shape)
    )
    family_corr = denoise(pooled, stratum["family_rows"][0].as_py())
    stratum_corr = denoise(summary.correlation, summary.n_rows)
    weight = summary.n_rows / (
        summary.n_rows + PRIOR_ROWS_PER_COLUMN * len(stratum_corr)
    )
    return family_corr + weight * np.nan_to_num(stratum_corr - family_corr)


def _to_normal_correlation(
    summary: Summary, rank_correlation: np.ndarray
) -> np.ndarray:
    """Return the latent normal correlation matrix that yields the given rank correlations."""
    # Ties attenuate a column's rank correlations, so its normal scores must correlate more.
    tied_levels = mid_levels(summary.knots, summary.knots)
    covariance = np.cov([KNOT_SCORES, KNOT_LEVELS, *tied_levels], aweights=KNOT_WEIGHTS)
    scaled_cov = covariance[0, 1:] / np.sqrt(np.maximum(np.diag(covariance)[1:], 1e-12))
    attenuation = np.maximum(scaled_cov[1:] / scaled_cov[0], 0.5)
    tie_corrected = np.clip(
        rank_correlation / np.outer(attenuation, attenuation), -1, 1
    )

    latent = 2 * np.sin(np.pi / 6 * tie_corrected)
    np.fill_diagonal(latent, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(latent)
    positive_definite = (eigenvectors * np.maximum(eigenvalues, 1e-6)) @ eigenvectors.T
    std = np.sqrt(np.diag(positive_definite))
    return positive_definite / np.outer(std, std)


def _disclosure_risk_mask(
    values: np.ndarray,
    is_real: np.ndarray,
    can_jitter: np.ndarray,
    keys: np.ndarray,
    summary: Summary,
    domain: Domain,
) -> np.ndarray:
    """Flag values to jitter so that no row reproduces a real record, or most of a frequent one.

    A row containing only real values gets at least one flag, and more in a small stratum.
    High-precision columns take priority because they have the most room for jitter.
    """
    n_columns = len(domain.columns)
    ranges = np.subtract(domain.highest, domain.lowest)
    mode_row, mode_share = summary.commonest_row
    matches_mode = (values == mode_row) & (mode_share <= MAX_HIDDEN_SHARE)
    n_excess = matches_mode.sum(axis=1, keepdims=True) - (n_columns + 1) // 2
    is_all_real = (is_real | ~can_jitter).all(axis=1, keepdims=True)
    row_mask = (is_all_real | (n_excess > 0))[:, 0]

    is_coarse = JITTER_SCALE * ranges < 1000 * grid_steps(domain.precision)
    cost = (
        draw_uniform(keys[row_mask], "blurred", n_columns)
        + is_coarse
        + 2 * ~can_jitter[row_mask]
    )
    threshold = np.maximum(cost.min(axis=1, keepdims=True), summary.n_rows**-0.5)
    cost_rank = (
        np.where(matches_mode[row_mask], cost, np.inf).argsort(axis=1).argsort(axis=1)
    )
    risk_mask = np.zeros_like(can_jitter)
    risk_mask[row_mask] = is_all_real[row_mask] & (cost <= threshold) | (
        cost_rank < n_excess[row_mask]
    )
    return risk_mask & can_jitter


def _jitter_values(
    values: np.ndarray, keys: np.ndarray, summary: Summary, domain: Domain
) -> np.ndarray:
    """Jitter values by up to JITTER_SCALE of the spread or, if zero, of the distance to a bound."""
    mins, maxs = np.array([domain.lowest, domain.highest])
    noise = JITTER_SCALE * (2 * draw_uniform(keys, "steps", len(mins)) - 1)
    is_upward = (values <= mins) | (noise > 0) & (values < maxs)
    to_bound = np.where(is_upward, maxs, mins) - values
    spread = np.ptp(summary.knots[:, np.abs(KNOT_SCORES) <= 1], axis=1)
    distance = np.abs(noise * np.where(spread > 0, spread, to_bound)).clip(
        grid_steps(domain.precision)
    )
    return round_to_precision(
        values + np.sign(to_bound) * distance, domain.precision
    ).clip(mins, maxs)
