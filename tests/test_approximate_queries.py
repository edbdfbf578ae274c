"""Tests that approximate queries match brute-force results within their stated error bounds."""

from statistics import NormalDist

import numpy as np
import pytest

from tabletwin.layout import FEATURES, LABEL, ROW_ID, RUN_ID
from tabletwin.operators.privacy import MIN_SAFE_DISTANCE
from tabletwin.plans import disclosure, distributions, fidelity, profiling, whole_jobs
from tabletwin.plans.distributions_sql import HISTOGRAM_DENSITY, PLOT_KIND_BY_COLUMN
from tabletwin.plans.profiling_sql import IMPORTANT_COLUMNS
from tests.brute_force import kernel_density, ks_distance, empirical_cdf
from tests.support import with_query_result


def split_into_groups(result, *keys, order):
    return dict(list(result.to_pandas().sort_values(order).groupby(list(keys))))


def get_column_values(tables, min_distinct, columns=FEATURES):
    """Map (table key, column) to non-null values, requiring `min_distinct` distinct values."""
    return {
        (key, name): table[name].dropna()
        for key, table in tables
        for name in columns
        if table[name].nunique() >= min_distinct
    }


def get_real_and_synthetic(folder):
    return [
        ("real", folder.table("real_txns")),
        ("synthetic", folder.table("synth_txns")),
    ]


def assert_density_curve(curve, values):
    margin = 3 * values.std() * len(values) ** -0.2
    points = np.linspace(values.min() - margin, values.max() + margin, 200)
    assert list(curve.point_no) == list(range(200))
    np.testing.assert_allclose(curve.x, points, rtol=1e-9, atol=1e-6 * margin)
    exact_density = kernel_density(values, points)
    assert curve.density.min() >= 0
    assert np.abs(curve.density - exact_density).max() <= 0.01 * exact_density.max()


@with_query_result(profiling.distinct_counts_approx)
def test_distinct_counts_are_within_five_percent(result, folder):
    runs = folder.table("synth_txns").groupby(RUN_ID)
    tables = [
        ("real", folder.table("real_txns")),
        *((f"run_{key}", run) for key, run in runs),
    ]
    expected = get_column_values(tables, 0)
    assert result.num_rows == len(expected)
    for row in result.to_pandas().itertuples():
        values = expected.pop((row.dataset, row.column_name))
        assert row.n_values == len(values)
        assert min(len(values), 1) <= row.n_distinct <= len(values)
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)


@with_query_result(distributions.class_quantiles_approx)
def test_percentile_rank_error_is_within_tolerance(result, folder):
    expected = get_column_values(folder.table("real_txns").groupby(LABEL), 1)
    actual = split_into_groups(result, LABEL, "column_name", order="pct")
    assert actual.keys() == expected.keys()
    for key, rows in actual.items():
        values = np.sort(expected[key])
        quantiles = rows.quantile_value
        ranks = len(values) * rows.pct / 100
        tolerance = 1 + len(values) / 1000
        assert list(rows.pct) == list(range(101)) and set(rows.n_values) == {
            len(values)
        }
        assert quantiles.is_monotonic_increasing
        assert (quantiles.iloc[0], quantiles.iloc[-1]) == (values[0], values[-1])
        assert (np.searchsorted(values, quantiles, "left") <= ranks + tolerance).all()
        assert (np.searchsorted(values, quantiles, "right") >= ranks - tolerance).all()


@with_query_result(distributions.kde_overlay)
def test_kde_error_is_within_one_percent_of_peak_density(result, folder):
    expected = get_column_values(get_real_and_synthetic(folder), 2)
    actual = split_into_groups(result, "side", "column_name", order="point_no")
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        np.testing.assert_allclose(
            actual[key].bandwidth, values.std() * len(values) ** -0.2
        )
        assert_density_curve(actual[key], values)


@with_query_result(whole_jobs.visualize_job)
def test_visualize_job_plots_selected_columns_as_kde_or_histogram(result, folder):
    kinds = (
        folder.sql(PLOT_KIND_BY_COLUMN).to_pandas().set_index("column_name").plot_kind
    )
    kinds = kinds[folder.sql(IMPORTANT_COLUMNS)["column_name"].to_pylist()]
    kde_values = get_column_values(
        get_real_and_synthetic(folder), 2, kinds.index[kinds == "kde"]
    )
    histogram_values = get_column_values(
        get_real_and_synthetic(folder), 1, kinds.index[kinds == "histogram"]
    )
    histograms = split_into_groups(
        folder.sql(HISTOGRAM_DENSITY), "side", "column_name", order="bin_no"
    )
    actual = split_into_groups(result, "side", "column_name", order="point_no")
    assert actual.keys() == kde_values.keys() | histogram_values.keys()
    assert all(
        set(curve.plot_kind) == {kinds[name]} for (_, name), curve in actual.items()
    )
    for key, values in kde_values.items():
        assert_density_curve(actual[key], values)
    for key in histogram_values:
        expected = histograms[key][["bin_centre", "density"]]
        np.testing.assert_allclose(actual[key][["x", "density"]], expected, atol=1e-12)


@with_query_result(distributions.mode_fit)
def test_gaussian_mixture_matches_empirical_distribution(result, folder):
    expected = get_column_values(folder.table("real_txns").groupby(LABEL), 2)
    actual = split_into_groups(result, LABEL, "column_name", order="mode_no")
    assert actual.keys() == expected.keys()
    for key, modes in actual.items():
        values = expected[key]
        weights = modes.mode_weight
        means = modes.mode_mean
        assert (
            list(modes.mode_no) == list(range(1, len(modes) + 1)) and len(modes) <= 10
        )
        assert (
            means.is_monotonic_increasing
            and min(weights.min(), modes.mode_std.min()) > 0
        )
        assert weights.sum() == pytest.approx(1, abs=1e-6)
        mean, std = weights @ means, values.std(ddof=0)
        assert mean == pytest.approx(values.mean(), abs=0.05 * std)
        variance = weights @ (modes.mode_std**2 + (means - mean) ** 2)
        assert variance**0.5 == pytest.approx(std, rel=0.05)

        quantiles = np.unique(
            np.quantile(values, np.linspace(0, 1, 1001), method="nearest")
        )
        points = np.concatenate([quantiles, np.nextafter(quantiles, -np.inf)])
        normals = map(NormalDist, means, modes.mode_std)
        fitted_cdf = weights.to_numpy() @ [
            list(map(normal.cdf, points)) for normal in normals
        ]
        tolerance = (
            0.05 + 2 / len(values) ** 0.5 + values.value_counts(normalize=True).max()
        )
        assert (
            np.abs(fitted_cdf - empirical_cdf(values, points)).max() <= tolerance
        ), key


@with_query_result(fidelity.column_shapes_approx)
def test_approximate_shape_scores_are_within_tolerance(result, folder):
    real = folder.table("real_txns")
    expected = get_column_values(folder.table("synth_txns").groupby(RUN_ID), 0)
    assert result.num_rows == len(expected)
    for row in result.to_pandas().itertuples():
        values = expected.pop((row.run_id, row.column_name))
        assert (row.n_real, row.n_synthetic) == (
            real[row.column_name].count(),
            len(values),
        )
        exact_score = 1 - ks_distance(real[row.column_name], values)
        assert row.score == pytest.approx(exact_score, abs=0.005, nan_ok=True)


@with_query_result(disclosure.nearest_real_record)
def test_nearest_neighbours_are_exact_within_safe_distance_and_approximate_beyond(
    result, folder
):
    real, synthetic = (
        table.set_index(ROW_ID)[list(FEATURES)]
        for _, table in get_real_and_synthetic(folder)
    )
    scale = (1 / real.std()).where(real.nunique() > 1, 0).to_numpy()
    real = real.dropna()
    synthetic = synthetic.dropna()
    actual = result.to_pandas()
    assert sorted(actual.row_id) == (sorted(synthetic.index) if len(real) else [])

    points = synthetic.loc[actual.row_id].to_numpy()
    targets = real.to_numpy()
    neighbours = real.loc[actual.real_row_id].to_numpy()
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm((points - neighbours) * scale, axis=1)
    )
    min_dist = np.array(
        [np.linalg.norm((targets - point) * scale, axis=1).min() for point in points]
    )
    np.testing.assert_allclose(
        actual.distance[min_dist <= MIN_SAFE_DISTANCE],
        min_dist[min_dist <= MIN_SAFE_DISTANCE],
    )
    assert (actual.distance <= 1.25 * min_dist).sum() >= 0.9 * len(actual)
