"""Brute-force reference statistics for verifying the distributed implementations."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tabletwin.layout import FEATURES


def empirical_cdf(values: pd.Series, points: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.sort(values), points, side="right") / len(values)


def ks_distance(first: pd.Series, second: pd.Series) -> float:
    first, second = first.dropna(), second.dropna()
    if first.empty or second.empty:
        return np.nan
    points = np.union1d(first, second)
    return np.abs(empirical_cdf(first, points) - empirical_cdf(second, points)).max()


def total_variation(first: pd.DataFrame, second: pd.DataFrame) -> float:
    p, q = (df.value_counts(normalize=True).to_dict() for df in (first, second))
    return sum(abs(p.get(category, 0) - q.get(category, 0)) for category in p | q) / 2


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    margins = scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    return (np.sign(margins).mean() + 1) / 2


def f1_score(labels: pd.Series, predicted: pd.Series) -> float:
    return (
        2
        * ((labels == 1) & (predicted == 1)).sum()
        / ((labels == 1).sum() + predicted.sum())
    )


def kernel_density(values: pd.Series, points: np.ndarray) -> np.ndarray:
    bandwidth = values.std() * len(values) ** -0.2
    offsets = (points[:, None] - values.to_numpy()) / bandwidth
    return np.exp(-(offsets**2) / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))


def row_keys(df: pd.DataFrame, columns: Sequence[str] = FEATURES) -> pd.Series:
    """Return a hashable key per row for null-safe equality comparisons."""
    rows = df[list(columns)].astype(object)
    return pd.Series(
        list(rows.where(rows.notna(), None).itertuples(index=False, name=None))
    )


def assert_within_real_range(generated: pd.DataFrame, real: pd.DataFrame) -> None:
    for name in FEATURES:
        assert (
            generated[name].dropna().between(real[name].min(), real[name].max()).all()
        ), name
        assert real[name].isna().any() or generated[name].notna().all(), name


def assert_same_marginals(
    generated: pd.DataFrame, real: pd.DataFrame, bias: float = 0.05, noise: float = 2
) -> None:
    for name in FEATURES:
        if n_compared := min(generated[name].count(), real[name].count()):
            assert (
                ks_distance(generated[name], real[name])
                <= bias + noise / n_compared**0.5
            ), name


def assert_same_dependence(generated: pd.DataFrame, real: pd.DataFrame) -> None:
    feature_dfs = [df[list(FEATURES)] for df in (generated, real)]
    non_null_masks = [df.notna().to_numpy(float) for df in feature_dfs]
    n_compared = np.minimum(*(mask.T @ mask for mask in non_null_masks)).clip(1)
    corr_diffs = (
        feature_dfs[0].corr("spearman") - feature_dfs[1].corr("spearman")
    ).abs()
    assert (
        corr_diffs[corr_diffs > 0.15 + 4 / np.sqrt(n_compared)].stack().to_dict() == {}
    )


def assert_few_duplicates(generated: pd.DataFrame, real: pd.DataFrame) -> None:
    """Assert that under 1% of generated rows duplicate a real row or another generated row."""
    if len(generated):
        keys = row_keys(generated)
        assert (
            keys.isin(set(row_keys(real))) | keys.duplicated(keep=False)
        ).mean() < 0.01
