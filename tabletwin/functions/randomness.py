"""Deterministic random numbers seeded by row key, and supporting normal distribution functions.

A draw depends only on the key and the stream name, never on the partition or the batch,
so a task that is retried on another executor produces the same rows.
"""

import zlib
from statistics import NormalDist

import numpy as np

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_Z_LIMIT = 6.0
_Z_GRID = np.linspace(-_Z_LIMIT, _Z_LIMIT, 2049)
_CDF_GRID = np.array([NormalDist().cdf(z) for z in _Z_GRID])


def draw_uniform(keys: np.ndarray, stream: str, n_draws: int = 1) -> np.ndarray:
    """Draw `n_draws` independent uniforms on the open interval (0, 1) per 64-bit hash in `keys`."""
    counters = np.arange(n_draws, dtype=np.uint64) + np.uint64(
        zlib.crc32(stream.encode()) << 32
    )
    state = keys.astype(np.uint64)[:, None] + counters * _INCREMENT
    state = (state ^ (state >> 30)) * _MULTIPLIERS[0]
    state = (state ^ (state >> 27)) * _MULTIPLIERS[1]
    return (((state ^ (state >> 31)) >> 12) + 0.5) / 2.0**52


def derive_copy_keys(keys: np.ndarray, copy_numbers: np.ndarray) -> np.ndarray:
    """Derive a separate key for each (key, copy number) pair."""
    return keys.astype(np.uint64) + copy_numbers.astype(np.uint64) * _MULTIPLIERS[1]


def draw_normal(keys: np.ndarray, stream: str, n_draws: int) -> np.ndarray:
    """Draw `n_draws` independent standard normal values per key (Box and Muller, 1958)."""
    radius, angle_fraction = np.hsplit(
        draw_uniform(keys, stream, n_draws + n_draws % 2), 2
    )
    radius = np.sqrt(-2 * np.log(radius))
    angle = 2 * np.pi * angle_fraction
    return np.hstack([radius * np.cos(angle), radius * np.sin(angle)])[:, :n_draws]


def interpolate_uniform_grid(grid_values: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Linearly interpolate `grid_values` at `levels`, assuming an evenly spaced grid on [0, 1]."""
    position = np.clip(levels, 0, 1) * (len(grid_values) - 1)
    lower_index = np.minimum(position.astype(np.int64), len(grid_values) - 2)
    low = grid_values[lower_index]
    high = grid_values[lower_index + 1]
    return np.minimum(low + (position - lower_index) * (high - low), high)


def normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to about six decimal places."""
    return interpolate_uniform_grid(_CDF_GRID, (z + _Z_LIMIT) / (2 * _Z_LIMIT))


def normal_quantile(probabilities: np.ndarray) -> np.ndarray:
    """Compute the inverse of `normal_cdf`."""
    return np.interp(probabilities, _CDF_GRID, _Z_GRID)
