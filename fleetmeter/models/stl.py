"""Seasonal-trend decomposition using LOESS (STL; Cleveland, Cleveland, McRae and Terpenning, 1990).

Unlike ``models.seasonal``, STL uses both past and future windows, allows the seasonal pattern to vary between
cycles, and assigns transient dips and spikes to the remainder.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fleetmeter.config import DEFAULT_MODEL
from fleetmeter.models.chunks import map_chunks

# Half-width, in cycles, of the window used to smooth each cycle-subseries.
_SEASONAL_HALF_WIDTH = 4
_INNER_PASSES = 2
_ROBUST_PASSES = 4
# Half-width, in cycles, of the window used to estimate the residual scale for outlier weighting.
_SCALE_HALF_WIDTH = 10


class Components(NamedTuple):
    """STL components of a series, with robustness weights ranging from 0 (outlier) to 1 (full weight)."""

    trend: np.ndarray
    seasonal: np.ndarray
    remainder: np.ndarray
    robustness_weight: np.ndarray


def _loess_smooth(
    values: np.ndarray,
    weights: np.ndarray,
    half_width: int,
    stride: int = 1,
    linear: bool = True,
) -> np.ndarray:
    """Smooth with a local linear or constant fit over tricube-weighted neighbours spaced ``stride`` apart."""
    offsets = np.arange(-half_width * stride, half_width * stride + 1)
    distance = offsets / ((half_width + 1) * stride)
    kernel = (1 - np.abs(distance) ** 3) ** 3 * (offsets % stride == 0)

    def kernel_sum(series: np.ndarray, power: int) -> np.ndarray:
        return np.convolve(series, kernel * distance**power)[
            offsets[-1] : offsets[-1] + len(series)
        ]

    total_weight = kernel_sum(weights, 0)
    mean_y = kernel_sum(weights * values, 0) / total_weight
    if not linear:
        return mean_y
    mean_x = kernel_sum(weights, 1) / total_weight
    variance = kernel_sum(weights, 2) / total_weight - mean_x**2
    slope = (
        kernel_sum(weights * values, 1) / total_weight - mean_x * mean_y
    ) / np.maximum(variance, 1e-4)
    return mean_y - slope * mean_x


def _estimate_seasonal(
    detrended: np.ndarray, weights: np.ndarray, period: int
) -> np.ndarray:
    """Smooth each cycle-subseries, then subtract the low-pass component to remove any residual trend."""
    smoothed = _loess_smooth(
        np.pad(detrended, period),
        np.pad(weights, period),
        _SEASONAL_HALF_WIDTH,
        period,
        linear=False,
    )
    low_pass = smoothed
    for length in (period, period, 3):
        low_pass = np.convolve(low_pass, np.full(length, 1 / length), "valid")
    return smoothed[period:-period] - _loess_smooth(
        low_pass, np.ones_like(low_pass), period // 2
    )


def _rolling_median(values: np.ndarray, half_width: int) -> np.ndarray:
    return (
        pd.Series(values)
        .rolling(2 * half_width + 1, min_periods=1, center=True)
        .median()
        .to_numpy()
    )


def _influence_radius(period: int) -> int:
    """Return how many windows away a value can affect the result: the sum of all smoother half-widths."""
    seasonal_radius = _SEASONAL_HALF_WIDTH * period + period + period // 2
    return (_ROBUST_PASSES + 1) * (
        _INNER_PASSES * (seasonal_radius + period) + _SCALE_HALF_WIDTH * period
    )


def stl(
    values: np.ndarray, period: int, robust_passes: int = _ROBUST_PASSES
) -> Components:
    """Decompose an evenly spaced series. The seasonal component is 0 if there are fewer than two cycles."""
    trend = np.zeros_like(values)
    seasonal = np.zeros_like(values)
    weights = np.ones_like(values)
    for _ in range(robust_passes + 1):
        # A small minimum weight keeps the fit defined across long runs of outliers.
        clipped_weights = np.maximum(weights, 1e-6)
        for _ in range(_INNER_PASSES):
            if len(values) >= 2 * period:
                seasonal = _estimate_seasonal(values - trend, clipped_weights, period)
            trend = _loess_smooth(values - seasonal, clipped_weights, period)
        remainder = values - trend - seasonal
        outlier_threshold = np.maximum(
            6 * _rolling_median(np.abs(remainder), _SCALE_HALF_WIDTH * period), 1e-6
        )
        weights = (1 - np.minimum(np.abs(remainder) / outlier_threshold, 1) ** 2) ** 2
    return Components(trend, seasonal, remainder, weights)


def stl_decompose(
    windows: DataFrame, period: int = DEFAULT_MODEL.period, chunk_windows: int = 5_760
) -> DataFrame:
    """Decompose each deployment's utilisation into additive ``trend``, ``seasonal`` and ``remainder`` components.

    STL is a local method, so long series are processed in parallel as overlapping chunks. The overlap equals
    the influence radius, so the result does not depend on ``chunk_windows``.
    """
    overlap = _influence_radius(period)
    return map_chunks(
        windows,
        lambda values, _offset: stl(values, period),
        Components._fields,
        length=chunk_windows,
        before=overlap,
        after=overlap,
    )
