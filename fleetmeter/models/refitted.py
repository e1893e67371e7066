"""Alternative model for anomaly bands and forecasts: STL plus ARMA, refitted once per cycle on a rolling history.

It is more expensive than ``models.seasonal``, but uses only recent data, so it adapts to changing load patterns
and a past incident does not widen its bands permanently.
"""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_MODEL, SeasonalModel
from fleetmeter.models.chunks import map_chunks
from fleetmeter.models.folds import State
from fleetmeter.models.stl import stl

# Candidate ARMA orders, and the order of the long autoregression whose residuals estimate the innovations.
_AR_ORDERS = (0, 1, 2)
_MA_ORDERS = (0, 1)
_LONG_AR_ORDER = 5
# At the end of a series, STL's seasonal term is effectively a mean over at most this many cycles.
_CYCLES_AVERAGED = 4
_MIN_SIGMA = 1e-6


class _RegressionResult(NamedTuple):
    coefficients: np.ndarray
    predicted: np.ndarray
    mse: float


def _fit_regression(
    predictors: np.ndarray, target: np.ndarray, train_size: int
) -> _RegressionResult:
    """Fit least squares on the first ``train_size`` rows and predict all rows."""
    coefficients = np.linalg.lstsq(
        predictors[:train_size], target[:train_size], rcond=1e-9
    )[0]
    predicted = predictors @ coefficients
    return _RegressionResult(
        coefficients,
        predicted,
        max(float(np.mean((target - predicted)[:train_size] ** 2)), _MIN_SIGMA**2),
    )


def _is_stable(coefficients: np.ndarray) -> bool:
    """Check whether the recurrence is stable, meaning all characteristic roots lie inside the unit circle."""
    return np.abs(coefficients).sum() < 1 or bool(
        (np.abs(np.roots([1, *-coefficients])) < 1).all()
    )


def _arma_forecasts(
    history: np.ndarray, future: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Fit ARMA models to ``history`` and return the AIC, predictions and MSE of the stable one with the lowest AIC.

    Each value in ``future`` is predicted one step ahead. The coefficients are estimated with the two-stage
    regression of Hannan and Rissanen (1982). ARMA(0, 0) is always stable, so there is always a result.
    """
    mean = history.mean()
    lags = sliding_window_view(
        np.concatenate([history, future]) - mean, _LONG_AR_ORDER + 1
    )[:, ::-1]
    long_ar_fit = _fit_regression(
        lags[:, 1:], lags[:, 0], len(history) - _LONG_AR_ORDER
    )
    innovations = lags[:, 0] - long_ar_fit.predicted
    train_size = len(history) - _LONG_AR_ORDER - 1
    fits = []
    for ar, ma in product(
        _AR_ORDERS, _MA_ORDERS if _is_stable(long_ar_fit.coefficients) else [0]
    ):
        fit = _fit_regression(
            np.column_stack([lags[1:, 1 : ar + 1], *[innovations[:-1]] * ma]),
            lags[1:, 0],
            train_size,
        )
        if _is_stable(fit.coefficients[:ar]) and _is_stable(-fit.coefficients[ar:]):
            fits.append(
                (
                    train_size * np.log(fit.mse) + 2 * (ar + ma),
                    mean + fit.predicted[train_size:],
                    fit.mse,
                )
            )
    return min(fits, key=lambda fit: fit[0])


@dataclass(frozen=True)
class RefittedScorer:
    """Scores windows with the refitted model. Its state is the window count and the recent values needed to refit."""

    model: SeasonalModel = DEFAULT_MODEL
    chunk_windows: int = 5_760

    def __post_init__(self) -> None:
        if self._training < 3 * _LONG_AR_ORDER:
            raise ValueError(
                f"This model needs at least {3 * _LONG_AR_ORDER} windows of training"
            )

    def score(self, windows: DataFrame) -> DataFrame:
        """Add ``anomaly`` and ``fc``. Long series are scored in parallel chunks, which does not affect the result."""

        def score_chunk(values: np.ndarray, offset: int) -> list[np.ndarray]:
            return self._columns(values, offset, first=self._memory if offset else 0)

        chunk_results = map_chunks(
            windows,
            score_chunk,
            self.outputs,
            length=self.chunk_windows,
            before=self._memory,
            after=0,
        )
        return self.finish(chunk_results)

    @property
    def outputs(self) -> list[str]:
        """Output column names: window number, current and next forecasts with standard errors, and fit metrics."""
        return [
            "window_no",
            "expected",
            "expected_sigma",
            "next",
            "next_sigma",
            "rmse",
            "aic",
        ]

    def step(self, state: State, values: np.ndarray) -> tuple[State, list[np.ndarray]]:
        """Return the updated state and output arrays for ``fold_windows``."""
        window_count, *recent = state or [0]
        columns = self._columns(
            np.concatenate([recent, values]),
            int(window_count) - len(recent),
            first=len(recent),
        )
        return self.remember(state, values), [
            column[len(recent) :] for column in columns
        ]

    def remember(self, state: State, values: np.ndarray) -> State:
        """Return the same state as ``step`` without computing the outputs."""
        window_count, *recent = state or [0]
        return [
            window_count + len(values),
            *np.concatenate([recent, values])[-self._memory :].tolist(),
        ]

    def finish(self, df: DataFrame) -> DataFrame:
        """Convert the ``outputs`` columns to ``anomaly`` and ``fc``, in the format of ``seasonal.score_windows``."""

        def build_band(name: str) -> list[Column]:
            prediction = F.col(name)
            margin = self.model.band_sigmas * F.col(f"{name}_sigma")
            bounds = (prediction - margin).alias("lower_bound"), (
                prediction + margin
            ).alias("upper_bound")
            return [prediction.alias("forecast_value"), *bounds]

        util = F.col("avg_gpu_util")
        window_no = F.col("window_no")
        anomaly = F.struct(
            (~util.between(*build_band("expected")[1:])).alias("is_anomaly"),
            *build_band("expected"),
        )
        forecast = F.struct(
            *build_band("next"), util.alias("actual_value"), "rmse", "aic"
        )
        scores = {
            "anomaly": F.when(window_no > self.model.anomaly_training, anomaly),
            "fc": F.when(window_no >= self.model.forecast_training, F.array(forecast)),
        }
        return df.withColumns(scores).drop(*self.outputs)

    @property
    def _training(self) -> int:
        return min(self.model.anomaly_training, self.model.forecast_training)

    @property
    def _history(self) -> int:
        return max(self.model.history_cycles * self.model.period, self._training)

    @property
    def _memory(self) -> int:
        return self._history + self.model.period

    def _columns(self, values: np.ndarray, offset: int, first: int) -> list[np.ndarray]:
        """Compute the ``outputs`` for a series slice starting at ``offset``. They are valid from index ``first``."""
        period = self.model.period
        fits = np.full((4, len(values) + 1), np.nan)
        # Append a placeholder for the next window. Its value is irrelevant, as predictions only use earlier values.
        padded = np.append(values, 0.0)
        # Align refits to the same windows regardless of how the series is chunked.
        prior_refits = max(offset + first - self._training, 0) // period
        for start in range(
            self._training + prior_refits * period - offset, len(padded), period
        ):
            history = padded[max(0, start - self._history) : start]
            fits[:, start : start + period] = self._predict_cycle(
                history, padded[start : start + period]
            )
        return [offset + np.arange(1, len(values) + 1), *fits[:2, :-1], *fits[:, 1:]]

    def _predict_cycle(
        self, history: np.ndarray, future: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the one-step-ahead prediction, standard error, RMSE and AIC for each value in ``future``."""
        period = self.model.period
        seasonal = (
            stl(history, period, robust_passes=1).seasonal
            if self.model.seasonal
            else np.zeros_like(history)
        )
        future_seasonal = (
            seasonal[-period:][: len(future)]
            if seasonal.any()
            else np.zeros_like(future)
        )
        aic, predicted, mse = _arma_forecasts(
            history - seasonal, future - future_seasonal
        )
        # The seasonal component was fitted in-sample, so the residuals underestimate the forecast error.
        cycles = np.clip(len(history) / period, 2, _CYCLES_AVERAGED)
        variance_correction = (cycles + 1) / (cycles - 1) if seasonal.any() else 1
        # Clip to the observed range, since adding the seasonal component during a dip or spike can overshoot it.
        observed = np.concatenate([history, future[:-1]])
        running_min, running_max = (
            ufunc.accumulate(observed)[-len(future) :]
            for ufunc in (np.minimum, np.maximum)
        )
        expected = np.clip(future_seasonal + predicted, running_min, running_max)
        return np.broadcast_arrays(
            expected, np.sqrt(mse * variance_correction), np.sqrt(mse), aic
        )
