"""Incremental version of ``models.seasonal``, using running sums small enough for per-series streaming state."""

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import SeasonalModel
from fleetmeter.models.folds import State
from fleetmeter.models.seasonal import (
    FLAT_VARIANCE,
    MAX_PHI,
    get_fit_fields,
    score_fits,
    score_windows,
)

_FITS = ("fit", "prior_fit")


@dataclass
class RunningFit:
    """Model state for one series: eight scalars, plus two values per position in the cycle.

    Values that are not yet defined are NaN.
    """

    windows: int = 0
    adjusted: float = math.nan
    pairs: int = 0
    mean_u: float = 0.0
    mean_v: float = 0.0
    spread_u: float = 0.0
    spread_v: float = 0.0
    co_spread: float = 0.0
    recent: list[float] = field(default_factory=list)
    slot_sums: list[float] = field(default_factory=list)

    @classmethod
    def from_state(cls, state: State, model: SeasonalModel) -> "RunningFit":
        """Restore a fit from ``state``, or create one if it is empty. Slot sums exist only after a full cycle."""
        if not state:
            return cls()
        windows, adjusted, pairs, *moments = state[:8]
        buffers = list(state[8:])
        return cls(
            int(windows),
            adjusted,
            int(pairs),
            *moments,
            buffers[: model.period],
            buffers[model.period :],
        )

    def as_state(self) -> State:
        """Serialise all fields to a flat list of numbers."""
        *scalars, recent, slot_sums = vars(self).values()
        return [*scalars, *recent, *slot_sums]

    def add(self, value: float, model: SeasonalModel) -> None:
        """Update the fit with the next value in the series."""
        self.windows += 1
        prev_adjusted, self.adjusted = self.adjusted, value - self._seasonal(
            model.period, model
        )
        if not math.isnan(prev_adjusted):
            self._add_pair(prev_adjusted, self.adjusted)

        self.recent = [*self.recent, value][-model.period :]
        if self.windows >= model.period:
            self.slot_sums = self.slot_sums or [0.0] * model.period
            self.slot_sums[self.windows % model.period] += (
                value - sum(self.recent) / model.period
            )

    def fit(self, model: SeasonalModel) -> list[float]:
        """Return the current fit, in the order of ``seasonal.get_fit_fields``."""
        count = max(self.pairs, 1)
        var_u = self.spread_u / count
        var_v = self.spread_v / count
        cov = self.co_spread / count
        phi = min(max(cov / var_u, -MAX_PHI), MAX_PHI) if var_u > FLAT_VARIANCE else 0.0
        mse = max(var_v - 2 * phi * cov + phi * phi * var_u, 0.0)
        seasonal_terms = [
            self._seasonal(-step % model.period, model)
            for step in range(1, model.horizon + 1)
        ]
        return [
            self.pairs,
            phi,
            self.mean_v - phi * self.mean_u,
            mse,
            self.adjusted,
            *seasonal_terms,
        ]

    def _seasonal(self, lag: int, model: SeasonalModel) -> float:
        """Return the seasonal term from ``lag`` windows ago. That window must be the last one added to its slot."""
        if not model.seasonal:
            return 0.0
        cycles, slot = divmod(self.windows - lag, model.period)
        return self.slot_sums[slot] / cycles if cycles > 0 else math.nan

    def _add_pair(self, u: float, v: float) -> None:
        # Welford's algorithm stays numerically stable regardless of series length.
        self.pairs += 1
        delta_u = u - self.mean_u
        delta_v = v - self.mean_v
        self.mean_u += delta_u / self.pairs
        self.mean_v += delta_v / self.pairs
        self.spread_u += delta_u * (u - self.mean_u)
        self.spread_v += delta_v * (v - self.mean_v)
        self.co_spread += delta_u * (v - self.mean_v)


@dataclass(frozen=True)
class RunningScorer:
    """Scores complete series with window functions, or incrementally from saved state with a ``RunningFit``."""

    model: SeasonalModel

    def score(self, windows: DataFrame) -> DataFrame:
        """Add ``anomaly`` and ``fc`` to complete series."""
        return score_windows(windows, self.model).select(
            *windows.columns, "anomaly", "fc"
        )

    @property
    def outputs(self) -> list[str]:
        """Output column names: the window number, then the fields of the current and prior fits."""
        return [
            "window_no",
            *(f"{fit}_{name}" for fit in _FITS for name in get_fit_fields(self.model)),
        ]

    def step(self, state: State, values: np.ndarray) -> tuple[State, list[np.ndarray]]:
        """Return the updated state and output arrays for ``fold_windows``."""
        running_fit = RunningFit.from_state(state, self.model)
        window_numbers = running_fit.windows + np.arange(1, len(values) + 1)
        fits = [running_fit.fit(self.model)]
        for value in values.tolist():
            running_fit.add(value, self.model)
            fits.append(running_fit.fit(self.model))
        by_field = np.array(fits).T
        return running_fit.as_state(), [
            window_numbers,
            *by_field[:, 1:],
            *by_field[:, :-1],
        ]

    def remember(self, state: State, values: np.ndarray) -> State:
        """Return the same state as ``step`` without computing the outputs."""
        running_fit = RunningFit.from_state(state, self.model)
        for value in values.tolist():
            running_fit.add(value, self.model)
        return running_fit.as_state()

    def finish(self, df: DataFrame) -> DataFrame:
        """Convert the ``outputs`` columns to ``anomaly`` and ``fc``."""
        fields = get_fit_fields(self.model)
        fits = {
            fit: F.struct(*(F.col(f"{fit}_{name}").alias(name) for name in fields))
            for fit in _FITS
        }
        return score_fits(df.withColumns(fits), self.model).drop(*self.outputs, *_FITS)
