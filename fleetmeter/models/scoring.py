"""Scorer interface and factory for the anomaly detection and forecasting models."""

from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from fleetmeter.config import SeasonalModel
from fleetmeter.models.folds import State
from fleetmeter.models.online import RunningScorer
from fleetmeter.models.refitted import RefittedScorer


class Scorer(Protocol):
    """A model that adds ``anomaly`` and ``fc`` to windows, with the same results in batch and incremental mode."""

    def score(self, windows: DataFrame) -> DataFrame:
        """Score complete series in batch mode."""

    @property
    def outputs(self) -> list[str]:
        """Column names for the arrays that ``step`` returns."""

    def step(self, state: State, values: np.ndarray) -> tuple[State, list[np.ndarray]]:
        """Return the updated state and output arrays for ``fold_windows``."""

    def remember(self, state: State, values: np.ndarray) -> State:
        """Return the same state as ``step`` without computing the outputs."""

    def finish(self, df: DataFrame) -> DataFrame:
        """Convert the ``outputs`` columns to ``anomaly`` and ``fc``."""


def create_scorer(model: SeasonalModel) -> Scorer:
    """Create the scorer specified by ``model.method``."""
    return RefittedScorer(model) if model.method == "stl" else RunningScorer(model)
