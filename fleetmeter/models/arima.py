"""Select a seasonal ARIMA model per deployment using the Akaike information criterion (AIC).

With ``d`` the seasonally differenced utilization, the residuals of a candidate model are

    e[t] = d[t] - ar1 * d[t-1] - ma1 * e[t-1] - ma_seasonal * e[t-period]

Each coefficient ranges from -0.95 to 0.95 in steps of 0.05. A coefficient of 0 drops its term, so a single grid
search covers all eight model orders.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_MODEL
from fleetmeter.models.seasonal import time_ordered_window
from fleetmeter.runtime import get_fixed_partitions
from fleetmeter.schema import to_ddl

_GRID = np.arange(-19, 20) / 20
_MA1, _MA_SEASONAL = (axis.ravel() for axis in np.meshgrid(_GRID, _GRID))


class _GridSearch:
    """Accumulates squared residuals for all candidates in a single pass, using constant memory.

    Residuals are linear in ``ar1``: with ``f`` the residuals at ``ar1 = 0``, ``e[t] = f[t] - ar1 * f[t-1]``. Two
    running sums per pair of moving-average coefficients are therefore enough to evaluate every value of ``ar1``.
    """

    def __init__(self, period: int) -> None:
        self.count = 0
        self.varies = False
        self._recent = np.zeros((period, _MA1.size))
        self._squares = np.zeros(_MA1.size)
        self._products = np.zeros(_MA1.size)

    def add(self, differences: np.ndarray) -> None:
        """Update the running sums with the next batch of seasonal differences."""
        self.varies |= bool(differences.any())
        for difference in differences:
            slot = self.count % len(self._recent)
            previous = self._recent[slot - 1]
            current = difference - _MA1 * previous - _MA_SEASONAL * self._recent[slot]
            self._squares += current * current
            self._products += current * previous
            self._recent[slot] = current
            self.count += 1

    def best(self) -> tuple[int, int, float, float, float, float, float]:
        """Return the observation count, term count, three coefficients, RMSE and AIC of the lowest-AIC candidate."""
        ar1 = _GRID[:, np.newaxis]
        lagged_squares = (
            self._squares - self._recent[(self.count - 1) % len(self._recent)] ** 2
        )
        mse = (
            self._squares - 2 * ar1 * self._products + ar1**2 * lagged_squares
        ) / self.count
        terms = (ar1 != 0).astype(int) + (_MA1 != 0) + (_MA_SEASONAL != 0)
        aic = self.count * np.log(mse) + 2 * (terms + 1)
        best = row, column = np.unravel_index(np.nanargmin(aic), aic.shape)
        return (
            self.count,
            terms[best],
            _GRID[row],
            _MA1[column],
            _MA_SEASONAL[column],
            np.sqrt(mse[best]),
            aic[best],
        )


def select_arima(windows: DataFrame, period: int = DEFAULT_MODEL.period) -> DataFrame:
    """Return the lowest-AIC model for each deployment with at least two periods of differences, not all zero."""
    fields = {"deployment_id": "string", "n": "bigint", "terms": "int"}
    fields |= dict.fromkeys(("ar1", "ma1", f"ma{period}", "rmse", "aic"), "double")

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (
            chunk
            for batch in batches
            for chunk in batch.groupby("deployment_id", sort=False)["difference"]
        )
        fits = []
        for deployment_id, deployment_chunks in groupby(chunks, key=itemgetter(0)):
            search = _GridSearch(period)
            # Unstable candidates overflow but are never selected, so the warnings are safe to ignore.
            with np.errstate(over="ignore", invalid="ignore"):
                for _, differences in deployment_chunks:
                    search.add(differences.to_numpy())
                if search.varies and search.count >= 2 * period:
                    fits.append((deployment_id, *search.best()))
        if fits:
            yield pd.DataFrame(fits, columns=list(fields))

    util = F.col("avg_gpu_util")
    return (
        windows.repartition(get_fixed_partitions(windows.sparkSession), "deployment_id")
        .withColumn(
            "difference", util - F.lag(util, period).over(time_ordered_window())
        )
        .dropna(subset="difference")
        .sortWithinPartitions("deployment_id", "window_start")
        .select("deployment_id", "difference")
        .mapInPandas(fit_partition, to_ddl(fields))
    )
