"""Streaming jobs that each append one row per closed window to a single table."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.functions.numeric import ColumnOrName
from fleetmeter.models.folds import State, fold_windows
from fleetmeter.operators import rules, serving_windows
from fleetmeter.operators.windows import WINDOW_KEY, roll_up
from fleetmeter.sources.files import Source
from fleetmeter.sources.tables import BucketedTable
from fleetmeter.streaming.windows import ClosedWindowJob

_KEY_SCHEMA = "deployment_id string, window_start timestamp"


class IdleEventJob(ClosedWindowJob):
    """Append an event with a text summary for every idle window. Events are never updated."""

    def events(self) -> DataFrame:
        """Return all idle events written so far."""
        return self._table().read()

    def _table(self) -> BucketedTable:
        schema = (
            f"{_KEY_SCHEMA}, avg_gpu_util double, event_type string, summary string"
        )
        return BucketedTable(self.spark, self._folder("idle_events"), schema)

    def _publish(self, closed_partials: DataFrame, batch_id: int) -> None:
        self._table().append(
            rules.build_idle_events(roll_up(closed_partials, *WINDOW_KEY), self.policy),
            batch_id,
        )


def _update_flagged_fraction(
    state: State, flags: np.ndarray
) -> tuple[State, list[np.ndarray]]:
    prior_total, prior_flagged = state or (0, 0)
    total_counts = prior_total + np.arange(1.0, len(flags) + 1)
    flagged_counts = prior_flagged + np.cumsum(flags)
    return [total_counts[-1], flagged_counts[-1]], [
        total_counts,
        flagged_counts / total_counts,
    ]


class WasteFractionJob(ClosedWindowJob):
    """Track the running fraction of each deployment's windows that were idle or wasteful, as each window closes."""

    def fractions(self) -> DataFrame:
        """Return the verdict and running waste fraction for every closed window."""
        return self._table().read()

    def _table(self) -> BucketedTable:
        schema = f"{_KEY_SCHEMA}, verdict string, windows_so_far bigint, fraction_so_far double"
        return BucketedTable(self.spark, self._folder("waste_fraction"), schema)

    def _publish(self, closed_partials: DataFrame, batch_id: int) -> None:
        verdicts = roll_up(closed_partials, *WINDOW_KEY).select(
            *WINDOW_KEY, rules.verdict(self.policy).alias("verdict")
        )
        flagged = verdicts.withColumn("flag", (F.col("verdict") != "ok").cast("double"))
        fold = partial(
            fold_windows,
            flagged,
            step=_update_flagged_fraction,
            outputs=["seen", "fraction_so_far"],
            value="flag",
        )
        with self._folded(fold, batch_id) as running_stats:
            window_count = F.col("seen").cast("bigint").alias("windows_so_far")
            self._table().append(
                running_stats.select(
                    *verdicts.columns, window_count, "fraction_so_far"
                ),
                batch_id,
            )


class ServingMetricsJob(ClosedWindowJob):
    """Derive compute and bandwidth utilization and goodput per GPU and window from the stream and the spec tables."""

    _inputs = serving_windows.INPUT_COLUMNS
    _summary_schema = serving_windows.SUMMARY_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        models: DataFrame,
        devices: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, source, output, policy)
        self._specs = models, devices
        self._table = BucketedTable(
            spark, self._folder("serving_metrics"), serving_windows.METRICS_SCHEMA
        )

    def metrics(self) -> DataFrame:
        """Return the metrics of all closed windows whose samples span a nonzero duration."""
        return self._table.read()

    def _counts(self) -> Column:
        return serving_windows.has_both_exporters()

    def _summarise(
        self, df: DataFrame, *group_cols: ColumnOrName, also: Sequence[Column]
    ) -> DataFrame:
        return serving_windows.summarise(
            df, *group_cols, ttft_goal_s=self.policy.ttft_goal_s, also=also
        )

    def _merge(self, partials: DataFrame) -> DataFrame:
        return serving_windows.merge(partials, *WINDOW_KEY)

    def _publish(self, closed_partials: DataFrame, batch_id: int) -> None:
        self._table.append(
            serving_windows.metrics(closed_partials, *self._specs), batch_id
        )
