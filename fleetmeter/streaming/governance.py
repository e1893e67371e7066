"""The streaming governance job: one telemetry stream feeds six tables and three hourly lakes."""

from collections.abc import Collection, Iterator
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_MODEL, DEFAULT_POLICY, Policy, SeasonalModel
from fleetmeter.jobs.governance import (
    LAKES,
    RAW_LAKE,
    TABLES,
    GovernanceStore,
    derive_table,
    compute_window_metrics,
)
from fleetmeter.models.folds import fold_windows
from fleetmeter.models.scoring import create_scorer
from fleetmeter.operators.selection import select_deployments
from fleetmeter.runtime import run_together
from fleetmeter.schema import RECORD_FIELDS
from fleetmeter.sources.files import Source
from fleetmeter.sources.lake import HourlyLake
from fleetmeter.streaming.job import DRAIN_MARKER, Query
from fleetmeter.streaming.windows import ClosedWindowJob


class GovernanceJob(ClosedWindowJob):
    """Maintain the anomaly, alert, forecast, capacity risk, waste and remediation tables, and write to the lakes.

    Each batch is archived, and the windows that it closes are scored once against their deployment's model state.
    All other outputs derive from those scored windows. Only window aggregates are passed to Python. While the job is
    stopped, ``backfill`` can repair its output from the archive, and the job then resumes from the repaired history.

    Keep the arguments the same for the lifetime of an output folder. Only a backfill can change its windows or model.

    Args:
        spark: The Spark session.
        source: Telemetry records, or a ``DecodedTopic``, whose undecodable frames go to the dead-letter table.
        output: The folder for tables, lakes and checkpoints; read it through ``store``.
        deployments: The deployments to process; all by default.
        tables: The tables to maintain.
        lakes: The lakes to write to.
        policy: Window size, allowed lateness and rule thresholds.
        model: The model used for bands and forecasts.
        records_per_file: The maximum number of rows per lake file.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        deployments: Collection[str] | None = None,
        *,
        tables: Collection[str] = tuple(TABLES),
        lakes: Collection[str] = LAKES,
        policy: Policy = DEFAULT_POLICY,
        model: SeasonalModel = DEFAULT_MODEL,
        records_per_file: int = HourlyLake.records_per_file,
    ) -> None:
        if unknown := (set(tables) - set(TABLES)) | (set(lakes) - set(LAKES)):
            raise ValueError(f"Unknown tables or lakes: {sorted(unknown)}")
        super().__init__(spark, source, output, policy)
        self.store = GovernanceStore(spark, output, records_per_file)
        self._deployments = deployments
        self._archives = RAW_LAKE in lakes
        self._writers = [(name, self.store.cells(name).append) for name in tables]
        self._writers += [
            (name, self.store.lake(name).write_batch)
            for name in lakes
            if name != RAW_LAKE
        ]
        self._model = model
        self._scorer = create_scorer(model)
        if self._archives:
            self._inputs = RECORD_FIELDS

    def _records(self) -> DataFrame:
        return select_deployments(super()._records(), self._deployments)

    def _queries(self) -> Iterator[Query]:
        self.store.continue_history(self.policy, self._model)
        return super()._queries()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.where(F.col(DRAIN_MARKER).isNull()).drop(DRAIN_MARKER)
        tasks = [partial(super()._advance, batch_df, batch_id)] if self._writers else []
        if self._archives:
            tasks.append(
                partial(self.store.lake(RAW_LAKE).write_batch, records, batch_id)
            )
        run_together(batch_df.sparkSession, tasks)

    def _publish(self, closed_partials: DataFrame, batch_id: int) -> None:
        windows = compute_window_metrics(closed_partials)
        scorer = self._scorer

        def score_windows(states: DataFrame) -> DataFrame:
            return scorer.finish(
                fold_windows(windows, states, scorer.step, scorer.outputs)
            )

        # Skip scoring when the waste table is the only output, since its rule needs no model.
        only_waste = [name for name, _ in self._writers] == ["waste"]
        with (
            nullcontext(windows)
            if only_waste
            else self._folded(score_windows, batch_id)
        ) as scored:
            self._fan_out(scored, batch_id)

    def _fan_out(self, scored: DataFrame, batch_id: int) -> None:
        writes = [
            partial(write, derive_table(name, scored, self.policy), batch_id)
            for name, write in self._writers
        ]
        run_together(scored.sparkSession, writes)
