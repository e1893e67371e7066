"""Event-time windowing with per-deployment watermarks.

Spark keeps one watermark per query, so one deployment running ahead would make every other deployment's records
late. These jobs instead track a watermark per deployment, stored in tables next to their output along with the
partial aggregates of open windows. Each batch is first pre-aggregated by GPU and window, so a large deployment is
distributed across the cluster. A backfill can repair the persisted state, which is not possible with Spark's
built-in streaming state.
"""

from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.numeric import ColumnOrName
from fleetmeter.models.folds import STATE_SCHEMA, split_fold_result
from fleetmeter.operators import windows
from fleetmeter.operators.clocks import (
    WATERMARK_SCHEMA,
    CLOSED,
    LATE,
    OPEN,
    advance_watermarks,
    with_window_status,
)
from fleetmeter.operators.windows import WINDOW_KEY
from fleetmeter.runtime import cached, run_together
from fleetmeter.sources.job_folder import (
    CLOCKS,
    OPEN_WINDOWS,
    SERIES_STATES,
    WINDOWS_QUERY,
)
from fleetmeter.streaming.job import DRAIN_MARKER, Query, WindowedJob

# Broadcast up to this many late window keys to avoid shuffling the batch.
_MAX_BROADCAST_WINDOWS = 250_000


class ClosedWindowJob(WindowedJob):
    """Publish each window once, when its deployment's event time passes the window end by the allowed lateness.

    A row is late only if an earlier batch closed its window; rows in the same batch never make each other late.
    By default, windows are aggregated with ``operators.windows``.
    """

    _inputs: Sequence[str] = windows.WINDOW_INPUT_COLUMNS
    _summary_schema = windows.PARTIAL_SCHEMA

    def late_records(self) -> DataFrame:
        """Return records that arrived after their window closed and have not been recovered by a backfill."""
        return self.store.late_records.read()

    def dropped_rows(self) -> DataFrame:
        """Return the late record count as ``dropped_rows`` for each deployment that has late records."""
        return (
            self.late_records()
            .groupBy("deployment_id")
            .agg(F.count("*").alias("dropped_rows"))
        )

    @abstractmethod
    def _publish(self, closed_df: DataFrame, batch_id: int) -> None:
        """Write results from the merged aggregates of the windows closed by a batch. Must be idempotent."""

    def _counts(self) -> Column:
        """Return the predicate for including a row in its window's aggregates. All rows advance the watermark."""
        return windows.is_measurable()

    def _summarise(
        self, df: DataFrame, *group_cols: ColumnOrName, also: Sequence[Column]
    ) -> DataFrame:
        return windows.compute_gpu_partials(df, *group_cols, also=also)

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        return windows.merge_partials(partials_df, *WINDOW_KEY)

    def _records(self) -> DataFrame:
        stream_df = self.source.stream(self.spark)
        record_id = (
            F.col("record_id")
            if "record_id" in stream_df.columns
            else F.lit(None).cast("bigint")
        )
        return stream_df.select(record_id.alias("record_id"), *self._inputs)

    def _queries(self) -> Iterator[Query]:
        yield Query(
            WINDOWS_QUERY,
            self._with_drain_markers(self._records()).writeStream.foreachBatch(
                self._advance
            ),
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = batch_df.select(
            "*", windows.window_start(self.policy), self._counts().alias("counts")
        )
        partials_df = self._summarise(
            records_df,
            *WINDOW_KEY,
            "counts",
            DRAIN_MARKER,
            also=[F.max("ts").alias("newest")],
        )
        previous_open_df = self.store.carried(
            OPEN_WINDOWS, self._summary_schema, batch_id - 1
        )
        with cached(partials_df) as new_partials_df:
            pending_df = new_partials_df.unionByName(
                previous_open_df.withColumn("counts", F.lit(True)),
                allowMissingColumns=True,
            )
            status_df = with_window_status(
                pending_df, self._move_clocks(new_partials_df, batch_id)
            )
            status_col = F.col("fate")
            closed_partials_df, open_partials_df = (
                status_df.where(F.col("counts") & (status_col == status))
                for status in (CLOSED, OPEN)
            )
            # One shuffle on the window key serves both the per-GPU merge and the subsequent sum across GPUs.
            closed_df = self._merge(closed_partials_df.repartition(*WINDOW_KEY))
            open_df = self._merge(open_partials_df)
            writes = [
                partial(self._publish, closed_df, batch_id),
                partial(self.store.carry, OPEN_WINDOWS, open_df, batch_id),
                partial(
                    self._keep_late,
                    records_df,
                    status_df.where(status_col == LATE).select(*WINDOW_KEY),
                    batch_id,
                ),
            ]
            run_together(batch_df.sparkSession, writes)

    def _move_clocks(self, partials_df: DataFrame, batch_id: int) -> DataFrame:
        is_record = F.col(DRAIN_MARKER).isNull()
        has_null_key = is_record & (
            F.col("deployment_id").isNull() | F.col("window_start").isNull()
        )
        marker_count, null_key_count = partials_df.agg(
            F.count(DRAIN_MARKER), F.count_if(has_null_key)
        ).first()
        if null_key_count:
            raise ValueError(
                f"Batch {batch_id} holds records without a deployment or a poll time"
            )
        previous_watermarks_df = self.store.carried(
            CLOCKS, WATERMARK_SCHEMA, batch_id - 1
        )
        self.store.carry(
            CLOCKS,
            advance_watermarks(
                partials_df.where(is_record),
                previous_watermarks_df,
                self.policy,
                marker_count > 0,
            ),
            batch_id,
        )
        return self.store.carried(CLOCKS, WATERMARK_SCHEMA, batch_id)

    def _keep_late(
        self, records_df: DataFrame, late_windows_df: DataFrame, batch_id: int
    ) -> None:
        if count := late_windows_df.count():
            keys_df = (
                late_windows_df.hint("broadcast")
                if count <= _MAX_BROADCAST_WINDOWS
                else late_windows_df
            )
            late_df = records_df.join(keys_df, list(WINDOW_KEY), "semi")
            self.store.late_records.append(
                late_df.select("record_id", "deployment_id", "gpu_uuid", "ts"), batch_id
            )

    @contextmanager
    def _folded(
        self, fold: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> Iterator[DataFrame]:
        """Apply ``fold`` to the previous batch's states, persist the new states and yield the resulting windows."""
        previous_states_df = self.store.carried(
            SERIES_STATES, STATE_SCHEMA, batch_id - 1
        )
        with cached(fold(previous_states_df)) as result_df:
            windows_df, states_df = split_fold_result(result_df)
            self.store.carry(SERIES_STATES, states_df, batch_id)
            yield windows_df
