"""Close windows using per-deployment watermarks and row arrival times, independent of batch boundaries.

``streaming.windows`` never treats a row as late because of another row in the same batch, but replaying a log as a
live job would have seen it requires exactly that. This job derives the arrival time at which each window closed from
a few aggregates per deployment and window. Only windows that received rows after that time are joined back to the
rows. Cross-batch state (partial aggregates of open windows and two watermarks per deployment) is stored alongside
the output.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import period_start
from fleetmeter.operators import windows
from fleetmeter.operators.windows import WINDOW_KEY
from fleetmeter.runtime import broadcast_if_small, cached, run_together
from fleetmeter.sources.job_folder import OPEN_WINDOWS, WINDOWS_QUERY
from fleetmeter.sources.tables import BucketedTable
from fleetmeter.streaming.job import Query, WindowedJob

# A watermark records that a row arriving at `arrival` closed all of its deployment's windows before `window_start`.
# `now` is the deployment's latest arrival time. Arrival times are in epoch microseconds.
_WATERMARK_SCHEMA = (
    "deployment_id string, window_start timestamp, arrival bigint, now bigint"
)
# Sentinel arrival time for a watermark whose windows are already published, so any further row for them is late.
_MIN_WATERMARK = -(2**62)


class DeploymentWatermarkJob(WindowedJob):
    """Append each window once its deployment's event time has passed the window end by the allowed lateness.

    The source is the telemetry log with ``appended_at``. A row is dropped if its window was closed by a row that
    arrived strictly earlier. As long as batches follow arrival order, the result is independent of batch boundaries.
    """

    def windows(self) -> DataFrame:
        """Return the closed windows, computed from on-time rows."""
        return self._closed().read()

    def dropped_rows(self) -> DataFrame:
        """Return the ``dropped_rows`` count for each deployment that had late rows."""
        return (
            self._dropped()
            .read()
            .groupBy("deployment_id")
            .agg(F.sum("samples").alias("dropped_rows"))
        )

    def _closed(self) -> BucketedTable:
        return BucketedTable(self.spark, self._folder("windows"), windows.WINDOW_SCHEMA)

    def _dropped(self) -> BucketedTable:
        schema = "deployment_id string, window_start timestamp, samples bigint"
        return BucketedTable(self.spark, self._folder("dropped"), schema)

    def _queries(self) -> Iterator[Query]:
        records = self._with_drain_markers(self.source.stream(self.spark)).select(
            *windows.WINDOW_INPUT_COLUMNS,
            windows.window_start(self.policy),
            F.coalesce(F.unix_micros("appended_at"), F.lit(_MIN_WATERMARK)).alias(
                "arrival"
            ),
        )
        yield Query(WINDOWS_QUERY, records.writeStream.foreachBatch(self._advance))

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        open_partials = self.store.carried(
            OPEN_WINDOWS, windows.PARTIAL_SCHEMA, batch_id - 1
        )
        watermarks = self.store.carried("marks", _WATERMARK_SCHEMA, batch_id - 1)
        with cached(self._timeline(batch_df, open_partials, watermarks)) as timeline:
            # Only drain markers have a null deployment ID.
            is_draining = timeline.where(F.col("deployment_id").isNull()).count() > 0
            with cached(
                _summarize_by_status(batch_df, open_partials, timeline, is_draining)
            ) as partials:
                partials.count()
                window_end = F.timestamp_millis(
                    F.unix_millis("window_start") + self.policy.window_ms
                )
                drained = partials.where(F.lit(is_draining)).select(
                    "deployment_id", window_end.alias("window_start")
                )
                self._write(
                    partials, _compute_next_watermarks(timeline, drained), batch_id
                )

    def _write(self, partials: DataFrame, watermarks: DataFrame, batch_id: int) -> None:
        def filter_by_status(status: str) -> DataFrame:
            return partials.where(F.col("fate") == status).drop("fate")

        writes = [
            partial(
                self._closed().append,
                windows.roll_up(filter_by_status("closed"), *WINDOW_KEY),
                batch_id,
            ),
            partial(
                self._dropped().append,
                filter_by_status("late").select(*WINDOW_KEY, "samples"),
                batch_id,
            ),
            partial(self.store.carry, OPEN_WINDOWS, filter_by_status("open"), batch_id),
            partial(self.store.carry, "marks", watermarks, batch_id),
        ]
        run_together(partials.sparkSession, writes)

    def _timeline(
        self, batch_df: DataFrame, open_partials: DataFrame, watermarks: DataFrame
    ) -> DataFrame:
        """Return the earliest watermark arrival, ``last_row`` and ``closed_at`` for each deployment and window."""
        watermark_window = period_start(
            F.col("ts") - self.policy.lateness_ms, self.policy.window_ms
        )
        arrival_bounds = batch_df.groupBy(
            *WINDOW_KEY, watermark_window.alias("passed")
        ).agg(F.min("arrival").alias("first_row"), F.max("arrival").alias("last_row"))
        # Emit one entry for the watermark and one for the rows' own window, which may not have a watermark yet.
        entries = arrival_bounds.selectExpr(
            "deployment_id",
            "stack(2, passed, first_row, NULL, window_start, NULL, last_row) AS (window_start, arrival, last_row)",
        )
        by_deployment = Window.partitionBy("deployment_id")
        later_windows = by_deployment.orderBy(F.desc("window_start")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        latest_arrival = F.max(F.greatest("now", "last_row")).over(by_deployment)
        return (
            entries.unionByName(watermarks, allowMissingColumns=True)
            .unionByName(
                open_partials.select(*WINDOW_KEY).distinct(), allowMissingColumns=True
            )
            .repartition("deployment_id")
            .groupBy(*WINDOW_KEY)
            .agg(
                F.min("arrival").alias("arrival"),
                F.max("last_row").alias("last_row"),
                F.max("now").alias("now"),
            )
            .withColumns(
                {
                    "closed_at": F.min("arrival").over(later_windows),
                    "now": latest_arrival,
                }
            )
        )


def _summarize_by_status(
    batch_df: DataFrame,
    open_partials: DataFrame,
    timeline: DataFrame,
    is_draining: bool,
) -> DataFrame:
    """Compute partial aggregates per GPU, window and status (``fate``): late, unmeasurable, closed or open."""
    closed_at = F.col("closed_at")
    key = list(WINDOW_KEY)
    late_cutoffs = broadcast_if_small(
        timeline.where(F.col("last_row") > closed_at).select(*key, "closed_at")
    )
    rejection = F.when(F.col("arrival") > closed_at, "late").when(
        ~windows.is_measurable(), "unmeasurable"
    )
    partials = windows.compute_gpu_partials(
        batch_df.join(late_cutoffs, key, "left"), *key, rejection.alias("rejection")
    )

    # More rows may share the arrival time that closed a window, so publish it only after a later arrival.
    is_final = (closed_at < F.col("now")) | F.lit(is_draining)
    window_states = timeline.select(
        *key, F.when(is_final, "closed").otherwise("open").alias("state")
    )
    all_partials = partials.unionByName(open_partials, allowMissingColumns=True).join(
        window_states, key
    )
    return windows.merge_partials(
        all_partials, *key, F.coalesce("rejection", "state").alias("fate")
    )


def _compute_next_watermarks(timeline: DataFrame, drained: DataFrame) -> DataFrame:
    """Return each deployment's highest watermark for published windows, and its highest at the latest arrival."""
    arrival = F.when(F.col("arrival") < F.col("now"), _MIN_WATERMARK).otherwise(
        F.col("arrival")
    )
    watermarks = timeline.dropna(subset=["deployment_id", "arrival"]).withColumn(
        "arrival", arrival
    )
    watermarks = watermarks.unionByName(
        drained.withColumn("arrival", F.lit(_MIN_WATERMARK)), allowMissingColumns=True
    )
    return watermarks.groupBy("deployment_id", "arrival").agg(
        F.max("window_start").alias("window_start"), F.max("now").alias("now")
    )
