"""Incremental updates to a stored window table from telemetry deliveries, with no limit on late-arriving rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.functions.clock import HOUR_MS, floor_ms
from fleetmeter.operators import windows
from fleetmeter.operators.selection import filter_by_arrival_time
from fleetmeter.sources.folders import exists, subfolder, touch
from fleetmeter.sources.tables import BATCH, BucketedTable, HourlyTable

DELIVERY_PARTIAL_SCHEMA = f"{windows.PARTIAL_SCHEMA}, delivery bigint"
REVISED_WINDOW_SCHEMA = (
    f"{windows.WINDOW_SCHEMA}, revision bigint, last_delivery bigint"
)


def aggregate_by_delivery(
    telemetry: DataFrame, delivery_id: Column, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute mergeable partial aggregates per delivery, GPU and window, to avoid rereading earlier telemetry."""
    group_keys = (
        delivery_id.cast("bigint").alias("delivery"),
        "deployment_id",
        windows.window_start(policy),
    )
    return windows.compute_gpu_partials(
        windows.filter_measurable(telemetry), *group_keys
    )


def compute_window_revisions(partials: DataFrame) -> DataFrame:
    """Compute each window's metrics and its ``revision``: the number of deliveries that contributed rows."""
    # Ranking a window's deliveries requires the only shuffle; both aggregations reuse its partitioning.
    key = windows.WINDOW_KEY
    revision = (
        F.dense_rank().over(Window.partitionBy(*key).orderBy("delivery")).cast("bigint")
    )
    ranked = partials.withColumns(
        {"revision": revision, "last_delivery": F.col("delivery")}
    )
    max_aggs = [F.max(name).alias(name) for name in ("revision", "last_delivery")]
    merged = windows.roll_up(
        windows.merge_partials(ranked, *key, also=max_aggs), *key, also=max_aggs
    )
    return merged.drop("gpus", "avg_running", "energy_joules_win")


def merge_hourly_loads(
    spark: SparkSession, log_df: DataFrame, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Merge the log into a window table in one load per UTC hour of ``appended_at``, and return the table.

    Loads run oldest first. Each completed load writes a marker with its row count and is skipped by later runs,
    unless its hour has gained rows. The result includes each window's number of ``loads`` and its ``last_load``.
    """
    table = HourlyTable(
        spark, subfolder(output, "windows"), REVISED_WINDOW_SCHEMA, "window_start"
    )
    partials = BucketedTable(
        spark, subfolder(output, "partials"), DELIVERY_PARTIAL_SCHEMA
    )
    load_hour, window_hour = (
        floor_ms(F.unix_millis(name), HOUR_MS)
        for name in ("appended_at", "window_start")
    )

    grouped = log_df.select("*", windows.window_start(policy)).groupBy(load_hour)
    loads = grouped.agg(
        F.count("*"), F.collect_set(F.when(windows.is_measurable(), window_hour))
    ).collect()
    markers = {
        start: subfolder(output, "finished_loads", f"from-{start}-rows-{count}")
        for start, count, _ in loads
    }
    affected_hours = {start: hours for start, _, hours in loads}
    if pending := sorted(
        start for start, marker in markers.items() if not exists(spark, marker)
    ):
        # Aggregate all pending loads in a single scan of the log.
        new_rows = filter_by_arrival_time(
            log_df, pending[0], pending[-1] + HOUR_MS
        ).where(load_hour.isin(pending))
        partials.append_batches(
            aggregate_by_delivery(new_rows, load_hour, policy).withColumn(
                BATCH, F.col("delivery")
            )
        )
    for next_index, start in enumerate(pending, start=1):
        if hours := affected_hours[start]:
            should_merge = window_hour.isin(hours) & ~F.col("delivery").isin(
                pending[next_index:]
            )
            table.replace(
                compute_window_revisions(
                    partials.read(min(hours), max(hours) + HOUR_MS).where(should_merge)
                )
            )
        touch(spark, markers[start])
    merged = table.read().withColumnsRenamed(
        {"revision": "loads", "last_delivery": "last_load"}
    )
    return merged.withColumn("last_load", F.timestamp_millis("last_load"))
