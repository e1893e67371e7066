"""Windowed aggregation queries for batch, streaming and hourly incremental loads."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.jobs.incremental import merge_hourly_loads
from fleetmeter.operators.windows import (
    WINDOW_METRICS,
    WINDOW_INPUT_COLUMNS,
    WINDOW_KEY,
    compute_efficiency_windows,
)
from fleetmeter.runtime import new_workspace_path
from fleetmeter.sources.files import load_log, load_table, table_source
from fleetmeter.streaming.changelog import WindowChangelogJob
from fleetmeter.streaming.clocks import DeploymentWatermarkJob
from fleetmeter.streaming.monitors import ServingMetricsJob
from fleetmeter.streaming.replay import Replay


def window_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean load, token and energy deltas, and energy per generated token by deployment and window."""
    return compute_efficiency_windows(load_log(spark, data_dir))


def stream_windows_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows a live streaming job would have closed using per-deployment watermarks."""
    source = table_source(data_dir, "gpu_telemetry")
    return (
        DeploymentWatermarkJob(
            spark, source, new_workspace_path(spark, "clocked-windows")
        )
        .drain()
        .windows()
    )


def stream_window_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the changelog job in batches and return the latest revision of each window."""
    replay = Replay(
        load_log(spark, data_dir).select("appended_at", *WINDOW_INPUT_COLUMNS),
        new_workspace_path(spark, "inbox"),
    )
    job = WindowChangelogJob(
        spark, replay.source(), new_workspace_path(spark, "changelog")
    )
    replay.play(job, replay.equal_spans(3))
    return job.current().select(*WINDOW_KEY, "revision", "samples", *WINDOW_METRICS)


def window_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into the stored window table in hourly increments and return the table."""
    log_df = load_log(spark, data_dir)
    return merge_hourly_loads(
        spark, log_df, new_workspace_path(spark, "merged-windows")
    )


def stream_serving_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compute utilisation, bandwidth utilisation and goodput per GPU and window from the streaming job."""
    source = table_source(data_dir, "gpu_telemetry")
    output_path = new_workspace_path(spark, "serving-metrics")
    spec_tables = (
        load_table(spark, data_dir, name) for name in ("model_specs", "device_specs")
    )
    return ServingMetricsJob(spark, source, output_path, *spec_tables).drain().metrics()
