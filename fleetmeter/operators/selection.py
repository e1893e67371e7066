"""Filter the telemetry to monitor and enrich it with model and hardware reference data."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(telemetry: DataFrame) -> DataFrame:
    """Add ``event_time``, the poll time as a timestamp with millisecond precision."""
    return telemetry.withColumn("event_time", F.timestamp_millis("ts"))


def select_deployments(
    telemetry: DataFrame, deployments: Collection[str] | DataFrame | None
) -> DataFrame:
    """Filter telemetry to the given deployments by exact match; None keeps all rows.

    A short list becomes a predicate pushed down to the scan. A DataFrame with a ``deployment_id`` column may be
    any size and contain duplicates; Spark broadcasts it only if it is below the session's broadcast threshold.
    """
    if deployments is None:
        return telemetry
    if isinstance(deployments, DataFrame):
        matched = telemetry.join(
            deployments.select("deployment_id"), "deployment_id", "left_semi"
        )
        return matched.select(*telemetry.columns)
    if isinstance(deployments, str):
        raise TypeError("deployments must be a collection of names, not one name")
    return telemetry.where(F.col("deployment_id").isin(list(deployments)))


def filter_by_arrival_time(log: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return rows appended in ``[start_ms, end_ms)``. The predicate is pushed down to the scan."""
    start, end = (
        F.timestamp_millis(F.lit(epoch_ms)) for epoch_ms in (start_ms, end_ms)
    )
    return log.where((F.col("appended_at") >= start) & (F.col("appended_at") < end))


def attach_specs(df: DataFrame, models: DataFrame, devices: DataFrame) -> DataFrame:
    """Left join model and hardware specs on ``model_id`` and ``gpu_model``; unmatched rows get nulls."""
    return df.join(models, "model_id", "left").join(devices, "gpu_model", "left")


def get_deployment_owners(watchlist: DataFrame) -> DataFrame:
    """Return distinct, non-null ``deployment_id`` and ``owner_team`` pairs from a manually maintained watchlist."""
    return watchlist.select("deployment_id", "owner_team").dropna().distinct()
