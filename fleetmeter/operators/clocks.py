"""Per-deployment watermarks, so that clock skew in one deployment cannot make another's rows late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import Policy
from fleetmeter.functions.clock import floor_ms

# Times are epoch milliseconds. ``newest`` is the latest poll time seen. Windows before ``closed_earlier`` were
# closed by previous batches, and windows before ``closed_now`` are closed as of the current batch.
WATERMARK_SCHEMA = (
    "deployment_id string, newest bigint, closed_earlier bigint, closed_now bigint"
)
LATE, CLOSED, OPEN = "late", "closed", "open"


def advance_watermarks(
    poll_times: DataFrame, watermarks: DataFrame, policy: Policy, drain: bool
) -> DataFrame:
    """Advance the watermarks using a batch's ``deployment_id`` and ``newest`` poll time rows.

    A window closes once its deployment's event time reaches the window end plus the allowed lateness. Setting
    ``drain`` also closes all windows up to and including the one with each deployment's latest row, but no later ones.
    """
    combined = poll_times.select("deployment_id", "newest").unionByName(
        watermarks, allowMissingColumns=True
    )
    merged = combined.groupBy("deployment_id").agg(
        F.max("newest").alias("newest"), F.max("closed_now").alias("closed_earlier")
    )
    cutoff_ms = F.col("newest") + (policy.window_ms if drain else -policy.lateness_ms)
    return merged.withColumn(
        "closed_now",
        F.greatest("closed_earlier", floor_ms(cutoff_ms, policy.window_ms)),
    )


def with_window_status(windows: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add the window status as ``fate``: ``late`` if already closed, ``closed`` if this batch closes it, else ``open``."""
    start_ms = F.unix_millis("window_start")
    status = (
        F.when(start_ms < F.col("closed_earlier"), LATE)
        .when(start_ms < F.col("closed_now"), CLOSED)
        .otherwise(OPEN)
    )
    return windows.join(watermarks.drop("newest"), "deployment_id").select(
        *windows.columns, status.alias("fate")
    )
