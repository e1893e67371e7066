"""Audit the outcome of every message that the governance job has consumed from the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.jobs.governance import RAW_LAKE, GovernanceStore
from fleetmeter.operators.windows import WINDOW_KEY, is_measurable, window_start


def classify_frames(
    store: GovernanceStore, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each frame's ``outcome``: its dead-letter status, or ``late``, ``skipped`` or ``counted``.

    Decoded frames include their deployment and window. Counted frames also include that window's overview columns.
    """
    late = store.late_records.read().select("record_id", F.lit("late").alias("outcome"))
    outcome = F.coalesce(
        "outcome", F.when(is_measurable(), "counted").otherwise("skipped")
    ).alias("outcome")
    archived = store.lake(RAW_LAKE).read(store.spark).join(late, "record_id", "left")
    records = archived.select(
        F.col("record_id").alias("frame_id"),
        outcome,
        "deployment_id",
        window_start(policy),
    )
    windows = store.overview()
    enriched = records.join(
        windows.withColumn("outcome", F.lit("counted")),
        ["outcome", *WINDOW_KEY],
        "left",
    )
    dead_letters = store.dead_letters.read().select(
        "frame_id", F.col("status").alias("outcome")
    )
    return enriched.select("frame_id", "outcome", *windows.columns).unionByName(
        dead_letters, allowMissingColumns=True
    )
