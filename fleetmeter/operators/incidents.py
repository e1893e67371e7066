"""Detect latency SLO breaches per deployment and measure the lead time of saturation alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.functions.clock import MINUTE_MS
from fleetmeter.functions.numeric import positive_or_null
from fleetmeter.operators import rules
from fleetmeter.operators.windows import filter_measurable, window_start

# Floating-point error can push the mean above the SLO even when every reading equals it.
_LATENCY_TOLERANCE_S = 1e-9


def compute_latency_windows(
    telemetry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each window's mean utilisation, mean reported time to first token and maximum queue depth."""
    return (
        filter_measurable(telemetry)
        .groupBy("deployment_id", window_start(policy))
        .agg(
            F.avg("gpu_util_pct").alias("avg_gpu_util"),
            F.avg(positive_or_null("ttft_seconds")).alias("ttft_s"),
            F.max("num_requests_waiting").alias("waiting"),
        )
    )


def find_latency_incidents(
    scored_windows: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    lookback_ms: int = MINUTE_MS,
) -> DataFrame:
    """Return one incident per sequence of consecutive windows that breach the latency SLO.

    ``scored_windows`` must be the output of ``compute_latency_windows`` with ``anomaly`` bands added.

    ``alerts`` counts saturation alerts during the incident and up to ``lookback_ms`` before it. ``lead_s`` is the
    first alert's lead time: negative if it fired after the incident started, and null if there were no alerts.
    """
    start_ms = F.col("start_ms")
    deployment_window = Window.partitionBy("deployment_id").orderBy(start_ms)
    lookback_window = deployment_window.rangeBetween(-lookback_ms, Window.currentRow)
    breaches = (
        scored_windows.withColumn("start_ms", F.unix_millis("window_start"))
        .withColumn(
            "alert", F.when(rules.efficiency_flag() == rules.SATURATION, start_ms)
        )
        .withColumns(
            {
                "recent": F.count("alert").over(lookback_window),
                "earliest": F.min("alert").over(lookback_window),
            }
        )
        .where(F.col("ttft_s") > policy.ttft_goal_s + _LATENCY_TOLERANCE_S)
        .withColumn(
            "run",
            start_ms
            - F.row_number().over(deployment_window).cast("bigint") * policy.window_ms,
        )
    )
    prior_alert_count = F.min_by(
        F.col("recent") - F.col("alert").isNotNull().cast("int"), start_ms
    )
    incidents = breaches.groupBy("deployment_id", "run").agg(
        F.min("window_start").alias("incident_start"),
        F.timestamp_millis(F.max(start_ms) + policy.window_ms).alias("incident_end"),
        F.count("*").alias("windows"),
        F.max("ttft_s").alias("peak_ttft_s"),
        F.max("waiting").alias("max_waiting"),
        (prior_alert_count + F.count("alert")).alias("alerts"),
        ((F.min(start_ms) - F.min("earliest")) / 1000).cast("bigint").alias("lead_s"),
    )
    return incidents.drop("run")
