"""Governance rules that derive alerts, warnings, waste flags and recommended actions from scored windows.

Every rule is a filter and a projection, so it works on both batch and streaming DataFrames.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.functions.clock import format_utc
from fleetmeter.operators.windows import WINDOW_KEY

IDLE_WASTE = "IDLE_WASTE"
SATURATION = "SATURATION"
WITHIN_BAND = "OK"
PREDICTED_IDLE = "PREDICTED_IDLE"
WASTE_HIGH_UTIL = "WASTE_HIGH_UTIL"
IDLE_WINDOW = "IDLE_WINDOW"


class Action(NamedTuple):
    """A recommended remediation and the fraction of a GPU's cost that it may reclaim."""

    text: str
    reclaimable_share: float


# The recommended action for each condition. Consumers of the remediation table match on these strings.
PLAYBOOK = {
    IDLE_WASTE: Action("Consolidate or scale down: GPU allocated but idle", 0.40),
    SATURATION: Action("Scale out or rate-limit: GPU saturated, latency at risk", 0.0),
    WASTE_HIGH_UTIL: Action(
        "Raise batch concurrency or right-size the model: high util, low useful throughput",
        0.25,
    ),
}
DEFAULT_ACTION = Action("Review deployment", 0.0)

# Idle event message template. Arguments: deployment, mean utilisation and window start.
IDLE_SUMMARY = "GPU efficiency event: deployment=%s avg_util=%.4f window=%s -- idle-but-allocated GPU; recommend a remediation."


def useful_tokens() -> Column:
    """Return the sum of a window's prompt and generated tokens."""
    return F.col("prompt_tokens_win") + F.col("gen_tokens_win")


def is_idle(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether a window's mean GPU utilisation is below the idle threshold."""
    return F.col("avg_gpu_util") < policy.idle_util


def is_busy(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether a window's mean GPU utilisation is at or above the busy threshold."""
    return F.col("avg_gpu_util") >= policy.busy_util


def is_prompt_heavy(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether a window's share of generated tokens is below the policy minimum."""
    return F.col("gen_tokens_win") < policy.min_generated_share * useful_tokens()


def is_wasteful(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether a window is busy, has low useful throughput and is not prompt-heavy."""
    return (
        is_busy(policy)
        & (useful_tokens() <= policy.max_useful_tokens)
        & ~is_prompt_heavy(policy)
    )


def verdict(policy: Policy = DEFAULT_POLICY) -> Column:
    """Classify a window as ``idle``, ``wasteful`` or ``ok``."""
    return (
        F.when(is_idle(policy), "idle")
        .when(is_wasteful(policy), "wasteful")
        .otherwise("ok")
    )


def efficiency_flag() -> Column:
    """Classify a window's utilisation as below, above or within its ``anomaly`` band."""
    util = F.col("avg_gpu_util")
    band = F.col("anomaly")
    is_below = util < band["lower_bound"]
    is_above = util > band["upper_bound"]
    return (
        F.when(is_below, IDLE_WASTE).when(is_above, SATURATION).otherwise(WITHIN_BAND)
    )


def next_forecast() -> Column:
    """Return the first element of the forecast array ``fc``, or null if the array is null or empty."""
    return F.get("fc", 0)


def build_efficiency_alerts(anomalies: DataFrame) -> DataFrame:
    """Return anomalous windows, flagged as idle waste below their band and as saturation above it."""
    return anomalies.where(F.col("anomaly.is_anomaly")).select(
        *WINDOW_KEY,
        "avg_gpu_util",
        "anomaly.is_anomaly",
        F.col("anomaly.forecast_value").alias("expected_util"),
        "anomaly.lower_bound",
        "anomaly.upper_bound",
        efficiency_flag().alias("efficiency_flag"),
    )


def capacity_risk(forecasts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return windows whose next-window utilisation forecast is below the idle risk threshold."""
    predictions = forecasts.select(
        *WINDOW_KEY,
        next_forecast()["forecast_value"].alias("predicted_util"),
        F.lit(PREDICTED_IDLE).alias("risk_flag"),
    )
    return predictions.where(F.col("predicted_util") < policy.risk_util)


def find_high_util_waste(
    windows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return wasteful windows with their useful token rate. This rule needs no model or warm-up period."""
    return windows.where(is_wasteful(policy)).select(
        *WINDOW_KEY,
        "avg_gpu_util",
        "gen_tokens_win",
        "prompt_tokens_win",
        useful_tokens().alias("useful_tokens_win"),
        (useful_tokens() / policy.window_s).alias("useful_tokens_per_sec"),
        F.lit(WASTE_HIGH_UTIL).alias("waste_flag"),
    )


def union_conditions(alerts: DataFrame, waste: DataFrame) -> DataFrame:
    """Union alerts and waste flags into one DataFrame of conditions. A window that has both appears twice."""
    alert_conditions = alerts.select(
        *WINDOW_KEY, F.col("efficiency_flag").alias("condition_flag")
    )
    return alert_conditions.unionByName(
        waste.select(*WINDOW_KEY, F.col("waste_flag").alias("condition_flag"))
    )


def with_remediation(
    conditions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    playbook: Mapping[str, Action] = PLAYBOOK,
) -> DataFrame:
    """Add ``recommended_action`` and ``est_reclaimable_usd_per_mo`` for each row's ``condition_flag``.

    Every row holds a full-month estimate, so the column must never be summed across windows.
    """

    def to_remediation(action: Action) -> Column:
        reclaimable_usd = round(policy.monthly_usd * action.reclaimable_share, 2)
        return F.struct(
            F.lit(action.text).alias("text"), F.lit(float(reclaimable_usd)).alias("usd")
        )

    cases = (
        F.when(F.col("condition_flag") == flag, to_remediation(action))
        for flag, action in playbook.items()
    )
    remediation = F.coalesce(*cases, to_remediation(DEFAULT_ACTION))
    return conditions.withColumns(
        {
            "recommended_action": remediation["text"],
            "est_reclaimable_usd_per_mo": remediation["usd"],
        }
    )


def build_idle_events(windows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build one event per idle window, with a summary that a person or an LLM can act on."""
    window_start_utc = format_utc(F.unix_millis("window_start"))
    return windows.where(is_idle(policy)).select(
        *WINDOW_KEY,
        "avg_gpu_util",
        F.lit(IDLE_WINDOW).alias("event_type"),
        F.format_string(
            IDLE_SUMMARY, "deployment_id", "avg_gpu_util", window_start_utc
        ).alias("summary"),
    )
