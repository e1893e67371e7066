"""Data quality audits for the telemetry log: late records, reporting gaps and out-of-range readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.functions.clock import floor_ms, period_index
from fleetmeter.functions.numeric import finite_or_null, is_finite
from fleetmeter.operators.counters import get_gpu_polls
from fleetmeter.operators.series import OrderedSeries, max_fold
from fleetmeter.schema import GPU_KEY, READING_FIELDS

# Upper bounds that apply regardless of GPU type.
_UPPER_LIMITS = {
    "gpu_util_pct": 100.0,
    "sm_active_ratio": 1.0,
    "tensor_active_ratio": 1.0,
    "dram_active_ratio": 1.0,
    "kv_cache_usage_perc": 1.0,
}


def late_records(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Summarise out-of-order arrivals per deployment, including how many rows would be dropped as late.

    A row's high-water mark (``mark``) is the latest poll time among its deployment's strictly earlier arrivals.
    """
    # Break arrival-time ties by poll time, so rows that arrive together cannot make each other late.
    sort_cols = ["appended_at", "ts", "record_id"]
    arrivals = OrderedSeries.of(
        log.select("deployment_id", *sort_cols), ["deployment_id"], sort_cols
    )
    lag_ms = F.col("mark") - F.col("ts")
    window_close_ms = (
        floor_ms("ts", policy.window_ms) + policy.window_ms + policy.lateness_ms
    )
    delay_ms = F.unix_millis("appended_at") - F.col("ts")
    return (
        arrivals.with_earlier(mark=max_fold("ts"))
        .to_frame()
        .groupBy("deployment_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(lag_ms > 0).alias("out_of_order"),
            F.count_if(lag_ms > policy.lateness_ms).alias("beyond_bound"),
            F.count_if(F.col("mark") >= window_close_ms).alias("lost"),
            F.greatest(F.max(lag_ms), F.lit(0)).alias("max_behind_ms"),
            F.min(delay_ms).alias("min_delay_ms"),
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )


def find_reporting_gaps(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return gaps longer than one window between consecutive polls of a GPU."""
    gap_ms = F.col("ts") - F.col("previous_ts")
    windows_apart = period_index("ts", policy.window_ms) - period_index(
        "previous_ts", policy.window_ms
    )
    return (
        get_gpu_polls(log)
        .to_frame()
        .where(gap_ms > policy.window_ms)
        .select(
            *GPU_KEY,
            F.col("previous_ts").alias("last_ts"),
            F.col("ts").alias("next_ts"),
            (gap_ms / 1000).alias("gap_s"),
            (windows_apart - 1).alias("empty_windows"),
        )
    )


def find_range_violations(
    log: DataFrame, devices: DataFrame, power_headroom: float = 1.25
) -> DataFrame:
    """Return one row per record and field whose reading is ``non_finite``, ``negative`` or ``too_high``.

    The power limit is the GPU type's TDP times ``power_headroom``. Types missing from ``devices`` have no power limit.
    """
    limits = {**_UPPER_LIMITS, "power_watts": power_headroom * F.col("tdp_w")}

    def check_range(field: str) -> Column:
        reading = F.col(field).cast("double")
        violation = F.when(~is_finite(reading), "non_finite").when(
            reading < 0, "negative"
        )
        return (
            violation.when(reading > limits[field], "too_high")
            if field in limits
            else violation
        )

    violations = {field: check_range(field) for field in READING_FIELDS}
    violation_structs = (
        F.struct(
            F.lit(field).alias("field_name"),
            violation.alias("problem"),
            F.col(field).cast("double").alias("reading"),
        )
        for field, violation in violations.items()
    )
    # Nearly all records are valid, so filter those out before exploding fields into rows.
    return (
        log.join(devices, "gpu_model", "left")
        .where(F.coalesce(*violations.values()).isNotNull())
        .select("record_id", "deployment_id", F.inline(F.array(*violation_structs)))
        .where(F.col("problem").isNotNull())
        .select(
            "record_id",
            "field_name",
            "deployment_id",
            "problem",
            finite_or_null("reading").alias("reading"),
        )
    )
