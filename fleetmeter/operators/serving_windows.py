"""Compute utilisation (MFU), bandwidth utilisation (MBU) and goodput per GPU and window, from partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import serving
from fleetmeter.functions.numeric import ColumnOrName, positive_or_null
from fleetmeter.operators.selection import attach_specs
from fleetmeter.schema import UNKNOWN_GPU

_GPU_SETUP_KEY = ("gpu_uuid", "model_id", "gpu_model")
_MONOTONIC_COLUMNS = ("ts", "prompt_tokens_total", "generation_tokens_total")
_MERGE_FUNCTIONS = {
    **dict.fromkeys(("polls", "running", "latencies", "within_goal"), F.sum),
    **{f"{name}_low": F.min for name in _MONOTONIC_COLUMNS},
    **{f"{name}_high": F.max for name in _MONOTONIC_COLUMNS},
}

INPUT_COLUMNS = (
    "deployment_id",
    *_GPU_SETUP_KEY,
    *_MONOTONIC_COLUMNS,
    "num_requests_running",
    "ttft_seconds",
)
_KEY_SCHEMA = "deployment_id string, gpu_uuid string, model_id string, gpu_model string, window_start timestamp"
SUMMARY_SCHEMA = ", ".join(
    [_KEY_SCHEMA, *(f"{name} bigint" for name in _MERGE_FUNCTIONS)]
)
METRICS_SCHEMA = f"{_KEY_SCHEMA}, useful_tps double, mfu_pct double, mbu_pct double, goodput_tps double"


def has_both_exporters() -> Column:
    """Match rows where both exporters responded. A token counter of 0 means the serving exporter did not."""
    return (F.col("gpu_uuid") != UNKNOWN_GPU) & (F.col("generation_tokens_total") != 0)


def summarise(
    df: DataFrame,
    *group_cols: ColumnOrName,
    ttft_goal_s: float,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate poll and latency counts and min/max timestamps and token counters per group, GPU and setup."""
    latency = positive_or_null("ttft_seconds")
    return df.groupBy(*group_cols, *_GPU_SETUP_KEY).agg(
        F.count("num_requests_running").alias("polls"),
        F.sum("num_requests_running").alias("running"),
        F.count(latency).alias("latencies"),
        F.count_if(latency <= ttft_goal_s).alias("within_goal"),
        *(F.min(name).alias(f"{name}_low") for name in _MONOTONIC_COLUMNS),
        *(F.max(name).alias(f"{name}_high") for name in _MONOTONIC_COLUMNS),
        *also,
    )


def merge(summaries: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Merge partial summaries computed from disjoint rows into one per group, GPU and setup."""
    return summaries.groupBy(*group_cols, *_GPU_SETUP_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in _MERGE_FUNCTIONS.items())
    )


def metrics(summaries: DataFrame, models: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute serving metrics for each merged summary with a positive duration. Missing specs yield nulls."""
    duration_ms, prompt_tokens, gen_tokens = (
        F.col(f"{name}_high") - F.col(f"{name}_low") for name in _MONOTONIC_COLUMNS
    )
    gen_tps = gen_tokens / (duration_ms / 1000)
    useful_tps = prompt_tokens / (duration_ms / 1000) + gen_tps
    return attach_specs(summaries.where(duration_ms > 0), models, devices).select(
        "deployment_id",
        *_GPU_SETUP_KEY,
        "window_start",
        useful_tps.alias("useful_tps"),
        serving.mfu_pct(useful_tps).alias("mfu_pct"),
        serving.mbu_pct(gen_tps, F.try_divide("running", "polls")).alias("mbu_pct"),
        (useful_tps * F.try_divide("within_goal", "latencies")).alias("goodput_tps"),
    )
