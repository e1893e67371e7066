"""Tumbling window aggregations over telemetry: mean load, counter deltas and energy per token.

Counters are tracked per GPU, so windows are aggregated in two stages. ``compute_gpu_partials`` produces one
partial aggregate per GPU and window, and ``roll_up`` aggregates across a deployment's GPUs. Both stages use
map-side aggregation and include the window in their grouping key, so a deployment of any size is distributed
across the cluster. Batch, streaming and incremental loads share these two functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.functions.clock import period_start
from fleetmeter.functions.numeric import ColumnOrName, is_finite

DEPLOYMENT_KEY = ("deployment_id",)
WINDOW_KEY = ("deployment_id", "window_start")

_COUNTERS = {
    "gen": "generation_tokens_total",
    "prompt": "prompt_tokens_total",
    "energy": "energy_mj",
}
_SUM_COLUMNS = ("samples", "util_sum", "running_sum")

# Input columns required by the window aggregations.
WINDOW_INPUT_COLUMNS = (
    "deployment_id",
    "gpu_uuid",
    "ts",
    "gpu_util_pct",
    "num_requests_running",
    *_COUNTERS.values(),
)
# Window metrics consumed by rules and models.
WINDOW_METRICS = (
    "avg_gpu_util",
    "gen_tokens_win",
    "prompt_tokens_win",
    "joules_per_1k_tokens",
)

WINDOW_SCHEMA = (
    "deployment_id string, window_start timestamp, samples bigint, avg_gpu_util double, "
    "gen_tokens_win bigint, prompt_tokens_win bigint, joules_per_1k_tokens double"
)
PARTIAL_SCHEMA = (
    "deployment_id string, window_start timestamp, gpu_uuid string, "
    "samples bigint, util_sum double, running_sum bigint, gen_low bigint, prompt_low bigint, "
    "energy_low bigint, gen_high bigint, prompt_high bigint, energy_high bigint"
)


def is_measurable() -> Column:
    """Match rows with a finite utilisation. Only these are included in window aggregations."""
    return is_finite("gpu_util_pct")


def filter_measurable(telemetry: DataFrame) -> DataFrame:
    """Filter telemetry to the rows eligible for window aggregation."""
    return telemetry.where(is_measurable())


def window_start(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the start of the tumbling window containing a row's ``ts``."""
    return period_start("ts", policy.window_ms).alias("window_start")


def compute_gpu_partials(
    df: DataFrame, *group_cols: ColumnOrName, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute partial aggregates per group and GPU: sample count, gauge sums and each counter's min and max."""
    return df.groupBy(*group_cols, "gpu_uuid").agg(
        F.count("gpu_util_pct").alias("samples"),
        F.sum("gpu_util_pct").alias("util_sum"),
        F.sum("num_requests_running").alias("running_sum"),
        *(F.min(field).alias(f"{name}_low") for name, field in _COUNTERS.items()),
        *(F.max(field).alias(f"{name}_high") for name, field in _COUNTERS.items()),
        *also,
    )


def merge_partials(
    partials: DataFrame, *group_cols: ColumnOrName, also: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial aggregates computed from disjoint rows into one per group and GPU."""
    return partials.groupBy(*group_cols, "gpu_uuid").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        *(F.min(f"{name}_low").alias(f"{name}_low") for name in _COUNTERS),
        *(F.max(f"{name}_high").alias(f"{name}_high") for name in _COUNTERS),
        *also,
    )


def roll_up(
    partials: DataFrame, *group_cols: ColumnOrName, also: Sequence[Column] = ()
) -> DataFrame:
    """Roll up one partial aggregate per GPU into group-level metrics, plus any extra aggregates in ``also``.

    A counter's delta is its max minus its min per GPU, summed across GPUs. Counter resets and zero readings are
    not corrected; see ``operators.counters`` for that. Millijoules per token equal joules per thousand
    tokens, and the metric is null when no tokens were generated.
    """
    deltas = {
        name: F.sum(F.col(f"{name}_high") - F.col(f"{name}_low")) for name in _COUNTERS
    }
    return partials.groupBy(*group_cols).agg(
        F.sum("samples").alias("samples"),
        F.count("*").alias("gpus"),
        F.try_divide(F.sum("util_sum"), F.sum("samples")).alias("avg_gpu_util"),
        F.try_divide(F.sum("running_sum"), F.sum("samples")).alias("avg_running"),
        deltas["gen"].alias("gen_tokens_win"),
        deltas["prompt"].alias("prompt_tokens_win"),
        (deltas["energy"] / 1000).alias("energy_joules_win"),
        F.try_divide(deltas["energy"], deltas["gen"]).alias("joules_per_1k_tokens"),
        *also,
    )


def compute_efficiency_windows(
    telemetry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: Sequence[str] = DEPLOYMENT_KEY,
) -> DataFrame:
    """Compute all ``roll_up`` metrics for each key and non-empty window."""
    group_cols = [key for key in keys if key != "gpu_uuid"]
    partials = compute_gpu_partials(
        filter_measurable(telemetry), *group_cols, window_start(policy)
    )
    return roll_up(partials, *keys, "window_start")


def compute_utilization_windows(
    telemetry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: Sequence[str] = DEPLOYMENT_KEY,
) -> DataFrame:
    """Compute only ``avg_gpu_util`` per key and window. No counters are used, so the per-GPU stage is skipped."""
    grouped = filter_measurable(telemetry).groupBy(*keys, window_start(policy))
    return grouped.agg(F.avg("gpu_util_pct").alias("avg_gpu_util"))
