"""Efficiency frontiers for benchmark sweeps, and the per-run analyses derived from them.

``phases`` is the unrounded output of ``operators.phases.measure_phases``, and ``frontier`` is the published output
of ``compute_efficiency_frontier``. Both have one row per run and concurrency level, so each run has only a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.functions import serving
from fleetmeter.functions.clock import floor_ms
from fleetmeter.functions.numeric import (
    round_to_bigint,
    percent_change,
    round_half_even,
)
from fleetmeter.operators.phases import PHASE_KEY
from fleetmeter.operators.selection import attach_specs
from fleetmeter.operators.windows import filter_measurable


def with_setup(df: DataFrame, runs: DataFrame, how: str = "left") -> DataFrame:
    """Add ``model_id`` and ``gpu_model`` by joining to ``runs`` on ``run_id``."""
    return df.join(runs.select("run_id", "model_id", "gpu_model"), "run_id", how)


def compute_efficiency_frontier(
    phases: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the published frontier, rounding power and throughput to one decimal and energy to whole joules."""
    energy_cols = ("j_per_1k", "j_per_1k_gen_only", "j_per_1k_counter")
    return phases.select(
        *PHASE_KEY,
        round_half_even("power_w", 1).alias("power_w"),
        round_half_even("useful_tps", 1).alias("useful_tok_s"),
        round_half_even("gen_tps", 1).alias("gen_tok_s"),
        *(round_to_bigint(name).alias(name) for name in energy_cols),
        *keep,
    )


def _method_offset() -> Column:
    return percent_change("j_per_1k_counter", "j_per_1k")


def compute_phase_costs(
    phases: DataFrame, runs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute each phase's utilisation, power- and counter-based energy, and cost per million useful tokens."""
    frontier = with_setup(compute_efficiency_frontier(phases, keep=["util_pct"]), runs)
    return frontier.join(devices, "gpu_model", "left").select(
        *PHASE_KEY,
        "util_pct",
        "useful_tok_s",
        "j_per_1k",
        "j_per_1k_counter",
        _method_offset().alias("offset_pct"),
        serving.usd_per_1m_tokens("useful_tok_s").alias("usd_per_1m_tokens"),
    )


def compute_serving_metrics(
    phases: DataFrame, runs: DataFrame, models: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute each phase's energy per token, FLOPs and bandwidth utilisation, time to first token and goodput."""
    return attach_specs(with_setup(phases, runs), models, devices).select(
        *PHASE_KEY,
        "useful_tps",
        "gen_tps",
        "j_per_1k",
        F.try_divide("power_w", "useful_tps").alias("j_per_token"),
        serving.mfu_pct("useful_tps").alias("mfu_pct"),
        serving.mbu_pct("gen_tps", "concurrency").alias("mbu_pct"),
        "ttft_p95_s",
        (F.col("useful_tps") * F.col("goal_share")).alias("goodput_tps"),
    )


def compute_utilization_ranges(metrics: DataFrame) -> DataFrame:
    """Return each run's MFU and MBU ranges from ``compute_serving_metrics``. The higher one indicates the bottleneck."""
    return metrics.groupBy("run_id").agg(
        F.count("*").alias("phases"),
        F.min("mfu_pct").alias("min_mfu_pct"),
        F.max("mfu_pct").alias("max_mfu_pct"),
        F.min("mbu_pct").alias("min_mbu_pct"),
        F.max("mbu_pct").alias("max_mbu_pct"),
    )


def compute_batching_span(frontier: DataFrame) -> DataFrame:
    """Compute the ratio of energy per token at each run's lowest concurrency to that at its highest."""
    endpoints = frontier.groupBy("run_id").agg(
        F.min("concurrency").alias("low_concurrency"),
        F.max("concurrency").alias("high_concurrency"),
        F.min_by("j_per_1k", "concurrency").alias("low_j_per_1k"),
        F.max_by("j_per_1k", "concurrency").alias("high_j_per_1k"),
    )
    return endpoints.withColumn("span", F.try_divide("low_j_per_1k", "high_j_per_1k"))


def compute_method_offsets(frontier: DataFrame) -> DataFrame:
    """Summarise each run's percentage offset of counter-based from power-based energy, over phases with both."""
    offset = _method_offset()
    return (
        frontier.where(offset.isNotNull())
        .groupBy("run_id")
        .agg(
            F.count("*").alias("phases"),
            F.min(offset).alias("min_offset_pct"),
            F.median(offset).alias("median_offset_pct"),
            F.max(offset).alias("max_offset_pct"),
        )
    )


def build_frontier_curve(frontier: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's non-null curve points, numbered by ascending useful throughput, with its model and GPU type."""
    point_no = F.row_number().over(
        Window.partitionBy("run_id").orderBy("useful_tok_s", "concurrency")
    )
    points = frontier.dropna(subset=["useful_tok_s", "j_per_1k"]).withColumn(
        "point_no", point_no
    )
    return with_setup(points, runs).select(
        *PHASE_KEY, "model_id", "gpu_model", "point_no", "useful_tok_s", "j_per_1k"
    )


def compare_frontiers(frontier: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run with its baseline run at the concurrency levels they share."""
    baseline = frontier.select(
        F.col("run_id").alias("baseline_run_id"),
        "concurrency",
        F.col("useful_tok_s").alias("base_useful_tok_s"),
        F.col("j_per_1k").alias("base_j_per_1k"),
    )
    with_baseline_id = frontier.join(runs.select("run_id", "baseline_run_id"), "run_id")
    return with_baseline_id.join(baseline, ["baseline_run_id", "concurrency"]).select(
        "run_id",
        "baseline_run_id",
        "concurrency",
        "base_useful_tok_s",
        "base_j_per_1k",
        "useful_tok_s",
        "j_per_1k",
        percent_change("j_per_1k", "base_j_per_1k").alias("delta_pct"),
    )


def check_frontier_sanity(
    phases: DataFrame, runs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Flag phases that exceed TDP, have no useful throughput, or use more energy per token than the previous level."""
    has_throughput = F.coalesce(F.col("useful_tps") > 0, F.lit(False))
    energy = F.when(has_throughput, F.col("j_per_1k"))
    energy_increased = energy > F.lag(energy).over(
        Window.partitionBy("run_id").orderBy("concurrency")
    )
    flagged_phases = phases.withColumn(
        "energy_rises", F.coalesce(energy_increased, F.lit(False))
    )
    return (
        with_setup(flagged_phases, runs)
        .join(devices, "gpu_model", "left")
        .select(
            *PHASE_KEY,
            "power_w",
            "j_per_1k",
            (F.col("power_w") > F.col("tdp_w")).alias("over_envelope"),
            (~has_throughput).alias("no_useful_work"),
            "energy_rises",
        )
    )


def filter_productive_phases(phases: DataFrame) -> DataFrame:
    """Keep phases where both token rates are positive, to exclude stalled or reset counters."""
    return phases.where((F.col("useful_tps") > 0) & (F.col("gen_tps") > 0))


def compute_prefill_effect(phases: DataFrame) -> DataFrame:
    """Compute each productive phase's share of prompt tokens and how much including them lowers energy per token."""
    prompt_tokens = F.col("prompt_tokens")
    return filter_productive_phases(phases).select(
        *PHASE_KEY,
        F.try_divide(100.0 * prompt_tokens, prompt_tokens + F.col("gen_tokens")).alias(
            "prompt_share_pct"
        ),
        "j_per_1k",
        "j_per_1k_gen_only",
        (F.col("j_per_1k_gen_only") - F.col("j_per_1k")).alias("saved_j_per_1k"),
    )


def reconcile_methods(
    samples: DataFrame, phases: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each phase's energy per generated token with the median across the windows it fully contains."""
    energy, tokens = (
        F.max(name) - F.min(name) for name in ("energy_mj", "generation_tokens_total")
    )
    windows = (
        filter_measurable(samples)
        .groupBy(
            F.col("run_id").alias("window_run_id"),
            floor_ms("ts", policy.window_ms).alias("start_ms"),
        )
        .agg(F.try_divide(energy, tokens).alias("figure"))
    )
    # The range join stays small: each run has a few phases and one row per window, regardless of sample count.
    within_phase = F.col("start_ms").between(
        F.col("first_ts"), F.col("last_ts") - policy.window_ms
    )
    comparison = (
        phases.join(
            windows, (F.col("run_id") == F.col("window_run_id")) & within_phase, "left"
        )
        .groupBy(*PHASE_KEY)
        .agg(
            F.count("figure").alias("windows"),
            F.max("j_per_1k_gen_only").alias("offline_j_per_1k"),
            F.median("figure").alias("windowed_j_per_1k"),
        )
    )
    return comparison.withColumn(
        "gap_pct", percent_change("windowed_j_per_1k", "offline_j_per_1k")
    )
