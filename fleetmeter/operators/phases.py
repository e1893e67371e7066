"""Segment load sweeps into phases of steady concurrency and compute per-phase metrics.

A sweep runs one model on one GPU at increasing request concurrency. All runs are processed in one job
with one shuffle on ``run_id``; a capture too large for one task is sliced (see ``operators.series``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_PROTOCOL, SweepProtocol
from fleetmeter.functions.clock import MINUTE_MS
from fleetmeter.functions.numeric import finite_or_null, is_finite, positive_or_null
from fleetmeter.functions.serving import joules_per_1k, latency_slo_attainment
from fleetmeter.operators.quantiles import Quantile, compute_exact_quantiles
from fleetmeter.operators.series import OrderedSeries, max_fold, last_fold, min_fold

PHASE_KEY = ("run_id", "concurrency")

_CAPTURE_ORDER = ("ts", "line_no")
_COUNTERS = ("energy_mj", "prompt_tokens_total", "generation_tokens_total")
_METRIC_COLUMNS = (*_COUNTERS, "gpu_util_pct", "ttft_seconds")
_TTFT_P95 = Quantile("ttft_seconds", 0.95)

# Sample columns read by the sweep analyses.
SAMPLE_INPUT_COLUMNS = (
    "run_id",
    *_CAPTURE_ORDER,
    "num_requests_running",
    "power_watts",
    *_METRIC_COLUMNS,
)


def order_samples(samples: DataFrame, columns: Sequence[str]) -> OrderedSeries:
    """Select ``columns`` and order each run's samples by timestamp, breaking ties by line number."""
    return OrderedSeries.of(
        samples.select("run_id", *_CAPTURE_ORDER, *columns), ["run_id"], _CAPTURE_ORDER
    )


def assign_phases(
    samples: OrderedSeries, protocol: SweepProtocol = DEFAULT_PROTOCOL
) -> OrderedSeries:
    """Add ``concurrency``, the highest protocol level the request count has matched so far, and ``phase_start``.

    Rows before the first level are dropped. Concurrency never decreases, so idle rows after the sweep belong
    to its last phase. Request counts between levels never start a new phase.
    """
    running_requests = F.col("num_requests_running")
    # Negating ts ranks a level's earliest row highest, so the running maximum also gives the phase start time.
    phase_marker = F.when(
        running_requests.isin(*protocol.levels),
        F.struct(running_requests.alias("level"), (-F.col("ts")).alias("age")),
    )
    phase = F.greatest("reached", phase_marker)
    phased_samples = samples.with_earlier(reached=max_fold(phase_marker)).with_columns(
        concurrency=phase["level"], phase_start=-phase["age"]
    )
    return phased_samples.where(F.col("concurrency").isNotNull())


def trim_phases(
    phased_samples: OrderedSeries, protocol: SweepProtocol = DEFAULT_PROTOCOL
) -> OrderedSeries:
    """Flag rows outside the ramp periods at both ends of a phase as ``kept``, or all its rows if none qualify."""
    ts = F.col("ts")
    steady_start = F.col("phase_start") + protocol.trim_ms
    steady_end = F.col("phase_end") - protocol.trim_ms
    with_bounds = phased_samples.with_overall(
        ["concurrency"],
        phase_end=max_fold(ts),
        first_settled=min_fold(F.when(ts >= steady_start, ts)),
    )
    has_steady_state = F.col("first_settled") <= steady_end
    return with_bounds.with_columns(
        kept=F.when(has_steady_state, ts.between(steady_start, steady_end)).otherwise(
            True
        )
    )


def label_samples(
    samples: DataFrame,
    protocol: SweepProtocol = DEFAULT_PROTOCOL,
    columns: Sequence[str] = (),
) -> OrderedSeries:
    """Return samples that have finite power and a phase, with ``concurrency``, ``kept`` and any extra ``columns``."""
    ordered = order_samples(samples, ["num_requests_running", "power_watts", *columns])
    return trim_phases(
        assign_phases(ordered.where(is_finite("power_watts")), protocol), protocol
    )


def _get_steady_state_samples(
    samples: DataFrame, protocol: SweepProtocol, columns: Sequence[str]
) -> OrderedSeries:
    """Return the ``kept`` rows with their ``position`` in the phase and the previous kept row's counters."""
    lagged_counters = {
        f"previous_{name}": last_fold(name) for name in _COUNTERS if name in columns
    }
    steady_samples = label_samples(samples, protocol, columns).where(F.col("kept"))
    return steady_samples.with_row_number(
        "position", ["concurrency"], **lagged_counters
    )


def _energy_changed() -> Column:
    return F.col("energy_mj") != F.col("previous_energy_mj")


def find_counter_steps(
    samples: DataFrame, protocol: SweepProtocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return the steady-state rows where the energy counter changed, with the power implied by each step."""
    counter_changes = _get_steady_state_samples(samples, protocol, ["energy_mj"]).where(
        _energy_changed()
    )
    steps = counter_changes.with_row_number(
        "step_no", ["concurrency"], previous_step_ts=last_fold("ts")
    )
    step_mj = F.col("energy_mj") - F.col("previous_energy_mj")
    interval_s = (F.col("ts") - F.col("previous_step_ts")) / 1000
    return steps.to_frame().select(
        "run_id",
        "line_no",
        "concurrency",
        "step_no",
        step_mj.alias("step_mj"),
        interval_s.alias("interval_s"),
        F.try_divide(step_mj / 1000, interval_s).alias("implied_watts"),
    )


def _throughput_columns() -> list[Column]:
    """Build aggregates for token rates from a phase's first to last row, and energy per token by the power method."""
    prompt_tokens, gen_tokens = (
        F.max_by(counter, "position") - F.min_by(counter, "position")
        for counter in ("prompt_tokens_total", "generation_tokens_total")
    )
    duration_s = (F.max("ts") - F.min("ts")) / 1000
    avg_power = F.avg("power_watts")
    gen_tps = F.try_divide(gen_tokens, duration_s)
    useful_tps = F.try_divide(prompt_tokens + gen_tokens, duration_s)
    return [
        F.count("*").alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        duration_s.alias("seconds"),
        prompt_tokens.alias("prompt_tokens"),
        gen_tokens.alias("gen_tokens"),
        gen_tps.alias("gen_tps"),
        useful_tps.alias("useful_tps"),
        avg_power.alias("power_w"),
        joules_per_1k(avg_power, useful_tps).alias("j_per_1k"),
        joules_per_1k(avg_power, gen_tps).alias("j_per_1k_gen_only"),
    ]


def _counter_method_energy(protocol: SweepProtocol) -> Column:
    """Compute energy per useful token from counter deltas, from just before the first energy step to the last.

    The interval covers about one more update period of energy than of tokens, so the result is biased high.
    """
    step_position = F.when(_energy_changed(), F.col("position"))
    energy_delta, prompt_tokens, gen_tokens = (
        F.max_by(counter, step_position)
        - F.min_by(f"previous_{counter}", step_position)
        for counter in _COUNTERS
    )
    is_reliable = (F.count(step_position) >= protocol.min_counter_steps) & (
        energy_delta != 0
    )
    return F.when(is_reliable, F.try_divide(energy_delta, prompt_tokens + gen_tokens))


def measure_phases(
    samples: DataFrame, protocol: SweepProtocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute the unrounded base metrics for the sweep analyses, one row per run and concurrency level.

    Spark prunes the aggregates and input columns of metrics that the caller does not select. Recorded
    latencies are means, so ``ttft_p95_s`` is a quantile of means and not of individual requests.
    """
    steady_samples = _get_steady_state_samples(
        samples, protocol, _METRIC_COLUMNS
    ).with_columns(ttft_seconds=positive_or_null("ttft_seconds"))
    agg_exprs = [
        *_throughput_columns(),
        _counter_method_energy(protocol).alias("j_per_1k_counter"),
        F.avg(finite_or_null("gpu_util_pct")).alias("util_pct"),
        latency_slo_attainment(protocol.ttft_goal_s).alias("goal_share"),
    ]
    unsliced_metrics = steady_samples.whole.groupBy(*PHASE_KEY).agg(
        *agg_exprs, F.percentile(*_TTFT_P95).alias("ttft_p95_s")
    )
    if steady_samples.sliced is None:
        return unsliced_metrics
    latencies = compute_exact_quantiles(
        steady_samples.sliced, PHASE_KEY, {"ttft_p95_s": _TTFT_P95}
    )
    # Grouping tells Spark the join key is unique, so it can eliminate the join when latency is not selected.
    latencies = latencies.groupBy(*PHASE_KEY).agg(
        F.max("ttft_p95_s").alias("ttft_p95_s")
    )
    sliced_metrics = (
        steady_samples.sliced.groupBy(*PHASE_KEY)
        .agg(*agg_exprs)
        .join(latencies, list(PHASE_KEY), "left")
    )
    return unsliced_metrics.unionByName(sliced_metrics)


def build_run_timeline(samples: DataFrame) -> DataFrame:
    """Return each sample's row number in its run, minutes since the run started, power and utilisation."""
    numbered = order_samples(samples, ["power_watts", "gpu_util_pct"]).with_row_number(
        "sample_no"
    )
    elapsed_minutes = (F.col("ts") - F.col("run_start")) / MINUTE_MS
    return (
        numbered.with_overall(run_start=min_fold("ts"))
        .to_frame()
        .select(
            "run_id",
            "line_no",
            "sample_no",
            elapsed_minutes.alias("minutes"),
            "power_watts",
            "gpu_util_pct",
        )
    )


def summarize_runs(
    samples: DataFrame, runs: DataFrame, protocol: SweepProtocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return each registered run's record count, duration, phase count and the levels that have no phase."""

    def first_seen(level: int) -> Column:
        at_level = is_finite("power_watts") & (F.col("num_requests_running") == level)
        return F.min(F.when(at_level, F.struct(*_CAPTURE_ORDER)))

    run_stats = samples.groupBy("run_id").agg(
        F.count("*").alias("records"),
        ((F.max("ts") - F.min("ts")) / 1000).alias("span_s"),
        F.array(*map(first_seen, protocol.levels)).alias("first_seen"),
    )

    def is_missing(_level: Column, index: Column) -> Column:
        first_seen_at_or_above = F.slice("first_seen", index + 1, len(protocol.levels))
        return ~F.coalesce(
            F.get("first_seen", index) == F.array_min(first_seen_at_or_above),
            F.lit(False),
        )

    missing_levels = F.filter(F.lit(list(protocol.levels)), is_missing)
    return runs.join(run_stats, "run_id", "left").select(
        "run_id",
        F.coalesce("records", F.lit(0)).alias("records"),
        "span_s",
        (len(protocol.levels) - F.size(missing_levels)).cast("bigint").alias("phases"),
        F.array_join(missing_levels.cast("array<string>"), ",").alias("missing_levels"),
    )


def compute_idle_baseline(samples: DataFrame) -> DataFrame:
    """Compare mean power draw at idle and under load for each run that has idle samples.

    ``j_per_1k`` is always null, since energy per token is undefined without tokens.
    """
    running_requests = F.col("num_requests_running")
    power = F.col("power_watts")
    idle_power = F.avg(F.when(running_requests == 0, power))
    loaded_power = F.avg(F.when(running_requests > 0, power))
    return (
        samples.where(is_finite(power))
        .groupBy("run_id")
        .agg(
            F.count_if(running_requests == 0).alias("idle_samples"),
            idle_power.alias("idle_power_w"),
            loaded_power.alias("loaded_power_w"),
            F.try_divide(idle_power, loaded_power).alias("idle_power_ratio"),
            F.lit(None).cast("double").alias("j_per_1k"),
        )
        .where(F.col("idle_samples") > 0)
    )
