"""Cross-run analyses that aggregate all sweeps of a model on a GPU type.

A setup is a model on a GPU type, and a setting is a setup at one concurrency level. Unregistered runs
have no setup and are excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_PROTOCOL, SweepProtocol
from fleetmeter.functions.numeric import percent_change
from fleetmeter.functions.serving import usd_per_1m_tokens
from fleetmeter.operators.frontier import filter_productive_phases, with_setup
from fleetmeter.operators.phases import PHASE_KEY
from fleetmeter.operators.quantiles import compute_exact_quantiles, median_of
from fleetmeter.schema import SETUP_KEY

SETTING_KEY = (*SETUP_KEY, "concurrency")


def _compute_setting_medians(
    phases: DataFrame, runs: DataFrame, *metrics: str
) -> DataFrame:
    """Return the run count (``runs``) and the median of each metric per setting."""
    quantiles = {metric: median_of(metric) for metric in metrics}
    # A run has at most one phase per setting, so the run count is an upper bound on group size.
    medians = compute_exact_quantiles(
        with_setup(phases, runs, "inner"), SETTING_KEY, quantiles, runs.count()
    )
    return medians.select(*SETTING_KEY, F.col("group_rows").alias("runs"), *metrics)


def build_fleet_matrix(phases: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute median throughput and energy per setting, and flag each model's Pareto-optimal settings."""
    settings = _compute_setting_medians(
        filter_productive_phases(phases), runs, "useful_tps", "j_per_1k"
    )
    # Among settings with equal or higher throughput, rank by lowest energy, then by highest throughput.
    rank_key = F.struct("j_per_1k", (-F.col("useful_tps")).alias("slowness"))
    throughput_window = Window.partitionBy("model_id").orderBy(F.desc("useful_tps"))
    return settings.withColumn(
        "is_pareto", F.min(rank_key).over(throughput_window) == rank_key
    )


def compute_reproducibility(phases: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each phase's energy per generated token with the mean of all other runs at the same setting.

    The leave-one-out mean subtracts the phase from the setting's total, which avoids a pairwise join of runs.
    """
    energy = F.col("j_per_1k_gen_only")
    productive_phases = with_setup(filter_productive_phases(phases), runs, "inner")
    totals = productive_phases.groupBy(*SETTING_KEY).agg(
        (F.count("*") - 1).alias("peers"), F.sum(energy).alias("total")
    )
    peer_mean = F.try_divide(F.col("total") - energy, "peers")
    return productive_phases.join(totals, list(SETTING_KEY)).select(
        *PHASE_KEY,
        energy,
        "peers",
        peer_mean.alias("peer_mean"),
        percent_change(energy, peer_mean).alias("deviation_pct"),
    )


def fit_throughput_scaling(phases: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a linear regression of useful throughput on concurrency for each setup measured at multiple levels."""
    regression_cols = F.col("useful_tps"), F.col("concurrency")
    throughput_varies, levels_vary = (
        F.min(column) < F.max(column) for column in regression_cols
    )
    fits = (
        with_setup(filter_productive_phases(phases), runs, "inner")
        .groupBy(*SETUP_KEY)
        .agg(
            levels_vary.alias("levels_vary"),
            F.count("*").alias("points"),
            F.regr_slope(*regression_cols).alias("slope"),
            F.regr_intercept(*regression_cols).alias("intercept"),
            F.when(throughput_varies, F.regr_r2(*regression_cols)).alias("r_squared"),
            F.min("power_w").alias("min_power_w"),
            F.max("power_w").alias("max_power_w"),
        )
    )
    return fits.where("levels_vary").drop("levels_vary")


def select_cheapest_setting(
    phases: DataFrame,
    runs: DataFrame,
    devices: DataFrame,
    protocol: SweepProtocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Select each model's lowest-cost setting per token, among those that are priced and meet the latency SLO."""
    valid_phases = phases.where(
        (F.col("useful_tps") > 0) & F.col("ttft_p95_s").isNotNull()
    )
    candidates = (
        _compute_setting_medians(valid_phases, runs, "useful_tps", "ttft_p95_s")
        .join(devices.where(F.col("hourly_usd").isNotNull()), "gpu_model")
        .where(F.col("ttft_p95_s") <= protocol.ttft_goal_s)
        .withColumn("usd_per_1m_tokens", usd_per_1m_tokens("useful_tps"))
    )
    setting = F.struct(
        "gpu_model", "concurrency", "useful_tps", "ttft_p95_s", "usd_per_1m_tokens"
    )
    cheapest_setting = F.min_by(
        setting, F.struct("usd_per_1m_tokens", "concurrency", "gpu_model")
    )
    cheapest_by_model = candidates.groupBy("model_id").agg(
        cheapest_setting.alias("choice"), F.count("*").alias("candidates")
    )
    return cheapest_by_model.select("model_id", "choice.*", "candidates")


def compute_frontier_gap(
    live_energy: DataFrame, phases: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compare each row of ``counters.compute_live_energy_per_token`` with the best sweep result for its setup."""
    medians = _compute_setting_medians(
        phases.where(F.col("gen_tps") > 0), runs, "j_per_1k_gen_only"
    )
    best_by_setup = medians.groupBy(*SETUP_KEY).agg(
        F.min_by("concurrency", F.struct("j_per_1k_gen_only", "concurrency")).alias(
            "best_concurrency"
        ),
        F.min("j_per_1k_gen_only").alias("best_j_per_1k"),
    )
    gap = F.try_divide("live_j_per_1k", "best_j_per_1k")
    joined = live_energy.join(best_by_setup, list(SETUP_KEY), "left")
    return joined.select(
        *live_energy.columns,
        "best_concurrency",
        "best_j_per_1k",
        gap.alias("gap_factor"),
    )
