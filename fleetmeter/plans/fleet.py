"""Fleet-wide accounting of tokens, energy, rental cost and latency."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.jobs.learning import write_energy_summaries
from fleetmeter.models.energy import energy_by_utilization
from fleetmeter.operators import consolidation, counters, matrix, sketches
from fleetmeter.operators.phases import measure_phases
from fleetmeter.operators.windows import compute_efficiency_windows
from fleetmeter.runtime import new_workspace_path
from fleetmeter.sources.files import load_log, load_table


def window_reset_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tokens and energy per window, handling counter resets and increments across window boundaries."""
    return counters.compute_reset_aware_windows(load_log(spark, data_dir))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every reading at which a monotonic counter decreased."""
    return counters.find_counter_resets(load_log(spark, data_dir))


def hourly_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployment's hourly energy per useful token and its hour-over-hour change."""
    return counters.compute_hourly_efficiency_trend(load_log(spark, data_dir))


def production_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the efficiency frontier of live traffic by observed batch size."""
    return counters.compute_production_frontier(load_log(spark, data_dir))


def frontier_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each deployment's energy per token to the best sweep result for its model and GPU type."""
    live_energy = counters.compute_live_energy_per_token(load_log(spark, data_dir))
    phases = measure_phases(load_table(spark, data_dir, "sweep_samples"))
    return matrix.compute_frontier_gap(
        live_energy, phases, load_table(spark, data_dir, "sweep_runs")
    )


def fleet_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GPU hours, energy, rental cost and cost per million tokens by GPU type and model, with subtotals."""
    return counters.compute_fleet_cost_rollup(
        load_log(spark, data_dir), load_table(spark, data_dir, "device_specs")
    )


def utilization_energy_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of energy per token by GPU type and utilisation band."""
    return energy_by_utilization(load_log(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate time-to-first-token quantiles and exact SLO attainment per model and GPU type."""
    return sketches.estimate_latency_quantiles(load_log(spark, data_dir))


def energy_kpi_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative energy-per-token quantiles at each hour from persisted hourly histograms."""
    windows = compute_efficiency_windows(load_log(spark, data_dir))
    return sketches.estimate_running_energy_quantiles(
        write_energy_summaries(windows, new_workspace_path(spark, "energy"))
    )


def active_gpus_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of allocated and active GPUs per GPU type, hourly and overall."""
    return sketches.estimate_active_gpus(load_log(spark, data_dir))


def consolidation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly plan of the GPU workloads that could be consolidated onto a shared GPU."""
    return consolidation.build_consolidation_plan(load_log(spark, data_dir))
