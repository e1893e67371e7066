"""Queries over load sweeps."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.jobs import sweeps
from fleetmeter.operators import frontier, matrix, phases
from fleetmeter.operators.phases import PHASE_KEY
from fleetmeter.runtime import new_workspace_path
from fleetmeter.sources.files import load_table
from fleetmeter.sources.sweeps import write_captures, write_frontiers


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sweep_samples")


def _load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def _load_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return phases.measure_phases(_load_samples(spark, data_dir))


def _load_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return frontier.compute_efficiency_frontier(_load_phases(spark, data_dir))


def frontier_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's efficiency frontier from its gzip capture and read back the result CSV."""
    captures_path = new_workspace_path(spark, "captures")
    write_captures(_load_samples(spark, data_dir), captures_path)
    return sweeps.recompute_frontiers(
        spark, captures_path, new_workspace_path(spark, "frontiers")
    )


def sweep_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cost report and return each phase's utilisation, energy and rental cost per million tokens."""
    report = sweeps.build_cost_report(
        *_load_tables(spark, data_dir, "sweep_samples", "sweep_runs", "device_specs")
    )
    return report.publish(new_workspace_path(spark, "cost-report"))


def serving_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the serving report and return each phase's compute and bandwidth utilisation, latency and goodput."""
    tables = _load_tables(
        spark, data_dir, "sweep_samples", "sweep_runs", "model_specs", "device_specs"
    )
    return sweeps.build_serving_report(*tables).publish(
        new_workspace_path(spark, "serving-report")
    )


def frontier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frontiers and compare each run with its baseline at each concurrency level."""
    frontiers_path = new_workspace_path(spark, "frontiers")
    write_frontiers(_load_frontier(spark, data_dir), frontiers_path)
    report = sweeps.build_comparison_report(
        frontiers_path, load_table(spark, data_dir, "sweep_runs")
    )
    return report.publish(new_workspace_path(spark, "comparison"))


def sweep_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's power and utilisation time series, indexed by elapsed minutes."""
    return phases.build_run_timeline(_load_samples(spark, data_dir))


def sweep_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise capture coverage and missing concurrency levels for each registered run."""
    return phases.summarize_runs(
        *_load_tables(spark, data_dir, "sweep_samples", "sweep_runs")
    )


def sweep_phase_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples to concurrency phases and flag those retained after trimming ramp-up and ramp-down."""
    labelled_df = phases.label_samples(_load_samples(spark, data_dir)).to_frame()
    return labelled_df.select("run_id", "line_no", "concurrency", "kept")


def sweep_counter_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the samples in each phase where the low-resolution energy counter changed."""
    return phases.find_counter_steps(_load_samples(spark, data_dir))


def sweep_phase_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phase's duration, token rates, mean power and energy per token at full precision."""
    metric_columns = (
        "samples",
        "seconds",
        "gen_tps",
        "useful_tps",
        "power_w",
        "j_per_1k",
        "j_per_1k_gen_only",
    )
    return _load_phases(spark, data_dir).select(*PHASE_KEY, *metric_columns)


def sweep_batching_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of energy per token at each run's lowest concurrency to that at its highest."""
    return frontier.compute_batching_span(_load_frontier(spark, data_dir))


def sweep_utilization_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's range of compute (MFU) and memory bandwidth (MBU) utilisation."""
    lookup_tables = _load_tables(
        spark, data_dir, "sweep_runs", "model_specs", "device_specs"
    )
    return frontier.compute_utilization_ranges(
        frontier.compute_serving_metrics(_load_phases(spark, data_dir), *lookup_tables)
    )


def sweep_method_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the percentage offset of the energy counter method from the mean-power method per run."""
    return frontier.compute_method_offsets(_load_frontier(spark, data_dir))


def frontier_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's frontier points, numbered in plot order and labelled with model and GPU type."""
    return frontier.build_frontier_curve(
        _load_frontier(spark, data_dir), load_table(spark, data_dir, "sweep_runs")
    )


def frontier_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frontier points with flags for physically implausible values."""
    return frontier.check_frontier_sanity(
        _load_phases(spark, data_dir),
        *_load_tables(spark, data_dir, "sweep_runs", "device_specs")
    )


def sweep_prefill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phase's share of prefill tokens and how including them affects energy per token."""
    return frontier.compute_prefill_effect(_load_phases(spark, data_dir))


def sweep_idle_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GPU power draw at idle and under load for each run."""
    return phases.compute_idle_baseline(_load_samples(spark, data_dir))


def sweep_window_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the streaming job's windowed energy per token with the offline value for each phase."""
    return frontier.reconcile_methods(
        _load_samples(spark, data_dir), _load_phases(spark, data_dir)
    )


def fleet_matrix_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all sweeps into one frontier per model and GPU type, flagging Pareto-optimal settings."""
    return matrix.build_fleet_matrix(
        _load_phases(spark, data_dir), load_table(spark, data_dir, "sweep_runs")
    )


def sweep_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each phase's energy per generated token with the mean of other runs with the same configuration."""
    return matrix.compute_reproducibility(
        _load_phases(spark, data_dir), load_table(spark, data_dir, "sweep_runs")
    )


def sweep_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of throughput on concurrency and report the power range per model and GPU type."""
    return matrix.fit_throughput_scaling(
        _load_phases(spark, data_dir), load_table(spark, data_dir, "sweep_runs")
    )


def rightsizing_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's GPU type and concurrency with the lowest cost per token within the latency target."""
    return matrix.select_cheapest_setting(
        _load_phases(spark, data_dir),
        *_load_tables(spark, data_dir, "sweep_runs", "device_specs")
    )
