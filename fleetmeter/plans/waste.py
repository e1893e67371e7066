"""Queries about idle and under-batched time, and the money in it."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators import waste
from fleetmeter.operators.windows import (
    compute_efficiency_windows,
    compute_utilization_windows,
)
from fleetmeter.runtime import new_workspace_path
from fleetmeter.sources.files import load_log, load_table, table_source
from fleetmeter.streaming.monitors import WasteFractionJob


def waste_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deployments with high utilisation but low useful throughput and recommend a remediation."""
    return waste.find_wasteful_deployments(
        compute_efficiency_windows(load_log(spark, data_dir))
    )


def waste_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each deployment's time that is idle or under-batched, and its worth per GPU and month."""
    return waste.waste_fraction(compute_efficiency_windows(load_log(spark, data_dir)))


def stream_waste_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployment's running waste fraction from the stream, updated as each window closes."""
    source = table_source(data_dir, "gpu_telemetry")
    return (
        WasteFractionJob(spark, source, new_workspace_path(spark, "waste-fraction"))
        .drain()
        .fractions()
    )


def idle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each deployment's idle episodes and flag those still ongoing."""
    return waste.find_idle_episodes(
        compute_utilization_windows(load_log(spark, data_dir))
    )


def prefill_guard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-utilisation windows that a generation-only rule would flag, and how many each guard exempts."""
    return waste.audit_prefill_guard(
        compute_efficiency_windows(load_log(spark, data_dir))
    )


def reclaim_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top five deployments by wasted spend."""
    wasted_spend_df = waste.compute_wasted_spend(
        load_log(spark, data_dir), load_table(spark, data_dir, "device_specs")
    )
    return waste.rank_by_wasted_spend(
        wasted_spend_df, load_table(spark, data_dir, "watchlist")
    )


def reclaim_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly savings by GPU type and assumed waste fraction: per GPU, per 100 GPUs and fleet-wide."""
    scenarios_df = waste.reclaim_scenarios(load_table(spark, data_dir, "device_specs"))
    return waste.scale_to_fleet(scenarios_df, load_log(spark, data_dir))
