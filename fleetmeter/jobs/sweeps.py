"""Build and publish efficiency frontiers and reports from sweep captures."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.config import DEFAULT_PROTOCOL, SweepProtocol
from fleetmeter.functions.numeric import round_to_bigint, round_half_even
from fleetmeter.operators import frontier
from fleetmeter.operators.phases import (
    SAMPLE_INPUT_COLUMNS,
    measure_phases,
    summarize_runs,
)
from fleetmeter.operators.waste import reclaim_scenarios
from fleetmeter.runtime import truncate_lineage, run_together
from fleetmeter.sources.folders import subfolder
from fleetmeter.sources.sweeps import read_captures, read_frontiers, write_frontiers

# Number of decimal places to display for each metric.
DISPLAY_DECIMALS = {
    "util_pct": 0,
    "j_per_1k": 0,
    "delta_pct": 0,
    "span_s": 0,
    "useful_tps": 1,
    "gen_tps": 1,
    "goodput_tps": 1,
    "offset_pct": 1,
    "mbu_pct": 1,
    "span": 1,
    "mfu_pct": 2,
    "usd_per_1m_tokens": 2,
    "usd_per_gpu_mo": 2,
    "usd_per_100_gpus_mo": 2,
    "j_per_token": 3,
    "ttft_p95_s": 3,
}


def round_for_display(df: DataFrame) -> DataFrame:
    """Round the double columns listed in ``DISPLAY_DECIMALS``. Those with zero decimal places become integers."""
    rounded = {
        name: round_half_even(name, decimals) if decimals else round_to_bigint(name)
        for name, decimals in DISPLAY_DECIMALS.items()
        if (name, "double") in df.dtypes
    }
    return df.withColumns(rounded)


@dataclass(frozen=True)
class Report:
    """Named sections of unrounded metrics. The ``phases`` section has one row per run and concurrency level."""

    sections: Mapping[str, DataFrame]

    def publish(self, output_path: str) -> DataFrame:
        """Write each section as CSV with a header, rounded for display, and return the unrounded ``phases``."""

        def write_section(name: str) -> None:
            rounded = round_for_display(self.sections[name])
            ordered = rounded.sortWithinPartitions(*rounded.columns)
            ordered.write.csv(
                subfolder(output_path, "report", name), mode="overwrite", header=True
            )

        phases = self.sections["phases"]
        run_together(
            phases.sparkSession,
            [partial(write_section, name) for name in self.sections],
        )
        return phases


def load_captures(spark: SparkSession, captures_path: str) -> DataFrame:
    """Load the capture columns needed for analysis, materializing them so the costly JSON parsing runs once."""
    return truncate_lineage(
        read_captures(spark, captures_path).select(*SAMPLE_INPUT_COLUMNS)
    )


def recompute_frontiers(
    spark: SparkSession,
    captures_path: str,
    results_path: str,
    protocol: SweepProtocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Recompute the frontier of every captured run, write each run's CSV, and return the written rows."""
    phases = measure_phases(load_captures(spark, captures_path), protocol)
    write_frontiers(frontier.compute_efficiency_frontier(phases), results_path)
    return read_frontiers(spark, results_path)


def build_cost_report(
    samples: DataFrame,
    runs: DataFrame,
    devices: DataFrame,
    protocol: SweepProtocol = DEFAULT_PROTOCOL,
) -> Report:
    """Report energy and rental cost per phase, size and batching span per run, and savings from reclaiming waste."""
    costs = truncate_lineage(
        frontier.compute_phase_costs(measure_phases(samples, protocol), runs, devices)
    )
    run_summaries = summarize_runs(samples, runs, protocol)
    return Report(
        {
            "phases": costs,
            "runs": run_summaries.join(
                frontier.compute_batching_span(costs), "run_id", "full"
            ),
            "reclaim_scenarios": reclaim_scenarios(devices),
        }
    )


def build_serving_report(
    samples: DataFrame,
    runs: DataFrame,
    models: DataFrame,
    devices: DataFrame,
    protocol: SweepProtocol = DEFAULT_PROTOCOL,
) -> Report:
    """Report standard serving metrics per phase, and compute and bandwidth utilization ranges per run."""
    metrics = truncate_lineage(
        frontier.compute_serving_metrics(
            measure_phases(samples, protocol), runs, models, devices
        )
    )
    return Report(
        {
            "phases": metrics,
            "utilization_ranges": frontier.compute_utilization_ranges(metrics),
        }
    )


def build_comparison_report(results_path: str, runs: DataFrame) -> Report:
    """Compare each published frontier in ``results_path`` with that of its baseline run."""
    published = truncate_lineage(read_frontiers(runs.sparkSession, results_path))
    return Report({"phases": frontier.compare_frontiers(published, runs)})
