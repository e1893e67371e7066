"""Check every query that has a SQL equivalent against that SQL, on both realistic and adversarial tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetmeter.operators.series import MIN_SLICED_ROWS_SETTING
from fleetmeter.plans import (
    fleet,
    fleet_sql,
    governance,
    governance_sql,
    models,
    models_sql,
    scrapes,
    scrapes_sql,
    sweeps,
    sweeps_sql,
    waste,
    waste_sql,
    windows,
    windows_sql,
)
from tests.support.builders import settings
from tests.support.compare import as_arrow, assert_same_rows, run_sql

EQUIVALENT_SQL = {
    governance.governance_stream: governance_sql.GOVERNANCE_OVERVIEW,
    governance.governance_backfill: governance_sql.HOURLY_GOVERNANCE_COUNTS,
    governance.governance_lakehouse: governance_sql.REPAIRED_OVERVIEW,
    governance.stream_anomaly_table: governance_sql.ANOMALIES,
    governance.stream_alerts_lake: governance_sql.ALERTS,
    governance.stream_forecast_table: governance_sql.FORECASTS,
    governance.stream_capacity_risk_lake: governance_sql.CAPACITY_RISK,
    governance.stream_waste_table: governance_sql.WASTE,
    governance.stream_remediation_table: governance_sql.REMEDIATION,
    governance.stream_raw_archive: governance_sql.ARCHIVED_RECORDS,
    governance.stream_idle_events: governance_sql.IDLE_EVENTS,
    windows.window_efficiency: windows_sql.WINDOW_EFFICIENCY,
    windows.stream_windows_watermarked: windows_sql.ON_TIME_WINDOWS,
    windows.window_incremental_merge: windows_sql.MERGED_WINDOWS,
    windows.stream_serving_metrics: windows_sql.LIVE_SERVING_METRICS,
    waste.waste_remediation: waste_sql.WASTE_REMEDIATION,
    waste.waste_fraction: waste_sql.WASTE_FRACTION,
    waste.stream_waste_fraction: waste_sql.RUNNING_WASTE_FRACTION,
    waste.idle_episodes: waste_sql.IDLE_EPISODES,
    waste.prefill_guard_audit: waste_sql.PREFILL_GUARD_AUDIT,
    waste.reclaim_ranking: waste_sql.RECLAIM_RANKING,
    waste.reclaim_scenarios: waste_sql.RECLAIM_SCENARIOS,
    fleet.window_reset_aware: fleet_sql.RESET_AWARE_WINDOWS,
    fleet.counter_resets: fleet_sql.COUNTER_RESETS,
    fleet.hourly_efficiency_trend: fleet_sql.HOURLY_EFFICIENCY_TREND,
    fleet.production_frontier: fleet_sql.PRODUCTION_FRONTIER,
    fleet.frontier_gap: fleet_sql.FRONTIER_GAP,
    fleet.fleet_cost_rollup: fleet_sql.FLEET_COST_ROLLUP,
    fleet.utilization_energy_bands: fleet_sql.ENERGY_BY_UTILIZATION,
    scrapes.bridge_scrapes_to_telemetry: scrapes_sql.TICK_RECORDS,
    scrapes.stream_bridge_ingest: scrapes_sql.TICK_RECORDS,
    scrapes.scrape_samples: scrapes_sql.SAMPLES,
    scrapes.scrape_labels: scrapes_sql.LABELS,
    scrapes.scrape_metric_totals: scrapes_sql.METRIC_TOTALS,
    scrapes.scrape_device_identity: scrapes_sql.DEVICE_IDENTITY,
    scrapes.scrape_tick_pairs: scrapes_sql.TICK_PAIRS,
    scrapes.scrape_missing_metrics: scrapes_sql.MISSING_METRICS,
    scrapes.scrape_per_gpu_readings: scrapes_sql.PER_GPU_READINGS,
    scrapes.scrape_latency_means: scrapes_sql.LATENCY_MEANS,
    scrapes.scrape_histogram_p95: scrapes_sql.HISTOGRAM_P95,
    sweeps.frontier_recompute: sweeps_sql.FRONTIER,
    sweeps.sweep_cost_report: sweeps_sql.PHASE_COSTS,
    sweeps.serving_metrics_report: sweeps_sql.SERVING_METRICS,
    sweeps.frontier_comparison: sweeps_sql.FRONTIER_COMPARISON,
    sweeps.sweep_timeline: sweeps_sql.TIMELINE,
    sweeps.sweep_run_summary: sweeps_sql.RUN_SUMMARY,
    sweeps.sweep_phase_assignment: sweeps_sql.PHASE_ASSIGNMENT,
    sweeps.sweep_counter_steps: sweeps_sql.COUNTER_STEPS,
    sweeps.sweep_phase_throughput: sweeps_sql.PHASE_THROUGHPUT,
    sweeps.sweep_batching_span: sweeps_sql.BATCHING_SPAN,
    sweeps.sweep_utilization_ranges: sweeps_sql.UTILIZATION_RANGES,
    sweeps.sweep_method_offset: sweeps_sql.METHOD_OFFSETS,
    sweeps.frontier_curve: sweeps_sql.FRONTIER_CURVE,
    sweeps.frontier_sanity: sweeps_sql.FRONTIER_SANITY,
    sweeps.sweep_prefill_effect: sweeps_sql.PREFILL_EFFECT,
    sweeps.sweep_idle_baseline: sweeps_sql.IDLE_BASELINE,
    sweeps.sweep_window_reconciliation: sweeps_sql.WINDOW_RECONCILIATION,
    sweeps.fleet_matrix_frontier: sweeps_sql.FLEET_MATRIX,
    sweeps.sweep_reproducibility: sweeps_sql.REPRODUCIBILITY,
    sweeps.sweep_scaling_fit: sweeps_sql.SCALING_FIT,
    sweeps.rightsizing_choice: sweeps_sql.RIGHTSIZING_CHOICE,
    models.seasonal_decompose: models_sql.SEASONAL_DECOMPOSITION,
    models.seasonal_ar_bands: models_sql.SEASONAL_BANDS,
    models.saturation_latency_incidents: models_sql.LATENCY_INCIDENTS,
    models.forecast_backtest: models_sql.FORECAST_BACKTEST,
    models.season_length_detection: models_sql.SEASON_LENGTHS,
}

# These queries return a subset of another listed query's output, or filter on a fixed time range.
REALISTIC_ONLY = {
    governance.stream_anomaly_table,
    governance.stream_alerts_lake,
    governance.stream_forecast_table,
    governance.stream_capacity_risk_lake,
    governance.stream_waste_table,
    governance.stream_remediation_table,
}


def run_queries_concurrently(request, spark, input_dir):
    """Run a test class's selected queries concurrently, since a single query on small tables leaves most cores idle."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: as_arrow(query_fn(spark, input_dir)), query
            )
            for query in queries
        }


def assert_matches_sql(actual, query, input_dir):
    expected = as_arrow(run_sql(input_dir, EQUIVALENT_SQL[query]))
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


class TestOnRealisticTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, data_dir):
        return run_queries_concurrently(request, spark, data_dir)

    @pytest.mark.parametrize("query", EQUIVALENT_SQL)
    def test_query_matches_sql(self, outcomes, data_dir, query):
        assert_matches_sql(outcomes[query].result(), query, data_dir)


class TestOnHostileTablesWithHotKeysSliced:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, hostile_dir):
        with settings(spark, {MIN_SLICED_ROWS_SETTING: "0"}):
            return run_queries_concurrently(request, spark, hostile_dir)

    @pytest.mark.parametrize(
        "query", [query for query in EQUIVALENT_SQL if query not in REALISTIC_ONLY]
    )
    def test_query_matches_sql(self, outcomes, hostile_dir, query):
        assert_matches_sql(outcomes[query].result(), query, hostile_dir)
