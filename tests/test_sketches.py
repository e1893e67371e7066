"""Tests that sketch estimates stay within their error bounds of the exact results."""

import math

import pytest

from fleetmeter.jobs.learning import write_energy_summaries
from fleetmeter.operators import sketches
from fleetmeter.plans import fleet, scrapes
from fleetmeter.plans.scrapes_sql import SAMPLES
from fleetmeter.plans.windows_sql import WINDOW_EFFICIENCY
from tests.support.builders import timestamp_at, table
from tests.support.compare import collect_rows, run_sql


def pair_by_key(estimated, exact, *keys):
    estimated, exact = (
        {tuple(row[key] for key in keys): row for row in collect_rows(df)}
        for df in (estimated, exact)
    )
    assert exact and estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def rank_bounds(values, quantile, rank_error):
    values, count = sorted(values), len(values)
    ranks = (
        math.floor((quantile - rank_error) * count),
        math.ceil((quantile + rank_error) * count) + 1,
    )
    return [values[min(max(rank, 1), count) - 1] for rank in ranks]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_latency_quantiles(spark, data_dir):
    sql = """
        SELECT model_id, gpu_model, list(ttft_seconds) AS latencies, avg((ttft_seconds <= 1)::INT) AS slo_share
        FROM gpu_telemetry WHERE isfinite(ttft_seconds) AND ttft_seconds > 0 GROUP BY ALL
    """
    estimates = fleet.latency_quantiles_approx(spark, data_dir)
    for estimate, exact in pair_by_key(
        estimates, run_sql(data_dir, sql), "model_id", "gpu_model"
    ):
        assert (estimate["samples"], estimate["slo_share"]) == pytest.approx(
            (len(exact["latencies"]), exact["slo_share"])
        )
        for percentile in (50, 95, 99):
            low, high = rank_bounds(exact["latencies"], percentile / 100, 0.005)
            assert low <= estimate[f"p{percentile}_s"] <= high


def test_energy_quantiles_are_cumulative(spark, data_dir):
    sql = f"""
        SELECT hour_start, flatten(list(figures) OVER (ORDER BY hour_start)) AS figures FROM (
            SELECT date_trunc('hour', window_start) AS hour_start, list(joules_per_1k_tokens) AS figures
            FROM ({WINDOW_EFFICIENCY}) WHERE joules_per_1k_tokens > 0 GROUP BY 1
        )
    """
    estimates = fleet.energy_kpi_quantiles_approx(spark, data_dir)
    for estimate, exact in pair_by_key(estimates, run_sql(data_dir, sql), "hour_start"):
        assert estimate["windows"] == len(exact["figures"])
        for percentile in (50, 95):
            low, high = rank_bounds(exact["figures"], percentile / 100, 0)
            assert low / 1.01 <= estimate[f"p{percentile}_j_per_1k"] <= high * 1.01


def test_energy_summaries_are_upserted_by_hour(spark, tmp_path):
    def write_summaries(*rows):
        windows = table(
            spark, rows, "window_start timestamp, joules_per_1k_tokens double"
        )
        return write_energy_summaries(windows, str(tmp_path))

    write_summaries(
        (timestamp_at(0), 10.0),
        (timestamp_at(15), None),
        (timestamp_at(30), 0.0),
        (timestamp_at(7_200), 1.0),
    )
    summaries = write_summaries(
        (timestamp_at(7_200), 1_000.0), (timestamp_at(7_215), 1_000.0)
    )
    quantiles = collect_rows(
        sketches.estimate_running_energy_quantiles(summaries).orderBy("hour_start")
    )
    assert [row["windows"] for row in quantiles] == [1, 3]
    assert [row["p50_j_per_1k"] for row in quantiles] == pytest.approx(
        [10, 1_000], rel=0.01
    )


def test_active_gpus(spark, data_dir):
    sql = """
        SELECT if(grouping(hour_start) = 1, 'all', 'hour') AS grain, gpu_model, hour_start, count(*) AS records,
            count(DISTINCT gpu_uuid) AS allocated_gpus,
            count(DISTINCT gpu_uuid) FILTER (num_requests_running > 0) AS working_gpus
        FROM (SELECT *, date_trunc('hour', epoch_ms(ts)) AS hour_start FROM gpu_telemetry)
        WHERE gpu_uuid <> 'GPU-unknown' GROUP BY gpu_model, ROLLUP (hour_start)
    """
    estimates = fleet.active_gpus_approx(spark, data_dir)
    for estimate, exact in pair_by_key(
        estimates, run_sql(data_dir, sql), "grain", "gpu_model", "hour_start"
    ):
        assert estimate == exact | {
            name: approx_count(exact[name])
            for name in ("allocated_gpus", "working_gpus")
        }


def test_active_gpus_at_high_cardinality(spark):
    telemetry = spark.range(300_000).selectExpr(
        "'Type A' AS gpu_model",
        "'GPU-' || (id % 100000) AS gpu_uuid",
        "id * 36 AS ts",
        "id % 4 AS num_requests_running",
    )
    overall = sketches.estimate_active_gpus(telemetry).where("grain = 'all'").first()
    assert (overall.allocated_gpus, overall.working_gpus) == approx_count(
        (100_000, 75_000)
    )


def test_scrape_cardinality(spark, data_dir):
    sql = f"""
        SELECT exporter, metric, count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
            count(DISTINCT node_id) AS nodes, count(DISTINCT (node_id, label_text)) AS series
        FROM ({SAMPLES}) JOIN metric_scrapes USING (scrape_id) GROUP BY 1, 2
    """
    estimates = scrapes.scrape_cardinality_approx(spark, data_dir)
    for estimate, exact in pair_by_key(
        estimates, run_sql(data_dir, sql), "exporter", "metric"
    ):
        assert estimate == exact | {
            name: approx_count(exact[name]) for name in ("nodes", "series")
        }
