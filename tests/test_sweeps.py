"""Tests for load sweep phases, frontiers and reports, using hand-computed expected values."""

import gzip
import json

import pytest

from fleetmeter.jobs import sweeps
from fleetmeter.operators import frontier, matrix, phases
from fleetmeter.sources.sweeps import write_captures
from tests.support.builders import record, table
from tests.support.compare import collect_rows


def make_sweep_samples(spark, *runs):
    rows = [
        {"run_id": run_id, "line_no": line_no} | row
        for run_id, run in enumerate(runs)
        for line_no, row in enumerate(run)
    ]
    return table(spark, rows, "sweep_samples")


def make_record_at_concurrency(second, concurrency=1, **fields):
    return record(second, num_requests_running=concurrency, **fields)


def make_two_level_sweep(watts=72.0):
    """Build one minute of records at 18 generated and 2 prompt tokens per second, then one at 25x those rates."""
    return [
        make_record_at_concurrency(
            n,
            concurrency,
            power_watts=watts,
            generation_tokens_total=18 * speedup * n,
            prompt_tokens_total=2 * speedup * n,
        )
        for concurrency, speedup, seconds in (
            (1, 1, range(60)),
            (32, 25, range(60, 120)),
        )
        for n in seconds
    ]


def read_csv_lines(directory):
    lines_per_file = [
        path.read_text().splitlines() for path in sorted(directory.glob("*.csv"))
    ]
    return [
        lines_per_file[0][0],
        *sorted(line for lines in lines_per_file for line in lines[1:]),
    ]


@pytest.fixture(scope="module")
def specs(spark):
    return {
        "runs": table(
            spark,
            [(0, None, "small", "Type A", None), (1, 0, "small", "Type A", None)],
            "sweep_runs",
        ),
        "models": table(spark, [("small", 8e9, 2.0)], "model_specs"),
        "devices": table(spark, [("Type A", 120e12, 300e9, 72.0, 0.9)], "device_specs"),
    }


def test_phases_are_monotonic_and_advance_only_on_configured_levels(spark):
    samples = make_sweep_samples(
        spark,
        [
            make_record_at_concurrency(n, level)
            for n, level in enumerate([0, 3, 1, 3, 2, 1, 8, 4, 0])
        ],
    )
    labelled = phases.label_samples(samples).to_frame().orderBy("line_no").collect()
    assert [row.concurrency for row in labelled] == [1, 1, 2, 2, 8, 8, 8]


def test_trimming_keeps_steady_state_or_falls_back_to_all_samples(spark):
    runs = [
        [make_record_at_concurrency(n) for n in seconds]
        for seconds in (range(61), range(21), range(31), (0, 14, 46, 60))
    ]
    phase_metrics = phases.measure_phases(make_sweep_samples(spark, *runs)).orderBy(
        "run_id"
    )
    assert phase_metrics.select("samples", "seconds", "gen_tps").collect() == [
        (31, 30, 0),
        (21, 20, 0),
        (1, 0, None),
        (4, 60, 0),
    ]


def test_counter_method_requires_four_counter_increments(spark):
    run = [
        make_record_at_concurrency(
            n, energy_mj=100 * (n // 2), generation_tokens_total=10 * n
        )
        for n in range(10)
    ]
    phase_metrics = phases.measure_phases(
        make_sweep_samples(spark, run, run[:8])
    ).orderBy("run_id")
    assert [row.j_per_1k_counter for row in phase_metrics.collect()] == [400 / 70, None]


def test_unknown_latencies_are_excluded_from_quantile_and_goodput(spark):
    run = [
        make_record_at_concurrency(n, ttft_seconds=latency)
        for n, latency in enumerate([0.0, 1.0, 2.0, 10.0])
    ]
    phase_metrics = phases.measure_phases(make_sweep_samples(spark, run)).first()
    assert (phase_metrics.ttft_p95_s, phase_metrics.goal_share) == pytest.approx(
        (9.2, 1 / 3)
    )


def test_recompute_frontiers_overwrites_only_affected_run_files(spark, tmp_path):
    first_dir, second_dir, results_dir = (
        tmp_path / name for name in ("first", "second", "results")
    )
    write_captures(
        make_sweep_samples(spark, make_two_level_sweep(), make_two_level_sweep()),
        str(first_dir),
    )
    sweeps.recompute_frontiers(spark, str(first_dir), str(results_dir))

    (second_dir / "run_id=1").mkdir(parents=True)
    raw_jsonl = "\n".join(map(json.dumps, reversed(make_two_level_sweep(watts=36.25))))
    (second_dir / "run_id=1" / "capture.jsonl.gz").write_bytes(
        gzip.compress(raw_jsonl.encode())
    )
    published = sweeps.recompute_frontiers(spark, str(second_dir), str(results_dir))

    assert published.select("run_id", "j_per_1k").sort(
        "run_id", "concurrency"
    ).collect() == [
        (0, 3_600),
        (0, 144),
        (1, 1_812),
        (1, 72),
    ]
    (csv_file,) = (results_dir / "run_id=1").glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "concurrency,power_w,useful_tok_s,gen_tok_s,j_per_1k,j_per_1k_gen_only,j_per_1k_counter",
        "1,36.2,20.0,18.0,1812,2014,",
        "32,36.2,500.0,450.0,72,81,",
    ]


def test_cost_report_writes_rounded_values_and_returns_exact_values(
    spark, specs, tmp_path
):
    report = sweeps.build_cost_report(
        make_sweep_samples(spark, make_two_level_sweep(70.0)),
        specs["runs"],
        specs["devices"],
    )
    costs = report.publish(str(tmp_path)).orderBy("concurrency").collect()
    assert [row.usd_per_1m_tokens for row in costs] == pytest.approx([12.5, 0.5])
    assert read_csv_lines(tmp_path / "report" / "phases")[1:] == [
        "0,1,50,20.0,3500,,,12.5",
        "0,32,50,500.0,140,,,0.5",
    ]
    assert (
        read_csv_lines(tmp_path / "report" / "runs")[1]
        == '0,120,119,2,"2,4,8,16",1,32,3500,140,25.0'
    )
    assert (
        read_csv_lines(tmp_path / "report" / "reclaim_scenarios")[1]
        == "Type A,20,131.4,13140.0"
    )


def test_serving_report(spark, specs):
    report = sweeps.build_serving_report(
        make_sweep_samples(spark, make_two_level_sweep()), **specs
    )
    rounded_rows = collect_rows(
        sweeps.round_for_display(report.sections["phases"]).orderBy("concurrency")
    )
    assert [
        (row["j_per_token"], row["mfu_pct"], row["mbu_pct"], row["goodput_tps"])
        for row in rounded_rows
    ] == [
        (3.6, 0.27, 96.0, None),
        (0.144, 6.67, 75.0, None),
    ]


def test_runs_are_compared_only_at_shared_concurrency_levels(spark, specs):
    points = [
        (0, 1, 17.0, 4_000),
        (0, 2, 33.0, 0),
        (0, 4, 66.0, 900),
        (1, 1, 20.0, 3_400),
        (1, 2, 38.0, 1_800),
    ]
    published = table(
        spark,
        points,
        "run_id bigint, concurrency int, useful_tok_s double, j_per_1k bigint",
    )
    comparison = frontier.compare_frontiers(published, specs["runs"])
    assert dict(comparison.select("concurrency", "delta_pct").collect()) == {
        1: -15,
        2: None,
    }


def test_pareto_frontier_keeps_tied_points(spark, specs):
    points = {
        1: (10.0, 5.0),
        2: (20.0, 5.0),
        4: (20.0, 5.0),
        8: (20.0, 6.0),
        16: (30.0, 9.0),
        32: (5.0, 1.0),
    }
    schema = "run_id bigint, concurrency int, gen_tps double, useful_tps double, j_per_1k double"
    phase_metrics = table(
        spark, [(0, level, 1.0, *point) for level, point in points.items()], schema
    )
    pareto_points = matrix.build_fleet_matrix(phase_metrics, specs["runs"]).where(
        "is_pareto"
    )
    assert {row.concurrency for row in pareto_points.collect()} == {2, 4, 16, 32}
