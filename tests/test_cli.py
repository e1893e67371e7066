"""End-to-end tests that run the jobs through the CLI."""

import json

import pytest

from fleetmeter.cli import main, get_named_queries
from fleetmeter.jobs.governance import GovernanceStore
from fleetmeter.sources.sweeps import write_captures
from tests.support.builders import make_avro_schema, timestamp_at, record, table
from tests.support.plain import encode_frame


def run(*args):
    main([str(arg) for arg in args])


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert all(
        f"{name}: {query.__doc__}" in help_text and query.__doc__
        for name, query in get_named_queries().items()
    )


def test_query_and_bridge_write_results(spark, hostile_dir, tmp_path):
    run("query", "waste_fraction", hostile_dir, "--output", tmp_path / "fractions")
    assert spark.read.parquet(str(tmp_path / "fractions")).count() == 5
    run("bridge", f"{hostile_dir}/metric_scrapes.parquet", tmp_path)
    outcomes_df = (
        spark.read.parquet(str(tmp_path / "ticks")).select("outcome").distinct()
    )
    assert sorted(outcomes_df.collect()) == [("quarantine",), ("records",)]


def test_govern_and_backfill_match_with_far_future_timestamp(spark, tmp_path):
    records = [
        record(ts=ts, gpu_util_pct=99.0)
        for ts in (1_700_000_000_000, 99_000_000_000_000)
    ]
    (tmp_path / "telemetry.json").write_text("\n".join(map(json.dumps, records)))
    run(
        "govern",
        tmp_path / "telemetry.json",
        tmp_path / "live",
        "--format",
        "json",
        "--drain",
    )
    run("backfill", tmp_path / "live" / "lakes" / "telemetry", tmp_path / "rebuilt")
    run("compact", tmp_path / "live")
    stores = (
        GovernanceStore(spark, str(tmp_path / name)) for name in ("live", "rebuilt")
    )
    assert [store.table("remediation").count() for store in stores] == [2, 2]


def test_govern_decodes_avro_frames_and_writes_dead_letters(spark, tmp_path):
    message = encode_frame(1, make_avro_schema(), record(gpu_util_pct=99.0))
    frames = [
        (1, timestamp_at(0), None, message),
        (2, timestamp_at(0), None, message[:-1]),
    ]
    table(spark, frames, "topic_frames").write.parquet(str(tmp_path / "topic"))
    table(spark, [(1, make_avro_schema())], "schema_versions").write.parquet(
        str(tmp_path / "registry")
    )
    run(
        "govern",
        tmp_path / "topic",
        tmp_path / "live",
        "--registry",
        tmp_path / "registry",
        "--drain",
    )
    store = GovernanceStore(spark, str(tmp_path / "live"))
    assert store.table("waste").count() == 1
    assert store.dead_letters.read().select("msg_value", "status").collect() == [
        (message[:-1], "bad_body")
    ]


def test_frontiers_and_report_read_capture_files(spark, hostile_dir, tmp_path, capsys):
    samples = [
        record(
            n, run_id=1, line_no=n, num_requests_running=1, prompt_tokens_total=7 * n
        )
        for n in (0, 1)
    ]
    write_captures(table(spark, samples, "sweep_samples"), str(tmp_path / "captures"))
    run("frontiers", tmp_path / "captures", tmp_path / "results")
    assert "10000" in capsys.readouterr().out
    run("report", tmp_path / "captures", hostile_dir, tmp_path, "--serving")
    assert "mfu_pct" in capsys.readouterr().out
