"""Tests for data lakes, Avro files, the history table, and batch job idempotency."""

import gzip
import json
import math

import pytest
from pyspark.sql import functions as F

from fleetmeter.jobs import incremental, publishing
from fleetmeter.jobs.governance import backfill
from fleetmeter.jobs.recommendations import generate_recommendations
from fleetmeter.operators.rules import IDLE_WASTE, PLAYBOOK, build_idle_events
from fleetmeter.plans import governance
from fleetmeter.plans.governance_sql import IDLE_EVENTS
from fleetmeter.schema import RECORD_FIELDS
from fleetmeter.sources import catalog
from fleetmeter.sources.avro_files import avro_source, write_avro
from fleetmeter.sources.lake import get_raw_archive
from fleetmeter.sources.registry import RecordSchema, SchemaError
from fleetmeter.sources.sweeps import read_captures
from fleetmeter.streaming.governance import GovernanceJob
from tests.support.builders import (
    as_log,
    make_avro_schema,
    log,
    epoch_ms_at,
    timestamp_at,
    record,
    make_window_series,
    settings,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql

HOUR_S = 3_600
SCHEMA = RecordSchema.parse(make_avro_schema())


def list_parquet_files(directory):
    return {path.relative_to(directory) for path in directory.rglob("*.parquet")}


def count_lines_per_gzip_file(directory):
    return sorted(
        len(gzip.decompress(path.read_bytes()).splitlines())
        for path in directory.rglob("part-*")
    )


class TestLake:
    def test_archive_is_compressed_and_limits_records_per_file(self, spark, tmp_path):
        records = [record(second) for second in range(1_200)]
        get_raw_archive(str(tmp_path)).write(log(spark, records).coalesce(1))
        assert count_lines_per_gzip_file(tmp_path) == [200, 1_000]
        assert (
            sum(path.stat().st_size for path in tmp_path.rglob("part-*"))
            < len(json.dumps(records)) / 4
        )

    def test_edge_values_round_trip_and_overwrite_replaces_only_affected_hours(
        self, spark, tmp_path
    ):
        edge_case = record(deployment_id=' "é推\n', model_id="", energy_mj=2**62 + 1)
        edge_case |= {"power_watts": math.nan, "fb_used_mib": -math.inf}
        lake = get_raw_archive(str(tmp_path))
        lake.write(log(spark, [edge_case, record(HOUR_S)]))
        lake.write(log(spark, [record(HOUR_S + 1)]))
        assert_same_rows(
            lake.read(spark).select(*RECORD_FIELDS),
            [edge_case, record(HOUR_S + 1)],
            tolerance=0,
        )

    def test_read_range_prunes_hour_partitions(self, spark, tmp_path):
        midnight = -8 * HOUR_S
        seconds = [
            midnight + offset
            for offset in (-HOUR_S - 1, -1_801, -1_800, 0, HOUR_S - 1, HOUR_S)
        ]
        lake = get_raw_archive(str(tmp_path))
        lake.write(log(spark, map(record, seconds)))
        range_df = lake.read_range(
            spark, epoch_ms_at(midnight - 1_800), epoch_ms_at(midnight + HOUR_S)
        )
        assert sorted(row.ts for row in range_df.collect()) == [
            epoch_ms_at(second) for second in seconds[2:5]
        ]
        partitions = {
            "/".join(path.split("/")[-3:-1]) for path in range_df.inputFiles()
        }
        assert partitions == {"day=14/hour=23", "day=15/hour=00"}
        assert lake.read_range(spark, 0, 1).isEmpty()

    def test_truncated_gzip_file_fails_only_overlapping_ranges(self, spark, tmp_path):
        lake = get_raw_archive(str(tmp_path))
        lake.write(log(spark, [record(0)]))
        (valid_file,) = tmp_path.rglob("*.json.gz")
        next_hour_dir = valid_file.parent.with_name("hour=09")
        next_hour_dir.mkdir()
        # Write a synthetic, deliberately truncated gzip file.
        (next_hour_dir / valid_file.name).write_bytes(
            gzip.compress(json.dumps(record(HOUR_S)).encode())[:-30]
        )
        assert lake.read_range(spark, epoch_ms_at(0), epoch_ms_at(HOUR_S)).select(
            "ts"
        ).collect() == [(epoch_ms_at(0),)]
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            lake.read_range(spark, epoch_ms_at(0), epoch_ms_at(HOUR_S + 1)).collect()

    def test_micro_batch_writes_are_idempotent_and_support_partition_pruning(
        self, spark, tmp_path
    ):
        lake = get_raw_archive(str(tmp_path))
        for batch_id in (0, 1, 1):
            lake.write_batch(log(spark, [record(batch_id), record(HOUR_S)]), batch_id)
        range_df = lake.read_range(spark, epoch_ms_at(0), epoch_ms_at(HOUR_S))
        assert sorted(row.ts for row in range_df.collect()) == [
            epoch_ms_at(0),
            epoch_ms_at(1),
        ]
        assert all("hour=08" in path for path in range_df.inputFiles())


def test_streaming_archive_is_gzipped_and_limits_records_per_file(
    spark, inbox, output, tmp_path
):
    inbox.deliver(as_log(record(second) for second in range(1_200)))
    job = GovernanceJob(
        spark, inbox.source, output, tables=(), lakes=["telemetry"]
    ).catch_up()
    assert count_lines_per_gzip_file(tmp_path / "output" / "lakes") == [200, 1_000]
    assert (
        job.store.lake("telemetry").read(spark).select("record_id").distinct().count()
        == 1_200
    )


def test_readers_fail_on_malformed_json(spark, tmp_path):
    # Deliberately truncate the record to make it invalid JSON.
    truncated_json = json.dumps(record())[:-9]
    for directory in ("archive/year=2027/month=01/day=15/hour=08", "captures/run_id=1"):
        (tmp_path / directory).mkdir(parents=True)
        (tmp_path / directory / "part.json").write_text(truncated_json)
    for read in (
        lambda: backfill(spark, str(tmp_path / "archive"), str(tmp_path / "output")),
        get_raw_archive(str(tmp_path / "archive"))
        .read_range(spark, epoch_ms_at(0), epoch_ms_at(1))
        .collect,
        read_captures(spark, str(tmp_path / "captures")).collect,
    ):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read()


class TestAvroFiles:
    def test_publish_preserves_arrival_order_and_overwrites_on_rerun(
        self, spark, tmp_path
    ):
        publishing.publish_avro(log(spark, [record()] * 5), SCHEMA, str(tmp_path))
        records = [
            record(n, appended_at=timestamp_at(arrival))
            for n, arrival in enumerate([9, 1, 1])
        ]
        published = publishing.publish_avro(log(spark, records), SCHEMA, str(tmp_path))
        assert published.select("record_id", "sequence_no").collect() == [
            (1, 1),
            (2, 2),
            (0, 3),
        ]

    def test_schema_mismatch_is_rejected_before_writing(self, spark, tmp_path):
        invalid_df = (
            log(spark, [record()]).withColumn("ts", F.lit("noon")).drop("gpu_uuid")
        )
        with pytest.raises(
            SchemaError,
            match="gpu_uuid must be string but is absent; ts must be bigint",
        ):
            publishing.publish_avro(invalid_df, SCHEMA, str(tmp_path))
        assert not list(tmp_path.iterdir())

    def test_streams_old_files_with_evolved_schema(self, spark, tmp_path):
        evolved_schema = RecordSchema.parse(
            make_avro_schema({"name": "site", "type": "string", "default": "unknown"})
        )
        avro_dir = str(tmp_path / "avro")
        write_avro(log(spark, [record(0)]), avro_dir, SCHEMA)
        write_avro(
            log(spark, [record(HOUR_S)]).withColumn("site", F.lit("west")),
            avro_dir,
            evolved_schema,
            mode="append",
        )
        source = avro_source(avro_dir, evolved_schema)
        assert dict(source.read(spark).select("ts", "site").collect()) == {
            epoch_ms_at(0): "unknown",
            epoch_ms_at(HOUR_S): "west",
        }

        job = GovernanceJob(
            spark, source, str(tmp_path / "output"), tables=(), lakes=["telemetry"]
        ).catch_up()
        archived = job.store.lake("telemetry").read_range(
            spark, epoch_ms_at(0), epoch_ms_at(HOUR_S)
        )
        assert_same_rows(archived.select(*RECORD_FIELDS), [record(0)])


def test_history_table_overwrites_only_affected_date_partitions(spark, tmp_path):
    def compact(table_name, records):
        history = publishing.compact_archive(
            log(spark, records), table_name, str(tmp_path), buckets=4
        )
        return (
            history.select("ts", "power_watts", "archived_rows").orderBy("ts").collect()
        )

    next_day = 24 * HOUR_S
    duplicates = [record(power_watts=watts) for watts in (9.0, 1.0)]
    assert compact("history", [*duplicates, record(next_day)]) == [
        (epoch_ms_at(0), 9, 2),
        (epoch_ms_at(next_day), 70, 1),
    ]
    for table_name, second in (
        ("history", next_day + 1),
        ("history_in_a_new_catalog", next_day + 2),
    ):
        assert compact(table_name, [record(second)]) == [
            (epoch_ms_at(0), 9, 2),
            (epoch_ms_at(second), 70, 1),
        ]
    layout = {
        column.name: (column.isPartition, column.isBucket)
        for column in spark.catalog.listColumns("history")
    }
    assert (layout["event_date"], layout["deployment_id"]) == (
        (True, False),
        (False, True),
    )


def test_history_shuffles_full_rows_once_and_splits_large_buckets(
    spark, tmp_path, monkeypatch, capsys
):
    replace_partitions = catalog.BucketedTable.replace_partitions

    def explain_and_replace(table, df):
        df.explain()
        replace_partitions(table, df)

    monkeypatch.setattr(
        catalog.BucketedTable, "replace_partitions", explain_and_replace
    )
    monkeypatch.setattr(catalog, "_ROWS_PER_FILE", 50)
    records = [
        record(second, power_watts=watts)
        for watts in (9.0, 1.0)
        for second in range(100)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        history = publishing.compact_archive(
            log(spark, records), "shared_history", str(tmp_path), buckets=2
        )
    deduplicated_rows = history.select("ts", "power_watts", "archived_rows").collect()
    assert sorted(deduplicated_rows) == [
        (epoch_ms_at(second), 9, 2) for second in range(100)
    ]
    assert 1 < len(list_parquet_files(tmp_path)) <= 4
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning(" in line
    ]
    assert (
        len(shuffles) == 2
        and catalog.PARTITION_COLUMN in shuffles[0]
        and "_bucket" in shuffles[1]
    )


def test_history_summary_avoids_bucketed_scan(spark, tmp_path, capsys):
    history = publishing.compact_archive(
        log(spark, [record()]), "summed_history", str(tmp_path), buckets=2
    )
    publishing.summarize_daily_history(history).explain("formatted")
    plan = capsys.readouterr().out
    assert "Bucketed: false" in plan and "hashpartitioning(_groupingexpression" in plan


def test_backfill_rerun_overwrites_previous_output(spark, tmp_path):
    archive = get_raw_archive(str(tmp_path / "archive"))
    output = str(tmp_path / "output")
    archive.write(
        log(spark, [record(0, gpu_util_pct=99.0), record(15, gpu_util_pct=99.0)])
    )
    assert backfill(spark, archive.path, output).table("remediation").count() == 2
    archive.write(log(spark, [record(0)]))
    counts = backfill(spark, archive.path, output).hourly_counts()
    assert counts.select("windows", "waste_windows", "actions").collect() == [(1, 0, 0)]


def test_backfill_reads_mixed_plain_and_gzipped_files(spark, tmp_path):
    archive = get_raw_archive(str(tmp_path / "archive"))
    archive.write(log(spark, [record(0)]))
    (gzip_file,) = (tmp_path / "archive").rglob("*.json.gz")
    gzip_file.with_name("plain.json").write_text(json.dumps(record(15)))
    counts = backfill(spark, archive.path, str(tmp_path / "output")).hourly_counts()
    assert counts.select("windows").collect() == [(2,)]


def test_hourly_loads_resume_and_rewrite_only_affected_partitions(spark, tmp_path):
    def merge(records):
        merged = incremental.merge_hourly_loads(
            spark, log(spark, records), str(tmp_path)
        )
        return [
            (row["samples"], row["loads"], row["last_load"])
            for row in collect_rows(merged.sort("window_start"))
        ]

    on_time = [
        record(second, appended_at=timestamp_at(second)) for second in (0, HOUR_S)
    ]
    late = record(1, appended_at=timestamp_at(2 * HOUR_S))
    assert merge(on_time) == [(1, 1, timestamp_at(0)), (1, 1, timestamp_at(HOUR_S))]
    initial_files = list_parquet_files(tmp_path / "windows")
    assert merge([*on_time, late]) == [
        (2, 2, timestamp_at(2 * HOUR_S)),
        (1, 1, timestamp_at(HOUR_S)),
    ]
    assert len(initial_files & list_parquet_files(tmp_path / "windows")) == 1

    files_before_rerun = list_parquet_files(tmp_path)
    merge([*on_time, late])
    assert list_parquet_files(tmp_path) == files_before_rerun
    assert merge([*on_time, late, late])[0] == (3, 2, timestamp_at(2 * HOUR_S))


def test_stored_recommendations_are_preserved_and_model_receives_only_new_summaries(
    spark, tmp_path
):
    def collect_recommendations(utilizations, model):
        stored = generate_recommendations(
            build_idle_events(make_window_series(spark, chat=utilizations)),
            str(tmp_path),
            model,
            "Be brief.",
        )
        return [row.recommendation for row in stored.orderBy("window_start").collect()]

    def first_model(instruction, summaries):
        return [
            " " if "avg_util=2." in summary else f"{instruction} First."
            for summary in summaries
        ]

    def second_model(_instruction, summaries):
        assert all("avg_util=3." in summary for summary in summaries)
        return ["Second."] * len(summaries)

    expected = ["Be brief. First.", PLAYBOOK[IDLE_WASTE].text]
    assert collect_recommendations([1, 2, 50], first_model) == expected
    assert collect_recommendations([1, 2, 50, 3], second_model) == [
        *expected,
        "Second.",
    ]


def test_model_failure_loses_only_one_hour_of_recommendations(spark, tmp_path):
    def failing_model(_instruction, summaries):
        if any("avg_util=2." in summary for summary in summaries):
            raise ConnectionError("simulated outage")
        return ["First."] * len(summaries)

    events = build_idle_events(make_window_series(spark, chat=[1, *[50] * 239, 2]))
    with pytest.raises(Exception, match="simulated outage"):
        generate_recommendations(events, str(tmp_path), failing_model)
    stored = generate_recommendations(
        events,
        str(tmp_path),
        lambda _instruction, summaries: ["Second."] * len(summaries),
    )
    assert [row.recommendation for row in stored.orderBy("window_start").collect()] == [
        "First.",
        "Second.",
    ]


def test_offline_model_generates_recommendation_for_every_idle_window(
    spark, hostile_dir
):
    expected_sql = f"""
        SELECT deployment_id, window_start, event_type,
            if(avg_gpu_util < 5, 'Release the GPU', 'Move the load onto a shared GPU') AS recommendation
        FROM ({IDLE_EVENTS})
    """
    stored = governance.model_recommendations(spark, hostile_dir)
    actions = stored.withColumn(
        "recommendation", F.substring_index("recommendation", ":", 1)
    )
    assert_same_rows(actions, run_sql(hostile_dir, expected_sql))
