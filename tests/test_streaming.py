"""Tests that streaming jobs match batch results for any micro-batch split and recover from restarts and failures."""

import gzip
import itertools
import math
import time
from datetime import timedelta

from fleetmeter.config import SeasonalModel
from fleetmeter.jobs.governance import RAW_LAKE, backfill
from fleetmeter.operators.bridge import scrapes_to_telemetry
from fleetmeter.operators.windows import compute_efficiency_windows
from fleetmeter.plans import windows
from fleetmeter.plans.records_sql import LATE_RECORDS
from fleetmeter.plans.windows_sql import WINDOW_EFFICIENCY, ON_TIME_WINDOWS
from fleetmeter.sources.frames import DecodedTopic
from fleetmeter.sources.registry import RecordSchema
from fleetmeter.streaming.changelog import WindowChangelogJob, get_latest_revisions
from fleetmeter.streaming.clocks import DeploymentWatermarkJob
from fleetmeter.streaming.governance import GovernanceJob
from fleetmeter.streaming.ingest import (
    DeduplicationJob,
    ScrapeIngestJob,
    TopicDecodeJob,
)
from fleetmeter.streaming.monitors import IdleEventJob, WasteFractionJob
from tests.support.builders import (
    FileStreamSource,
    as_log,
    make_avro_schema,
    log,
    epoch_ms_at,
    timestamp_at,
    record,
    make_scrape,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.plain import encode_frame
from tests.support.streams import (
    assert_same_tables,
    inject_failure_after_write,
    make_cyclic_fleet,
)


def test_governance_stream_matches_archive_backfill_after_restarts_and_failure(
    spark, inbox, output, tmp_path
):
    model = SeasonalModel(horizon=2)

    def make_job():
        return GovernanceJob(
            spark,
            inbox.source,
            output,
            ["chat", "busy"],
            model=model,
            records_per_file=100,
        )

    rows = as_log(make_cyclic_fleet())
    inbox.deliver(rows[:333])
    make_job().catch_up()
    inbox.deliver(rows[333:701])
    inject_failure_after_write(make_job(), "_fan_out")
    inbox.deliver(rows[701:])
    stream_store = make_job().drain().store

    archive = stream_store.lake(RAW_LAKE)
    assert sorted(row.record_id for row in archive.read(spark).collect()) == [
        row["record_id"] for row in rows if row["deployment_id"] != "ignored"
    ]
    backfill_store = backfill(
        spark, archive.path, str(tmp_path / "rebuilt"), model=model
    )
    assert_same_tables(stream_store, backfill_store)
    for name in ("alerts", "capacity_risk"):
        assert_same_rows(
            stream_store.lake(name).read(spark).drop("hour_start"),
            stream_store.table(name),
        )
    lake_files = list(
        (tmp_path / "output" / "lakes").glob(
            "*/year=2027/month=01/day=15/hour=0[78]/**/part-*"
        )
    )
    file_contents = [
        (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        for path in lake_files
    ]
    assert max(len(content.splitlines()) for content in file_contents) == 100
    assert all(
        path.name.endswith(".json.gz" if RAW_LAKE in path.parts else ".json")
        for path in lake_files
    )


def test_late_row_is_included_only_while_its_window_is_open(spark, inbox, output):
    job = IdleEventJob(spark, inbox.source, output).start("0 seconds")
    try:
        for seconds in ([1, 2, 14, 19], [3, 21], [22], [4, 65]):
            inbox.deliver(
                as_log(
                    record(second, gpu_util_pct=float(second % 60))
                    for second in seconds
                )
            )
            job.running["windows"].processAllAvailable()
    finally:
        job.stop()
    util_by_window = {
        row["window_start"]: row["avg_gpu_util"] for row in collect_rows(job.events())
    }
    assert util_by_window == {
        timestamp_at(0): (1 + 2 + 14 + 3) / 4,
        timestamp_at(15): (19 + 21 + 22) / 3,
    }
    assert job.dropped_rows().collect() == [("chat", 1)]
    assert job.late_records().first().ts == epoch_ms_at(4)


def test_running_job_consumes_topic(spark, tmp_path, output):
    topic = FileStreamSource(tmp_path / "topic", "topic_frames")
    schema = make_avro_schema()
    job = WasteFractionJob(
        spark, DecodedTopic(topic.source, {1: RecordSchema.parse(schema)}), output
    )

    def produce(util_by_second):
        messages = [
            encode_frame(1, schema, record(second, gpu_util_pct=util))
            for second, util in util_by_second.items()
        ]
        topic.deliver(
            [
                (n, timestamp_at(n), None, message)
                for n, message in enumerate([b"made-up junk", *messages])
            ]
        )

    produce({0: 5.0, 15: 50.0, 40: 95.0})
    job.start("200 milliseconds")
    try:
        deadline = time.monotonic() + 120
        while job.fractions().count() < 2 and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        job.stop()
    job.await_termination()
    assert job.fractions().count() == 2

    produce({45: 50.0})
    fractions = (
        job.drain()
        .fractions()
        .orderBy("window_start")
        .drop("deployment_id", "window_start")
    )
    assert fractions.collect() == [
        ("idle", 1, 1),
        ("ok", 2, 1 / 2),
        ("wasteful", 3, 2 / 3),
        ("ok", 4, 1 / 2),
    ]


class TestDeploymentClocks:
    def test_matches_batch_result_despite_split_arrival_ties_and_failure(
        self, spark, hostile_dir, inbox, output
    ):
        rows = collect_rows(
            run_sql(hostile_dir, "FROM gpu_telemetry ORDER BY appended_at, ts DESC")
        )
        tie_indices = [
            n
            for n, (a, b) in enumerate(itertools.pairwise(rows), 1)
            if a["appended_at"] == b["appended_at"]
        ]
        first_split = tie_indices[len(tie_indices) // 2]
        second_split = tie_indices[len(tie_indices) // 2 + 40]
        inbox.deliver(rows[:first_split])
        DeploymentWatermarkJob(spark, inbox.source, output).catch_up()
        inbox.deliver(rows[first_split:second_split])
        inject_failure_after_write(
            DeploymentWatermarkJob(spark, inbox.source, output), "_advance"
        )
        inbox.deliver(rows[second_split:])
        job = DeploymentWatermarkJob(spark, inbox.source, output).drain()
        assert_same_rows(job.windows(), run_sql(hostile_dir, ON_TIME_WINDOWS))
        dropped_rows_sql = f"SELECT deployment_id, lost AS dropped_rows FROM ({LATE_RECORDS}) WHERE lost > 0"
        assert_same_rows(job.dropped_rows(), run_sql(hostile_dir, dropped_rows_sql))

    def test_watermarks_are_per_deployment_and_closed_windows_are_final(
        self, spark, inbox, output
    ):
        def deliver_at(arrival_us, *records):
            inbox.deliver(
                {"appended_at": timestamp_at(0) + timedelta(microseconds=arrival_us)}
                | row
                for row in records
            )

        job = DeploymentWatermarkJob(spark, inbox.source, output)
        deliver_at(1, record(1), record(900, deployment_id="fast"))
        deliver_at(2, record(20, gpu_util_pct=math.nan))
        assert job.catch_up().windows().isEmpty()
        deliver_at(2, record(2))
        deliver_at(3, record(3), record(16))
        job.drain()
        deliver_at(4, record(17), record(1_000))
        samples_by_window = {
            (row["deployment_id"], row["window_start"]): row["samples"]
            for row in collect_rows(job.drain().windows())
        }
        assert samples_by_window == {
            ("chat", timestamp_at(0)): 2,
            ("chat", timestamp_at(15)): 1,
            ("chat", timestamp_at(990)): 1,
            ("fast", timestamp_at(900)): 1,
        }
        assert job.dropped_rows().collect() == [("chat", 2)]


class TestChangelog:
    def test_latest_revisions_of_replayed_log_match_batch_result(self, spark, data_dir):
        latest = windows.stream_window_changelog(spark, data_dir)
        expected = run_sql(data_dir, WINDOW_EFFICIENCY).select(
            latest.drop("revision").columns
        )
        assert_same_rows(latest.drop("revision"), expected)
        assert latest.where("revision NOT BETWEEN 1 AND samples").isEmpty()
        assert not latest.where("revision > 1").isEmpty()

    def test_every_revision_is_logged_once(self, spark, inbox, output):
        early = [record(0, generation_tokens_total=5), record(7_200)]
        late = [
            record(1, generation_tokens_total=9),
            record(2, gpu_uuid="GPU-2", gpu_util_pct=80.0),
        ]
        inbox.deliver(early)
        WindowChangelogJob(spark, inbox.source, output).catch_up()
        inbox.deliver(late)
        inject_failure_after_write(
            WindowChangelogJob(spark, inbox.source, output), "_revise"
        )
        inbox.deliver([record(3, gpu_util_pct=math.nan)])
        job = WindowChangelogJob(spark, inbox.source, output).catch_up()

        assert sorted(job.changelog().select("revision", "samples").collect()) == [
            (1, 1),
            (1, 1),
            (2, 3),
        ]
        assert_same_rows(get_latest_revisions(job.changelog()), job.current())
        metrics = job.current().drop("revision", "last_delivery")
        assert_same_rows(
            metrics,
            compute_efficiency_windows(log(spark, early + late)).select(
                metrics.columns
            ),
        )


def test_late_scrapes_complete_replace_or_quarantine_records(spark, tmp_path, output):
    def make_temperature_scrape(scrape_id, second, degrees):
        return make_scrape(
            "gpu", f"DCGM_FI_DEV_GPU_TEMP {degrees}", second, scrape_id=scrape_id
        )

    inbox = FileStreamSource(tmp_path / "scrapes", "metric_scrapes")
    early = [
        make_temperature_scrape(10, 0, 60),
        make_temperature_scrape(11, 3_600, "NaN"),
        make_temperature_scrape(12, 7_200, 62),
    ]
    late = [
        make_temperature_scrape(1, 0, 99),
        make_temperature_scrape(21, 3_600, 61),
        make_temperature_scrape(22, 7_200, "+Inf"),
    ]
    late.append(make_scrape("serving", "vllm:num_requests_running 4", scrape_id=2))
    inbox.deliver(early)
    assert (
        ScrapeIngestJob(spark, inbox.source, output).catch_up().records().count() == 2
    )
    inbox.deliver(late)
    inject_failure_after_write(ScrapeIngestJob(spark, inbox.source, output), "_upsert")
    job = ScrapeIngestJob(spark, inbox.source, output).catch_up()

    assert sorted(
        job.records().select("temp_celsius", "num_requests_running").collect()
    ) == [(60, 4), (61, 0)]
    batch_result = scrapes_to_telemetry(table(spark, early + late, "metric_scrapes"))
    assert_same_rows(
        job.quarantine(),
        batch_result.where("problems != ''").select(job.quarantine().columns),
    )


def test_removes_duplicates_regardless_of_lateness(spark, inbox, output):
    original = record(power_watts=math.nan)
    same_key_record = record(power_watts=1.0)
    next_day = record(86_400)
    inbox.deliver(as_log([original, original, next_day]))
    DeduplicationJob(spark, inbox.source, output).catch_up()
    inbox.deliver(as_log([same_key_record, original]))
    inject_failure_after_write(
        DeduplicationJob(spark, inbox.source, output), "_append_new"
    )
    inbox.deliver(as_log([same_key_record, next_day]))
    assert_same_rows(
        DeduplicationJob(spark, inbox.source, output).catch_up().records(),
        [original, same_key_record, next_day],
    )


def test_undecodable_frames_are_dead_lettered_intact_exactly_once(
    spark, tmp_path, output
):
    topic = FileStreamSource(tmp_path / "topic", "topic_frames")
    schema = make_avro_schema()

    def make_job():
        return TopicDecodeJob(
            spark, topic.source, output, {1: RecordSchema.parse(schema)}
        )

    message = encode_frame(1, schema, record())
    topic.deliver(
        [
            (1, timestamp_at(0), "chat", message),
            (2, timestamp_at(0), None, message[:-1]),
        ]
    )
    inject_failure_after_write(make_job(), "_sort_out")
    topic.deliver([(3, timestamp_at(1), "chat", message)])
    recovered_job = make_job().catch_up()
    assert sorted(row.frame_id for row in recovered_job.records().collect()) == [1, 3]
    assert recovered_job.dead_letters().select("msg_value", "status").collect() == [
        (message[:-1], "bad_body")
    ]
