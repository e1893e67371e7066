"""Tests for incrementally written tables: partition pruning, upserts, compaction, and the I/O cost of small batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fleetmeter.sources.tables import (
    BATCH,
    BUCKETS_CONFIG_KEY,
    BucketedTable,
    HourlyTable,
)
from fleetmeter.streaming.changelog import WindowChangelogJob
from fleetmeter.streaming.ingest import DeduplicationJob, ScrapeIngestJob
from tests.support.builders import (
    FileStreamSource,
    epoch_ms_at,
    record,
    make_scrape,
    settings,
    table,
)

SCHEMA = "deployment_id string, ts bigint, value int"
HOUR_S = 3_600
DEPLOYMENT_IDS = [f"deployment {number}" for number in range(12)]


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


@pytest.fixture
def cells(spark, tmp_path):
    return BucketedTable(spark, str(tmp_path / "table"), SCHEMA, "ts")


def test_reads_prune_by_hour_and_bucket(spark, cells):
    with settings(spark, {BUCKETS_CONFIG_KEY: "3"}):
        cells.append(
            table(
                spark,
                [
                    (name, epoch_ms_at(second), 1)
                    for name in DEPLOYMENT_IDS
                    for second in (0, 9, HOUR_S)
                ],
                SCHEMA,
            ),
            0,
        )
    hour_df = cells.read(epoch_ms_at(1), epoch_ms_at(HOUR_S))
    deployment_df = cells.read(key=DEPLOYMENT_IDS[5])
    assert (hour_df.count(), len(hour_df.inputFiles())) == (len(DEPLOYMENT_IDS), 3)
    assert (deployment_df.count(), len(deployment_df.inputFiles())) == (3, 2)
    matched_df = cells.matching(
        table(
            spark,
            [(DEPLOYMENT_IDS[5], epoch_ms_at(9))],
            "deployment_id string, ts bigint",
        )
    )
    assert (matched_df.collect(), len(matched_df.inputFiles())) == (
        [(DEPLOYMENT_IDS[5], epoch_ms_at(9), 1, 0)],
        1,
    )


def test_append_compacts_inactive_hour_partitions(spark, cells):
    batches = [("chat", epoch_ms_at(n), n, n) for n in range(50)] + [
        ("chat", epoch_ms_at(HOUR_S), 70, 70)
    ]
    cells.append_batches(table(spark, batches, f"{SCHEMA}, {BATCH} bigint"))
    for _attempt in range(2):
        cells.append(table(spark, [("chat", epoch_ms_at(HOUR_S), 72)], SCHEMA), 72)
    assert sorted(row.value for row in cells.read().collect()) == [*range(50), 70, 72]
    assert len(list_parquet_files(cells.folder)) == 3


def test_upserts_are_preserved_when_compaction_fails(spark, tmp_path, monkeypatch):
    upsert_table = BucketedTable(
        spark, str(tmp_path / "table"), SCHEMA, "ts", upsert_key=("deployment_id", "ts")
    )
    for batch_id, rows in enumerate(
        [[("a", 0, 1), ("b", 0, 1), ("c", 0, 1)], [("a", 0, 2)]]
    ):
        upsert_table.append(table(spark, rows, SCHEMA), batch_id)
    original_writer = BucketedTable._writer
    failing_columns = {"value": F.raise_error(F.lit("simulated crash")).cast("int")}
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(
            BucketedTable,
            "_writer",
            lambda self, df, *args: original_writer(
                self, df.withColumns(failing_columns), *args
            ),
        )
        upsert_table.compact(last_batch=1)
    assert (
        upsert_table.matching(
            table(spark, [("a", 0)], "deployment_id string, ts bigint")
        )
        .first()
        .value
        == 2
    )
    upsert_table.append(table(spark, [("b", 0, 3)], SCHEMA), 2)
    assert sorted(upsert_table.read().collect()) == [
        ("a", 0, 2),
        ("b", 0, 3),
        ("c", 0, 1),
    ]


def polled(second, deployment, version):
    return record(second, deployment_id=deployment, energy_mj=version)


def fetched(second, deployment, version):
    return make_scrape("gpu", "", second, deployment_id=deployment, scrape_id=version)


@pytest.mark.parametrize(
    ("job_type", "source", "row", "tables"),
    [
        (WindowChangelogJob, "gpu_telemetry", polled, 3),
        (DeduplicationJob, "gpu_telemetry", polled, 1),
        (ScrapeIngestJob, "metric_scrapes", fetched, 2),
    ],
    ids=["changelog", "deduplication", "scrapes"],
)
def test_on_time_and_late_rows_have_low_read_and_write_amplification(
    spark, tmp_path, output, monkeypatch, job_type, source, row, tables
):
    inbox = FileStreamSource(tmp_path / "inbox", source)
    scan_fractions = []
    original_matching = BucketedTable.matching
    inbox.deliver(
        row(second, name, 1)
        for second in range(0, HOUR_S - 60, 60)
        for name in DEPLOYMENT_IDS
    )
    job = job_type(spark, inbox.source, output).catch_up()
    initial_files = list_parquet_files(output)

    def spy_on_matching(bucketed_table, keys):
        matched_df = original_matching(bucketed_table, keys)
        scan_fractions.append(
            sum(bucketed_table.folder in path for path in matched_df.inputFiles())
            / len(list_parquet_files(bucketed_table.folder))
        )
        return matched_df

    monkeypatch.setattr(BucketedTable, "matching", spy_on_matching)
    inbox.deliver(
        [row(HOUR_S - 60, DEPLOYMENT_IDS[0], 2), row(120, DEPLOYMENT_IDS[1], 2)]
    )
    job.catch_up()
    assert initial_files < list_parquet_files(output) and 0 < max(scan_fractions) < 0.12
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_parquet_files(output) - initial_files
        )
        == 2 * tables
    )


def test_table_writes_do_not_break_spark_ml_in_same_session(spark, cells, tmp_path):
    df = table(spark, [("a", 0, 0), ("b", 1, 1)], SCHEMA)
    cells.append(df, 0)
    HourlyTable(spark, str(tmp_path / "hourly"), SCHEMA, "ts").replace(df)
    training_df = df.select(
        array_to_vector(F.array("ts")).alias("features"), F.col("value").alias("label")
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 2
    )
