"""Replay delivers one time span at a time to a job, as splittable files that tasks can read in parallel."""

from types import SimpleNamespace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetmeter.streaming.replay import Replay


def make_arrival_log(spark, num_rows):
    ids_df = spark.range(num_rows, numPartitions=1)
    return ids_df.select(
        F.timestamp_millis("id").alias("appended_at"),
        F.sha2(F.hex("id"), 256).alias("payload"),
    )


def test_spans_are_never_delivered_early_or_twice(spark, tmp_path):
    replay = Replay(make_arrival_log(spark, 10), str(tmp_path))
    row_counts = []
    job = SimpleNamespace(
        catch_up=lambda: row_counts.append(replay.source().read(spark).count())
    )
    spans = replay.equal_spans(10)
    replay.play(job, spans[:2])
    replay.play(job, spans)
    assert row_counts == [1, 2, 2, *range(2, 11)]


def test_single_partition_input_is_written_as_multiple_row_groups(spark, tmp_path):
    replay = Replay(make_arrival_log(spark, 200_000), str(tmp_path))
    replay.play(SimpleNamespace(catch_up=lambda: None), replay.equal_spans(1))
    (parquet_file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(parquet_file).num_row_groups >= 4
