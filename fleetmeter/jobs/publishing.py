"""Publish telemetry as ordered Avro files for consumers and as a compacted table for long-term analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.clock import utc_date
from fleetmeter.functions.numeric import finite_or_null
from fleetmeter.operators.series import OrderedSeries
from fleetmeter.runtime import get_fixed_partitions
from fleetmeter.schema import RECORD_FIELDS
from fleetmeter.sources.avro_files import (
    validate_schema,
    read_avro,
    with_envelope,
    write_avro,
)
from fleetmeter.sources.catalog import PARTITION_COLUMN, BucketedTable
from fleetmeter.sources.folders import subfolder
from fleetmeter.sources.registry import RecordSchema

_POLL_KEY = ("deployment_id", "gpu_uuid", "ts")


def publish_avro(log: DataFrame, schema: RecordSchema, output_path: str) -> DataFrame:
    """Write the log as Avro files, overwriting previous output, and return the published records.

    ``sequence_no`` numbers each deployment's records from 1 in arrival order, and every file lists them in that
    order. Nothing is written if the log fails schema validation.
    """
    validate_schema(log, schema)
    order_cols = ["appended_at", "record_id"]
    series = OrderedSeries.of(
        log.select(*order_cols, *schema.fields), ["deployment_id"], order_cols
    )
    numbered = series.with_row_number("sequence_no").to_frame()
    path = subfolder(output_path, "telemetry")
    output_schema = with_envelope(schema, ["record_id", "sequence_no"])
    write_avro(
        numbered.sortWithinPartitions("deployment_id", *order_cols),
        path,
        output_schema,
        mode="overwrite",
    )
    return read_avro(log.sparkSession, path, output_schema)


def compact_archive(
    archived: DataFrame, table: str, output_path: str, buckets: int | None = None
) -> DataFrame:
    """Compact archived rows into a table partitioned by ``event_date`` and bucketed by deployment, and return it.

    Rows are deduplicated by GPU and poll time, keeping the first in the log and recording the group size in
    ``archived_rows``. Only partitions present in the input are overwritten, so pass complete UTC days. For a new
    table, ``buckets`` defaults to the shuffle partition count; pass the original count to reuse existing files.
    """
    value_cols = [
        name for name in ("record_id", *RECORD_FIELDS) if name not in _POLL_KEY
    ]
    buckets = buckets or get_fixed_partitions(archived.sparkSession)
    target = BucketedTable(
        table,
        subfolder(output_path, "history"),
        "event_date",
        "deployment_id",
        _POLL_KEY,
        buckets,
    )
    partitioned = target.arrange(
        archived.select(*_POLL_KEY, *value_cols, utc_date("ts").alias("event_date"))
    )
    deduplicated = partitioned.groupBy("event_date", PARTITION_COLUMN, *_POLL_KEY).agg(
        F.min(F.struct(*value_cols)).alias("first"), F.count("*").alias("archived_rows")
    )
    history = deduplicated.select("*", "first.*").select(
        "record_id", *RECORD_FIELDS, "archived_rows", "event_date"
    )
    target.replace_partitions(history)
    return archived.sparkSession.table(table)


def summarize_daily_history(history: DataFrame) -> DataFrame:
    """Return counts of records, removed duplicates and GPUs, plus mean utilization, per deployment and date."""
    util = finite_or_null("gpu_util_pct")
    # Group by a struct to avoid a bucketed scan, which would put all of a large deployment in one task.
    per_gpu = history.groupBy(
        F.struct("deployment_id", "event_date", "gpu_uuid").alias("gpu")
    ).agg(
        F.count("*").alias("records"),
        F.sum(F.col("archived_rows") - 1).alias("repeats"),
        F.sum(util).alias("util_sum"),
        F.count(util).alias("readings"),
    )
    return per_gpu.groupBy("gpu.deployment_id", "gpu.event_date").agg(
        F.sum("records").alias("records"),
        F.sum("repeats").alias("repeats_removed"),
        F.count("gpu.gpu_uuid").alias("gpus"),
        F.try_divide(F.sum("util_sum"), F.sum("readings")).alias("avg_gpu_util"),
    )
