"""Spark helpers for corpus operators: materialized intermediate tables, Arrow batch limits and per-worker caching."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.runtime import new_workspace_path, session_settings

Built = TypeVar("Built")

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_WRITE_CONF = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Rows may be megabytes long, so the writer checks its buffers often and keeps row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "2",
}


def write_table(df: DataFrame, path: str) -> None:
    """Write a new zstd-compressed Parquet table."""
    with session_settings(df.sparkSession, _WRITE_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared workspace and read it back, so it is computed once and survives executor loss."""
    path = new_workspace_path(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless the session sets its own limit. Texts expand tenfold during processing."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain data of a bounded size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        # A worker reuses its copy of a broadcast value across tasks.
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
