"""Lifecycle management shared by all streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.runtime import get_fixed_partitions, is_local, session_settings
from fleetmeter.sources.files import FileSource, Source
from fleetmeter.sources.folders import make_folder, subfolder
from fleetmeter.sources.frames import DecodedTopic
from fleetmeter.sources.job_folder import JobFolder

# This column is true in the marker rows that ``drain`` writes to close all windows, and null in all other rows.
DRAIN_MARKER = "is_drain_marker"

_STREAMING = "org.apache.spark.sql.execution.streaming"

# These defaults apply only to keys that the session has not set.
_DEFAULT_CONFIG = {
    # Split skewed join keys within a batch, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small batch may write to many partitions, so avoid coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}
# Local disks already provide atomic renames and checksums; Spark's default would fork a process per file.
_LOCAL_DISK_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_query_start_lock = threading.Lock()


@contextmanager
def _temporary_stream_config(spark: SparkSession, output: str) -> Iterator[None]:
    """Override session settings only while a query starts, which is when it copies them."""
    on_local_disk = is_local(spark) and output.startswith(("/", "file:"))
    defaults = _DEFAULT_CONFIG | (_LOCAL_DISK_CONFIG if on_local_disk else {})
    with _query_start_lock:
        settings = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        with session_settings(
            spark,
            settings
            | {"spark.sql.shuffle.partitions": str(get_fixed_partitions(spark))},
        ):
            yield


class Query(NamedTuple):
    """A named streaming query of a job."""

    name: str
    writer: DataStreamWriter


class StreamJob(ABC):
    """A set of streaming queries that read one source and store their tables and checkpoints in one output folder.

    A new job with the same source and output resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, source: Source, output: str) -> None:
        self.spark = spark
        self.source = source
        self.output = output
        self.store = JobFolder(spark, output)
        self.running: dict[str, StreamingQuery] = {}

    @abstractmethod
    def _queries(self) -> Iterator[Query]:
        """Yield the job's streaming queries."""

    def start(self, interval: str = "5 seconds") -> Self:
        """Start all queries in the background with the given processing-time trigger interval."""
        with self._stopping_on_failure():
            self._launch(processingTime=interval)
        return self

    def await_termination(self) -> None:
        """Block until the job is stopped. If one query fails, stop the others and raise its error."""
        try:
            while self.running and not any(
                query.awaitTermination(1) for query in self.running.values()
            ):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. Any in-flight batch is reprocessed on restart."""
        for query in self.running.values():
            query.stop()

    def catch_up(self) -> Self:
        """Process all currently available rows, then stop. Open windows stay open."""
        with self._stopping_on_failure():
            self._launch(availableNow=True)
            for query in self.running.values():
                query.awaitTermination()
        return self

    def dead_letters(self) -> DataFrame:
        """Return a topic's undecodable messages in full, with the failure reason in ``status``."""
        return self.store.dead_letters.read()

    def _folder(self, *names: str) -> str:
        return subfolder(self.output, *names)

    def _launch(self, **trigger: Any) -> None:
        queries = list(self._queries())
        if isinstance(self.source, DecodedTopic):
            undecodable = self.source.undecodable(self.spark)
            queries.append(
                Query(
                    "dead_letters",
                    undecodable.writeStream.foreachBatch(
                        self.store.dead_letters.append
                    ),
                )
            )
        for name, writer in queries:
            with _temporary_stream_config(self.spark, self.output):
                self.running[name] = writer.trigger(**trigger).start(
                    checkpointLocation=self.store.checkpoint(name)
                )

    @contextmanager
    def _stopping_on_failure(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self.stop()
            raise


class WindowedJob(StreamJob):
    """A job that keeps each window open until its deployment's event time passes its end by the allowed lateness."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, source, output)
        self.policy = policy

    def drain(self) -> Self:
        """Process all available rows, close each deployment's windows through that of its latest row, and stop.

        Unless the source is rate-limited, the backlog is a single batch whose rows cannot make each other late. The
        job can be restarted afterwards; rows for the windows closed here then count as late.
        """
        if self.source.is_paced:
            self.catch_up()
        marker = self.spark.range(1, numPartitions=1).select(
            F.lit(True).alias(DRAIN_MARKER)
        )
        marker.write.parquet(self._folder("drain_markers"), mode="append")
        return self.catch_up()

    def _with_drain_markers(self, df: DataFrame) -> DataFrame:
        """Union the stream with the marker rows that ``drain`` writes. All their other columns are null."""
        make_folder(self.spark, self._folder("drain_markers"))
        markers = FileSource(
            self._folder("drain_markers"), f"{DRAIN_MARKER} boolean"
        ).stream(self.spark)
        return df.unionByName(markers, allowMissingColumns=True)
