"""Streaming ingestion: convert scrapes and encoded messages to telemetry records, and deduplicate records."""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.operators import bridge
from fleetmeter.runtime import cached, run_together, ensure_parallelism
from fleetmeter.schema import GPU_KEY, RECORD_FIELDS, RECORD_SCHEMA
from fleetmeter.sources.files import Source
from fleetmeter.sources.frames import OK, dead_letters, decode_frames
from fleetmeter.sources.registry import RecordSchema
from fleetmeter.sources.tables import BATCH, LOOKUP_PERIOD_MS, BucketedTable
from fleetmeter.streaming.job import Query, StreamJob


class ScrapeIngestJob(StreamJob):
    """Maintain one telemetry record per polling tick, from exporter scrapes that may arrive separately, late or twice.

    The readings extracted from each scrape are stored. Only the ticks that a batch affects are merged with their
    earlier readings and upserted. A late scrape therefore completes its record, and a newer fetch can move a tick
    into or out of quarantine.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        period_ms: int = LOOKUP_PERIOD_MS,
    ) -> None:
        super().__init__(spark, source, output)
        self._readings = BucketedTable(
            spark, self._folder("readings"), bridge.READINGS_SCHEMA, "ts", period_ms
        )
        schema = f"node_id bigint, {RECORD_SCHEMA}, problems string"
        self._ticks = BucketedTable(
            spark, self._folder("ticks"), schema, "ts", upsert_key=bridge.TICK_KEY
        )

    def records(self) -> DataFrame:
        """Return the current record of every tick that passes validation."""
        return self._ticks.read().where(F.col("problems") == "").drop("problems")

    def quarantine(self) -> DataFrame:
        """Return the ticks that currently fail validation, with their errors in ``problems``."""
        return (
            self._ticks.read()
            .where(F.col("problems") != "")
            .select(*bridge.TICK_KEY, "problems")
        )

    def _queries(self) -> Iterator[Query]:
        yield Query(
            "ticks",
            self.source.stream(self.spark).writeStream.foreachBatch(self._upsert),
        )

    def _upsert(self, scrapes: DataFrame, batch_id: int) -> None:
        with cached(bridge.extract_readings(ensure_parallelism(scrapes))) as incoming:
            existing = self._readings.matching(incoming.select(*bridge.TICK_KEY)).where(
                F.col(BATCH) < batch_id
            )
            ticks = bridge.build_validated_records(
                bridge.get_latest_readings(incoming.unionByName(existing.drop(BATCH)))
            )
            writes = [
                partial(self._ticks.append, ticks, batch_id),
                partial(self._readings.append, incoming, batch_id),
            ]
            run_together(scrapes.sparkSession, writes)


class TopicDecodeJob(StreamJob):
    """Decode the telemetry topic into a table, and route undecodable messages to a dead-letter table."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        registry: Mapping[int, RecordSchema],
    ) -> None:
        super().__init__(spark, source, output)
        self._registry = registry
        schema = f"frame_id bigint, appended_at timestamp, {RECORD_SCHEMA}"
        self._decoded = BucketedTable(spark, self._folder("telemetry"), schema, "ts")

    def records(self) -> DataFrame:
        """Return the decoded records, each with the ``frame_id`` and ``appended_at`` of its message."""
        return self._decoded.read()

    def _queries(self) -> Iterator[Query]:
        decoded = decode_frames(self.source.stream(self.spark), self._registry)
        yield Query("frames", decoded.writeStream.foreachBatch(self._sort_out))

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as decoded:
            valid_records = decoded.where(F.col("status") == OK).select(
                "frame_id", "appended_at", *RECORD_FIELDS
            )
            self._decoded.append(valid_records, batch_id)
            self.store.dead_letters.append(dead_letters(decoded), batch_id)


class DeduplicationJob(StreamJob):
    """Append each distinct telemetry record exactly once, no matter how late a duplicate arrives.

    Doing this with streaming state would require keeping every record indefinitely. A duplicate has the same GPU and
    poll time as its original, so each batch is instead compared only with the stored records that share those keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        period_ms: int = LOOKUP_PERIOD_MS,
    ) -> None:
        super().__init__(spark, source, output)
        self._clean = BucketedTable(
            spark, self._folder("telemetry"), RECORD_SCHEMA, "ts", period_ms
        )

    def records(self) -> DataFrame:
        """Return the deduplicated records written so far."""
        return self._clean.read()

    def _queries(self) -> Iterator[Query]:
        records = self.source.stream(self.spark).select(*RECORD_FIELDS)
        yield Query("records", records.writeStream.foreachBatch(self._append_new))

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self._clean.matching(batch_df.select(*GPU_KEY, "ts")).where(
            F.col(BATCH) < batch_id
        )
        self._clean.append(batch_df.subtract(existing.drop(BATCH)), batch_id)
