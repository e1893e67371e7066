"""Replay a stored log into a streaming job as a series of deliveries, in the original arrival order."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.clock import HOUR_MS, floor_ms
from fleetmeter.operators.selection import filter_by_arrival_time
from fleetmeter.runtime import run_together
from fleetmeter.schema import to_ddl
from fleetmeter.sources.files import FileSource
from fleetmeter.sources.folders import exists, make_folder, rename, subfolder
from fleetmeter.streaming.job import StreamJob

# A half-open range [start, end) of arrival times in epoch milliseconds.
Span = tuple[int, int]

# The log is in arrival order, so one span covers few input splits and writing it alone would leave most cores idle.
_MAX_CONCURRENT_SPANS = 8
# Each row group is read by a single task. Small row groups let all cores read a delivery, even if it has few files.
_ROW_GROUP_BYTES = 2 << 20


@dataclass(frozen=True)
class Replay:
    """Replay a log with ``appended_at`` by delivering its rows to a job's input folder."""

    log: DataFrame
    inbox: str

    def source(self) -> FileSource:
        """Return the file source that the job should read."""
        make_folder(self.log.sparkSession, self.inbox)
        return FileSource(
            self.inbox, to_ddl(self.log.dtypes), options={"recursiveFileLookup": "true"}
        )

    def equal_spans(self, num_spans: int) -> list[Span]:
        """Split the time range from the first to the last arrival into equal spans."""
        first_ms, last_ms = self.log.agg(
            F.unix_millis(F.min("appended_at")), F.unix_millis(F.max("appended_at"))
        ).first()
        if first_ms is None:
            return []
        span_ms = (last_ms - first_ms) // num_spans + 1
        return [
            (start, start + span_ms) for start in range(first_ms, last_ms + 1, span_ms)
        ]

    def hourly_spans(self) -> list[Span]:
        """Return a span for each UTC hour in which rows arrived, oldest first."""
        hours = (
            self.log.select(floor_ms(F.unix_millis("appended_at"), HOUR_MS))
            .distinct()
            .collect()
        )
        return sorted((start, start + HOUR_MS) for (start,) in hours)

    def play(self, job: StreamJob, spans: Iterable[Span]) -> None:
        """Deliver each span's rows and let the job catch up. Previously delivered spans are not duplicated."""
        remaining_spans = iter(spans)
        while next_spans := list(islice(remaining_spans, _MAX_CONCURRENT_SPANS)):
            staged_folders = self._prepare(next_spans)
            for start, _ in next_spans:
                if start in staged_folders:
                    rename(
                        self.log.sparkSession,
                        staged_folders.pop(start),
                        self._delivery(start),
                    )
                job.catch_up()

    def _delivery(self, start: int) -> str:
        return subfolder(self.inbox, f"from-{start}")

    def _prepare(self, spans: list[Span]) -> dict[int, str]:
        """Stage undelivered spans concurrently in folders that Spark readers skip. Return the folders by span start."""
        spark = self.log.sparkSession
        folders = {}
        writes = []
        for start, end in spans:
            if start not in folders and not exists(spark, self._delivery(start)):
                folders[start] = subfolder(self.inbox, f"_prepared-{uuid.uuid4().hex}")
                writer = filter_by_arrival_time(self.log, start, end).write.option(
                    "parquet.block.size", _ROW_GROUP_BYTES
                )
                writes.append(partial(writer.parquet, folders[start]))
        run_together(spark, writes)
        return folders
