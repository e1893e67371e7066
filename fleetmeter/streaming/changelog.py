"""Early results: each micro-batch publishes a new revision of every window it has rows for."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.jobs.incremental import (
    DELIVERY_PARTIAL_SCHEMA,
    REVISED_WINDOW_SCHEMA,
    aggregate_by_delivery,
    compute_window_revisions,
)
from fleetmeter.operators.windows import WINDOW_INPUT_COLUMNS, WINDOW_KEY
from fleetmeter.runtime import cached, run_together
from fleetmeter.sources.files import Source
from fleetmeter.sources.tables import (
    BATCH,
    LOOKUP_PERIOD_MS,
    BucketedTable,
    get_latest_rows,
)
from fleetmeter.streaming.job import Query, StreamJob


def get_latest_revisions(
    changelog: DataFrame, version_column: str = "revision"
) -> DataFrame:
    """Return the latest changelog row for each window, regardless of row order or duplicates."""
    return get_latest_rows(changelog, WINDOW_KEY, version_column)


class WindowChangelogJob(StreamJob):
    """Append every window revision to a changelog, and upsert it into a table of current revisions.

    Windows never close, so late rows are always included. The job holds no streaming state. It stores each batch's
    partial aggregates per GPU and window, and reads and writes only the windows that a batch affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        policy: Policy = DEFAULT_POLICY,
        period_ms: int = LOOKUP_PERIOD_MS,
    ) -> None:
        super().__init__(spark, source, output)
        self._policy = policy
        self._partials = BucketedTable(
            spark,
            self._folder("partials"),
            DELIVERY_PARTIAL_SCHEMA,
            period_ms=period_ms,
        )
        self._changelog = BucketedTable(
            spark, self._folder("changelog"), REVISED_WINDOW_SCHEMA
        )
        self._current = BucketedTable(
            spark, self._folder("windows"), REVISED_WINDOW_SCHEMA, upsert_key=WINDOW_KEY
        )

    def current(self) -> DataFrame:
        """Return the latest revision of each window."""
        return self._current.read()

    def changelog(self) -> DataFrame:
        """Return all published revisions. ``last_delivery`` is the batch that published each one."""
        return self._changelog.read()

    def _queries(self) -> Iterator[Query]:
        records = self.source.stream(self.spark).select(*WINDOW_INPUT_COLUMNS)
        yield Query("revisions", records.writeStream.foreachBatch(self._revise))

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_by_delivery(batch_df, F.lit(batch_id), self._policy)
        ) as new_partials:
            prior_partials = self._partials.matching(
                new_partials.select(*WINDOW_KEY)
            ).where(F.col(BATCH) < batch_id)
            with cached(
                compute_window_revisions(
                    new_partials.unionByName(prior_partials.drop(BATCH))
                )
            ) as revisions:
                writes = [
                    partial(table.append, revisions, batch_id)
                    for table in (self._changelog, self._current)
                ]
                run_together(batch_df.sparkSession, writes)
            self._partials.append(new_partials, batch_id)
