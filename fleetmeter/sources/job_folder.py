"""Output folder layout common to all streaming jobs: checkpoints, state, late records and dead letters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.schema import TABLE_SCHEMAS
from fleetmeter.sources.files import read_output
from fleetmeter.sources.folders import list_numeric_suffixes, subfolder
from fleetmeter.sources.tables import BucketedTable

# Names of the streaming query that finalizes a job's windows and of the state it persists between micro-batches.
WINDOWS_QUERY = "windows"
CLOCKS = "clocks"
OPEN_WINDOWS = "open"
SERIES_STATES = "states"


@dataclass(frozen=True)
class JobFolder:
    """The output folder of a streaming job."""

    spark: SparkSession
    folder: str

    @property
    def late_records(self) -> BucketedTable:
        """Records that arrived after their window closed. ``record_id`` is null if the source has none."""
        schema = "record_id bigint, deployment_id string, gpu_uuid string, ts bigint"
        return BucketedTable(
            self.spark, subfolder(self.folder, "late_records"), schema, "ts"
        )

    @property
    def dead_letters(self) -> BucketedTable:
        """Raw messages that could not be decoded, with the failure reason in ``status``."""
        schema = f"{TABLE_SCHEMAS['topic_frames']}, status string"
        return BucketedTable(
            self.spark,
            subfolder(self.folder, "dead_letters"),
            schema,
            "appended_at",
            bucket_by="status",
        )

    def checkpoint(self, query_name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return subfolder(self.folder, "checkpoints", query_name)

    def last_batch(self, query_name: str) -> int:
        """Return the ID of the query's last committed batch, which is never replayed, or -1 if there is none."""
        return max(
            list_numeric_suffixes(
                self.spark, subfolder(self.checkpoint(query_name), "commits")
            ),
            default=-1,
        )

    def carry(self, state_name: str, state_df: DataFrame, batch_id: int) -> None:
        """Save the given batch's state for the next batch to read."""
        state_df.write.parquet(self._carried_in(state_name, batch_id), mode="overwrite")

    def carried(self, state_name: str, schema: str, batch_id: int) -> DataFrame:
        """Load the state saved by the given batch. The result is empty before the first batch."""
        return read_output(self.spark, self._carried_in(state_name, batch_id), schema)

    def _carried_in(self, state_name: str, batch_id: int) -> str:
        """Return the state path. Batches alternate between two folders so a replay can still read the prior state."""
        return subfolder(self.folder, "carried", f"{state_name}-{batch_id % 2}")
