"""JSON Lines storage partitioned by ``year=/month=/day=/hour=`` in UTC, used by the raw archive and alert lakes."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.clock import HOUR_MS, to_epoch_ms, utc_date, utc_hour
from fleetmeter.schema import RECORD_SCHEMA
from fleetmeter.sources.files import create_empty_df, read_partitions
from fleetmeter.sources.folders import exists

_PARTITION_COLUMNS = ("year", "month", "day", "hour")
# Every line repeats all field names, so even the fastest gzip level compresses well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class HourlyLake:
    """An hourly partitioned dataset at ``path`` with the given schema. A malformed line fails the read.

    Attributes:
        time_column: The column that determines a row's partition: a timestamp or epoch milliseconds.
        records_per_file: The maximum number of rows per file.
        is_sparse: Whether to rebalance each micro-batch by hour first, because tasks have too few rows to fill a file.
        is_compressed: Whether new files are gzipped. Reads support any mix of compressed and uncompressed files.
    """

    path: str
    schema: str
    time_column: str
    records_per_file: int = 1_000
    is_sparse: bool = False
    is_compressed: bool = False

    def write(self, df: DataFrame) -> None:
        """Overwrite the hourly partitions present in ``df``, leaving all others unchanged."""
        self._replace(self._with_folders(df), _PARTITION_COLUMNS)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own ``batch_id`` partition within each hour, so that replays are idempotent."""
        batch_df = self._with_folders(df).withColumn("batch_id", F.lit(batch_id))
        self._replace(
            (
                batch_df.hint("rebalance", *_PARTITION_COLUMNS)
                if self.is_sparse
                else batch_df
            ),
            (*_PARTITION_COLUMNS, "batch_id"),
        )

    def read(self, spark: SparkSession, max_batch_id: int | None = None) -> DataFrame:
        """Read all rows with their partition's ``hour_start``, excluding batches after ``max_batch_id`` if given."""
        schema = self._stored_schema
        path_exists = exists(spark, self.path)
        df = (
            spark.read.json(self.path, schema, mode="FAILFAST")
            if path_exists
            else create_empty_df(spark, schema)
        )
        if max_batch_id is not None:
            df = df.where(F.coalesce("batch_id", F.lit(-1)) <= max_batch_id)
        return self._from_folders(df)

    def read_range(self, spark: SparkSession, start_ms: int, end_ms: int) -> DataFrame:
        """Read the rows in ``[start_ms, end_ms)``. Partitions outside the range are neither listed nor scanned."""
        hours_ms = range(start_ms - start_ms % HOUR_MS, end_ms, HOUR_MS)
        hour_starts = (
            datetime.fromtimestamp(hour_ms // 1000, UTC) for hour_ms in hours_ms
        )
        partitions = [
            f"{start:year=%Y/month=%m/day=%d/hour=%H}" for start in hour_starts
        ]
        df = self._from_folders(
            read_partitions(spark, self.path, partitions, self._stored_schema, "json")
        )
        return df.where(to_epoch_ms(df, self.time_column).between(start_ms, end_ms - 1))

    @property
    def _stored_schema(self) -> str:
        return ", ".join(
            [
                self.schema,
                *(f"{name} int" for name in _PARTITION_COLUMNS),
                "batch_id bigint",
            ]
        )

    def _with_folders(self, df: DataFrame) -> DataFrame:
        epoch_ms = to_epoch_ms(df, self.time_column)
        date = utc_date(epoch_ms)
        date_parts = {
            "month": F.month(date),
            "day": F.day(date),
            "hour": utc_hour(epoch_ms),
        }
        padded_parts = {
            name: F.lpad(part.cast("string"), 2, "0")
            for name, part in date_parts.items()
        }
        return df.withColumns({"year": F.year(date), **padded_parts})

    def _replace(self, df: DataFrame, partition_cols: tuple[str, ...]) -> None:
        writer = df.write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=self.records_per_file
        )
        if self.is_compressed:
            writer = writer.options(**_GZIP_OPTIONS)
        writer.partitionBy(*partition_cols).json(self.path, mode="overwrite")

    @staticmethod
    def _from_folders(df: DataFrame) -> DataFrame:
        epoch_hours = F.unix_date(F.make_date("year", "month", "day")).cast(
            "bigint"
        ) * 24 + F.col("hour")
        return df.withColumn(
            "hour_start", F.timestamp_millis(epoch_hours * HOUR_MS)
        ).drop(*_PARTITION_COLUMNS, "batch_id")


def get_raw_archive(
    path: str, records_per_file: int = HourlyLake.records_per_file
) -> HourlyLake:
    """Return the gzipped telemetry archive, partitioned by poll time. ``record_id`` is null if the source had none."""
    return HourlyLake(
        path,
        f"record_id bigint, {RECORD_SCHEMA}",
        "ts",
        records_per_file,
        is_compressed=True,
    )
