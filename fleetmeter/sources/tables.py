"""Parquet tables partitioned by event time, so that reads and writes touch only the relevant partitions."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.clock import HOUR_MS, MINUTE_MS, to_epoch_ms, floor_ms
from fleetmeter.sources.files import create_empty_df, read_output, read_partitions
from fleetmeter.sources.folders import list_numeric_suffixes, subfolder, touch

BUCKETS_CONFIG_KEY = "spark.fleetmeter.table.buckets"
PERIOD = "period_start_ms"
BUCKET = "bucket"
BATCH = "batch_id"
# Partition period for tables that every micro-batch queries. It limits the number of folders a lookup must list.
LOOKUP_PERIOD_MS = 10 * MINUTE_MS

_DEFAULT_BUCKETS = "4"
# Batch ID of compacted or backfilled rows. It sorts before all real batch IDs.
_BASE_BATCH_ID = -1
# Every N batches, the writer compacts periods that hold at least N batches but none of the latest N.
_COMPACTION_IDLE_BATCHES = 12
# Each pass checks at most this many periods, round-robin, so compaction cost does not grow with table age.
_MAX_PERIODS_PER_PASS = 48


def get_latest_rows(
    df: DataFrame, key: Collection[str], version_column: str
) -> DataFrame:
    """Return the row with the highest version for each key, regardless of row order or duplicates."""
    value_struct = F.struct(*(name for name in df.columns if name not in key))
    latest = df.groupBy(*key).agg(
        F.max_by(value_struct, version_column).alias("newest")
    )
    return latest.select(*key, "newest.*").select(*df.columns)


@dataclass(frozen=True)
class BucketedTable:
    """A single-writer table, appended to in batches and partitioned as ``period_start_ms=/bucket=/batch_id=``.

    A row's partition is given by the period of ``time_column`` and the hash bucket of ``bucket_by``. The bucket count
    is read from ``spark.fleetmeter.table.buckets`` at table creation and never changes. With an ``upsert_key``, which
    must determine the partition, a row supersedes rows with the same key in earlier batches: readers skip them, and
    compaction drops them.
    """

    spark: SparkSession
    folder: str
    schema: str
    time_column: str = "window_start"
    period_ms: int = HOUR_MS
    bucket_by: str = "deployment_id"
    upsert_key: tuple[str, ...] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch idempotently: a replayed batch overwrites its previous attempt."""
        self.append_batches(df.withColumn(BATCH, F.lit(batch_id)))
        cycle, offset = divmod(batch_id, _COMPACTION_IDLE_BATCHES)
        if cycle and not offset:
            periods = self._periods()
            stride = len(periods) // _MAX_PERIODS_PER_PASS + 1
            self._compact(
                periods[cycle % stride :: stride],
                batch_id - _COMPACTION_IDLE_BATCHES,
                _COMPACTION_IDLE_BATCHES,
            )

    def append_batches(self, df: DataFrame) -> None:
        """Append several complete batches, identified by the ``batch_id`` column. This is also idempotent."""
        self._finish_compaction()
        writer = self._writer(self._with_cells(df), PERIOD, BUCKET)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._finish_compaction()
        num_buckets = self._buckets()
        base_batch = self._with_cells(df).withColumn(BATCH, F.lit(_BASE_BATCH_ID))
        self._writer(base_batch, PERIOD, BUCKET).parquet(self.folder)
        touch(self.spark, subfolder(self.folder, f"_buckets-{num_buckets}"))

    def read(
        self,
        start_ms: int | None = None,
        end_ms: int | None = None,
        key: str | None = None,
    ) -> DataFrame:
        """Read rows, optionally filtered to ``[start_ms, end_ms)`` or a ``bucket_by`` value, with partition pruning."""
        start = -(2**63) if start_ms is None else start_ms
        end = 2**63 if end_ms is None else end_ms
        folders = [
            f"{PERIOD}={period}"
            for period in self._periods()
            if start - self.period_ms < period < end
        ]
        if key is not None and folders:
            bucket = self.spark.range(1).select(self._bucket_of(F.lit(key))).first()[0]
            folders = [subfolder(folder, f"{BUCKET}={bucket}") for folder in folders]
        df = self._read_folders(folders)
        if (start_ms, end_ms) != (None, None):
            df = df.where(to_epoch_ms(df, self.time_column).between(start, end - 1))
        return self._current(
            df if key is None else df.where(F.col(self.bucket_by) == key)
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows, with ``batch_id``, that match a row of ``keys`` on all of its columns.

        Those columns must determine the partition. Only the matching partitions are listed, and only files that
        overlap the keys' time range are read. Only the table's writer should call this.
        """
        self._finish_compaction()
        time_ms = to_epoch_ms(keys, self.time_column)
        by_period = self._with_cells(keys).groupBy(PERIOD)
        bounds = (
            by_period.agg(F.collect_set(BUCKET), F.min(time_ms), F.max(time_ms))
            .dropna()
            .collect()
        )
        partitions = [
            f"{PERIOD}={period}/{BUCKET}={bucket}"
            for period, buckets, _, _ in bounds
            for bucket in buckets
        ]
        cast_fn = (
            "timestamp_millis"
            if dict(keys.dtypes)[self.time_column] == "timestamp"
            else "bigint"
        )
        predicates = [
            f"{self.time_column} BETWEEN {cast_fn}({start}) AND {cast_fn}({end})"
            for *_, start, end in bounds
        ]
        stored = self._read_folders(partitions).where(
            " OR ".join(predicates) or "false"
        )
        return (
            stored.join(keys, keys.columns, "semi")
            .select(*stored.columns)
            .drop(PERIOD, BUCKET)
        )

    def compact(self, last_batch: int) -> None:
        """Compact every period with no batch after ``last_batch``. Batches up to it must never be replayed afterwards.

        Each period is staged first, so a failure loses no data: the next write completes the swap. Until then, that
        period is missing from reads.
        """
        self._finish_compaction()
        self._compact(self._periods(), last_batch, min_batches=2)

    def _compact(self, periods: list[int], last_batch: int, min_batches: int) -> None:
        for period in periods:
            batch_ids = list_numeric_suffixes(
                self.spark,
                subfolder(self.folder, f"{PERIOD}={period}"),
                f"{BATCH}=",
                depth=2,
            )
            if len(batch_ids) >= min_batches and batch_ids[-1] <= last_batch:
                self._current(self._read_folders([f"{PERIOD}={period}"])).write.parquet(
                    self._aside, mode="overwrite"
                )
                touch(self.spark, subfolder(self._aside, f"_replaces-{period}"))
                self._finish_compaction()

    def _finish_compaction(self) -> None:
        for period in list_numeric_suffixes(self.spark, self._aside, "_replaces-"):
            staged = self._with_cells(
                read_output(self.spark, self._aside, self.schema)
            ).drop(PERIOD)
            writer = self._writer(
                staged.withColumn(BATCH, F.lit(_BASE_BATCH_ID)), BUCKET
            )
            writer.parquet(subfolder(self.folder, f"{PERIOD}={period}"))
            create_empty_df(self.spark, self.schema).write.parquet(
                self._aside, mode="overwrite"
            )

    @property
    def _aside(self) -> str:
        return f"{self.folder.rstrip('/')}.compacting"

    def _periods(self) -> list[int]:
        return list_numeric_suffixes(self.spark, self.folder, f"{PERIOD}=")

    def _buckets(self) -> int:
        if stored_counts := list_numeric_suffixes(self.spark, self.folder, "_buckets-"):
            return stored_counts[0]
        num_buckets = int(self.spark.conf.get(BUCKETS_CONFIG_KEY, _DEFAULT_BUCKETS))
        touch(self.spark, subfolder(self.folder, f"_buckets-{num_buckets}"))
        return num_buckets

    def _bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._buckets()))

    def _with_cells(self, df: DataFrame) -> DataFrame:
        period = F.coalesce(
            floor_ms(to_epoch_ms(df, self.time_column), self.period_ms), F.lit(0)
        )
        return df.withColumns(
            {PERIOD: period, BUCKET: self._bucket_of(F.col(self.bucket_by))}
        )

    def _writer(self, df: DataFrame, *part_cols: str) -> DataFrameWriter:
        """Build a writer that emits one file per partition (more if it is large), sorted by bucket key and time."""
        sorted_df = df.hint("rebalance", *part_cols).sortWithinPartitions(
            *part_cols, BATCH, self.bucket_by, self.time_column
        )
        return (
            sorted_df.write.partitionBy(*part_cols, BATCH)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )

    def _read_folders(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, {PERIOD} bigint, {BUCKET} int, {BATCH} bigint"
        return read_partitions(self.spark, self.folder, folders, schema)

    def _current(self, stored: DataFrame) -> DataFrame:
        df = stored.drop(PERIOD, BUCKET)
        return (
            get_latest_rows(df, self.upsert_key, BATCH) if self.upsert_key else df
        ).drop(BATCH)


@dataclass(frozen=True)
class HourlyTable:
    """A table that batch jobs overwrite by hourly partition."""

    spark: SparkSession
    folder: str
    schema: str
    time_column: str

    def replace(self, df: DataFrame) -> None:
        """Overwrite the hourly partitions present in ``df``, leaving all others untouched."""
        hourly = df.withColumn(
            PERIOD, floor_ms(to_epoch_ms(df, self.time_column), HOUR_MS)
        )
        writer = hourly.write.partitionBy(PERIOD).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder, mode="overwrite")

    def read(self) -> DataFrame:
        """Read the entire table."""
        return read_output(self.spark, self.folder, self.schema)
