"""Batch and streaming readers for file-based tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.schema import RECORD_SCHEMA, TABLE_SCHEMAS
from fleetmeter.sources.folders import exists, is_file, subfolder

# Spark ships this class in its core, while the short name "avro" needs an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


class Source(Protocol):
    """An input source for a streaming job."""

    @property
    def is_paced(self) -> bool:
        """Whether a rate limit splits a backlog into multiple micro-batches."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available rows as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and new rows as a stream."""


@dataclass(frozen=True)
class FileSource:
    """A file, or a folder that receives new files, in Parquet, JSON, Avro or another Spark format.

    A text line that does not match the schema fails the read; ``jobs.ingest.ingest_lines`` can filter out such lines.
    """

    path: str
    schema: str = RECORD_SCHEMA
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_paced(self) -> bool:
        """Whether an option such as ``maxFilesPerTrigger`` limits the micro-batch size."""
        return any(name.lower().endswith("pertrigger") for name in self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available rows as a batch."""
        return spark.read.load(self.path, self._provider, self.schema, **self._settings)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and new files as a stream."""
        path = self.path
        if is_file(spark, path):
            # Spark only streams folders and glob patterns, so convert a single file path to a matching glob.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        return spark.readStream.load(
            path, self._provider, self.schema, **self._settings
        )

    @property
    def _settings(self) -> dict[str, str]:
        return {"mode": "FAILFAST", **self.options}

    @property
    def _provider(self) -> str:
        return AVRO_FORMAT if self.format == "avro" else self.format


def table_source(data_dir: str, name: str) -> FileSource:
    """Return the source for the input table at ``<data_dir>/<name>.parquet``."""
    return FileSource(subfolder(data_dir, f"{name}.parquet"), TABLE_SCHEMAS[name])


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return table_source(data_dir, name).read(spark)


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the telemetry log, the input table for most queries."""
    return load_table(spark, data_dir, "gpu_telemetry")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_output(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a job's Parquet output without its metadata columns. The result is empty if the folder is missing."""
    empty_df = create_empty_df(spark, schema)
    return (
        spark.read.schema(schema).parquet(folder).select(*empty_df.columns)
        if exists(spark, folder)
        else empty_df
    )


def read_partitions(
    spark: SparkSession,
    folder: str,
    partitions: Sequence[str],
    schema: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the given partition folders without listing the rest of the table. Missing partitions are skipped."""
    existing_paths = [
        path for name in partitions if exists(spark, path := subfolder(folder, name))
    ]
    reader = spark.read.options(basePath=folder, mode="FAILFAST")
    return (
        reader.load(existing_paths, file_format, schema)
        if existing_paths
        else create_empty_df(spark, schema)
    )


def cluster_by_deployment(
    df: DataFrame, *sort_cols: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Cluster and sort rows by deployment before a write, to enable data skipping on read.

    Spark splits a deployment that is too large for one file. ``partition_cols`` are the table's partition columns.
    """
    keys = [*partition_cols, "deployment_id"]
    return df.hint("rebalance", *keys).sortWithinPartitions(*keys, *sort_cols)
