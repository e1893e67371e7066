"""Parquet catalog tables bucketed by key, so that downstream joins and aggregations on it avoid a shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.sources.folders import make_folder

# Helper column that identifies a row's target output file within its table partition.
PARTITION_COLUMN = "_share"

_ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class BucketedTable:
    """An external table in the session catalog, partitioned by ``split_by`` and bucketed by ``key``."""

    name: str
    path: str
    split_by: str
    key: str
    order: tuple[str, ...]
    buckets: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition so that each output file's rows are in one task, salting large buckets across several files.

        Rows with equal ``order`` values stay colocated, and a grouping that includes ``split_by`` and
        ``PARTITION_COLUMN`` needs no further shuffle. The input is scanned twice, first only to count rows.
        """
        # Matches Spark's own bucketing function.
        bucketed_df = df.withColumn(
            "_bucket", F.pmod(F.hash(self.key), F.lit(self.buckets))
        )
        bucket_keys = [self.split_by, "_bucket"]
        file_counts_df = bucketed_df.groupBy(*bucket_keys).agg(
            F.ceil(F.count("*") / _ROWS_PER_FILE).alias("_files")
        )
        joined_df = bucketed_df.join(
            file_counts_df.where("_files > 1").hint("broadcast"), bucket_keys, "left"
        )
        salt = F.pmod(F.xxhash64(*self.order), F.coalesce("_files", F.lit(1)))
        file_id = salt * self.buckets + F.col("_bucket")
        return joined_df.select(
            *df.columns, file_id.alias(PARTITION_COLUMN)
        ).repartition(self.split_by, PARTITION_COLUMN)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Call ``arrange`` first to avoid many small files."""
        spark = df.sparkSession
        if not spark.catalog.tableExists(self.name):
            self._register(df.drop(PARTITION_COLUMN))
        df.select(*spark.table(self.name).columns).write.insertInto(
            self.name, overwrite=True
        )

    def _register(self, df: DataFrame) -> None:
        """Create the table and recover any partitions that an earlier session wrote to its path."""
        spark = df.sparkSession
        make_folder(spark, self.path)
        spark.sql(
            f"""
            CREATE TABLE IDENTIFIER(:name) ({df.schema.toNullable().toDDL()})
            USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({self.split_by})
            CLUSTERED BY ({self.key}) SORTED BY ({", ".join(self.order)}) INTO {self.buckets} BUCKETS
            LOCATION :path
            """,
            args={"name": self.name, "path": self.path},
        )
        spark.catalog.recoverPartitions(self.name)
