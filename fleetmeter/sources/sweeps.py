"""Load sweep I/O: gzip JSON captures as input, and one frontier CSV per run as output.

Both are partitioned into ``run_id=<n>`` folders, so one job can read or write any number of runs.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetmeter.runtime import get_fixed_partitions
from fleetmeter.schema import RECORD_FIELDS, SWEEP_SAMPLES_SCHEMA, to_ddl

# Column names and types of a frontier CSV, in order.
_FRONTIER_TYPES = {
    "concurrency": "int",
    "power_w": "double",
    "useful_tok_s": "double",
    "gen_tok_s": "double",
    "j_per_1k": "bigint",
    "j_per_1k_gen_only": "bigint",
    "j_per_1k_counter": "bigint",
}
# Gzip is not splittable, so a very long capture is written as multiple files.
_LINES_PER_CAPTURE_FILE = 10_000


def _overwrite_runs_writer(df: DataFrame) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
    )


def write_captures(samples: DataFrame, folder: str) -> None:
    """Write each run's samples as gzip JSON lines in capture order, leaving other runs untouched."""
    file_index = F.floor(F.col("line_no") / _LINES_PER_CAPTURE_FILE)
    repartitioned = samples.repartition(
        get_fixed_partitions(samples.sparkSession), "run_id", file_index
    )
    writer = _overwrite_runs_writer(
        repartitioned.sortWithinPartitions("run_id", "line_no")
    )
    writer.option("maxRecordsPerFile", _LINES_PER_CAPTURE_FILE).json(
        folder, compression="gzip"
    )


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the samples of all runs: ``run_id``, ``line_no`` and the record fields.

    A capture may be a single gzip file of records without ``line_no``. The generated values then increase in file
    order but may not be consecutive. A malformed line raises an error.
    """
    samples = spark.read.json(folder, SWEEP_SAMPLES_SCHEMA, mode="FAILFAST")
    line_no = F.coalesce("line_no", F.monotonically_increasing_id()).alias("line_no")
    return samples.select("run_id", line_no, *RECORD_FIELDS)


def write_frontiers(frontier: DataFrame, folder: str) -> None:
    """Write one CSV with a header per non-empty run, sorted by concurrency and with nulls as empty fields.

    Only the partitions of those runs are overwritten.
    """
    output_df = frontier.select("run_id", *_FRONTIER_TYPES)
    # There are few rows but many output files, so repartition to spread the runs across all tasks.
    repartitioned = output_df.repartition(
        get_fixed_partitions(output_df.sparkSession), F.xxhash64("run_id")
    )
    _overwrite_runs_writer(
        repartitioned.sortWithinPartitions("run_id", "concurrency")
    ).csv(folder, header=True)


def read_frontiers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published frontiers of all runs. A mismatched header or a malformed field raises an error."""
    schema = f"run_id bigint, {to_ddl(_FRONTIER_TYPES)}"
    frontiers = spark.read.csv(
        folder, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return frontiers.select("run_id", *_FRONTIER_TYPES)
