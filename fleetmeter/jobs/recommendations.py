"""Generate and store one text-model recommendation per idle event, skipping events that already have one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.clock import HOUR_MS, floor_ms
from fleetmeter.operators.advice import (
    DEFAULT_INSTRUCTION,
    TextModel,
    offline_model,
    with_recommendations,
)
from fleetmeter.operators.windows import WINDOW_KEY
from fleetmeter.runtime import get_fixed_partitions, new_workspace_path
from fleetmeter.sources.files import read_output
from fleetmeter.sources.folders import list_numeric_suffixes, subfolder

_EVENT_SCHEMA = "deployment_id string, window_start timestamp, event_type string"


def _filter_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return incoming.join(existing, list(WINDOW_KEY), "left_anti")


def generate_recommendations(
    events: DataFrame,
    output_path: str,
    model: TextModel = offline_model,
    instruction: str = DEFAULT_INSTRUCTION,
) -> DataFrame:
    """Stage new events, generate any missing recommendations, and return all stored recommendations.

    Model output can be nondeterministic, so both tables are append-only: neither a rerun nor a task retry can
    overwrite or duplicate a recommendation. Events are processed in hourly batches, oldest first, so a failure
    loses at most one batch of results.
    """
    spark = events.sparkSession
    staging_path = subfolder(output_path, "events")
    results_path = subfolder(output_path, "recommendations")

    def read_staged_events() -> DataFrame:
        return read_output(spark, staging_path, f"{_EVENT_SCHEMA}, summary string")

    def read_results() -> DataFrame:
        return read_output(
            spark, results_path, f"{_EVENT_SCHEMA}, recommendation string"
        )

    new_events = _filter_new_rows(
        read_staged_events(), events.select(*WINDOW_KEY, "event_type", "summary")
    )
    new_events.write.parquet(staging_path, mode="append")

    pending_path = new_workspace_path(spark, "questions")
    hour = floor_ms(F.unix_millis("window_start"), HOUR_MS)
    _filter_new_rows(read_results(), read_staged_events()).withColumn(
        "hour_ms", hour
    ).write.partitionBy("hour_ms").parquet(pending_path)
    for hour_ms in list_numeric_suffixes(spark, pending_path, "hour_ms="):
        batch = read_output(
            spark,
            subfolder(pending_path, f"hour_ms={hour_ms}"),
            f"{_EVENT_SCHEMA}, summary string",
        )
        partitioned = batch.repartition(
            get_fixed_partitions(spark), *WINDOW_KEY
        ).sortWithinPartitions(*WINDOW_KEY)
        with_recommendations(partitioned, model, instruction).drop(
            "summary"
        ).write.parquet(results_path, mode="append")
    return read_results()
