"""Tie-breaking between identical rows without shuffling them into a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.staging import materialize


def keep_one_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return all rows, leaving ``kept`` true on only one of the flagged rows in each group.

    Rows get unique ids, which are materialized so that a retry cannot change them. Each group's minimum id is
    partially aggregated before the shuffle and joined back by id, so no stage has a hot key.
    """
    with_ids = materialize(
        df.withColumn("serial", F.monotonically_increasing_id()), "marks"
    )
    min_ids = (
        with_ids.where("kept")
        .groupBy("kept", *group_cols)
        .agg(F.min("serial").alias("serial"))
    )
    joined = with_ids.drop("kept").join(
        min_ids.select("serial", "kept").hint("merge"), "serial", "left"
    )
    return joined.drop("serial").fillna({"kept": False})
