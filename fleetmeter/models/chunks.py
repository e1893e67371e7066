"""Apply a NumPy function to long series in overlapping chunks, so that no task loads an entire series."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.models.seasonal import time_ordered_window
from fleetmeter.runtime import get_fixed_partitions
from fleetmeter.schema import to_ddl

# Takes a slice of a series and its zero-based offset in the series; returns arrays of the same length.
ChunkFn = Callable[[np.ndarray, int], Sequence[np.ndarray]]


def map_chunks(
    windows: DataFrame,
    chunk_fn: ChunkFn,
    outputs: Sequence[str],
    *,
    length: int,
    before: int,
    after: int
) -> DataFrame:
    """Apply ``chunk_fn`` to each deployment's ``avg_gpu_util`` series and add its outputs. NaN becomes null.

    Args:
        windows: One row per deployment and window.
        chunk_fn: The function to apply to each chunk.
        outputs: Column names for the arrays that ``chunk_fn`` returns.
        length: Number of windows per chunk.
        before: Number of preceding windows to include as overlap.
        after: Number of following windows to include as overlap.
    """

    def process_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("offset")
        offsets = chunk["offset"].to_numpy()
        for name, result in zip(
            outputs,
            chunk_fn(chunk["avg_gpu_util"].to_numpy(), int(offsets[0])),
            strict=True,
        ):
            chunk = chunk.append_column(
                name, pa.array(result, pa.float64(), from_pandas=True)
            )
        return chunk.filter(
            pa.array(offsets // length == chunk["chunk"].to_numpy())
        ).drop_columns(["offset", "chunk"])

    offset = F.col("offset")
    chunk_ids = F.sequence(
        F.floor(F.greatest(offset - after, F.lit(0)) / length),
        F.floor((offset + before) / length),
    )
    # Pass timestamps to Python as epoch milliseconds to avoid time zone conversion.
    rows = windows.withColumn("window_start", F.unix_millis("window_start"))
    chunks = rows.withColumn(
        "offset", F.row_number().over(time_ordered_window()) - 1
    ).withColumn("chunk", F.explode(chunk_ids))
    return (
        chunks.repartition(
            get_fixed_partitions(windows.sparkSession), "deployment_id", "chunk"
        )
        .groupBy("deployment_id", "chunk")
        .applyInArrow(
            process_chunk,
            to_ddl({**dict(rows.dtypes), **dict.fromkeys(outputs, "double")}),
        )
        .withColumn("window_start", F.timestamp_millis("window_start"))
    )
