"""Apply a stateful step function to each deployment's windows in time order, resuming from saved state."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.runtime import get_fixed_partitions
from fleetmeter.schema import to_ddl

STATE_SCHEMA = "deployment_id string, state array<double>"

State = Sequence[float]
# Takes a deployment's state (initially empty) and the values of its next windows. Returns the new state and one
# array per output column. The result must not depend on how the values are split into batches.
StepFn = Callable[[State, np.ndarray], tuple[State, Sequence[np.ndarray]]]


def fold_windows(
    windows: DataFrame,
    states: DataFrame,
    step: StepFn,
    outputs: Sequence[str],
    value: str = "avg_gpu_util",
) -> DataFrame:
    """Return the windows with ``outputs`` added, plus updated state rows. Separate them with ``split_fold_result``.

    Spark sorts the rows and Python processes one batch at a time, so no series has to fit in memory. NaN becomes null.
    """

    def fold_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_states = []
        for batch in batches:
            values, results = batch[value].to_numpy(zero_copy_only=False), np.full(
                (len(outputs), len(batch)), np.nan
            )
            runs = pc.run_end_encode(batch["deployment_id"])
            for deployment_id, (start, end) in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                if (
                    not pending_states
                    or pending_states[-1]["deployment_id"] != deployment_id
                ):
                    pending_states.append(
                        {
                            "deployment_id": deployment_id,
                            "state": batch["state"][start].as_py() or (),
                        }
                    )
                data_start = start + batch["state"][start].is_valid
                if data_start < end:
                    pending_states[-1]["state"], step_outputs = step(
                        pending_states[-1]["state"], values[data_start:end]
                    )
                    results[:, data_start:end] = np.reshape(
                        step_outputs, (len(outputs), end - data_start)
                    )
            columns = [
                *batch.columns,
                *(pa.array(result, from_pandas=True) for result in results),
            ]
            output_batch = pa.RecordBatch.from_arrays(
                columns, [*batch.schema.names, *outputs]
            )
            yield output_batch.filter(batch["state"].is_null())
            # Defer the last deployment's state, since its rows may continue in the next batch.
            yield pa.RecordBatch.from_pylist(pending_states[:-1], output_batch.schema)
            pending_states = pending_states[-1:]
        if pending_states:
            yield pa.RecordBatch.from_pylist(pending_states, output_batch.schema)

    # A state row has a null window_start, so it sorts before its deployment's windows.
    combined = windows.unionByName(states, allowMissingColumns=True)
    partitioned = combined.repartition(
        get_fixed_partitions(combined.sparkSession), "deployment_id"
    )
    schema = to_ddl({**dict(combined.dtypes), **dict.fromkeys(outputs, "double")})
    return partitioned.sortWithinPartitions("deployment_id", "window_start").mapInArrow(
        fold_partition, schema
    )


def split_fold_result(fold_result: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of ``fold_windows`` into window rows and state rows."""
    is_state = F.col("state").isNotNull()
    return fold_result.where(~is_state).drop("state"), fold_result.where(
        is_state
    ).select("deployment_id", "state")
