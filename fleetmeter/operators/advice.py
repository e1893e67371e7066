"""Generate remediation recommendations for idle events using a text model."""

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.operators.rules import IDLE_WASTE, PLAYBOOK

# Takes an instruction and a batch of event summaries and returns one response per summary. Runs on the executors.
TextModel = Callable[[str, Sequence[str]], Sequence[str | None]]

DEFAULT_INSTRUCTION = (
    "You advise on GPU cost. For the event given, answer with one concise remediation."
)

_NEAR_IDLE_UTIL_PCT = 5.0


def offline_model(_instruction: str, summaries: Sequence[str]) -> list[str]:
    """Return rule-based recommendations from each summary's utilisation, for use without a model service."""

    def recommend(summary: str) -> str:
        util_pct = float(re.findall(r"avg_util=(\S+)", summary)[-1])
        action = (
            "Release the GPU"
            if util_pct < _NEAR_IDLE_UTIL_PCT
            else "Move the load onto a shared GPU"
        )
        return f"{action}: it is only {util_pct:.0f}% used."

    return [recommend(summary) for summary in summaries]


def with_recommendations(
    events: DataFrame,
    model: TextModel = offline_model,
    instruction: str = DEFAULT_INSTRUCTION,
    request_size: int = 64,
) -> DataFrame:
    """Add a model-generated ``recommendation``. Only the instruction and each ``summary`` are sent to the model.

    The model may be nondeterministic, so materialise the result before reusing it. Blank responses fall back
    to the playbook action for idle GPUs.
    """

    @F.pandas_udf("string")
    def query_model(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            summaries = batch.tolist()
            requests = (
                summaries[start : start + request_size]
                for start in range(0, len(batch), request_size)
            )
            responses = [
                response
                for request in requests
                for response in model(instruction, request)
            ]
            yield pd.Series(
                [(response or "").strip() or None for response in responses],
                dtype=object,
            )

    response = query_model.asNondeterministic()("summary")
    return events.withColumn(
        "recommendation", F.coalesce(response, F.lit(PLAYBOOK[IDLE_WASTE].text))
    )
