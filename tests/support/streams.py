"""Shared helpers for streaming job tests."""

import math
from random import Random

import pytest

from fleetmeter.jobs.governance import TABLES, GovernanceStore
from tests.support.builders import record
from tests.support.compare import assert_same_rows


def inject_failure_after_write(job, handler_name: str) -> None:
    """Run the job's next micro-batch and fail it after its writes complete, so that a restart must replay it."""
    original_handler = getattr(job, handler_name)

    def write_and_fail(batch_df, batch_id):
        original_handler(batch_df, batch_id)
        raise OSError("simulated crash")

    setattr(job, handler_name, write_and_fail)
    with pytest.raises(Exception, match="simulated crash"):
        job.catch_up()
    assert not any(query.isActive for query in job.running.values())


def make_cyclic_fleet():
    """Yield 20 minutes of telemetry across an hour boundary for cyclic (two-GPU), wasteful and ignored deployments."""
    rng = Random(3)
    for second in range(-600, 600, 5):
        cyclic_util = 50 + 45 * math.sin(2 * math.pi * second / 180) + rng.gauss(0, 2)
        counters = {
            "generation_tokens_total": 10_000 + 3 * second,
            "energy_mj": 10**6 + 900 * second,
        }
        for gpu in ("GPU-1", "GPU-2"):
            yield record(
                second,
                gpu_uuid=gpu,
                gpu_util_pct=2.0 if 210 <= second < 240 else cyclic_util,
                **counters,
            )
        yield record(
            second, deployment_id="busy", gpu_util_pct=rng.uniform(92, 99), **counters
        )
        yield record(second, deployment_id="ignored")


def assert_same_tables(actual: GovernanceStore, expected: GovernanceStore) -> None:
    """Assert that all six governance tables match between the stores and are non-empty."""
    nested_exprs = {
        "anomalies": ["samples", "anomaly.*"],
        "forecasts": ["inline_outer(fc)"],
    }
    for name in TABLES:
        select_exprs = (
            ["deployment_id", "window_start", *nested_exprs[name]]
            if name in nested_exprs
            else ["*"]
        )
        assert_same_rows(
            actual.table(name).selectExpr(select_exprs),
            expected.table(name).selectExpr(select_exprs),
        )
