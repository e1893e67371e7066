"""Every deployment goes by its own clock, and a backfill can repair the folder of a stopped job."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from fleetmeter.config import SeasonalModel
from fleetmeter.jobs import governance as jobs
from fleetmeter.jobs.governance import RAW_LAKE, backfill
from fleetmeter.plans import governance
from fleetmeter.plans.governance_sql import (
    GOVERNANCE_OVERVIEW,
    HOURLY_LATENESS,
    IDLE_EVENTS,
    build_overview_sql,
)
from fleetmeter.plans.models_sql import SEASONAL_BANDS
from fleetmeter.plans.waste_sql import RUNNING_WASTE_FRACTION
from fleetmeter.plans.windows_sql import LIVE_SERVING_METRICS
from fleetmeter.sources.files import load_table, table_source
from fleetmeter.sources.frames import DecodedTopic, dead_letters, decode_frames
from fleetmeter.sources.registry import load_registry
from fleetmeter.streaming.governance import GovernanceJob
from fleetmeter.streaming.monitors import (
    IdleEventJob,
    ServingMetricsJob,
    WasteFractionJob,
)
from tests.support.builders import (
    make_arrow_table,
    as_log,
    epoch_ms_at,
    record,
    settings,
)
from tests.support.compare import as_arrow, assert_same_rows, run_sql
from tests.support.streams import (
    assert_same_tables,
    inject_failure_after_write,
    make_cyclic_fleet,
)

WINDOW_KEY = ["deployment_id", "window_start"]
CLOCK_SKEW_MS = {"chat": 0, "busy": 45_000, "ignored": 365 * 86_400_000}


def test_fast_peers_a_drain_and_a_crash_cost_a_punctual_deployment_nothing(
    spark, hostile_dir, inbox, tmp_path
):
    rows = as_log(
        row | {"ts": row["ts"] + CLOCK_SKEW_MS[row["deployment_id"]]}
        for row in make_cyclic_fleet()
    )
    specs = [
        load_table(spark, hostile_dir, name) for name in ("model_specs", "device_specs")
    ]
    kinds = {
        GovernanceJob: [],
        IdleEventJob: [],
        WasteFractionJob: [],
        ServingMetricsJob: specs,
    }

    def restart_all(delivery, action):
        inbox.deliver(delivery)
        fresh = [
            kind(spark, inbox.source, str(tmp_path / kind.__name__), *more)
            for kind, more in kinds.items()
        ]
        with ThreadPoolExecutor() as pool:
            return list(pool.map(action, fresh))

    restart_all(rows[:240], lambda job: job.drain())
    restart_all(rows[240:533], lambda job: inject_failure_after_write(job, "_advance"))
    governing, idle, waste, serving = restart_all(rows[533:], lambda job: job.drain())

    results = {
        GOVERNANCE_OVERVIEW: governing.store.overview().drop("samples"),
        IDLE_EVENTS: idle.events(),
        RUNNING_WASTE_FRACTION: waste.fractions(),
        LIVE_SERVING_METRICS: serving.metrics(),
    }
    for sql, result in results.items():
        assert_same_rows(
            result,
            run_sql(
                hostile_dir, sql, gpu_telemetry=make_arrow_table(rows, "gpu_telemetry")
            ),
        )
    assert all(
        job.dropped_rows().isEmpty() for job in (governing, idle, waste, serving)
    )


@pytest.mark.parametrize("method", ["running", "stl"])
def test_a_backfill_recovers_late_rows_and_the_job_goes_on_from_it(
    spark, inbox, output, tmp_path, method
):
    model = SeasonalModel(method=method, history_cycles=3)
    rows = as_log(make_cyclic_fleet())

    def job():
        return GovernanceJob(spark, inbox.source, output, lakes=[RAW_LAKE], model=model)

    inbox.deliver(rows[:100] + rows[130:701])
    job().catch_up()
    inbox.deliver(rows[100:130])
    store = job().catch_up().store
    assert sorted(row.record_id for row in store.late_records.read().collect()) == list(
        range(100, 130)
    )
    inbox.deliver(rows[701:800])
    inject_failure_after_write(job(), "_advance")

    # Tiny Arrow batches cut every series many times on its way through Python.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        backfill(spark, store.lake(RAW_LAKE).path, output, model=model)
        inbox.deliver(rows[800:])
        assert job().drain().dropped_rows().isEmpty()
    store.compact()
    assert_same_tables(
        store,
        backfill(
            spark, store.lake(RAW_LAKE).path, str(tmp_path / "rebuilt"), model=model
        ),
    )
    one_hour = store.table(
        "anomalies", epoch_ms_at(0), epoch_ms_at(3_600), deployment="chat"
    )
    assert (one_hour.count(), len(one_hour.inputFiles())) == (40, 1)


def test_the_job_does_not_go_on_from_another_model_or_a_failed_backfill(
    spark, inbox, output, tmp_path, monkeypatch
):
    def crash(*_arguments):
        raise OSError("simulated crash")

    GovernanceJob(spark, inbox.source, output).catch_up()
    with pytest.raises(RuntimeError, match="another window length or model"):
        GovernanceJob(
            spark, inbox.source, output, model=SeasonalModel(method="stl")
        ).catch_up()
    monkeypatch.setattr(jobs, "run_together", crash)
    with pytest.raises(OSError, match="simulated crash"):
        backfill(spark, str(tmp_path / "archive"), output)
    with pytest.raises(RuntimeError, match="has not finished"):
        GovernanceJob(spark, inbox.source, output).catch_up()


def test_a_record_without_a_deployment_stops_the_job(spark, inbox, output):
    inbox.deliver([record(deployment_id=None)])
    with pytest.raises(Exception, match="without a deployment"):
        IdleEventJob(spark, inbox.source, output).catch_up()


def test_every_frame_of_the_topic_is_accounted_for(spark, data_dir):
    frames = table_source(data_dir, "topic_frames")
    registry = load_registry(load_table(spark, data_dir, "schema_versions"))
    expected = f"""
        WITH judged AS (
            SELECT record_id AS frame_id,
                if(is_late, 'late', if(isfinite(gpu_util_pct), 'counted', 'skipped')) AS outcome,
                deployment_id, epoch_ms(ts // 15000 * 15000) AS window_start
            FROM ({HOURLY_LATENESS})
        ), described AS (
            SELECT 'counted' AS outcome, * FROM ({build_overview_sql(f"FROM ({HOURLY_LATENESS}) WHERE NOT is_late")})
        )
        FROM judged LEFT JOIN described USING (outcome, deployment_id, window_start)
        UNION ALL BY NAME SELECT frame_id, status AS outcome FROM undecoded
    """
    records = DecodedTopic(frames, registry).read(spark)
    undecoded = dead_letters(decode_frames(frames.read(spark), registry))
    outcomes = as_arrow(governance.governance_from_topic(spark, data_dir))
    assert_same_rows(
        outcomes,
        run_sql(data_dir, expected, gpu_telemetry=records, undecoded=undecoded),
    )
    assert {"counted", "late", "bad_body"} <= set(outcomes["outcome"].to_pylist())


def test_the_refitted_model_drives_the_job_and_beats_the_default(spark, data_dir):
    rows, default = (
        as_arrow(result).to_pandas().sort_values(WINDOW_KEY, ignore_index=True)
        for result in (
            governance.stream_stl_capacity_risk(spark, data_dir),
            run_sql(data_dir, SEASONAL_BANDS),
        )
    )
    series = rows.groupby("deployment_id")
    util = rows["avg_gpu_util"]
    assert rows[WINDOW_KEY].equals(default[WINDOW_KEY])
    assert (rows["expected_util"].notna() == (series.cumcount() >= 30)).all()
    assert (rows["predicted_util"].notna() == (series.cumcount() >= 35)).all()
    assert (
        rows["predicted_util"] - series["expected_util"].shift(-1)
    ).abs().max() < 1e-9
    assert (util - rows["expected_util"]).abs().mean() < (
        util - default["expected_util"]
    ).abs().mean()
    assert (
        0.01 <= rows["efficiency_flag"].count() / rows["expected_util"].count() <= 0.2
    )

    following = series["avg_gpu_util"].shift(-1).where(rows["predicted_util"].notna())
    warned = rows["risk_flag"].notna() & following.notna()
    idle = following < 20
    assert np.mean(idle[warned]) >= 1 / 2 and np.mean(warned[idle]) >= 1 / 3
