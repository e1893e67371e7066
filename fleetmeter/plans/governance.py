"""Queries for the governance tables and lakes written by the streaming job and related batch jobs."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.config import DEFAULT_MODEL, SeasonalModel
from fleetmeter.jobs.governance import (
    LAKES,
    RAW_LAKE,
    TABLES,
    GovernanceStore,
    backfill,
)
from fleetmeter.jobs.recommendations import generate_recommendations
from fleetmeter.jobs.topic import classify_frames
from fleetmeter.models import agent
from fleetmeter.models.seasonal import band_columns
from fleetmeter.operators import rules
from fleetmeter.operators.windows import (
    WINDOW_METRICS,
    WINDOW_KEY,
    compute_utilization_windows,
)
from fleetmeter.runtime import truncate_lineage, new_workspace_path, ensure_parallelism
from fleetmeter.schema import RECORD_FIELDS
from fleetmeter.sources.files import load_log, load_table, table_source
from fleetmeter.sources.frames import DecodedTopic
from fleetmeter.sources.lake import get_raw_archive
from fleetmeter.sources.registry import load_registry
from fleetmeter.streaming.governance import GovernanceJob
from fleetmeter.streaming.monitors import IdleEventJob
from fleetmeter.streaming.replay import Replay

_CUTOFF_TIME = datetime(2026, 4, 1, tzinfo=UTC)


def _run_governance_job(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str] = (),
    lakes: Collection[str] = (),
    model: SeasonalModel = DEFAULT_MODEL,
) -> GovernanceStore:
    source = table_source(data_dir, "gpu_telemetry")
    output_path = new_workspace_path(spark, "governance")
    job = GovernanceJob(
        spark, source, output_path, tables=tables, lakes=lakes, model=model
    )
    return job.drain().store


def _build_lake_table(spark: SparkSession, data_dir: str, lake: str) -> DataFrame:
    return (
        _run_governance_job(spark, data_dir, tables=[lake], lakes=[lake])
        .lake(lake)
        .read(spark)
        .drop("hour_start")
    )


def governance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming job over the log and return a per-window overview of its six tables."""
    return (
        _run_governance_job(spark, data_dir, TABLES, LAKES).overview().drop("samples")
    )


def governance_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the encoded topic through the full job in hourly batches and return each message's outcome."""
    replay = Replay(
        load_table(spark, data_dir, "topic_frames"), new_workspace_path(spark, "topic")
    )
    topic = DecodedTopic(
        replay.source(), load_registry(load_table(spark, data_dir, "schema_versions"))
    )
    job = GovernanceJob(spark, topic, new_workspace_path(spark, "governance"))
    replay.play(job, replay.hourly_spans())
    return classify_frames(job.drain().store)


def governance_lakehouse(
    spark: SparkSession, data_dir: str, cut: datetime = _CUTOFF_TIME
) -> DataFrame:
    """Replay hourly batches up to ``cut``, backfill late rows, resume, compact and return the six-table overview."""
    replay = Replay(load_log(spark, data_dir), new_workspace_path(spark, "inbox"))
    cutoff_ms = round(cut.timestamp() * 1000)
    job = GovernanceJob(spark, replay.source(), new_workspace_path(spark, "governance"))
    hourly_spans = replay.hourly_spans()
    replay.play(
        job,
        [
            (start, min(end, cutoff_ms))
            for start, end in hourly_spans
            if start < cutoff_ms
        ],
    )
    backfill(spark, job.store.lake(RAW_LAKE).path, job.output)
    replay.play(
        job,
        [
            (max(start, cutoff_ms), end)
            for start, end in hourly_spans
            if end > cutoff_ms
        ],
    )
    job.drain().store.compact()
    return job.store.overview()


def stream_stl_capacity_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job with the adaptive STL model and return each window's band, forecast and flags."""
    store = _run_governance_job(
        spark, data_dir, TABLES, model=SeasonalModel(method="stl")
    )
    bands = (
        store.table("anomalies")
        .select(*WINDOW_KEY, "avg_gpu_util", *band_columns())
        .drop("is_anomaly")
    )
    flags = store.overview().select(
        *WINDOW_KEY, "predicted_util", "efficiency_flag", "risk_flag"
    )
    return bands.join(flags, list(WINDOW_KEY))


def governance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log, backfill the six tables from the archive, and count their rows per deployment and hour."""
    archive = get_raw_archive(new_workspace_path(spark, "archive"))
    archive.write(ensure_parallelism(load_log(spark, data_dir).drop("appended_at")))
    return backfill(
        spark, archive.path, new_workspace_path(spark, "backfill")
    ).hourly_counts()


def stream_anomaly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's energy per token, expected utilisation, band and anomaly flag for each window."""
    anomalies = _run_governance_job(spark, data_dir, tables=["anomalies"]).table(
        "anomalies"
    )
    return anomalies.select(*WINDOW_KEY, *WINDOW_METRICS, *band_columns())


def stream_alerts_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the idle-waste and saturation alerts from the streaming job's hour-partitioned lake."""
    return _build_lake_table(spark, data_dir, "alerts")


def stream_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's one-step-ahead forecast, prediction band and fit metrics for each window."""
    forecasts = _run_governance_job(spark, data_dir, tables=["forecasts"]).table(
        "forecasts"
    )
    fields = ("forecast_value", "lower_bound", "upper_bound", "rmse", "aic")
    return forecasts.select(
        *WINDOW_KEY,
        "avg_gpu_util",
        *(rules.next_forecast()[name].alias(name) for name in fields)
    )


def stream_capacity_risk_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted-idle warnings from the streaming job's hour-partitioned lake."""
    return _build_lake_table(spark, data_dir, "capacity_risk")


def stream_waste_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that the streaming job flags for high utilisation with low useful throughput."""
    return _run_governance_job(spark, data_dir, tables=["waste"]).table("waste")


def stream_remediation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's recommended action and estimated monthly savings for each alert and waste flag."""
    return _run_governance_job(spark, data_dir, tables=["remediation"]).table(
        "remediation"
    )


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record archived by the streaming job, with its hour partition."""
    source = table_source(data_dir, "gpu_telemetry")
    output_path = new_workspace_path(spark, "archive")
    job = GovernanceJob(
        spark, source, output_path, tables=(), lakes=[RAW_LAKE]
    ).catch_up()
    return (
        job.store.lake(RAW_LAKE)
        .read(spark)
        .select("record_id", "hour_start", *RECORD_FIELDS)
    )


def stream_idle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event and text summary that the streaming job appends for each idle window."""
    source = table_source(data_dir, "gpu_telemetry")
    return (
        IdleEventJob(spark, source, new_workspace_path(spark, "idle-events"))
        .drain()
        .events()
    )


def model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and persist one recommendation per idle event using the offline language model stub."""
    events = rules.build_idle_events(
        compute_utilization_windows(load_log(spark, data_dir))
    )
    return generate_recommendations(
        events, new_workspace_path(spark, "recommendations")
    )


def guarded_remediation_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence, proposed scaling action and guardrail decision per deployment and hour."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("gpu_telemetry", "watchlist", "device_specs")
    )
    return agent.review_deployments(truncate_lineage(agent.gather_evidence(*tables)))
