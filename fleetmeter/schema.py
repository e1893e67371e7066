"""Schemas for the telemetry record and the input tables. The library never uses schema inference."""

from collections.abc import Iterable, Mapping


def to_ddl(column_types: Mapping[str, str] | Iterable[tuple[str, str]]) -> str:
    """Build a DDL schema string from column names and SQL types, such as ``DataFrame.dtypes``."""
    return ", ".join(
        f"{name} {sql_type}" for name, sql_type in dict(column_types).items()
    )


# The telemetry record: field names and SQL types, in wire order.
RECORD_TYPES = {
    "deployment_id": "string",
    "model_id": "string",
    "gpu_uuid": "string",
    "gpu_model": "string",
    "ts": "bigint",
    "gpu_util_pct": "double",
    "sm_active_ratio": "double",
    "tensor_active_ratio": "double",
    "dram_active_ratio": "double",
    "fb_used_mib": "double",
    "power_watts": "double",
    "energy_mj": "bigint",
    "temp_celsius": "double",
    "num_requests_running": "int",
    "num_requests_waiting": "int",
    "kv_cache_usage_perc": "double",
    "prompt_tokens_total": "bigint",
    "generation_tokens_total": "bigint",
    "ttft_seconds": "double",
    "inter_token_latency_s": "double",
    "e2e_latency_seconds": "double",
}
RECORD_FIELDS = tuple(RECORD_TYPES)
RECORD_SCHEMA = to_ddl(RECORD_TYPES)

# Metric fields: everything after the identifiers and the poll timestamp.
READING_FIELDS = RECORD_FIELDS[RECORD_FIELDS.index("ts") + 1 :]

# Counters are scoped to one GPU within a deployment. A setup is a combination of model and GPU type.
GPU_KEY = ("deployment_id", "gpu_uuid")
SETUP_KEY = ("model_id", "gpu_model")

# Placeholder gpu_uuid for records whose hardware exporter reported no device.
UNKNOWN_GPU = "GPU-unknown"

TELEMETRY_LOG_SCHEMA = f"record_id bigint, appended_at timestamp, {RECORD_SCHEMA}"
SWEEP_SAMPLES_SCHEMA = f"run_id bigint, line_no bigint, {RECORD_SCHEMA}"

TABLE_SCHEMAS = {
    "gpu_telemetry": TELEMETRY_LOG_SCHEMA,
    "metric_scrapes": (
        "scrape_id bigint, node_id bigint, deployment_id string, model_id string, gpu_model string, "
        "ts bigint, exporter string, body string"
    ),
    "topic_frames": "frame_id bigint, appended_at timestamp, msg_key string, msg_value binary",
    "schema_versions": "schema_version bigint, schema_text string",
    "telemetry_lines": "line_id bigint, received_at timestamp, line_text string",
    "sweep_runs": "run_id bigint, baseline_run_id bigint, model_id string, gpu_model string, notes string",
    "sweep_samples": SWEEP_SAMPLES_SCHEMA,
    "watchlist": "deployment_id string, owner_team string",
    "model_specs": "model_id string, n_params double, bytes_per_param double",
    "device_specs": "gpu_model string, peak_flops double, peak_bytes_s double, tdp_w double, hourly_usd double",
}
