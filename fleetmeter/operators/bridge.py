"""Combine the GPU and serving exporter scrapes into one validated telemetry record per polling tick.

``extract_readings`` parses each scrape body row by row, ``get_latest_readings`` combines both exporters' readings
in a single aggregation, and ``build_validated_records`` applies defaults, rounding and type casts. Only the
extracted readings, a few numbers per scrape, are shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import exposition
from fleetmeter.functions.numeric import is_finite, round_half_even
from fleetmeter.operators.scrapes import GPU_EXPORTER, SERVING_EXPORTER
from fleetmeter.schema import RECORD_FIELDS, RECORD_TYPES, UNKNOWN_GPU

TICK_KEY = ("node_id", "deployment_id", "model_id", "gpu_model", "ts")
TICK_SCHEMA = (
    "node_id bigint, deployment_id string, model_id string, gpu_model string, ts bigint"
)
READINGS_SCHEMA = f"{TICK_SCHEMA}, exporter string, scrape_id bigint, gpu_uuid string, readings map<string, double>"

_EXPORTERS = (GPU_EXPORTER, SERVING_EXPORTER)
_INTEGER_BITS = {"int": 32, "bigint": 64}


@dataclass(frozen=True)
class FieldSource:
    """Mapping from an exporter metric to a telemetry record field.

    Attributes:
        field: Target field name.
        exporter: Exporter that reports the metric.
        reduction: Take the ``first`` label series, ``sum`` all of them, or take a histogram's ``mean``.
        metric: Source metric name.
        decimals: Number of decimal places to round doubles to. Integer fields are truncated.
        other_name: Alternative name used by some exporter versions for a ``first`` metric.
    """

    field: str
    exporter: str
    reduction: Literal["first", "sum", "mean"]
    metric: str
    decimals: int = 0
    other_name: str | None = None

    @property
    def metrics(self) -> list[str]:
        """Names of the samples used to compute the field."""
        if self.reduction == "mean":
            return [f"{self.metric}_sum", f"{self.metric}_count"]
        return [self.metric, self.other_name] if self.other_name else [self.metric]

    def is_missing(self) -> Column:
        """Return whether the tick is missing a sample required by the field."""
        return reduce(or_, map(F.isnull, self._readings()))

    def problem(self) -> Column:
        """Return the validation error for the field's readings, or null if there is none."""
        readings = self._readings()
        error = F.when(
            ~reduce(and_, map(is_finite, readings)), f"non_finite:{self.field}"
        )
        if bits := _INTEGER_BITS.get(RECORD_TYPES[self.field]):
            limit = 2.0 ** (bits - 1)
            truncated = readings[0] - readings[0] % 1
            error = error.when(
                (truncated < -limit) | (truncated >= limit), f"overflow:{self.field}"
            )
        return error

    def value(self) -> Column:
        """Return the field's value, defaulting to 0 if the metric is missing."""
        readings = self._readings()
        sql_type = RECORD_TYPES[self.field]
        value = (
            exposition.histogram_mean(*readings)
            if self.reduction == "mean"
            else readings[0]
        )
        typed = (
            value.try_cast(sql_type)
            if sql_type in _INTEGER_BITS
            else round_half_even(value, self.decimals)
        )
        return F.coalesce(typed, F.lit(0))

    def _readings(self) -> list[Column]:
        metric_cols = [
            F.expr(f"{self.exporter}['{metric}']") for metric in self.metrics
        ]
        return metric_cols if self.reduction == "mean" else [F.coalesce(*metric_cols)]


# Source metric for each measured field, in schema order.
FIELD_SOURCES = (
    FieldSource("gpu_util_pct", GPU_EXPORTER, "first", "DCGM_FI_DEV_GPU_UTIL", 2),
    FieldSource("sm_active_ratio", GPU_EXPORTER, "first", "DCGM_FI_PROF_SM_ACTIVE", 4),
    FieldSource(
        "tensor_active_ratio",
        GPU_EXPORTER,
        "first",
        "DCGM_FI_PROF_PIPE_TENSOR_ACTIVE",
        4,
    ),
    FieldSource(
        "dram_active_ratio", GPU_EXPORTER, "first", "DCGM_FI_PROF_DRAM_ACTIVE", 4
    ),
    FieldSource("fb_used_mib", GPU_EXPORTER, "first", "DCGM_FI_DEV_FB_USED", 1),
    FieldSource("power_watts", GPU_EXPORTER, "first", "DCGM_FI_DEV_POWER_USAGE", 2),
    FieldSource(
        "energy_mj", GPU_EXPORTER, "first", "DCGM_FI_DEV_TOTAL_ENERGY_CONSUMPTION"
    ),
    FieldSource("temp_celsius", GPU_EXPORTER, "first", "DCGM_FI_DEV_GPU_TEMP", 2),
    FieldSource(
        "num_requests_running", SERVING_EXPORTER, "sum", "vllm:num_requests_running"
    ),
    FieldSource(
        "num_requests_waiting", SERVING_EXPORTER, "sum", "vllm:num_requests_waiting"
    ),
    FieldSource(
        "kv_cache_usage_perc",
        SERVING_EXPORTER,
        "first",
        "vllm:gpu_cache_usage_perc",
        4,
        other_name="vllm:kv_cache_usage_perc",
    ),
    FieldSource(
        "prompt_tokens_total", SERVING_EXPORTER, "sum", "vllm:prompt_tokens_total"
    ),
    FieldSource(
        "generation_tokens_total",
        SERVING_EXPORTER,
        "sum",
        "vllm:generation_tokens_total",
    ),
    FieldSource(
        "ttft_seconds", SERVING_EXPORTER, "mean", "vllm:time_to_first_token_seconds", 4
    ),
    FieldSource(
        "inter_token_latency_s",
        SERVING_EXPORTER,
        "mean",
        "vllm:time_per_output_token_seconds",
        5,
    ),
    FieldSource(
        "e2e_latency_seconds",
        SERVING_EXPORTER,
        "mean",
        "vllm:e2e_request_latency_seconds",
        3,
    ),
)


def _when_exporter(exporter: str, value: Column) -> Column:
    return F.when(F.col("exporter") == exporter, value)


def _build_readings_map(samples: Column, exporter: str) -> Column:
    """Map each metric required from an exporter to its first or summed sample value, or null if missing."""
    sources = [source for source in FIELD_SOURCES if source.exporter == exporter]
    first_metrics = [
        metric
        for source in sources
        if source.reduction == "first"
        for metric in source.metrics
    ]

    def read_metric(metric: Column) -> Column:
        first_value = F.when(
            metric.isin(first_metrics), exposition.metric_first(samples, metric)
        )
        return first_value.otherwise(exposition.metric_sum(samples, metric))

    metrics = F.lit([metric for source in sources for metric in source.metrics])
    return F.map_from_arrays(metrics, F.transform(metrics, read_metric))


def extract_readings(scrapes: DataFrame) -> DataFrame:
    """Extract the tick key, ``exporter``, ``scrape_id``, ``gpu_uuid`` and raw ``readings`` from each scrape."""
    # Serving bodies are mostly unused histogram buckets. Parse GPU bodies in full, as any line may identify the GPU.
    serving_metrics = [
        metric
        for source in FIELD_SOURCES
        if source.exporter == SERVING_EXPORTER
        for metric in source.metrics
    ]
    parsed = _when_exporter(
        SERVING_EXPORTER, exposition.parse_samples("body", serving_metrics)
    ).otherwise(exposition.parse_samples("body"))
    samples = F.col("samples")
    return scrapes.withColumn("samples", parsed).select(
        *TICK_KEY,
        "exporter",
        "scrape_id",
        _when_exporter(GPU_EXPORTER, exposition.first_device(samples)).alias(
            "gpu_uuid"
        ),
        F.coalesce(
            *(
                _when_exporter(exporter, _build_readings_map(samples, exporter))
                for exporter in _EXPORTERS
            )
        ).alias("readings"),
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return one row per tick, with a column per exporter holding its latest scrape's readings, even if empty."""
    scrape_ids = {
        exporter: _when_exporter(exporter, F.col("scrape_id"))
        for exporter in _EXPORTERS
    }
    return readings.groupBy(*TICK_KEY).agg(
        F.max_by("gpu_uuid", scrape_ids[GPU_EXPORTER]).alias("gpu_uuid"),
        *(
            F.max_by("readings", scrape_ids[exporter]).alias(exporter)
            for exporter in _EXPORTERS
        ),
    )


def build_validated_records(ticks: DataFrame) -> DataFrame:
    """Return ``node_id``, the record fields and ``problems``, which is empty if and only if the record is publishable."""
    errors = F.concat_ws(",", *(source.problem() for source in FIELD_SOURCES))
    fields = {source.field: source.value() for source in FIELD_SOURCES}
    records = ticks.withColumns(
        {
            "problems": errors,
            "gpu_uuid": F.coalesce("gpu_uuid", F.lit(UNKNOWN_GPU)),
            **fields,
        }
    )
    return records.select("node_id", *RECORD_FIELDS, "problems")


def scrapes_to_telemetry(scrapes: DataFrame) -> DataFrame:
    """Convert scrapes to one validated record per tick; see ``build_validated_records``."""
    return build_validated_records(get_latest_readings(extract_readings(scrapes)))


def pair_scrapes(scrapes: DataFrame) -> DataFrame:
    """Return each exporter's latest scrape ID per tick, with a status showing which of the two contain samples."""
    flagged_scrapes = scrapes.withColumn("usable", exposition.has_sample("body"))
    gpu_scrape_id, serving_scrape_id = (
        _when_exporter(exporter, F.col("scrape_id")) for exporter in _EXPORTERS
    )
    has_gpu = F.max_by("usable", gpu_scrape_id)
    has_serving = F.max_by("usable", serving_scrape_id)
    status = (
        F.when(has_gpu & has_serving, "both")
        .when(has_gpu, "gpu_only")
        .when(has_serving, "serving_only")
    )
    return flagged_scrapes.groupBy(*TICK_KEY).agg(
        F.max(gpu_scrape_id).alias("gpu_scrape_id"),
        F.max(serving_scrape_id).alias("serving_scrape_id"),
        F.count("*").alias("fetches"),
        status.otherwise("neither").alias("status"),
    )


def count_missing_metrics(scrapes: DataFrame) -> DataFrame:
    """Count, per deployment and field, the ticks where the field defaults to 0 because its metric is missing."""

    def build_missing_stats(source: FieldSource) -> Column:
        missing_ts = F.when(source.is_missing(), F.col("ts"))
        return F.struct(
            F.lit(source.field).alias("field_name"),
            F.count("*").alias("ticks"),
            F.count(missing_ts).alias("missing_ticks"),
            F.max(missing_ts).alias("last_missing_ts"),
        )

    return (
        get_latest_readings(extract_readings(scrapes))
        .groupBy("deployment_id")
        .agg(F.array(*map(build_missing_stats, FIELD_SOURCES)).alias("fields"))
        .select("deployment_id", F.inline("fields"))
        .where(F.col("missing_ticks") > 0)
    )
