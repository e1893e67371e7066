"""Usage accounting from counter deltas, robust to counter resets, zero readings and window boundaries.

Each GPU's readings are ordered and deduplicated by poll time. A counter's delta is its reading minus the previous
non-zero reading. A decrease indicates a counter reset, in which case the reading itself is the delta. A reading
of 0 indicates a missing metric: its delta is 0 and it is not treated as a reset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, DEFAULT_PROTOCOL, Policy
from fleetmeter.functions.clock import HOUR_MS, hour_start
from fleetmeter.functions.numeric import percent_change
from fleetmeter.operators.series import OrderedSeries, last_fold
from fleetmeter.operators.windows import window_start
from fleetmeter.schema import GPU_KEY, SETUP_KEY, UNKNOWN_GPU

# Maps each cumulative counter column to its delta column.
_COUNTER_DELTA_COLUMNS = {
    "energy_mj": "energy_mj",
    "prompt_tokens_total": "prompt_tokens",
    "generation_tokens_total": "gen_tokens",
}
_MJ_PER_KWH = 3.6e9


def get_gpu_polls(telemetry: DataFrame, columns: Sequence[str] = ()) -> OrderedSeries:
    """Return each identified GPU's polls in time order, with ``previous_ts`` and the given columns.

    Records with the same poll time are deduplicated, keeping the first in the log.
    """
    known_gpu_records = telemetry.where(F.col("gpu_uuid") != UNKNOWN_GPU).select(
        *GPU_KEY, "ts", "record_id", *columns
    )
    series = OrderedSeries.of(
        known_gpu_records, GPU_KEY, ["ts", "record_id"]
    ).with_earlier(previous_ts=last_fold("ts"))
    return series.where(~F.col("previous_ts").eqNullSafe(F.col("ts")))


def _with_previous_readings(
    telemetry: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    previous = {
        f"previous_{name}": last_fold(F.when(F.col(name) != 0, F.col(name)))
        for name in _COUNTER_DELTA_COLUMNS
    }
    return (
        get_gpu_polls(telemetry, [*_COUNTER_DELTA_COLUMNS, *columns])
        .with_earlier(**previous)
        .to_frame()
    )


def _counter_delta(counter: str) -> Column:
    reading = F.col(counter)
    previous = F.col(f"previous_{counter}")
    is_missing = previous.isNull() | (reading == 0)
    return (
        F.when(is_missing, 0)
        .when(reading < previous, reading)
        .otherwise(reading - previous)
    )


def compute_counter_deltas(
    telemetry: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Compute each poll's ``duration_ms`` and energy and token deltas since the GPU's previous poll."""
    deltas = _with_previous_readings(telemetry, columns).select(
        *GPU_KEY,
        "ts",
        *columns,
        (F.col("ts") - F.col("previous_ts")).alias("duration_ms"),
        *(
            _counter_delta(counter).alias(name)
            for counter, name in _COUNTER_DELTA_COLUMNS.items()
        ),
    )
    return deltas.withColumn(
        "useful_tokens", F.col("prompt_tokens") + F.col("gen_tokens")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def find_counter_resets(telemetry: DataFrame) -> DataFrame:
    """Return one row per poll and counter that decreased, labelled ``zero`` (missing metric) or ``restart``."""

    def detect_reset(counter: str) -> Column:
        reading = F.col(counter)
        previous = F.col(f"previous_{counter}")
        return F.when(
            reading < previous,
            F.struct(
                F.lit(counter).alias("counter_name"),
                previous.alias("previous_reading"),
                reading.alias("reading"),
                F.when(reading == 0, "zero").otherwise("restart").alias("kind"),
            ),
        )

    resets = [detect_reset(counter) for counter in _COUNTER_DELTA_COLUMNS]
    return (
        _with_previous_readings(telemetry)
        .where(F.coalesce(*resets).isNotNull())
        .select(
            "record_id", *GPU_KEY, "ts", F.inline(F.array_compact(F.array(*resets)))
        )
        .select(
            "record_id",
            "counter_name",
            *GPU_KEY,
            "ts",
            "previous_reading",
            "reading",
            "kind",
        )
    )


def compute_reset_aware_windows(
    telemetry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sum tokens and energy per deployment and window. Each delta is assigned to the window in which it ends."""
    return (
        compute_counter_deltas(telemetry)
        .groupBy("deployment_id", window_start(policy))
        .agg(*_sum_columns("gen_tokens", "prompt_tokens", "energy_mj"))
        .withColumn("joules_per_1k_tokens", F.try_divide("energy_mj", "gen_tokens"))
    )


def compute_hourly_efficiency_trend(telemetry: DataFrame) -> DataFrame:
    """Compute energy per thousand useful tokens by deployment and UTC hour, with the hour-over-hour change."""
    hourly = (
        compute_counter_deltas(telemetry)
        .groupBy("deployment_id", hour_start("ts"))
        .agg(*_sum_columns("useful_tokens", "energy_mj"))
        .withColumn("j_per_1k", F.try_divide("energy_mj", "useful_tokens"))
    )
    deployment_window = Window.partitionBy("deployment_id").orderBy(
        F.unix_millis("hour_start")
    )
    previous = F.max("j_per_1k").over(
        deployment_window.rangeBetween(-HOUR_MS, -HOUR_MS)
    )
    hourly_with_previous = hourly.withColumn("previous_j_per_1k", previous)
    return hourly_with_previous.withColumn(
        "change_pct", percent_change("j_per_1k", "previous_j_per_1k")
    )


def compute_production_frontier(
    telemetry: DataFrame,
    levels: Sequence[int] = DEFAULT_PROTOCOL.levels,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the efficiency frontier of live traffic: throughput and energy by model, GPU type and batch size.

    The batch size is the highest level not exceeding the running request count, or 0 if there is none. Polls more
    than one window after the previous poll are excluded, because the load during the gap is uncertain.
    """
    running_requests = F.col("num_requests_running")
    concurrency = F.greatest(
        F.lit(0), *(F.when(running_requests >= level, level) for level in levels)
    )
    seconds = F.sum("duration_ms") / 1000
    tokens = F.sum("useful_tokens")
    return (
        compute_counter_deltas(telemetry, [*SETUP_KEY, "num_requests_running"])
        .where(F.col("duration_ms") <= policy.window_ms)
        .groupBy(*SETUP_KEY, concurrency.alias("concurrency"))
        .agg(
            seconds.alias("gpu_seconds"),
            tokens.alias("useful_tokens"),
            F.try_divide(tokens, seconds).alias("useful_tps"),
            F.try_divide(F.sum("energy_mj"), tokens).alias("j_per_1k"),
        )
    )


def compute_live_energy_per_token(telemetry: DataFrame) -> DataFrame:
    """Compute generated tokens and joules per thousand generated tokens by deployment, model and GPU type."""
    return (
        compute_counter_deltas(telemetry, SETUP_KEY)
        .groupBy("deployment_id", *SETUP_KEY)
        .agg(
            *_sum_columns("gen_tokens"),
            F.try_divide(F.sum("energy_mj"), F.sum("gen_tokens")).alias(
                "live_j_per_1k"
            ),
        )
    )


def compute_fleet_cost_rollup(telemetry: DataFrame, devices: DataFrame) -> DataFrame:
    """Roll up GPU hours, tokens, energy and rental cost by GPU type and model, by GPU type, and fleet-wide.

    The cost per million tokens includes only tokens served on GPU types with a known hourly price.
    """
    usage_by_setup = (
        compute_counter_deltas(telemetry, SETUP_KEY)
        .fillna({"duration_ms": 0})
        .groupBy(*SETUP_KEY)
        .agg(*_sum_columns("duration_ms", "useful_tokens", "energy_mj"))
        .join(devices, "gpu_model", "left")
    )
    cost_usd = F.sum(F.col("duration_ms") / HOUR_MS * F.col("hourly_usd"))
    priced_tokens = F.sum(
        F.when(F.col("hourly_usd").isNotNull(), F.col("useful_tokens"))
    )
    grain = F.when(F.grouping("gpu_model") == 1, "fleet").when(
        F.grouping("model_id") == 1, "gpu"
    )
    totals = usage_by_setup.rollup("gpu_model", "model_id").agg(
        grain.otherwise("model").alias("grain"),
        (F.sum("duration_ms") / HOUR_MS).alias("gpu_hours"),
        F.sum("useful_tokens").alias("useful_tokens"),
        (F.sum("energy_mj") / _MJ_PER_KWH).alias("kwh"),
        cost_usd.alias("rent_usd"),
        F.try_divide(1_000_000 * cost_usd, priced_tokens).alias("usd_per_1m_tokens"),
    )
    return totals.select(
        "grain",
        "gpu_model",
        "model_id",
        "gpu_hours",
        "useful_tokens",
        "kwh",
        "rent_usd",
        "usd_per_1m_tokens",
    )
