"""Energy-per-token baselines: anomaly detection per deployment, and quantiles per utilisation bucket."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_MODEL, DEFAULT_POLICY, Policy, SeasonalModel
from fleetmeter.functions.numeric import clamp
from fleetmeter.models.seasonal import time_ordered_window
from fleetmeter.operators.quantiles import Quantile, compute_exact_quantiles
from fleetmeter.operators.windows import WINDOW_KEY, compute_efficiency_windows

_METRIC_COL = "joules_per_1k_tokens"
# The band's width is estimated from the distance between the median and this tail quantile on each side.
_TAIL_QUANTILE = 0.1
# Even a constant series gets a margin of about 1% on each side.
_MIN_LOG_MARGIN = 0.01


def detect_energy_anomalies(
    windows: DataFrame, model: SeasonalModel = DEFAULT_MODEL, cycles: int = 5
) -> DataFrame:
    """Flag windows whose energy per token falls outside a band based on the deployment's recent load cycles.

    A single counter reset inflates the metric a millionfold, which would distort any mean or variance. The band is
    therefore computed on a log scale from the median and the outer deciles, separately for each side. Windows
    with a null metric are returned unscored and are excluded from the history.
    """
    metric = F.col(_METRIC_COL)
    window_spec = time_ordered_window(["deployment_id", "has_figure"])
    lookback = max(cycles * model.period, model.anomaly_training)
    history = F.sort_array(
        F.collect_list(F.log1p(metric)).over(window_spec.rowsBetween(-lookback, -1))
    )
    is_scorable = F.col("has_figure") & (
        F.row_number().over(window_spec) > model.anomaly_training
    )

    def get_quantile(fraction: float) -> Column:
        return F.get("history", F.round((F.size("history") - 1) * fraction).cast("int"))

    scale_factor = model.band_sigmas / NormalDist().inv_cdf(1 - _TAIL_QUANTILE)
    median = get_quantile(0.5)
    lower_margin, upper_margin = (
        F.greatest(
            scale_factor * F.abs(get_quantile(fraction) - median),
            F.lit(_MIN_LOG_MARGIN),
        )
        for fraction in (_TAIL_QUANTILE, 1 - _TAIL_QUANTILE)
    )
    return (
        windows.withColumn("has_figure", metric.isNotNull())
        .withColumn("history", F.when(is_scorable, history))
        .select(
            *WINDOW_KEY,
            metric,
            F.expm1(median).alias("expected_value"),
            F.expm1(median - lower_margin).alias("lower_bound"),
            F.expm1(median + upper_margin).alias("upper_bound"),
        )
        .withColumn(
            "is_anomaly", ~metric.between(F.col("lower_bound"), F.col("upper_bound"))
        )
    )


def energy_by_utilization(
    telemetry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute exact quantiles of per-GPU energy per token, by GPU model and 10-point utilisation bucket."""
    windows = compute_efficiency_windows(
        telemetry, policy, keys=["deployment_id", "gpu_model", "gpu_uuid"]
    )
    bucketed = windows.withColumn(
        "util_band", (F.floor(clamp("avg_gpu_util", 0, 90) / 10) * 10).cast("int")
    )
    quantiles = {
        f"p{percent:02d}_j_per_1k": Quantile(_METRIC_COL, percent / 100)
        for percent in (5, 50, 95)
    }
    return compute_exact_quantiles(
        bucketed, ["gpu_model", "util_band"], quantiles
    ).select(
        "gpu_model",
        "util_band",
        F.col("group_rows").alias("windows"),
        (F.col("group_rows") - F.col("defined_rows")).alias("tokenless_windows"),
        *quantiles,
    )
