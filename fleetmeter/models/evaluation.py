"""Evaluate the seasonal model's forecast accuracy and estimate each series' seasonal period."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_MODEL, DEFAULT_POLICY, Policy, SeasonalModel
from fleetmeter.functions.clock import period_index
from fleetmeter.functions.numeric import fraction_where
from fleetmeter.models import seasonal
from fleetmeter.operators.windows import WINDOW_KEY


def backtest(
    windows: DataFrame,
    model: SeasonalModel = DEFAULT_MODEL,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute one-step-ahead model and baseline errors, band coverage and idle warning outcomes per deployment."""
    actual = F.col("avg_gpu_util")
    expected = F.col("anomaly.forecast_value")
    predicted_idle = expected < policy.risk_util
    actual_idle = actual < policy.risk_util
    baselines = {
        "last_value": F.lag(actual).over(seasonal.time_ordered_window()),
        "last_cycle": F.lag(actual, model.period).over(seasonal.time_ordered_window()),
    }

    def mean_absolute_error(prediction: Column) -> Column:
        return F.avg(F.abs(actual - prediction))

    # A window's anomaly band is the forecast made one window earlier.
    scored = seasonal.score_windows(
        windows, replace(model, anomaly_training=model.forecast_training)
    )
    return (
        scored.withColumns(baselines)
        .where(F.col("anomaly").isNotNull())
        .groupBy("deployment_id")
        .agg(
            F.count("*").alias("forecasts"),
            mean_absolute_error(expected).alias("mae"),
            F.sqrt(F.avg(F.pow(actual - expected, 2))).alias("rmse"),
            mean_absolute_error(F.col("last_value")).alias("naive_mae"),
            mean_absolute_error(F.col("last_cycle")).alias("seasonal_naive_mae"),
            fraction_where(~F.col("anomaly.is_anomaly")).alias("coverage"),
            F.count_if(predicted_idle & actual_idle).alias("hits"),
            F.count_if(predicted_idle & ~actual_idle).alias("false_alarms"),
            F.count_if(~predicted_idle & actual_idle).alias("misses"),
        )
    )


def holdout_forecasts(
    windows: DataFrame, model: SeasonalModel = DEFAULT_MODEL
) -> DataFrame:
    """Hold out each deployment's last cycle and return its forecasts alongside the actual values."""
    model = replace(model, horizon=model.period)
    full_frame = seasonal.time_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    horizon = F.col("horizon")
    is_origin = (
        (horizon == 0)
        & (F.col("window_no") >= model.forecast_training)
        & seasonal.has_enough_pairs("fit")
    )
    forecasts = F.array(
        *(seasonal.predict("fit", step, model) for step in range(1, model.horizon + 1))
    )
    return (
        seasonal.with_fits(windows, model)
        .withColumn(
            "horizon",
            (F.col("window_no") - F.count("*").over(full_frame) + model.period).cast(
                "int"
            ),
        )
        .where(horizon >= 0)
        .withColumn(
            "forecast",
            F.get(F.first(F.when(is_origin, forecasts)).over(full_frame), horizon - 1),
        )
        .dropna(subset="forecast")
        .select(
            *WINDOW_KEY,
            "horizon",
            F.col("avg_gpu_util").alias("actual_util"),
            "forecast.*",
        )
    )


def estimate_season_lengths(
    windows: DataFrame,
    min_lag: int = 6,
    max_lag: int = 24,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find the lag, in windows, with the highest utilisation autocorrelation for each deployment.

    Lags are based on event time rather than row position, so missing windows contribute nothing. Deployments with
    fewer than ``2 * max_lag`` windows or with constant utilisation are excluded.
    """
    util = F.col("avg_gpu_util")
    window_spec = Window.partitionBy("deployment_id").orderBy("slot")
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_deviations = F.collect_list(F.struct("slot", "deviation")).over(
        window_spec.rangeBetween(-max_lag, -min_lag)
    )
    with_lags = (
        windows.withColumn(
            "slot", period_index(F.unix_millis("window_start"), policy.window_ms)
        )
        .withColumn("deviation", util - F.avg(util).over(full_frame))
        .withColumn("earlier", F.map_from_entries(lagged_deviations))
    )
    lag_products = (
        F.expr(f"coalesce(sum(deviation * earlier[slot - {lag}]), 0)")
        for lag in range(min_lag, max_lag + 1)
    )
    stats = with_lags.groupBy("deployment_id").agg(
        F.count("*").alias("windows"),
        (F.min(util) < F.max(util)).alias("varies"),
        F.sum(F.pow("deviation", 2)).alias("squares"),
        F.array(*lag_products).alias("products"),
    )
    max_product = F.array_max("products")
    return stats.where(F.col("varies") & (F.col("windows") >= 2 * max_lag)).select(
        "deployment_id",
        "windows",
        (F.array_position("products", max_product) + (min_lag - 1))
        .cast("int")
        .alias("period_windows"),
        F.try_divide(max_product, "squares").alias("autocorrelation"),
    )
