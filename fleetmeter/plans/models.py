"""Queries that fit and evaluate statistical models of the fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.jobs.learning import train_idle_risk
from fleetmeter.models import (
    arima,
    energy,
    evaluation,
    power,
    refitted,
    regimes,
    seasonal,
    stl,
)
from fleetmeter.operators import incidents
from fleetmeter.operators.windows import (
    WINDOW_KEY,
    compute_efficiency_windows,
    compute_utilization_windows,
)
from fleetmeter.runtime import new_workspace_path
from fleetmeter.sources.files import load_log


def _load_utilization_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_utilization_windows(load_log(spark, data_dir))


def _load_efficiency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_efficiency_windows(load_log(spark, data_dir))


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each deployment's utilisation into trend and seasonal components, without lookahead."""
    components = seasonal.decompose(_load_utilization_windows(spark, data_dir))
    return components.select(
        *WINDOW_KEY, "window_no", "avg_gpu_util", "trend", "seasonal", "adjusted"
    )


def seasonal_ar_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's expected utilisation, 95% prediction band, anomaly flag and AR coefficient."""
    scored = seasonal.score_windows(_load_utilization_windows(spark, data_dir))
    phi = F.when(F.col("anomaly").isNotNull(), F.col("prior_fit.phi")).alias("phi")
    return scored.select(*WINDOW_KEY, "avg_gpu_util", phi, *seasonal.band_columns())


def saturation_latency_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a deployment breached its latency SLO, with the lead time of any saturation alert."""
    return incidents.find_latency_incidents(
        seasonal.score_windows(
            incidents.compute_latency_windows(load_log(spark, data_dir))
        )
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each deployment's one-step-ahead forecasts, prediction bands and idle warnings."""
    return evaluation.backtest(_load_utilization_windows(spark, data_dir))


def forecast_multi_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts, prediction bands and actuals for each deployment's held-out last cycle."""
    return evaluation.holdout_forecasts(_load_utilization_windows(spark, data_dir))


def season_length_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployment's season length using autocorrelation."""
    return evaluation.estimate_season_lengths(
        _load_utilization_windows(spark, data_dir)
    )


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each deployment's utilisation into trend, time-varying seasonality and remainder using STL."""
    return stl.stl_decompose(_load_utilization_windows(spark, data_dir))


def stl_arma_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's expected utilisation, band and anomaly flag from a model refitted on recent history."""
    scored = refitted.RefittedScorer().score(_load_utilization_windows(spark, data_dir))
    return scored.select(*WINDOW_KEY, "avg_gpu_util", *seasonal.band_columns())


def arima_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best-fitting seasonal ARIMA model for each deployment's utilisation."""
    return arima.select_arima(_load_utilization_windows(spark, data_dir))


def energy_kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window's energy per generated token against a band from its deployment's recent history."""
    return energy.detect_energy_anomalies(_load_efficiency_windows(spark, data_dir))


def idle_risk_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and persist the idle-risk model, then predict the next-window idle probability for held-out windows."""
    return train_idle_risk(
        _load_utilization_windows(spark, data_dir),
        new_workspace_path(spark, "idle-risk"),
    )


def power_model_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each GPU type's idle power draw and watts per utilisation point, robust to sensor spikes."""
    return power.fit_power_models(load_log(spark, data_dir))


def operating_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster windows into four operating regimes without using fixed thresholds."""
    return regimes.cluster_regimes(_load_efficiency_windows(spark, data_dir))
