"""Anomaly bands and forecasts from a seasonal AR(1) model, implemented entirely with window functions.

The model is causal: a window's results never depend on later windows or on other series.

1. ``trend`` is the mean of the last ``period`` values, and ``seasonal`` is the running mean of the detrended values
   at the same position in the cycle. ``adjusted`` is the value minus the previous cycle's seasonal term.
2. Each adjusted value is regressed on the previous one, over the full history. A row's ``fit`` consists of that
   regression, the latest adjusted value and the seasonal terms for the forecast horizon.
3. Forecasts and bands are derived from a fit. ``models.online`` maintains the same fits in streaming state, and
   both use ``score_fits``, so that batch and streaming results match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_MODEL, SeasonalModel
from fleetmeter.functions.numeric import ColumnOrName, is_finite
from fleetmeter.operators.windows import DEPLOYMENT_KEY

# The slope is clamped to [-MAX_PHI, MAX_PHI], and set to 0 when the variance is at most FLAT_VARIANCE.
MAX_PHI = 0.99
FLAT_VARIANCE = 1e-9

_MIN_SIGMA = 1e-6
# A fit estimates intercept, slope and noise variance, so it needs at least this many pairs.
_PARAMETERS = 3


def get_fit_fields(model: SeasonalModel) -> list[str]:
    """Return a fit's numeric field names: pair count, slope, intercept and MSE, followed by the forecast inputs."""
    seasonal_fields = (f"seasonal_{step}" for step in range(1, model.horizon + 1))
    return ["pairs", "phi", "intercept", "mse", "adjusted", *seasonal_fields]


def time_ordered_window(keys: Sequence[ColumnOrName] = DEPLOYMENT_KEY) -> WindowSpec:
    """Return a window spec partitioned by ``keys`` and ordered by ``window_start``. Gaps are not filled."""
    return Window.partitionBy(*keys).orderBy("window_start")


def decompose(
    windows: DataFrame,
    period: int = DEFAULT_MODEL.period,
    value: str = "avg_gpu_util",
    keys: Sequence[str] = DEPLOYMENT_KEY,
) -> DataFrame:
    """Filter to windows with a finite value and add ``window_no``, ``trend``, ``seasonal`` and ``adjusted``.

    The trend and seasonal terms are null until a series completes one cycle, and ``adjusted`` until it completes two.
    """
    window_spec = time_ordered_window(keys)
    window_no = F.col("window_no")
    observed = F.col(value)
    last_cycle = window_spec.rowsBetween(1 - period, Window.currentRow)
    same_slot = time_ordered_window([*keys, window_no % period]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        windows.where(is_finite(observed))
        .withColumns(
            {
                "window_no": F.row_number().over(window_spec),
                "trend": F.avg(observed).over(last_cycle),
            }
        )
        .withColumns(
            {
                "window_no": window_no.cast("bigint"),
                "trend": F.when(window_no >= period, F.col("trend")),
            }
        )
        .withColumn("seasonal", F.avg(observed - F.col("trend")).over(same_slot))
        .withColumn("adjusted", observed - F.lag("seasonal", period).over(window_spec))
    )


def with_fits(
    windows: DataFrame,
    model: SeasonalModel = DEFAULT_MODEL,
    value: str = "avg_gpu_util",
    keys: Sequence[str] = DEPLOYMENT_KEY,
) -> DataFrame:
    """Add ``window_no``, ``fit`` (up to and including the current window) and ``prior_fit`` (excluding it)."""
    window_spec = time_ordered_window(keys)
    cumulative_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def get_seasonal_term(lag: int) -> Column:
        return (
            F.lag("seasonal", lag).over(window_spec) if model.seasonal else F.lit(0.0)
        )

    # In each pair, u is the previous adjusted value and v is the current one.
    inputs = {
        "adjusted": F.col(value) - get_seasonal_term(model.period),
        "u": F.lag(value).over(window_spec) - get_seasonal_term(model.period + 1),
        **{
            f"seasonal_{step}": get_seasonal_term(-step % model.period)
            for step in range(1, model.horizon + 1)
        },
    }
    moments = {
        "pairs": F.count("u"),
        "mean_u": F.avg("u"),
        "mean_v": F.avg("v"),
        "var_u": F.var_pop("u"),
        "var_v": F.var_pop("v"),
        "cov": F.covar_pop("u", "v"),
    }
    slope = f"least(greatest(try_divide(cov, var_u), {-MAX_PHI}), {MAX_PHI})"
    return (
        decompose(windows, model.period, value, keys)
        .withColumns(inputs)
        .selectExpr("*", "nvl2(u, adjusted, NULL) AS v")
        .withColumns(
            {name: moment.over(cumulative_frame) for name, moment in moments.items()}
        )
        .selectExpr("*", f"if(var_u > {FLAT_VARIANCE}, {slope}, 0) AS phi")
        .selectExpr(
            "*",
            "mean_v - phi * mean_u AS intercept",
            "greatest(var_v - 2 * phi * cov + phi * phi * var_u, 0) AS mse",
        )
        .withColumn("fit", F.struct(*get_fit_fields(model)))
        .select(
            *windows.columns,
            "window_no",
            "fit",
            F.lag("fit").over(window_spec).alias("prior_fit"),
        )
    )


def predict(fit_col: str, step: int, model: SeasonalModel) -> Column:
    """Forecast ``step`` windows ahead from the fit in ``fit_col``.

    Returns a struct of ``forecast_value``, ``lower_bound`` and ``upper_bound``. The prediction interval is
    symmetric, is not clamped, and never narrows as ``step`` increases.
    """
    phi = f"{fit_col}.phi"
    decay = f"pow({fit_col}.phi, {step})"
    drift = f"{fit_col}.intercept * ((1 - {decay}) / (1 - {phi}))"
    expected = f"({fit_col}.seasonal_{step} + {drift} + {decay} * {fit_col}.adjusted)"
    sigma = f"greatest(sqrt(try_divide({fit_col}.mse * {fit_col}.pairs, {fit_col}.pairs - 2)), {_MIN_SIGMA})"
    margin = f"({model.band_sigmas} * {sigma} * sqrt((1 - {decay} * {decay}) / (1 - {phi} * {phi})))"
    return F.expr(
        f"struct({expected} AS forecast_value, "
        f"{expected} - {margin} AS lower_bound, {expected} + {margin} AS upper_bound)"
    )


def has_enough_pairs(fit_col: str) -> Column:
    """Check whether the fit in ``fit_col`` has enough observation pairs to make a prediction."""
    return F.expr(f"{fit_col}.pairs >= {_PARAMETERS}")


def score_fits(
    fitted: DataFrame, model: SeasonalModel = DEFAULT_MODEL, value: str = "avg_gpu_util"
) -> DataFrame:
    """Add the ``anomaly`` struct and the ``fc`` array to rows with fits. Both are null during warm-up."""
    forecasts = {
        f"_step_{step}": predict("fit", step, model)
        for step in range(1, model.horizon + 1)
    }
    fit_metrics = (
        f"sqrt(fit.mse) AS rmse, fit.pairs * ln(fit.mse) + {2 * _PARAMETERS} AS aic"
    )
    fc = F.array(
        *(
            F.expr(f"struct({name}.*, {value} AS actual_value, {fit_metrics})")
            for name in forecasts
        )
    )
    out_of_bounds = f"{value} < _band.lower_bound OR {value} > _band.upper_bound"
    anomaly = F.expr(f"struct({out_of_bounds} AS is_anomaly, _band.*)")
    window_no = F.col("window_no")
    return fitted.withColumns(
        {"_band": predict("prior_fit", 1, model), **forecasts}
    ).select(
        *fitted.columns,
        F.when(
            (window_no > model.anomaly_training) & has_enough_pairs("prior_fit"),
            anomaly,
        ).alias("anomaly"),
        F.when(
            (window_no >= model.forecast_training) & has_enough_pairs("fit"), fc
        ).alias("fc"),
    )


def score_windows(
    windows: DataFrame,
    model: SeasonalModel = DEFAULT_MODEL,
    value: str = "avg_gpu_util",
    keys: Sequence[str] = DEPLOYMENT_KEY,
) -> DataFrame:
    """Detect anomalies and forecast in one pass: add ``window_no``, ``anomaly``, ``fc`` and the fits.

    ``anomaly`` compares a window with a band computed from earlier windows only. ``fc`` lists the forecasts for the
    next ``model.horizon`` windows, each with the fit's ``rmse`` and ``aic``.
    """
    return score_fits(with_fits(windows, model, value, keys), model, value)


def band_columns() -> list[Column]:
    """Flatten the ``anomaly`` struct into ``expected_util``, ``lower_bound``, ``upper_bound`` and ``is_anomaly``."""
    other_fields = (
        F.col(f"anomaly.{name}")
        for name in ("lower_bound", "upper_bound", "is_anomaly")
    )
    return [F.col("anomaly.forecast_value").alias("expected_util"), *other_fields]
