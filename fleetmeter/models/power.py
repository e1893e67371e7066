"""Fit each GPU model's power draw as a linear function of utilisation, using Huber regression.

All GPU models are fitted together with damped Newton steps. Each iteration aggregates the distinct readings into
a few sums per GPU model, so the work is spread across all tasks even when the fleet is skewed towards one model.
The loss is piecewise quadratic, so the fit converges to the exact minimum, typically in three or four iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.numeric import clamp, is_finite, positive_or_null
from fleetmeter.runtime import broadcast_if_small, truncate_lineage

# Weights of the outliers in the Hessian. A weight of 1 gives a reweighted least squares (IRLS) step, which always
# reduces the loss; a weight near 0 gives a Newton step. Each iteration tries them all and keeps the best.
_DAMPINGS = (1.0, 0.25, 0.05, 0.005, 1e-4, 1e-9)
# A fit has converged once its mean gradient per reading falls below this tolerance.
_TOLERANCE_W = 1e-9
_MAX_ITERATIONS = 200


def _initial_candidates(readings: DataFrame) -> DataFrame:
    """Build the initial fits: least squares (accurate for mild spikes) and a constant median (robust to large ones)."""
    initial_fits = F.array(
        F.expr(
            "struct(regr_intercept(watts, util) AS idle_watts, regr_slope(watts, util) AS watts_per_pct)"
        ),
        F.expr(
            "struct(percentile_approx(watts, 0.5, 100) AS idle_watts, 0D AS watts_per_pct)"
        ),
    )
    per_gpu_model = readings.groupBy("gpu_model").agg(
        (F.min("util") < F.max("util")).alias("has_slope"),
        F.filter(initial_fits, lambda fit: is_finite(fit["idle_watts"])).alias(
            "trials"
        ),
    )
    return per_gpu_model.where("has_slope").select(
        "gpu_model", "trials", F.lit(float("inf")).alias("loss_to_beat")
    )


def _select_best_candidates(
    readings: DataFrame, candidates: DataFrame, huber_w: float
) -> DataFrame:
    """Select the lowest-loss candidate for each GPU model, along with the sums for its gradient and Hessian."""
    residuals = (
        readings.join(candidates, "gpu_model")
        .selectExpr("*", "inline(trials)")
        .selectExpr("*", "watts - idle_watts - watts_per_pct * util AS residual")
        .withColumn("pull", clamp("residual", -huber_w, huber_w))
        .selectExpr(
            "*",
            "int(pull = residual) AS inlier",
            "if(pull = residual, 0, pull / residual) AS outlier",
        )
    )
    moments = (
        F.expr(f"sum(copies * {term} * {factor}) AS {term}{degree}")
        for term in ("pull", "inlier", "outlier")
        for degree, factor in enumerate(("1", "util", "util * util"))
    )
    scored = residuals.groupBy(
        "gpu_model", "loss_to_beat", "idle_watts", "watts_per_pct"
    ).agg(
        F.expr("sum(copies) AS samples"),
        F.expr("sum(copies * pull * (residual - pull / 2)) AS loss"),
        *moments,
    )
    best = scored.groupBy("gpu_model").agg(
        F.min_by(F.struct(*scored.columns), "loss").alias("best")
    )
    return best.select("best.*")


def _next_candidates() -> Column:
    """Build one candidate per damping factor by solving the normal equations for the intercept and slope updates."""
    h0, h1, h2 = (
        f"(inlier{degree} + damping * outlier{degree})" for degree in range(3)
    )
    determinant = f"{h0} * {h2} - {h1} * {h1}"
    return F.expr(f"""
        transform(array{_DAMPINGS}, damping -> struct(
            idle_watts + coalesce(try_divide({h2} * pull0 - {h1} * pull1, {determinant}), 0) AS idle_watts,
            watts_per_pct + coalesce(try_divide({h0} * pull1 - {h1} * pull0, {determinant}), 0) AS watts_per_pct
        ))
        """)


def _with_next_candidates(best_fits: DataFrame) -> DataFrame:
    """Add the next iteration's candidates. A converged fit keeps its coefficients and gets a null ``loss_to_beat``."""
    should_continue = F.expr(
        f"abs(pull0) + abs(pull1) / 100 > {_TOLERANCE_W} * samples AND loss < loss_to_beat"
    )
    candidates = F.when(should_continue, _next_candidates()).otherwise(
        F.array(F.struct("idle_watts", "watts_per_pct"))
    )
    return best_fits.withColumns(
        {
            "trials": F.array_distinct(candidates),
            "loss_to_beat": F.when(should_continue, F.col("loss")),
        }
    )


def fit_power_models(telemetry: DataFrame, huber_w: float = 5.0) -> DataFrame:
    """Return the fitted idle power, watts per utilisation point, full-load power and mean loss per GPU model.

    GPU models observed at only one utilisation level are excluded. Residuals beyond ``huber_w`` watts are
    penalised linearly rather than quadratically, so sensor spikes have little effect on the fit.
    """
    readings = truncate_lineage(
        telemetry.where(
            F.col("gpu_util_pct").between(0, 100)
            & positive_or_null("power_watts").isNotNull()
        )
        .groupBy(
            "gpu_model",
            F.col("gpu_util_pct").alias("util"),
            F.col("power_watts").alias("watts"),
        )
        .agg(F.count("*").alias("copies"))
    )
    fits = truncate_lineage(_initial_candidates(readings))
    for _ in range(_MAX_ITERATIONS):
        candidates = broadcast_if_small(
            fits.select("gpu_model", "trials", "loss_to_beat")
        )
        fits = truncate_lineage(
            _with_next_candidates(
                _select_best_candidates(readings, candidates, huber_w)
            )
        )
        if fits.dropna(subset="loss_to_beat").isEmpty():
            return fits.selectExpr(
                "gpu_model",
                "samples",
                "idle_watts",
                "watts_per_pct",
                "idle_watts + 100 * watts_per_pct AS full_load_watts",
                "loss / samples AS mean_loss",
            )
    raise RuntimeError(f"The power model did not settle in {_MAX_ITERATIONS} passes")
