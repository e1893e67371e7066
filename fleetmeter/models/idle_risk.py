"""Fleet-wide logistic regression that predicts the probability that a deployment's next window is idle."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_MODEL, DEFAULT_POLICY, Policy
from fleetmeter.functions.numeric import clamp
from fleetmeter.models.seasonal import time_ordered_window

# Sigmoid scale: within about this many percentage points of the threshold, a window counts as partly idle.
_SOFTNESS_PCT = 4.0
# Just enough regularisation to keep the weights finite when the classes are perfectly separable.
_REGULARIZATION = 1e-3


def with_features(
    windows: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    period: int = DEFAULT_MODEL.period,
) -> DataFrame:
    """Add ``features`` from current and past windows, and the ``next_idle`` label (null for the latest window)."""
    window_spec = time_ordered_window()
    util = F.col("util")
    idle_score = F.col("idleness")

    def to_idle_score(value: Column) -> Column:
        return 1 / (1 + F.exp((value - policy.risk_util) / _SOFTNESS_PCT))

    def lag_or_current(value: Column, lag: int) -> Column:
        return F.coalesce(F.lag(value, lag).over(window_spec), value)

    seasonal_delta = lag_or_current(util, period - 1) - lag_or_current(util, period)
    features = F.array(
        util / 100,
        idle_score,
        lag_or_current(idle_score, 1),
        to_idle_score(2 * util - lag_or_current(util, 1)),
        to_idle_score(util + seasonal_delta),
        lag_or_current(util, period - 1) / 100,
        lag_or_current(idle_score, period - 1),
        lag_or_current(idle_score, 2 * period - 1),
        F.avg(idle_score).over(window_spec.rowsBetween(1 - period, 0)),
        F.avg(idle_score).over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    label = F.lead("avg_gpu_util").over(window_spec) < policy.risk_util
    return (
        windows.withColumn("util", clamp("avg_gpu_util", 0, 100))
        .withColumn("idleness", to_idle_score(util))
        .select(
            *windows.columns,
            array_to_vector(features).alias("features"),
            label.alias("next_idle")
        )
    )


def with_training_split(windows: DataFrame, training_pct: int = 70) -> DataFrame:
    """Add ``is_training`` for a chronological train/test split, true for each deployment's earlier windows."""
    window_spec = time_ordered_window()
    total_rows = F.count("*").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    row_number = F.row_number().over(window_spec).cast("bigint")
    return windows.withColumn(
        "is_training", 100 * row_number <= training_pct * total_rows
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model to the labelled rows returned by ``with_features``."""
    labelled = examples.select(
        "features", F.col("next_idle").cast("double").alias("label")
    ).dropna()
    return LogisticRegression(
        family="binomial", regParam=_REGULARIZATION, tol=1e-4
    ).fit(labelled)


def with_idle_probability(
    examples: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add ``idle_probability`` to the rows returned by ``with_features``."""
    probability = vector_to_array(F.col("probability"))[1].alias("idle_probability")
    return model.transform(examples).select(*examples.columns, probability)
