"""Jobs that build models and summaries from window metrics and persist them for reuse."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.models import idle_risk
from fleetmeter.operators.sketches import (
    ENERGY_SUMMARY_SCHEMA,
    build_hourly_energy_histograms,
)
from fleetmeter.operators.windows import WINDOW_KEY
from fleetmeter.runtime import truncate_lineage
from fleetmeter.sources.folders import subfolder
from fleetmeter.sources.tables import HourlyTable


def _model_path(output: str) -> str:
    return subfolder(output, "idle_risk_model")


def _score_with_saved_model(examples: DataFrame, output: str) -> DataFrame:
    return idle_risk.with_idle_probability(
        examples, LogisticRegressionModel.load(_model_path(output))
    )


def train_idle_risk(
    windows: DataFrame, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Train the idle risk model on each deployment's earlier windows, save it, and score the labelled holdout set.

    If no deployment has at least two windows, the result is empty and no model is saved.
    """
    split_df = idle_risk.with_training_split(idle_risk.with_features(windows, policy))
    examples = truncate_lineage(split_df.dropna(subset="next_idle"))
    if examples.isEmpty():
        return examples.select(
            *WINDOW_KEY,
            "next_idle",
            F.lit(None).cast("double").alias("idle_probability")
        )
    idle_risk.train(examples.where("is_training")).write().overwrite().save(
        _model_path(output)
    )
    held_out = _score_with_saved_model(examples.where(~F.col("is_training")), output)
    return held_out.select(*WINDOW_KEY, "next_idle", "idle_probability")


def score_idle_risk(
    windows: DataFrame, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict each window's ``idle_probability`` with the model that ``train_idle_risk`` saved under ``output``."""
    scored = _score_with_saved_model(idle_risk.with_features(windows, policy), output)
    return scored.select(*WINDOW_KEY, "idle_probability")


def write_energy_summaries(windows: DataFrame, output: str) -> DataFrame:
    """Write hourly summaries of energy per token, and return all stored summaries.

    Reprocessing an hour overwrites its partition, so the input must cover complete hours.
    """
    path = subfolder(output, "energy_summaries")
    table = HourlyTable(windows.sparkSession, path, ENERGY_SUMMARY_SCHEMA, "hour_start")
    table.replace(build_hourly_energy_histograms(windows))
    return table.read()
