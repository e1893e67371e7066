"""Scaling proposals with guardrails: gather evidence, run an agent, then validate every proposal.

An agent is any function that adds ``proposed_action`` and ``proposed_gpus`` to the evidence rows, whether it uses
rules, a trained model or an LLM. Its output is untrusted: only those two columns are used, and only
``apply_guardrails`` decides what can proceed without human approval. This module never modifies a deployment.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_MODEL, DEFAULT_POLICY, Policy, SeasonalModel
from fleetmeter.functions.clock import HOUR_MS, hour_start
from fleetmeter.functions.numeric import fraction_where
from fleetmeter.functions.serving import HOURS_PER_MONTH
from fleetmeter.models.scoring import create_scorer
from fleetmeter.operators import rules
from fleetmeter.operators.selection import get_deployment_owners
from fleetmeter.operators.windows import compute_efficiency_windows
from fleetmeter.schema import UNKNOWN_GPU

HOLD = "hold"
RAISE_BATCHING = "raise_batching"
SCALE_OUT = "scale_out"
SCALE_DOWN = "scale_down"
SCALE_TO_ZERO = "scale_to_zero"

Agent = Callable[[DataFrame], DataFrame]

_REVIEW_KEY = ["deployment_id", "hour_start"]


@dataclass(frozen=True)
class Guardrails:
    """Limits within which a proposal can be approved automatically.

    Attributes:
        min_windows: Minimum number of windows in an hour before any change is allowed.
        max_queued_share: Scaling down is blocked if a larger fraction of polls had queued requests.
        max_step_share: Maximum change per step as a fraction of current GPUs. A one-GPU step is always allowed.
        max_added_usd_per_mo: A step that raises the monthly cost by more than this requires approval.
    """

    min_windows: int = 36
    max_queued_share: float = 0.05
    max_step_share: float = 0.5
    max_added_usd_per_mo: float = 1_000.0


@dataclass(frozen=True)
class RuleAgent:
    """Default rule-based agent. Sizes a deployment for a target utilization when alerts or forecasts support it."""

    target_util: float = 70.0
    unused_share: float = 0.9
    wasteful_share: float = 0.5
    backlog_share: float = 0.1

    def __call__(self, evidence: DataFrame) -> DataFrame:
        gpus = F.col("gpus")
        saturation = F.col("saturation_alerts")
        required_gpus = F.greatest(
            F.ceil(gpus * F.col("avg_gpu_util") / self.target_util), F.lit(1)
        )
        is_unused = (F.col("idle_share") >= self.unused_share) & F.col("ends_at_risk")
        is_overloaded = (F.col("queued_share") >= self.backlog_share) & (
            (saturation > 0) | (required_gpus > gpus)
        )
        is_overprovisioned = (required_gpus < gpus) & (
            F.col("idle_alerts") + F.col("risk_windows") > saturation
        )

        def build_proposal(action: str, gpu_count: Column) -> Column:
            return F.struct(
                F.lit(action).alias("action"), gpu_count.cast("bigint").alias("gpus")
            )

        proposal = (
            F.when(is_unused, build_proposal(SCALE_TO_ZERO, F.lit(0)))
            .when(
                F.col("waste_share") >= self.wasteful_share,
                build_proposal(RAISE_BATCHING, gpus),
            )
            .when(
                is_overloaded,
                build_proposal(SCALE_OUT, F.greatest(required_gpus, gpus + 1)),
            )
            .when(is_overprovisioned, build_proposal(SCALE_DOWN, required_gpus))
            .otherwise(build_proposal(HOLD, gpus))
        )
        return evidence.withColumns(
            {"proposed_action": proposal["action"], "proposed_gpus": proposal["gpus"]}
        )


DEFAULT_GUARDRAILS = Guardrails()
DEFAULT_AGENT = RuleAgent()


def _aggregate_hourly_signals(
    telemetry: DataFrame, policy: Policy, model: SeasonalModel
) -> DataFrame:
    flag = rules.efficiency_flag()
    at_risk = F.coalesce(
        rules.next_forecast()["forecast_value"] < policy.risk_util, F.lit(False)
    )
    return (
        create_scorer(model)
        .score(compute_efficiency_windows(telemetry, policy))
        .groupBy("deployment_id", hour_start(F.unix_millis("window_start")))
        .agg(
            F.count("*").alias("windows"),
            F.avg("avg_gpu_util").alias("avg_gpu_util"),
            fraction_where(rules.is_idle(policy)).alias("idle_share"),
            fraction_where(rules.is_wasteful(policy)).alias("waste_share"),
            F.count_if(flag == rules.IDLE_WASTE).alias("idle_alerts"),
            F.count_if(flag == rules.SATURATION).alias("saturation_alerts"),
            F.count_if(at_risk).alias("risk_windows"),
            F.max_by(at_risk, "window_start").alias("ends_at_risk"),
        )
    )


def _aggregate_hourly_allocation(telemetry: DataFrame, devices: DataFrame) -> DataFrame:
    known_gpu_uuid = F.when(F.col("gpu_uuid") != UNKNOWN_GPU, F.col("gpu_uuid"))
    return (
        telemetry.groupBy("deployment_id", hour_start("ts"), "gpu_uuid", "gpu_model")
        .agg(
            F.count("*").alias("polls"),
            F.count_if(F.col("num_requests_waiting") > 0).alias("queued"),
        )
        .join(devices, "gpu_model", "left")
        .groupBy(*_REVIEW_KEY)
        .agg(
            F.greatest(F.count_distinct(known_gpu_uuid), F.lit(1)).alias("gpus"),
            (F.sum("queued") / F.sum("polls")).alias("queued_share"),
            F.when(F.every(F.col("hourly_usd").isNotNull()), F.avg("hourly_usd")).alias(
                "gpu_hourly_usd"
            ),
        )
    )


def gather_evidence(
    telemetry: DataFrame,
    watchlist: DataFrame,
    devices: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    model: SeasonalModel = DEFAULT_MODEL,
) -> DataFrame:
    """Return utilization, alerts, capacity risk, GPU count, queueing, price and owner per deployment and UTC hour.

    If a deployment has multiple owner teams, the first in alphabetical order is used.
    """
    owners = (
        get_deployment_owners(watchlist)
        .groupBy("deployment_id")
        .agg(F.min("owner_team").alias("owner_team"))
    )
    evidence = _aggregate_hourly_signals(telemetry, policy, model).join(
        _aggregate_hourly_allocation(telemetry, devices), _REVIEW_KEY
    )
    return evidence.join(owners, "deployment_id", "left")


def _format_reasons(**conditions: Column) -> Column:
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _flag_reversals(proposals: DataFrame, direction: Column) -> DataFrame:
    """Append ``reverses_last_hour`` to ``objections`` when a step reverses the previous hour's unblocked step."""
    hour_ms = F.unix_millis("hour_start")
    window = Window.partitionBy("deployment_id").orderBy(hour_ms)
    prev_direction = F.max(F.when(F.col("objections") == "", direction)).over(
        window.rangeBetween(-HOUR_MS, -HOUR_MS)
    )
    flagged = proposals.withColumn(
        "opposes", (direction * prev_direction < 0).eqNullSafe(True)
    )
    # A reversal is itself blocked, so in a run of alternating directions only every other hour counts as one.
    hours_into_run = (
        hour_ms - F.max(F.when(~F.col("opposes"), hour_ms)).over(window)
    ) / HOUR_MS
    reversal = F.when(hours_into_run % 2 == 1, "reverses_last_hour")
    block_reasons = F.concat_ws(",", F.nullif("objections", F.lit("")), reversal)
    return flagged.withColumn("objections", block_reasons).drop("opposes")


def apply_guardrails(
    proposals: DataFrame, guardrails: Guardrails = DEFAULT_GUARDRAILS
) -> DataFrame:
    """Validate each proposal and add its ``decision``, ``reasons``, ``target_gpus`` and monthly cost change.

    The decision is ``no_action``, ``blocked``, ``needs_approval`` or ``approved``. Oversized steps are clamped to
    the step limit, except for scale-to-zero, which always requires approval.
    """
    action = F.col("proposed_action")
    gpus = F.col("gpus")
    proposed_gpus = F.col("proposed_gpus")
    direction = F.signum(proposed_gpus.cast("double") - gpus)
    is_valid = (
        F.when(action.isin(HOLD, RAISE_BATCHING), proposed_gpus == gpus)
        .when(action == SCALE_OUT, proposed_gpus > gpus)
        .when(action == SCALE_DOWN, proposed_gpus.between(1, gpus - 1))
        .when(action == SCALE_TO_ZERO, proposed_gpus == 0)
    )
    block_reasons = _format_reasons(
        invalid_proposal=~is_valid.eqNullSafe(True),
        too_little_evidence=(action != HOLD)
        & (F.col("windows") < guardrails.min_windows),
        requests_queued=(direction < 0)
        & (F.col("queued_share") > guardrails.max_queued_share),
    )

    is_blocked = F.col("objections") != ""
    added_usd = F.col("rent_change_usd_per_mo")
    max_step = F.greatest(F.floor(gpus * guardrails.max_step_share), F.lit(1))
    clamped_gpus = F.least(F.greatest(proposed_gpus, gpus - max_step), gpus + max_step)
    target_gpus = (
        F.when(is_blocked, gpus)
        .when(action == SCALE_TO_ZERO, 0)
        .otherwise(clamped_gpus)
    )
    gpu_delta = F.col("target_gpus") - gpus
    cost_delta = F.when(gpu_delta == 0, 0.0).otherwise(
        gpu_delta * F.col("gpu_hourly_usd") * HOURS_PER_MONTH
    )
    review_reasons = _format_reasons(
        stops_service=action == SCALE_TO_ZERO,
        no_owner=(action != HOLD) & F.col("owner_team").isNull(),
        unknown_price=added_usd.isNull(),
        over_budget=added_usd > guardrails.max_added_usd_per_mo,
    )
    decision = (
        F.when(is_blocked, "blocked")
        .when(action == HOLD, "no_action")
        .when(review_reasons != "", "needs_approval")
        .otherwise("approved")
    )
    return (
        _flag_reversals(proposals.withColumn("objections", block_reasons), direction)
        .withColumn("target_gpus", target_gpus)
        .withColumn("rent_change_usd_per_mo", cost_delta)
        .withColumns(
            {
                "decision": decision,
                "reasons": F.when(is_blocked, F.col("objections")).otherwise(
                    review_reasons
                ),
            }
        )
        .drop("objections")
    )


def review_deployments(
    evidence: DataFrame,
    agent: Agent = DEFAULT_AGENT,
    guardrails: Guardrails = DEFAULT_GUARDRAILS,
) -> DataFrame:
    """Run the agent, join its proposals to the evidence and apply the guardrails.

    An hour with no proposal or multiple proposals is blocked as an ``invalid_proposal``. Proposals for hours
    without evidence are ignored.
    """
    schema = {"proposed_action": "string", "proposed_gpus": "bigint"}
    aggs = [
        F.when(F.count("*") == 1, F.max(F.col(name).try_cast(dtype))).alias(name)
        for name, dtype in schema.items()
    ]
    proposals = agent(evidence).groupBy(*_REVIEW_KEY).agg(*aggs)
    return apply_guardrails(
        evidence.drop(*schema).join(proposals, _REVIEW_KEY, "left"), guardrails
    )
