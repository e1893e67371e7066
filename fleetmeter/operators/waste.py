"""Measure wasted GPU time and attribute its cost to deployments and teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.functions.clock import HOUR_MS, period_index
from fleetmeter.functions.serving import HOURS_PER_MONTH
from fleetmeter.operators import rules
from fleetmeter.operators.selection import get_deployment_owners
from fleetmeter.operators.windows import (
    WINDOW_KEY,
    compute_gpu_partials,
    filter_measurable,
    merge_partials,
    roll_up,
    window_start,
)
from fleetmeter.schema import UNKNOWN_GPU

# Round amounts to this precision before ranking so that floating-point summation order cannot break a tie.
_RANKED_USD_DECIMALS = 9


def find_wasteful_deployments(
    windows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per deployment with high utilisation but low useful throughput, with its remediation."""
    is_wasteful = rules.is_wasteful(policy)
    wasteful_start = F.when(is_wasteful, F.col("window_start"))
    deployments = windows.groupBy("deployment_id").agg(
        F.count("*").alias("windows"),
        F.count_if(is_wasteful).alias("waste_windows"),
        F.min(wasteful_start).alias("first_window"),
        F.max(wasteful_start).alias("last_window"),
        F.avg(F.when(is_wasteful, rules.useful_tokens() / policy.window_s)).alias(
            "useful_tokens_per_sec"
        ),
        F.lit(rules.WASTE_HIGH_UTIL).alias("condition_flag"),
    )
    return rules.with_remediation(
        deployments.where(F.col("waste_windows") > 0), policy
    ).drop("condition_flag")


def waste_fraction(windows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute each deployment's fraction of idle or wasteful windows and the reclaimable monthly cost per GPU."""
    is_idle = rules.is_idle(policy)
    is_wasteful = rules.is_wasteful(policy)
    waste_fraction = F.count_if(is_idle | is_wasteful) / F.count("*")
    return windows.groupBy("deployment_id").agg(
        F.count("*").alias("windows"),
        F.count_if(is_idle).alias("idle_windows"),
        F.count_if(is_wasteful).alias("waste_windows"),
        waste_fraction.alias("fraction"),
        (policy.monthly_usd * waste_fraction).alias("reclaimable_usd_per_gpu_mo"),
    )


def audit_prefill_guard(
    windows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count each deployment's busy windows with few generated tokens, split by the safeguard that exempts them."""
    is_suspect = rules.is_busy(policy) & (
        F.col("gen_tokens_win") <= policy.max_useful_tokens
    )
    is_high_volume = rules.useful_tokens() > policy.max_useful_tokens
    return (
        windows.where(is_suspect)
        .groupBy("deployment_id")
        .agg(
            F.count("*").alias("suspect_windows"),
            F.count_if(is_high_volume).alias("spared_by_volume"),
            F.count_if(~is_high_volume & rules.is_prompt_heavy(policy)).alias(
                "spared_by_guard"
            ),
            F.count_if(rules.is_wasteful(policy)).alias("flagged"),
        )
    )


def find_idle_episodes(
    windows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Merge consecutive idle windows into episodes. A non-idle or missing window ends an episode."""
    deployment_window = Window.partitionBy("deployment_id").orderBy("window_start")
    is_idle = rules.is_idle(policy)
    # Gaps and islands: the window index minus the running idle count is constant within an episode.
    episode_id = period_index(
        F.unix_millis("window_start"), policy.window_ms
    ) - F.count_if(is_idle).over(deployment_window)
    return (
        windows.withColumns(
            {
                "episode": episode_id,
                "is_newest": F.lead("window_start").over(deployment_window).isNull(),
            }
        )
        .where(is_idle)
        .groupBy("deployment_id", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.timestamp_millis(
                F.unix_millis(F.max("window_start")) + policy.window_ms
            ).alias("episode_end"),
            F.count("*").alias("windows"),
            F.avg("avg_gpu_util").alias("avg_gpu_util"),
            F.bool_or("is_newest").alias("ongoing"),
        )
        .drop("episode")
    )


def compute_wasted_spend(
    telemetry: DataFrame, devices: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute ``wasted_usd``, each deployment's GPU rental cost during idle and wasteful windows.

    GPUs with an unknown UUID or price contribute zero cost.
    """
    partials = compute_gpu_partials(
        filter_measurable(telemetry), "deployment_id", window_start(policy), "gpu_model"
    )
    window_cost = F.when(
        F.col("gpu_uuid") != UNKNOWN_GPU,
        F.col("hourly_usd") / (HOUR_MS / policy.window_ms),
    )
    priced_partials = partials.join(devices, "gpu_model", "left").withColumn(
        "usd", F.coalesce(window_cost, F.lit(0.0))
    )
    # Repartition by the window key so that both of the following aggregations share one shuffle.
    cost_aggs = [F.sum("usd").alias("usd")]
    per_gpu = merge_partials(
        priced_partials.repartition(*WINDOW_KEY), *WINDOW_KEY, also=cost_aggs
    )
    wasted_windows = roll_up(per_gpu, *WINDOW_KEY, also=cost_aggs).where(
        rules.is_idle(policy) | rules.is_wasteful(policy)
    )
    return wasted_windows.groupBy("deployment_id").agg(F.sum("usd").alias("wasted_usd"))


def rank_by_wasted_spend(
    spend: DataFrame, watchlist: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each team's top deployments by ``wasted_usd``. Shared deployments count in full for every team.

    Spark applies the per-team limit in each task before the shuffle, so a large team does not cause skew.
    """
    spend_desc = F.round("wasted_usd", _RANKED_USD_DECIMALS).desc()
    rank = F.row_number().over(
        Window.partitionBy("owner_team").orderBy(spend_desc, "deployment_id")
    )
    return (
        spend.where(F.col("wasted_usd") > 0)
        .join(get_deployment_owners(watchlist), "deployment_id")
        .select("owner_team", rank.alias("place"), "deployment_id", "wasted_usd")
        .where(F.col("place") <= top_n)
    )


def reclaim_scenarios(
    devices: DataFrame, fractions_pct: Sequence[int] = (20, 30, 40, 50)
) -> DataFrame:
    """Compute monthly savings per GPU and per 100 GPUs for each priced GPU type and assumed waste percentage."""
    scenarios = devices.where(F.col("hourly_usd").isNotNull()).select(
        "gpu_model",
        "hourly_usd",
        F.explode(F.lit(list(fractions_pct))).alias("fraction_pct"),
    )
    savings_per_gpu = (
        F.col("hourly_usd") * HOURS_PER_MONTH * F.col("fraction_pct") / 100
    )
    return scenarios.select(
        "gpu_model",
        "fraction_pct",
        savings_per_gpu.alias("usd_per_gpu_mo"),
        (100 * savings_per_gpu).alias("usd_per_100_gpus_mo"),
    )


def scale_to_fleet(scenarios: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Enrich each scenario with the distinct GPU count for its type in the telemetry and the fleet-wide savings."""
    gpu_counts = (
        telemetry.where(F.col("gpu_uuid") != UNKNOWN_GPU)
        .groupBy("gpu_model")
        .agg(F.count_distinct("gpu_uuid").alias("fleet_gpus"))
    )
    fleet_scenarios = scenarios.join(gpu_counts, "gpu_model", "left").fillna(
        {"fleet_gpus": 0}
    )
    return fleet_scenarios.withColumn(
        "usd_fleet_mo", F.col("fleet_gpus") * F.col("usd_per_gpu_mo")
    )
