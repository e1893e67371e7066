"""Approximate fleet-wide aggregates using mergeable sketches, which avoid materialising or sorting whole groups."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_POLICY, Policy
from fleetmeter.functions.clock import hour_start
from fleetmeter.functions.numeric import positive_or_null
from fleetmeter.functions.serving import latency_slo_attainment
from fleetmeter.operators.scrapes import parse_scrape_samples
from fleetmeter.schema import UNKNOWN_GPU

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Adjacent histogram buckets are 2% apart, so a bucket's midpoint is within 1% of all its values.
_BUCKET_RATIO = 1.02

ENERGY_SUMMARY_SCHEMA = "hour_start timestamp, buckets map<int, bigint>"


def _distinct_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(value, _HLL_PRECISION)


def estimate_latency_quantiles(
    telemetry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute exact SLO attainment and approximate latency quantiles per model and GPU type."""
    quantile_levels = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    estimates = F.percentile_approx(
        "ttft_seconds", list(quantile_levels.values()), _QUANTILE_ACCURACY
    )
    return (
        telemetry.where(positive_or_null("ttft_seconds").isNotNull())
        .groupBy("model_id", "gpu_model")
        .agg(
            F.count("*").alias("samples"),
            latency_slo_attainment(policy.ttft_goal_s).alias("slo_share"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(quantile_levels)
            ),
        )
    )


def estimate_active_gpus(telemetry: DataFrame) -> DataFrame:
    """Estimate distinct counts of allocated GPUs and GPUs that served a request, per GPU type, hourly and overall."""
    gpu_hash = F.xxhash64("gpu_uuid")
    hourly_sketches = (
        telemetry.where(F.col("gpu_uuid") != UNKNOWN_GPU)
        .groupBy("gpu_model", hour_start("ts"))
        .agg(
            F.count("*").alias("records"),
            _distinct_sketch(gpu_hash).alias("allocated_gpus"),
            _distinct_sketch(F.when(F.col("num_requests_running") > 0, gpu_hash)).alias(
                "working_gpus"
            ),
        )
    )
    sketch_cols = ("allocated_gpus", "working_gpus")
    totals = hourly_sketches.groupingSets(
        [["gpu_model", "hour_start"], ["gpu_model"]], "gpu_model", "hour_start"
    ).agg(
        F.when(F.grouping("hour_start") == 1, "all").otherwise("hour").alias("grain"),
        F.sum("records").alias("records"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_cols
        ),
    )
    return totals.select("grain", "gpu_model", "hour_start", "records", *sketch_cols)


def build_metric_catalogue(scrapes: DataFrame) -> DataFrame:
    """List each exporter's metrics with their approximate node and label series cardinalities."""
    node_id = F.col("node_id")
    series_hash = F.xxhash64("node_id", "label_text")
    return (
        parse_scrape_samples(scrapes, "exporter", "node_id", "ts")
        .groupBy("exporter", "metric")
        .agg(
            F.count("*").alias("samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.hll_sketch_estimate(_distinct_sketch(node_id)).alias("nodes"),
            F.hll_sketch_estimate(_distinct_sketch(series_hash)).alias("series"),
        )
    )


def build_hourly_energy_histograms(windows: DataFrame) -> DataFrame:
    """Build one log-scale histogram per UTC hour from the windows' positive energy-per-token values.

    The metric is a ratio of two 64-bit integers, so a histogram never has more than about 4,400 buckets.
    """
    bucket = F.floor(F.ln("joules_per_1k_tokens") / math.log(_BUCKET_RATIO)).cast("int")
    return (
        windows.where(F.col("joules_per_1k_tokens") > 0)
        .groupBy(hour_start(F.unix_millis("window_start")), bucket.alias("bucket"))
        .count()
        .groupBy("hour_start")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("bucket", "count")))
            ).alias("buckets")
        )
    )


def estimate_running_energy_quantiles(histograms: DataFrame) -> DataFrame:
    """Estimate the cumulative median and 95th percentile of energy per token at each hour with a histogram."""
    # This is the only single-partition step, and it processes just one row per hour.
    numbered_hours = histograms.select(
        "hour_start",
        F.row_number().over(Window.orderBy("hour_start")).alias("hour_no"),
        F.count("*").over(Window.partitionBy()).alias("last_no"),
    )

    # Forward-fill each bucket's cumulative count until the next hour in which it increases.
    bucket_window = Window.partitionBy("bucket").orderBy("hour_no")
    cumulative_counts = (
        histograms.join(numbered_hours, "hour_start")
        .select("hour_no", "last_no", F.explode("buckets").alias("bucket", "added"))
        .select(
            "bucket",
            "hour_no",
            F.coalesce(F.lead("hour_no").over(bucket_window) - 1, "last_no").alias(
                "until_no"
            ),
            F.sum("added").over(bucket_window).alias("so_far"),
        )
        .select(
            "bucket",
            "so_far",
            F.explode(F.sequence("hour_no", "until_no")).alias("hour_no"),
        )
    )

    hour_window = Window.partitionBy("hour_no")
    cdf = F.sum("so_far").over(hour_window.orderBy("bucket")) / F.sum("so_far").over(
        hour_window
    )

    def estimate_quantile(probability: float) -> Column:
        return F.pow(
            _BUCKET_RATIO,
            F.min(F.when(F.col("reached") >= probability, F.col("bucket"))) + 0.5,
        )

    quantiles = (
        cumulative_counts.withColumn("reached", cdf)
        .groupBy("hour_no")
        .agg(
            F.sum("so_far").alias("windows"),
            estimate_quantile(0.5).alias("p50_j_per_1k"),
            estimate_quantile(0.95).alias("p95_j_per_1k"),
        )
    )
    return numbered_hours.join(quantiles, "hour_no").drop("hour_no", "last_no")
