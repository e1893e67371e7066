"""Analyses of raw exporter scrapes: samples, labels, devices and latency histograms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.functions import exposition
from fleetmeter.functions.numeric import finite_or_null, is_finite
from fleetmeter.operators.series import OrderedSeries, last_fold
from fleetmeter.schema import UNKNOWN_GPU

GPU_EXPORTER = "gpu"
SERVING_EXPORTER = "serving"

TTFT_HISTOGRAM = "vllm:time_to_first_token_seconds"

# Maps each per-GPU output column to its hardware exporter metric.
_DEVICE_METRICS = {
    "gpu_util_pct": "DCGM_FI_DEV_GPU_UTIL",
    "power_watts": "DCGM_FI_DEV_POWER_USAGE",
    "energy_mj": "DCGM_FI_DEV_TOTAL_ENERGY_CONSUMPTION",
    "temp_celsius": "DCGM_FI_DEV_GPU_TEMP",
}


def _filter_by_exporter(scrapes: DataFrame, exporter: str) -> DataFrame:
    return scrapes.where(F.col("exporter") == exporter)


def parse_scrape_samples(scrapes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per sample: ``scrape_id``, ``extra_cols``, ``line_no``, ``metric``, ``label_text``, ``value``."""
    return scrapes.select(
        "scrape_id", *extra_cols, F.inline(exposition.parse_samples("body"))
    )


def parse_sample_labels(samples: DataFrame) -> DataFrame:
    """Parse and deduplicate labels, returning one row per sample and label name."""
    labelled = samples.withColumn("labels", exposition.parse_labels("label_text"))
    return labelled.select(
        "scrape_id",
        "line_no",
        "metric",
        F.inline(exposition.deduplicate_labels(F.col("labels"))),
    )


def compute_metric_totals(samples: DataFrame) -> DataFrame:
    """Compute the sample count, sum and first value across label series for each scrape and metric."""
    return samples.groupBy("scrape_id", "metric").agg(
        F.count("*").alias("samples"),
        F.sum("value").alias("total"),
        F.min_by("value", "line_no").alias("first_reading"),
    )


def extract_device_identity(scrapes: DataFrame) -> DataFrame:
    """Return the GPU that each hardware scrape's record is attributed to and the number of GPUs it covers."""
    parsed = _filter_by_exporter(scrapes, GPU_EXPORTER).select(
        "scrape_id", exposition.parse_samples("body").alias("samples")
    )
    return parsed.select(
        "scrape_id",
        F.coalesce(exposition.first_device(F.col("samples")), F.lit(UNKNOWN_GPU)).alias(
            "gpu_uuid"
        ),
        exposition.device_count(F.col("samples")).cast("bigint").alias("devices"),
    )


def extract_per_gpu_readings(scrapes: DataFrame) -> DataFrame:
    """Return one row per hardware scrape and ``gpu`` label value. Missing readings are null, not 0."""
    labels = F.col("labels")

    def first_matching(column: str, condition: Column) -> Column:
        return F.min_by(column, F.when(condition, F.col("line_no")))

    readings = (
        finite_or_null(first_matching("value", F.col("metric") == metric)).alias(name)
        for name, metric in _DEVICE_METRICS.items()
    )
    return (
        parse_scrape_samples(_filter_by_exporter(scrapes, GPU_EXPORTER))
        .withColumn("labels", exposition.parse_labels("label_text"))
        .withColumn("id", exposition.device_id(labels))
        .withColumn(
            "gpu_label",
            F.explode(F.array_compact(F.array(exposition.label_value(labels, "gpu")))),
        )
        .groupBy("scrape_id", "gpu_label")
        .agg(first_matching("id", F.col("id").isNotNull()).alias("gpu_uuid"), *readings)
    )


def compute_histogram_totals(scrapes: DataFrame) -> DataFrame:
    """Return each histogram's ``total`` and ``count`` from the latest serving scrape per node and poll time.

    A histogram is any metric name with finite samples for both ``_sum`` and ``_count``.
    """
    samples = F.col("samples")

    def build_totals(sum_metric: Column) -> Column:
        name = F.left(sum_metric, F.length(sum_metric) - len("_sum"))
        return F.struct(
            name.alias("histogram"),
            exposition.metric_sum(samples, sum_metric).alias("total"),
            exposition.metric_sum(samples, F.concat(name, F.lit("_count"))).alias(
                "count"
            ),
        )

    finite_samples = F.filter(
        exposition.parse_samples("body", ["_sum", "_count"]),
        lambda sample: is_finite(sample["value"]),
    )
    sum_metrics = F.array_distinct(
        F.filter(samples["metric"], lambda metric: metric.endswith("_sum"))
    )
    return (
        _filter_by_exporter(scrapes, SERVING_EXPORTER)
        .select("node_id", "ts", "scrape_id", finite_samples.alias("samples"))
        .groupBy("node_id", "ts")
        .agg(
            F.max_by(F.transform(sum_metrics, build_totals), "scrape_id").alias(
                "histograms"
            )
        )
        .select("node_id", "ts", F.inline("histograms"))
        .where(F.col("count").isNotNull())
    )


def compute_latency_means(scrapes: DataFrame) -> DataFrame:
    """Compute mean latency since server start and since the previous poll, per node, poll and histogram.

    The interval mean is null on a node's first poll, after a restart, and when the interval has no requests.
    """
    polls = OrderedSeries.of(
        compute_histogram_totals(scrapes),
        ["node_id", "histogram"],
        ["ts"],
        sized_by=scrapes.select("node_id"),
    ).with_earlier(previous_total=last_fold("total"), previous_count=last_fold("count"))
    total_delta, count_delta = (
        F.col(name) - F.col(f"previous_{name}") for name in ("total", "count")
    )
    no_counter_reset = (total_delta >= 0) & (count_delta >= 0)
    return polls.to_frame().select(
        "node_id",
        "ts",
        "histogram",
        exposition.histogram_mean(F.col("total"), F.col("count")).alias(
            "lifetime_mean"
        ),
        F.when(no_counter_reset, count_delta).alias("new_count"),
        F.when(no_counter_reset, F.try_divide(total_delta, count_delta)).alias(
            "interval_mean"
        ),
    )


def merge_histogram_buckets(
    scrapes: DataFrame, histogram: str = TTFT_HISTOGRAM
) -> DataFrame:
    """Sum a histogram's cumulative ``requests`` across nodes, per model and upper ``bound``.

    Buckets are lifetime counts, so only each node's latest scrape with a ``+Inf`` bucket is used.
    """
    metric = f"{histogram}_bucket"

    def to_bucket(sample: Column) -> Column:
        labels = exposition.parse_labels(sample["label_text"])
        bound = exposition.parse_number(exposition.label_value(labels, "le"))
        return F.struct(bound.alias("bound"), sample["value"].alias("requests"))

    samples = exposition.parse_samples("body", mentioning=[metric])
    bucket_samples = F.filter(
        samples,
        lambda sample: (sample["metric"] == metric) & is_finite(sample["value"]),
    )
    buckets = F.col("buckets")
    recency_key = F.when(
        F.array_contains(buckets["bound"], float("inf")), F.struct("ts", "scrape_id")
    )
    return (
        _filter_by_exporter(scrapes, SERVING_EXPORTER)
        .where(F.col("body").contains(metric))
        .withColumn("buckets", F.transform(bucket_samples, to_bucket))
        .groupBy("model_id", "node_id")
        .agg(F.max_by(buckets, recency_key).alias("buckets"))
        .select("model_id", "node_id", F.inline(buckets))
        .where(F.col("bound").isNotNull() & ~F.isnan("bound"))
        .groupBy("model_id", "bound")
        .agg(
            F.count_distinct("node_id").alias("nodes"),
            F.sum("requests").alias("requests"),
        )
    )


def estimate_histogram_quantile(
    buckets: DataFrame, fraction: float, output_col: str
) -> DataFrame:
    """Estimate a quantile per model from ``merge_histogram_buckets``, interpolating within the target bucket.

    If the quantile falls in the ``+Inf`` bucket, the estimate is the highest finite bound.
    """
    bound_window = Window.partitionBy("model_id").orderBy("bound")
    unbounded_window = bound_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_ranges = buckets.withColumns(
        {
            "lower_bound": F.lag("bound").over(bound_window),
            "lower_requests": F.lag("requests", default=0.0).over(bound_window),
            "target": fraction * F.last("requests").over(unbounded_window),
        }
    )
    upper = F.col("bound")
    lower = F.coalesce("lower_bound", F.lit(0.0))
    bucket_fraction = F.try_divide(
        F.col("target") - F.col("lower_requests"),
        F.col("requests") - F.col("lower_requests"),
    )
    estimate = F.when(upper == float("inf"), F.col("lower_bound")).otherwise(
        lower + (upper - lower) * bucket_fraction
    )
    reaches_target = (F.col("requests") >= F.col("target")) & (F.col("target") != 0)
    return bucket_ranges.groupBy("model_id").agg(
        F.max_by("nodes", upper).alias("nodes"),
        F.max_by("requests", upper).alias("requests"),
        F.min_by(estimate, F.when(reaches_target, upper)).alias(output_col),
    )
