"""Queries over raw exporter scrapes."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.jobs.ingest import ingest_scrapes
from fleetmeter.operators import bridge, scrapes, sketches
from fleetmeter.runtime import new_workspace_path, ensure_parallelism
from fleetmeter.sources.files import load_table, table_source
from fleetmeter.streaming.ingest import ScrapeIngestJob


def _load_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, data_dir, "metric_scrapes"))


def bridge_scrapes_to_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scrapes and return the validated telemetry record published for each polling tick."""
    return ingest_scrapes(
        _load_scrapes(spark, data_dir), new_workspace_path(spark, "bridge")
    ).records


def stream_bridge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scrapes as a stream, producing the same records as ``bridge_scrapes_to_telemetry``."""
    source = table_source(data_dir, "metric_scrapes")
    return (
        ScrapeIngestJob(spark, source, new_workspace_path(spark, "bridge"))
        .catch_up()
        .records()
    )


def scrape_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scrape bodies into one row per metric sample."""
    return scrapes.parse_scrape_samples(_load_scrapes(spark, data_dir))


def scrape_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse metric labels into one row per sample and label."""
    return scrapes.parse_sample_labels(scrape_samples(spark, data_dir))


def scrape_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and first value across label series for each scrape and metric."""
    return scrapes.compute_metric_totals(scrape_samples(spark, data_dir))


def scrape_device_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributed GPU UUID and distinct device count for each hardware scrape."""
    return scrapes.extract_device_identity(_load_scrapes(spark, data_dir))


def scrape_tick_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the GPU and serving scrapes for each tick and report which are usable."""
    return bridge.pair_scrapes(_load_scrapes(spark, data_dir))


def scrape_missing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per deployment, the fields that default to 0 because their source metric is missing."""
    return bridge.count_missing_metrics(_load_scrapes(spark, data_dir))


def scrape_per_gpu_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract readings for every GPU in each hardware scrape, not just the first."""
    return scrapes.extract_per_gpu_readings(_load_scrapes(spark, data_dir))


def scrape_latency_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each latency histogram's mean over the server's lifetime and since the previous poll."""
    return scrapes.compute_latency_means(_load_scrapes(spark, data_dir))


def scrape_histogram_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 time to first token per model from histogram buckets merged across nodes."""
    return scrapes.estimate_histogram_quantile(
        scrapes.merge_histogram_buckets(_load_scrapes(spark, data_dir)),
        0.95,
        "ttft_p95_s",
    )


def scrape_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalogue of exposed metrics with approximate node and label series cardinalities."""
    return sketches.build_metric_catalogue(_load_scrapes(spark, data_dir))
