"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.config import MODEL_METHODS, SeasonalModel
from fleetmeter.jobs.governance import GovernanceStore, backfill
from fleetmeter.jobs.ingest import ingest_scrapes
from fleetmeter.jobs.sweeps import (
    build_cost_report,
    load_captures,
    recompute_frontiers,
    build_serving_report,
    round_for_display,
)
from fleetmeter.plans import (
    fleet,
    governance,
    models,
    records,
    scrapes,
    sweeps,
    waste,
    windows,
)
from fleetmeter.schema import TABLE_SCHEMAS
from fleetmeter.sources.files import FileSource, Source, load_table
from fleetmeter.sources.frames import DecodedTopic
from fleetmeter.sources.registry import load_registry
from fleetmeter.streaming.governance import GovernanceJob
from fleetmeter.streaming.ingest import ScrapeIngestJob

Command = Callable[[SparkSession, argparse.Namespace], None]


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in ``fleetmeter.plans``, keyed by name."""
    return {
        name: function
        for module in (
            governance,
            windows,
            waste,
            fleet,
            scrapes,
            records,
            sweeps,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    result = get_named_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_telemetry_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if not args.registry:
        return FileSource(args.telemetry, TABLE_SCHEMAS["gpu_telemetry"], args.format)
    registry = load_registry(
        FileSource(args.registry, TABLE_SCHEMAS["schema_versions"]).read(spark)
    )
    return DecodedTopic(
        FileSource(args.telemetry, TABLE_SCHEMAS["topic_frames"], args.format), registry
    )


def _govern(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream telemetry or encoded frames from a folder, and maintain the governance tables and lakes."""
    model = SeasonalModel(method=args.model)
    job = GovernanceJob(
        spark,
        _build_telemetry_source(spark, args),
        args.output,
        args.deployment,
        model=model,
    )
    if args.drain:
        job.drain()
    else:
        job.start().await_termination()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the governance tables from the raw archive, in a new folder or a stopped job's output folder."""
    backfill(spark, args.archive, args.output, model=SeasonalModel(method=args.model))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the governance tables of a stopped job."""
    GovernanceStore(spark, args.output).compact()


def _bridge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a folder of exporter scrapes into telemetry records."""
    source = FileSource(args.scrapes, TABLE_SCHEMAS["metric_scrapes"])
    if args.follow:
        ScrapeIngestJob(spark, source, args.output).start().await_termination()
    else:
        ingest_scrapes(source.read(spark), args.output)


def _frontiers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute each captured sweep's frontier, and write one CSV per run."""
    recompute_frontiers(spark, args.captures, args.results).orderBy(
        "run_id", "concurrency"
    ).show()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the cost or serving report for captured sweeps."""
    samples = load_captures(spark, args.captures)
    runs, devices = (
        load_table(spark, args.tables, name) for name in ("sweep_runs", "device_specs")
    )
    if args.serving:
        report = build_serving_report(
            samples, runs, load_table(spark, args.tables, "model_specs"), devices
        )
    else:
        report = build_cost_report(samples, runs, devices)
    round_for_display(report.publish(args.output)).orderBy(
        "run_id", "concurrency"
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fleetmeter", description="Find wasted GPU spend in an inference fleet."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=argparse.RawTextHelpFormatter
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    queries = get_named_queries()
    query = add_command("query", _query)
    query_help = "\n".join(
        f"{name}: {function.__doc__}" for name, function in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help=query_help.replace("%", "%%")
    )
    query.add_argument("tables")
    query.add_argument(
        "--output",
        help="a new folder for the whole result; by default its first rows are shown",
    )

    govern = add_command("govern", _govern, "telemetry", "output")
    govern.add_argument(
        "--format", choices=("parquet", "json", "avro"), default="parquet"
    )
    govern.add_argument(
        "--deployment", action="append", help="govern only this one; may be repeated"
    )
    govern.add_argument(
        "--drain",
        action="store_true",
        help="process what is there, close all windows and exit",
    )
    govern.add_argument(
        "--registry",
        help="a table of schema versions; the input is then read as encoded frames",
    )

    for scoring_parser in (
        govern,
        add_command("backfill", _backfill, "archive", "output"),
    ):
        scoring_parser.add_argument(
            "--model", choices=MODEL_METHODS, default=SeasonalModel.method
        )
    add_command("compact", _compact, "output")
    bridge = add_command("bridge", _bridge, "scrapes", "output")
    bridge.add_argument(
        "--follow", action="store_true", help="keep running, and take in new files"
    )
    add_command("frontiers", _frontiers, "captures", "results")
    report = add_command("report", _report, "captures", "tables", "output")
    report.add_argument(
        "--serving", action="store_true", help="report serving metrics instead of cost"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.builder.appName("fleetmeter").getOrCreate(), args)
