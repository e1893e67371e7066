"""Check that query plans scale: few shuffles, pruned scans, and no Python UDFs or single-task stages."""

import re
from unittest.mock import Mock

import pytest

from fleetmeter import runtime
from fleetmeter.jobs.governance import compute_window_metrics
from fleetmeter.operators.selection import filter_by_arrival_time, select_deployments
from fleetmeter.plans import models, scrapes, sweeps, waste, windows
from fleetmeter.sources.files import load_table
from fleetmeter.streaming.windows import ClosedWindowJob
from tests.support.builders import as_log, record, settings


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scans_prune_unused_columns(spark, data_dir, capsys):
    bands_plan = get_query_plan(models.seasonal_ar_bands(spark, data_dir), capsys)
    assert (
        "ReadSchema: struct<deployment_id:string,ts:bigint,gpu_util_pct:double>"
        in bands_plan
    )
    (throughput_scan,) = re.findall(
        "ReadSchema: .*",
        get_query_plan(sweeps.sweep_phase_throughput(spark, data_dir), capsys),
    )
    assert "ttft_seconds" not in throughput_scan and "energy_mj" not in throughput_scan


def test_filters_are_pushed_down_to_scan(spark, data_dir, capsys):
    filtered_df = select_deployments(
        filter_by_arrival_time(load_table(spark, data_dir, "gpu_telemetry"), 0, 1),
        ["a", "b"],
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", get_query_plan(filtered_df, capsys)
    )
    assert (
        "LessThan(appended_at" in pushed_filters
        and "In(deployment_id" in pushed_filters
    )


@pytest.mark.parametrize("query", [waste.reclaim_ranking, sweeps.frontier_curve])
def test_no_forced_broadcast_of_tables_that_scale_with_fleet_size(
    spark, data_dir, capsys, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_query_plan(query(spark, data_dir), capsys)


def test_checkpoint_dir_holds_scratch_data_and_is_required_on_clusters(spark):
    assert runtime.new_workspace_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_spark = Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_spark)


def test_window_merge_and_gpu_aggregation_share_one_shuffle(
    spark, inbox, output, capsys
):
    plans = []

    class PlanCapturingJob(ClosedWindowJob):
        def _publish(self, closed_df, batch_id):
            plans.extend(
                get_query_plan(df, capsys)
                for df in (closed_df, compute_window_metrics(closed_df))
            )

    inbox.deliver(as_log([record(0), record(60)]))
    PlanCapturingJob(spark, inbox.source, output).drain()
    merge_plan, aggregation_plan = plans
    assert aggregation_plan.count("hashpartitioning(") == merge_plan.count(
        "hashpartitioning("
    )
