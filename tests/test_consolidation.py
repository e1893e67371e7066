"""Any consolidation plan must be feasible and leave no two hosts that could be merged."""

from random import Random

from fleetmeter.operators.consolidation import build_consolidation_plan
from fleetmeter.plans import fleet
from tests.support.builders import log, record
from tests.support.compare import assert_same_rows, run_sql

POOL_KEY = ["hour_start", "model_id", "gpu_model"]


def assert_valid_plan(plan) -> None:
    for _, pool in plan.to_pandas().groupby(POOL_KEY):
        assert (pool["released"] == (pool["host_uuid"] != pool["gpu_uuid"])).all()
        assert set(pool["host_uuid"]) == set(pool[~pool["released"]]["gpu_uuid"])
        host_loads = pool.groupby("host_uuid")["load_pct"].agg(["sum", "size"])
        assert (host_loads[host_loads["size"] > 1]["sum"] <= 90 + 1e-6).all()
        assert len(host_loads) == 1 or host_loads["sum"].nsmallest(2).sum() > 90 - 1e-6


def test_fleet_plan_is_valid_and_loads_match_reference_sql(spark, data_dir):
    loads_sql = """
        SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, model_id, gpu_model, gpu_uuid,
            avg(gpu_util_pct) AS load_pct
        FROM gpu_telemetry WHERE gpu_util_pct BETWEEN 0 AND 100 AND gpu_uuid <> 'GPU-unknown' GROUP BY ALL
    """
    plan = fleet.consolidation_plan(spark, data_dir).toArrow()
    assert_same_rows(
        plan.drop_columns(["host_uuid", "released"]), run_sql(data_dir, loads_sql)
    )
    assert_valid_plan(plan)


def test_bin_packing_is_valid_and_efficient_for_any_pool_size(spark):
    rng = Random(5)
    pools = {
        f"mixed {index}": [rng.uniform(0, 100) for _ in range(10 + index)]
        for index in range(30)
    }
    pools |= {"tiny": [0.5] * 150, "full": [95.0, 90.0, 0.0, 0.0], "alone": [3.0]}
    pools |= {"halves": [45.0] * 5, "large": [rng.uniform(0, 90) for _ in range(6_000)]}
    records = [
        record(model_id=name, gpu_uuid=f"GPU-{index}", gpu_util_pct=load)
        for name, loads in pools.items()
        for index, load in enumerate(loads)
    ]
    plan = build_consolidation_plan(log(spark, records)).toArrow()
    assert plan.num_rows == len(records)
    assert_valid_plan(plan)
    hosts = {row["host_uuid"] for row in plan.to_pylist() if row["model_id"] == "large"}
    assert len(hosts) < 1.03 * sum(pools["large"]) / 90
    assert_same_rows(
        build_consolidation_plan(log(spark, records[::-1]).repartition(3)), plan
    )
