"""Plan hourly GPU consolidation by bin packing loads onto shared GPUs.

A pool is the set of GPUs of one type serving one model in one hour. Every GPU starts as its own host. In each pass,
every light host (at most half full) migrates to the best-fit heavy host, or else pairs with another light host.
Each pass at least halves the number of light hosts. Once no migrations remain, no two hosts can be merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import hour_start
from fleetmeter.runtime import truncate_lineage
from fleetmeter.schema import UNKNOWN_GPU

_POOL_KEY = ("hour_start", "model_id", "gpu_model")
# Sum loads as fixed-point integers so that the plan does not depend on summation order.
_UNITS_PER_PCT = 10**12


def _find_migrations(plan: DataFrame, capacity: int) -> DataFrame:
    """Find the ``new_host`` for each host that can migrate in this pass. Each host is in at most one migration."""
    hosts = plan.groupBy(*_POOL_KEY, "host_uuid").agg(F.sum("units").alias("units"))
    units, host = F.col("units"), F.col("host_uuid")
    is_light = 2 * units <= capacity
    largest_first = F.least(units, capacity - units).desc(), is_light, host
    # Bracket matching: a heavy host's free capacity opens, a light host's load closes. Pairs are adjacent per depth.
    pool_window = Window.partitionBy(*_POOL_KEY).orderBy(*largest_first)
    depth = F.sum(F.when(is_light, -1).otherwise(1)).over(pool_window) + is_light.cast(
        "int"
    )
    depth_window = Window.partitionBy(*_POOL_KEY, "depth").orderBy(*largest_first)
    light_hosts = (
        hosts.withColumn("depth", depth)
        .withColumn("room", F.lag(host).over(depth_window))
        .where(is_light)
    )

    unmatched_window = Window.partitionBy(*_POOL_KEY, "room").orderBy(*largest_first)
    paired_host = F.when(
        F.row_number().over(unmatched_window) % 2 == 0,
        F.lag(host).over(unmatched_window),
    )
    return light_hosts.select(
        *_POOL_KEY, host, F.coalesce("room", paired_host).alias("new_host")
    )


def build_consolidation_plan(
    telemetry: DataFrame, capacity_pct: float = 90.0
) -> DataFrame:
    """Return, per pool and GPU, the mean load, the target host and whether the GPU is released.

    The combined load on a shared GPU never exceeds ``capacity_pct``. The same algorithm is used for all pool sizes.
    """
    plan = truncate_lineage(
        telemetry.where(
            F.col("gpu_util_pct").between(0, 100) & (F.col("gpu_uuid") != UNKNOWN_GPU)
        )
        .groupBy(hour_start("ts"), "model_id", "gpu_model", "gpu_uuid")
        .agg(F.avg("gpu_util_pct").alias("load_pct"))
        .withColumn("units", F.rint(F.col("load_pct") * _UNITS_PER_PCT).cast("bigint"))
        .withColumns({"host_uuid": F.col("gpu_uuid"), "new_host": F.col("gpu_uuid")})
    )
    while not plan.where(F.col("new_host").isNotNull()).isEmpty():
        migrations = _find_migrations(plan, round(capacity_pct * _UNITS_PER_PCT))
        joined = plan.drop("new_host").join(
            migrations, [*_POOL_KEY, "host_uuid"], "left"
        )
        plan = truncate_lineage(
            joined.withColumn("host_uuid", F.coalesce("new_host", "host_uuid"))
        )
    is_released = F.col("host_uuid") != F.col("gpu_uuid")
    return plan.select(
        *_POOL_KEY, "gpu_uuid", "load_pct", "host_uuid", is_released.alias("released")
    )
