"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and even long chains converge in a few iterations. Minima are partially aggregated
before the shuffle, and every iteration is materialized, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.staging import materialize


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("has_lower", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("has_lower").alias("has_lower")
    )
    return degrees.where("has_lower = 1 AND links > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    edges = materialize(oriented.where("high != low").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.toDF("node", "root")
