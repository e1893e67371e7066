"""Exact, linearly interpolated quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum group size for Spark's built-in percentile, which buffers a group's values in one task's memory.
IN_MEMORY_GROUP_ROWS = 100_000

# Values are bucketed on a logarithmic scale, about 0.4% apart. Nulls sort last.
_BUCKETS_PER_E = 256
_NULL_BUCKET = float("inf")


class Quantile(NamedTuple):
    """The value of a column at zero-based sorted position ``fraction * (n - 1)``."""

    column: str
    fraction: float


def median_of(column: str) -> Quantile:
    """Return the ``Quantile`` for the median of a column."""
    return Quantile(column, 0.5)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Return one row per group, with ``group_rows``, ``defined_rows`` and a column per requested quantile.

    ``defined_rows`` is the non-null count of the first quantile's column. Null values are ignored,
    and an all-null group has null quantiles. Values must be finite.

    Args:
        df: Input containing the grouping keys and value columns.
        keys: The columns to group by.
        quantiles: The quantiles to compute, keyed by output column name.
        max_group_rows: A guaranteed upper bound on group size, if known. Small groups need only one shuffle.
    """
    if max_group_rows is not None and max_group_rows <= IN_MEMORY_GROUP_ROWS:
        return df.groupBy(*keys).agg(
            F.count("*").alias("group_rows"),
            F.count(next(iter(quantiles.values())).column).alias("defined_rows"),
            *(
                F.percentile(*quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    return _select_by_rank(df, list(keys), quantiles)


def _select_by_rank(
    df: DataFrame, keys: list[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Count values in narrow buckets, then sort only the buckets that contain a target rank."""
    columns = list(dict.fromkeys(quantile.column for quantile in quantiles.values()))
    values = F.array(*(F.col(column).cast("double") for column in columns))
    bucket = F.signum("value") * F.floor(F.log1p(F.abs("value")) * _BUCKETS_PER_E)
    # Structs compare equal even with null fields, so wrapping the keys makes the join below null-safe.
    value_counts = (
        df.select(
            F.struct(*keys).alias("group"),
            F.posexplode(values).alias("column_no", "value"),
        )
        .groupBy("group", "column_no", "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("bucket", F.coalesce(bucket, F.lit(_NULL_BUCKET)))
    )

    group_window = Window.partitionBy("group", "column_no")
    bucket_key = ["group", "column_no", "bucket"]
    is_null_bucket = F.col("bucket") == _NULL_BUCKET
    buckets = (
        value_counts.groupBy(*bucket_key)
        .agg(F.sum("copies").alias("copies"))
        .select(
            *bucket_key,
            "copies",
            (
                F.sum("copies").over(group_window.orderBy("bucket")) - F.col("copies")
            ).alias("first_rank"),
            F.sum(F.when(is_null_bucket, 0).otherwise(F.col("copies")))
            .over(group_window)
            .alias("defined_rows"),
            F.sum("copies").over(group_window).alias("group_rows"),
        )
    )
    # Keep the null bucket so that an all-null group still produces an output row.
    rank_predicates = [
        _contains_rank(rank)
        for quantile in quantiles.values()
        for rank in _ranks(quantile)
    ]
    buckets = buckets.where(reduce(or_, rank_predicates, is_null_bucket)).drop("copies")

    rank_offset = F.sum("copies").over(
        Window.partitionBy(*bucket_key).orderBy("value")
    ) - F.col("copies")
    ranked = value_counts.join(buckets, bucket_key).withColumn(
        "first_rank", F.col("first_rank") + rank_offset
    )

    def interpolate(quantile: Quantile) -> Column:
        is_target_column = F.col("column_no") == columns.index(quantile.column)
        low, high = (
            F.max(F.when(is_target_column & _contains_rank(rank), F.col("value")))
            for rank in _ranks(quantile)
        )
        return low + (high - low) * F.max(
            F.when(is_target_column, _position(quantile) % 1)
        )

    return (
        ranked.groupBy("group")
        .agg(
            F.max("group_rows").alias("group_rows"),
            F.min_by("defined_rows", "column_no").alias("defined_rows"),
            *(
                interpolate(quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
        .select("group.*", "group_rows", "defined_rows", *quantiles)
    )


def _position(quantile: Quantile) -> Column:
    return (F.col("defined_rows") - 1) * quantile.fraction


def _ranks(quantile: Quantile) -> tuple[Column, Column]:
    return F.floor(_position(quantile)), F.ceil(_position(quantile))


def _contains_rank(rank: Column) -> Column:
    return (F.col("first_rank") <= rank) & (
        rank < F.col("first_rank") + F.col("copies")
    )
