"""Range partitioning of a corpus into shards of near-equal byte size, using sampled boundaries.

The key space is split into many small ranges at the quantiles of a size-weighted sample. Exact range sizes are then
computed, and oversized ranges are resampled and split again. Each shard consists of consecutive ranges, so no
task ever handles a whole shard. About 16 keys per range are collected to the driver; the total depends on the
number of shards and shuffle partitions, not on the data size.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetmeter.llm.expressions import (
    sha256_bytes,
    text_or_empty,
    uniform_hash,
    unpack_row,
    pack_row,
)
from fleetmeter.llm.ranges import array_literal, find_range_index
from fleetmeter.llm.staging import materialize
from fleetmeter.runtime import get_shuffle_partitions

# A record's position in the sort order: (key, id).
Position = tuple[bytes, int]

_RANGES_PER_SHARD = 64
_SAMPLES_PER_RANGE = 16
_MAX_LOAD_FACTOR = 2.0
_BEFORE_ALL_IDS = -(2**63)
_AFTER_ALL_IDS = 2**63 - 1


def _collect_range_stats(
    records: DataFrame, boundaries: Sequence[Position]
) -> list[Row]:
    """Collect the byte size, row count and min/max position of each non-empty range, in range order."""
    grouped = records.withColumn(
        "range", find_range_index(F.col("position"), boundaries)
    ).groupBy("range")
    range_stats = grouped.agg(
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    return sorted(range_stats.collect())


def _sample_positions_by_size(
    records: DataFrame, bytes_per_sample: float, seed: int
) -> dict[int, list[tuple[Position, float]]]:
    """Sample positions with probability proportional to size. Return (position, weight in bytes) pairs by range."""
    sample = defaultdict(list)
    for row in records.where(
        uniform_hash("position", F.lit(seed)) * bytes_per_sample < F.col("size")
    ).collect():
        sample[row.range].append((tuple(row.position), max(row.size, bytes_per_sample)))
    return sample


def _choose_split_points(
    stats: Row, sample: list[tuple[Position, float]], num_splits: int
) -> set[Position]:
    """Choose at least one split point in an oversized range. A key is split only once it is alone in its range."""
    first = tuple(stats.first)
    last = tuple(stats.last)
    positions, weights = zip(*sorted([(first, 0.0), *sample]), strict=True)
    cum_weights = np.cumsum(weights)
    quantiles = [
        positions[i]
        for i in np.searchsorted(
            cum_weights, cum_weights[-1] * np.arange(1, num_splits) / num_splits
        )
    ]
    if first[0] == last[0]:
        return {point for point in quantiles if point < last} or {first}
    key_boundaries = {
        (key, _AFTER_ALL_IDS if key < last[0] else _BEFORE_ALL_IDS)
        for key, _ in quantiles
    }
    key_boundaries |= {
        (key, _BEFORE_ALL_IDS)
        for (key, _), (next_key, _) in pairwise(quantiles)
        if key == next_key
    }
    return {point for point in key_boundaries if first <= point < last} or {
        (first[0], _AFTER_ALL_IDS)
    }


def _find_range_boundaries(
    records: DataFrame, num_ranges: int
) -> tuple[list[Position], list[Row]]:
    """Starting from the whole key space, split oversized ranges until any that remain hold a single position."""
    boundaries, range_stats = [], _collect_range_stats(records, [])
    target_bytes = sum(r.size for r in range_stats) / num_ranges
    while oversized := [
        r
        for r in range_stats
        if r.size > _MAX_LOAD_FACTOR * target_bytes and r.first != r.last
    ]:
        split_counts = {r.range: math.ceil(r.size / target_bytes) for r in oversized}
        with_range = records.withColumn(
            "range", find_range_index(F.col("position"), boundaries)
        )
        to_split = with_range.where(
            F.array_contains(
                array_literal(list(split_counts)), F.col("range").cast("long")
            )
        )
        sample = _sample_positions_by_size(
            to_split, target_bytes / _SAMPLES_PER_RANGE, seed=len(boundaries)
        )
        split_points = [
            _choose_split_points(r, sample[r.range], split_counts[r.range])
            for r in oversized
        ]
        boundaries = sorted(set(boundaries).union(*split_points))
        range_stats = _collect_range_stats(records, boundaries)
    return boundaries, range_stats


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], num_ranges: int, num_shards: int
) -> list[tuple[int, int]]:
    """Return each range's shard (the one containing its middle byte) and its row offset within that shard."""
    total_bytes = sum(stats.size for stats in range_stats)
    byte_offset = 0
    assignments = [(0, 0)] * num_ranges
    rows_in_shard = [0] * num_shards
    for stats in range_stats:
        shard = (2 * byte_offset + stats.size) * num_shards // (2 * total_bytes)
        assignments[stats.range] = shard, rows_in_shard[shard]
        rows_in_shard[shard] += stats.rows
        byte_offset += stats.size
    return assignments


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 1), ``shard`` and ``slot`` (the zero-based row index in the shard).

    Rows are ordered by the bytes of ``key``, then by their integer id. The default key is the SHA-256 of the text,
    which randomizes the order and keeps identical texts adjacent. Rows with the same key share a shard unless they
    alone exceed the range size limit. A shard deviates from its target size by at most 1/32 of the target or the
    largest document, whichever is greater. Rows with the same key and id stay together and count as one document
    in that bound.

    A null text or key is treated as empty, and a null id as -1. Empty input produces an empty result; with very
    few or very long documents, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key = (
        sha256_bytes(text_or_empty(text_col))
        if key is None
        else text_or_empty(key.cast("string")).cast("binary")
    )
    position = F.struct(
        key.alias("col1"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("col2"),
    )
    size = F.octet_length(text_or_empty(text_col)).cast("long") + 1
    packed = docs.select(pack_row(), position.alias("position"), size.alias("size"))

    records = materialize(
        packed.groupBy("position").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        ),
        "sizes",
    )
    num_ranges = max(
        num_shards * _RANGES_PER_SHARD, 4 * get_shuffle_partitions(docs.sparkSession)
    )
    boundaries, range_stats = _find_range_boundaries(records, num_ranges)

    assignment = array_literal(
        _assign_ranges_to_shards(range_stats, len(boundaries) + 1, num_shards)
    )[F.col("range")]
    with_range = packed.withColumn(
        "range", find_range_index(F.col("position"), boundaries)
    )
    numbered = with_range.withColumn(
        "number", F.row_number().over(Window.partitionBy("range").orderBy("position"))
    )
    slot = assignment["col2"] + F.col("number") - 1
    return unpack_row(
        numbered, size=F.col("size"), shard=assignment["col1"].cast("int"), slot=slot
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned by ``shard`` with files sorted by ``slot``."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
