"""Exact deduplication that avoids data skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages: per task, per salt, and globally. Each text therefore reaches the final
stage at most once per salt. Every stage groups by the full text as well as its digest, so hash collisions never
cause false duplicates.

Null and empty texts are treated as equal. The row with the largest id is kept for each text; null ids sort lowest.
If several rows share both id and text, only one is kept. Empty input produces empty output.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.llm.expressions import sha256_bytes, text_or_empty, unpack_row, pack_row
from fleetmeter.llm.repeats import keep_one_per_group
from fleetmeter.llm.staging import materialize
from fleetmeter.runtime import get_shuffle_partitions

DigestFn = Callable[[Column], Column]

# The join from rows to their duplicate group uses up to 64 salt buckets, one per bit of a long bitmask.
_SALT_BUCKETS = 64


def _aggregate_by_content(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per ``digest`` and ``content``. Each aggregate must accept its own output as input."""
    # The square root balances the rows of a hot key between the salted and global stages.
    num_salts = math.isqrt(get_shuffle_partitions(df.sparkSession)) + 1
    salted = df.withColumn("salt", F.spark_partition_id() % num_salts)
    # Each task has a single salt, so the map-side partial aggregation serves as the per-task stage.
    per_salt = salted.groupBy("digest", "salt", "content").agg(*agg_exprs)
    return per_salt.repartition("digest").groupBy("digest", "content").agg(*agg_exprs)


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: DigestFn = sha256_bytes,
) -> DataFrame:
    """Keep one row per distinct text, preserving all columns."""
    content = text_or_empty(text_col)
    # Truncate the packed text to avoid shuffling it twice. The empty placeholder stays null if the text was null.
    row = pack_row().withField(text_col, F.left(text_col, F.lit(0)))
    hashed = docs.select(
        digest(content).alias("digest"), content.alias("content"), row.alias("row")
    )
    deduped = _aggregate_by_content(
        hashed,
        F.max_by("row", F.struct(F.col("row")[id_col], F.to_json("row"))).alias("row"),
    )
    return unpack_row(
        deduped, **{text_col: F.concat(F.col("row")[text_col], "content")}
    )


def _build_salted_groups(df: DataFrame) -> DataFrame:
    """Return one row per duplicate group and non-empty salt bucket, keeping ``content`` only for hash collisions."""
    singleton_groups = df.withColumns(
        {
            "keep_id": F.col("id"),
            "group_size": F.lit(1),
            "lanes": F.expr("shiftleft(1L, lane)"),
        }
    )
    groups = _aggregate_by_content(
        singleton_groups,
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.bit_or("lanes").alias("lanes"),
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = materialize(
        groups.withColumn("content", F.when(has_collision, F.col("content"))),
        "copy-groups",
    )
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)),
        lambda salt: F.getbit("lanes", salt) == 1,
    )
    return groups.withColumn("lane", F.explode(salts))


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: DigestFn = sha256_bytes,
) -> DataFrame:
    """Return each row's id, ``keep_id`` (the retained row's id), ``group_size``, ``kept`` and text ``digest``."""
    content = text_or_empty(text_col)
    hashed = docs.select(
        F.col(id_col).alias("id"),
        digest(content).alias("digest"),
        content.alias("content"),
        F.pmod(F.hash(id_col), F.lit(_SALT_BUCKETS)).alias("lane"),
    )
    groups = _build_salted_groups(hashed).withColumnRenamed("content", "wanted")
    members = hashed.join(groups, ["digest", "lane"])
    # Compare full texts only if there is a hash collision; otherwise they need not be shuffled again.
    if groups.where(F.col("wanted").isNotNull()).count():
        members = members.where(F.coalesce("wanted", "content") == F.col("content"))
    flagged = members.select(
        "id",
        "keep_id",
        "group_size",
        F.expr("id <=> keep_id").alias("kept"),
        "digest",
        "wanted",
    )
    resolved = keep_one_per_group(flagged, "digest", "wanted")
    return resolved.select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", "digest"
    )
