"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

Two texts share an edge if they collide in an LSH band and their exact weighted Jaccard similarity meets the
threshold. Connected components form the duplicate clusters. Shingles that are more common than the rest of their
text, such as boilerplate, are down-weighted. Rarer ones get no extra weight, so a near duplicate is detected
regardless of how many others exist.

All-pairs comparison within a bucket is avoided. Each member is first compared with the bucket leader, which resolves
a group of similar texts of any size in linear time. Two followers (non-leader members) are compared only if they are
still in different clusters and no similarity bound prunes the pair. A member that needs a rare shingle to reach the
threshold is compared only with others containing that shingle. Pruning is lossless, so the clusters match those of
an all-pairs comparison.

Exact duplicates count once toward document frequencies and always share a cluster. Null text is treated as empty. A
text without words matches no other text. Each cluster keeps the row with the smallest id, with null ids sorted last.
If several rows have that same id and text, only one is kept. Empty input produces an empty result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.components import connected_components
from fleetmeter.llm.expressions import sha256_bytes, text_or_empty, pack_row
from fleetmeter.llm.repeats import keep_one_per_group
from fleetmeter.llm.shingle_vectors import build_shingle_vectors, unpack
from fleetmeter.llm.staging import materialize
from fleetmeter.llm.weighted_minhash import (
    WeightedSampler,
    pair_similarities,
    prefix_of,
    weighted_jaccard,
)

_TILE_MEMBERS = 512
# A member takes one tile slot per this many bytes of shingles, so that a tile of long texts fits in memory.
_BYTES_PER_POSITION = 8 << 10
# Weights are float32. Bounds include this tolerance so that rounding never prunes a valid edge.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** band_size) ** bands``.
    With the defaults that is 1 in 20,000 at the threshold, and 1 in 5 billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    seed: int = 0


def _distinct_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    grouped = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).groupBy("text")
    texts = grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies")).select(
        F.monotonically_increasing_id().alias("node"),
        sha256_bytes(F.col("text")).alias("digest"),
        F.octet_length("text").alias("size"),
        F.make_valid_utf8("text").alias("text"),
        "id",
        "copies",
    )
    return materialize(texts, "distinct-texts")


def _build_lsh_vectors(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build vectors with their LSH ``buckets``, skipping texts with too little shared weight to reach the threshold."""
    sampler = WeightedSampler(likeness.bands * likeness.band_size, likeness.seed)
    sketch = partial(sampler.band_keys, bands=likeness.bands)
    return materialize(
        build_shingle_vectors(
            texts, likeness.shingle_words, likeness.threshold - _TOLERANCE, sketch
        ),
        "vectors",
    )


def _compute_similarities(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` of each distinct (``node``, ``other``) pair."""

    @F.arrow_udf("double")
    def jaccard_udf(
        shingles: pa.Array,
        weights: pa.Array,
        other_shingles: pa.Array,
        other_weights: pa.Array,
    ) -> pa.Array:
        left = map(unpack, shingles.to_pylist(), weights.to_pylist())
        right = map(unpack, other_shingles.to_pylist(), other_weights.to_pylist())
        return pa.array(list(map(weighted_jaccard, left, right)), pa.float64())

    features = vectors.select("node", "shingles", "weights")
    joined = (
        pairs.distinct()
        .join(features, "node")
        .join(features.toDF("other", "other_shingles", "other_weights"), "other")
    )
    similarity = jaccard_udf("shingles", "weights", "other_shingles", "other_weights")
    return materialize(
        joined.select("node", "other", similarity.alias("similarity")), "similarities"
    )


def _find_edges_by_tile(
    pairs: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs that collide in a band and meet the threshold. Each vector is shuffled once per ``tile``."""

    def verify_pairs(candidates: pa.Table, members: pa.Table) -> pa.Table:
        candidates, members = candidates.select(["node", "other"]).sort_by(
            "node"
        ), members.sort_by("node")
        tile_vectors = list(
            map(unpack, members["shingles"].to_pylist(), members["weights"].to_pylist())
        )
        left_idx, right_idx = (
            np.searchsorted(members["node"].to_numpy(), col.to_numpy())
            for col in candidates.columns
        )
        buckets = np.array(members["buckets"].to_pylist())
        shares_band = (buckets[left_idx] == buckets[right_idx]).any(axis=1)
        return candidates.filter(
            pa.array(
                shares_band
                & (pair_similarities(tile_vectors, left_idx, right_idx) >= threshold)
            )
        )

    candidates = materialize(
        pairs.groupBy("node", "other").agg(F.min("tile").alias("tile")), "open-pairs"
    )
    endpoints = candidates.select(
        F.col("tile").alias("needed_in"),
        F.explode(F.array("node", "other")).alias("node"),
    )
    members = endpoints.distinct().join(
        vectors.select("node", "shingles", "weights", "buckets"), "node"
    )
    tiles = candidates.groupBy("tile").cogroup(members.groupBy("needed_in"))
    return materialize(
        tiles.applyInArrow(verify_pairs, "node long, other long"), "further-links"
    )


def _get_bucket_followers(vectors: DataFrame) -> DataFrame:
    """Pair each follower with its bucket leader, ``other``: the member with the lowest private-to-shared weight ratio."""
    with_slots = vectors.withColumn(
        "places", F.ceil(F.octet_length("shingles") / _BYTES_PER_POSITION)
    )
    members = with_slots.select(
        F.explode("buckets").alias("bucket"), "node", "shared", "private", "places"
    )
    leader = F.min_by("node", F.struct(F.col("private") / F.col("shared"), "node"))
    bucket_stats = members.groupBy("bucket").agg(
        leader.alias("other"), F.count("*").alias("members")
    )
    leaders = materialize(
        bucket_stats.where("members > 1").drop("members"), "bucket-leaders"
    )
    return materialize(
        members.join(leaders, "bucket").where("node != other"), "bucket-members"
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _get_unresolved_followers(followers: DataFrame) -> DataFrame:
    """Return the followers that share a bucket with a follower from another cluster.

    Across a node's buckets of this kind, ``crowd`` sums the follower counts and ``lightest`` is the minimum total weight.
    """
    bucket_stats = followers.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("is_mixed"),
        F.count("*").alias("crowd"),
        F.min("total").alias("lightest"),
    )
    members = followers.join(
        materialize(bucket_stats.where("is_mixed"), "mixed-buckets"), "bucket"
    )
    return members.groupBy("node", "root", "places", "total").agg(
        F.sum("crowd").alias("crowd"), F.min("lightest").alias("lightest")
    )


def _get_prefix_shingles(
    nodes: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Explode each node into one row per prefix ``shingle`` for prefix filtering.

    The prefix contains every shingle that could be the rarest one shared with a near duplicate. ``rest`` is the
    suffix weight starting at that shingle. A node's ``crowd`` is divided evenly among its rows.
    """

    def explode_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_vectors = map(
                unpack, batch["shingles"].to_pylist(), batch["weights"].to_pylist()
            )
            prefixes = list(
                map(
                    prefix_of,
                    batch_vectors,
                    batch["shared"].to_pylist(),
                    batch["needed"].to_pylist(),
                )
            )
            shingles, suffix_weights = map(np.concatenate, zip(*prefixes, strict=True))
            lengths = np.array([len(prefix[0]) for prefix in prefixes])
            row_indices = np.repeat(np.arange(len(prefixes)), lengths)
            node_cols = {
                name: batch[name].take(row_indices)
                for name in ("node", "root", "places", "total")
            }
            band_costs = batch["crowd"].to_numpy()[row_indices] / lengths[row_indices]
            yield pa.record_batch(
                {
                    **node_cols,
                    "crowd": band_costs,
                    "shingle": shingles.view(np.int64),
                    "rest": suffix_weights,
                }
            )

    # Similarity t requires an overlap of t / (1 + t) of the combined weight, and the other vector must have at least
    # t times this one's weight.
    min_similarity = threshold - _TOLERANCE
    total = F.col("total")
    min_overlap = (
        min_similarity
        / (1 + min_similarity)
        * (total + F.greatest("lightest", min_similarity * total))
    )
    joined = nodes.withColumn("needed", min_overlap).join(
        vectors.select("node", "shared", "shingles", "weights"), "node"
    )
    schema = "node long, root long, places long, total double, crowd double, shingle long, rest double"
    return materialize(joined.mapInArrow(explode_prefixes, schema), "prefixes")


def _refine_buckets(
    followers: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Shrink buckets by prefix filtering without losing any cross-cluster edge.

    A pair is found through its rarest shared shingle, where either node's ``rest`` is an upper bound on the overlap.
    Each rare shingle becomes its own bucket. If that would generate more pairs than its nodes have in their LSH
    buckets, the shingle counts as common and the LSH buckets are used instead. A follower that cannot reach the
    threshold on common shingles alone is removed from its LSH buckets.
    """
    prefixes = _get_prefix_shingles(
        _get_unresolved_followers(followers), vectors, threshold
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("is_mixed"),
        (F.count("*") < F.avg("crowd")).alias("is_rare"),
    )
    postings = prefixes.join(
        materialize(shingle_stats.where("is_mixed"), "mixed-shingles"), "shingle"
    )
    common = (
        postings.where("NOT is_rare").groupBy("node").agg(F.max("rest").alias("rest"))
    )
    # Shingle buckets have no leader. A constant similarity disables triangle-inequality pruning.
    rare = postings.where("is_rare").withColumns(
        {"bucket": F.col("shingle"), "similarity": F.lit(0.0)}
    )
    columns = "bucket", "node", "root", "places", "total", "rest", "similarity"
    return materialize(
        followers.join(common, "node").select(*columns).union(rare.select(*columns)),
        "narrowed-members",
    )


def _may_reach_threshold(follower: Column, other: Column, threshold: float) -> Column:
    """Check whether both upper bounds on the similarity of two followers meet the threshold."""
    # The overlap cannot exceed the smaller suffix weight.
    max_overlap = F.least(follower["rest"], other["rest"])
    weight_bound = max_overlap / (follower["total"] + other["total"] - max_overlap)
    # Jaccard distance (1 - similarity) is a metric, so the distances to the leader obey the triangle inequality.
    triangle_bound = 1 - F.abs(follower["similarity"] - other["similarity"])
    return F.least(weight_bound, triangle_bound) >= threshold - _TOLERANCE


def _open_pairs(followers: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate follower pairs that could still merge two clusters, each tagged with its ``tile``.

    Every such pair has a member outside its bucket's largest cluster. Those members are joined to the whole bucket
    in fixed-size tiles, so a skewed bucket is spread over many tasks.
    """
    cluster_sizes = followers.groupBy("bucket", "root").agg(
        F.sum("places").alias("places")
    )
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max_by("root", F.struct("places", "root")).alias("largest"),
        F.ceil((F.sum("places") - F.max("places")) / _TILE_MEMBERS).alias("tile_rows"),
        F.ceil(F.sum("places") / _TILE_MEMBERS).alias("tile_columns"),
    )
    members = followers.join(
        materialize(bucket_stats.where("tile_rows > 0"), "open-buckets"), "bucket"
    )
    member = F.struct(
        "node",
        "root",
        "total",
        "rest",
        "similarity",
        F.expr("root != largest").alias("outside"),
    )

    def assign_tiles(
        df: DataFrame, alias: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        hash_index = F.pmod(F.xxhash64("node"), F.col(hash_axis)).alias(hash_axis)
        replica_index = F.explode(
            F.sequence(F.lit(0), F.col(replicate_axis) - 1)
        ).alias(replicate_axis)
        return df.select("bucket", hash_index, replica_index, member.alias(alias))

    tiles = assign_tiles(
        members.where("root != largest"), "one", "tile_rows", "tile_columns"
    ).join(
        assign_tiles(members, "other", "tile_columns", "tile_rows"),
        ["bucket", "tile_rows", "tile_columns"],
    )
    left, right = F.col("one"), F.col("other")
    is_canonical = ~right["outside"] | (left["node"] < right["node"])
    candidates = tiles.where(
        (left["root"] != right["root"])
        & is_canonical
        & _may_reach_threshold(left, right, threshold)
    )
    tile = F.xxhash64("bucket", "tile_rows", "tile_columns").alias("tile")
    return candidates.select(
        tile, left["node"].alias("node"), right["node"].alias("other")
    )


def cluster_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Cluster vectors using their LSH ``buckets`` and return the ``root`` of each ``node`` connected to a lower one.

    All vectors must list their shared shingles in the same order. Rarest first leaves the fewest pairs to compare.
    """
    is_edge = F.col("similarity") >= threshold
    followers = _get_bucket_followers(vectors)
    leader_similarities = _compute_similarities(
        followers.select("node", "other"), vectors
    )
    roots = connected_components(
        leader_similarities.where(is_edge).select("node", "other")
    )

    clustered = materialize(
        _with_roots(followers.join(leader_similarities, ["node", "other"]), roots),
        "placed-members",
    )
    refined = _refine_buckets(
        clustered.withColumn("total", F.col("shared") + F.col("private")),
        vectors,
        threshold,
    )
    new_edges = _find_edges_by_tile(_open_pairs(refined, threshold), vectors, threshold)
    return connected_components(roots.union(new_edges)) if new_edges.count() else roots


def _find_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityConfig, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return a ``digest``-to-``root`` mapping, and each root's ``class_size`` with the ``key`` of the row to keep."""
    texts = _distinct_texts(docs, id_col, text_col)
    members = _with_roots(
        texts, cluster_vectors(_build_lsh_vectors(texts, likeness), likeness.threshold)
    )
    canonical_key = F.min_by(
        F.struct("digest", "id"), F.struct(F.col("id").isNull(), "id", "digest")
    )
    clusters = members.groupBy("root").agg(
        canonical_key.alias("key"), F.sum("copies").alias("class_size")
    )
    return members.select("digest", "root"), materialize(clusters, "near-classes")


def _row_key(id_col: str, text_col: str) -> Column:
    return F.struct(
        sha256_bytes(text_or_empty(text_col)).alias("digest"), F.col(id_col).alias("id")
    ).alias("key")


def mark_near_copies(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` (id of its cluster's canonical row), ``class_size`` in rows and ``kept`` flag."""
    members, clusters = _find_duplicate_clusters(docs, likeness, id_col, text_col)
    row_keys = docs.select(_row_key(id_col, text_col)).withColumn(
        "digest", F.col("key.digest")
    )
    clustered = row_keys.join(members, "digest").join(
        clusters.withColumnRenamed("key", "keeper"), "root"
    )
    flagged = clustered.selectExpr(
        "key.id", "keeper.id AS class_id", "class_size", "key = keeper AS kept", "root"
    )
    return keep_one_per_group(flagged, "root").select(
        F.col("id").alias(id_col), "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the canonical row of each near-duplicate cluster, with all its columns."""
    _, clusters = _find_duplicate_clusters(docs, likeness, id_col, text_col)
    canonical_rows = docs.select(pack_row(), _row_key(id_col, text_col)).join(
        clusters, "key", "semi"
    )
    tiebreaker = F.to_json(
        F.col("row").withField(text_col, F.col("row")[text_col].isNull())
    )
    return (
        canonical_rows.groupBy("key")
        .agg(F.min_by("row", tiebreaker).alias("row"))
        .select("row.*")
    )
