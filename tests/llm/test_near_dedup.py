"""Test that near-duplicate clusters match an exact all-pairs comparison."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from statistics import mean

import numpy as np
import pytest

from fleetmeter.llm import near_dedup, queries, shingle_vectors
from fleetmeter.llm.arrays import mix64
from fleetmeter.llm.components import connected_components
from fleetmeter.llm.near_dedup import (
    drop_near_duplicates,
    cluster_vectors,
    mark_near_copies,
)
from fleetmeter.llm.weighted_minhash import (
    WeightedSampler,
    pair_similarities,
    weighted_jaccard,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    replace_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.builders import table


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    """Cluster texts by exact weighted Jaccard over all pairs that share a shingle, without hashing or sampling."""
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    inverted_index = defaultdict(list)
    totals = Counter()
    overlaps = Counter()
    for text, doc_id in min_id_by_text.items():
        words = re.findall(r"[^\W_]+", text.lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        for shingle, count in Counter(
            tuple(words[start : start + 5]) for start in starts
        ).items():
            inverted_index[shingle].append((doc_id, 1 + math.log(count)))
    idfs = {
        shingle: 1 + math.log((1 + len(min_id_by_text)) / (1 + len(postings)))
        for shingle, postings in inverted_index.items()
    }
    idfs_by_doc = defaultdict(list)
    for shingle, postings in inverted_index.items():
        for doc_id, _ in postings:
            idfs_by_doc[doc_id].append(idfs[shingle])
    trimmed_mean_idfs = {
        doc_id: mean(sorted(doc_idfs)[: math.ceil(len(doc_idfs) * 4 / 5)])
        for doc_id, doc_idfs in idfs_by_doc.items()
    }
    for shingle, postings in inverted_index.items():
        weights = [
            (doc_id, tf * min(1, idfs[shingle] / trimmed_mean_idfs[doc_id]))
            for doc_id, tf in postings
        ]
        for doc_id, weight in weights:
            totals[doc_id] += weight
        for (left_id, left_weight), (right_id, right_weight) in combinations(
            weights, 2
        ):
            overlaps[left_id, right_id] += min(left_weight, right_weight)
    edges = [
        pair
        for pair, overlap in overlaps.items()
        if overlap >= 0.8 * (totals[pair[0]] + totals[pair[1]] - overlap)
    ]
    cluster_ids = find_connected_components(min_id_by_text.values(), edges)
    return {doc_id: cluster_ids[min_id_by_text[text]] for doc_id, text in texts.items()}


def assert_equals_brute_force(marked_df, texts):
    expected = brute_force_clusters(texts)
    sizes = Counter(expected.values())
    assert sorted(marked_df.collect()) == [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in sorted(expected.items())
    ]
    return expected


def test_query_matches_brute_force_on_realistic_corpus(spark, data_dir):
    texts = dict(
        queries.load_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    cluster_ids = assert_equals_brute_force(queries.near_copies(spark, data_dir), texts)
    assert len(set(cluster_ids.values())) < len(set(texts.values()))


def test_handles_variants_chains_and_boilerplate_across_blocks_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(shingle_vectors, "_BLOCK_BYTES", 30_000)
    monkeypatch.setattr(near_dedup, "_TILE_MEMBERS", 4)
    original = generate_text(300, 0)
    boilerplate = generate_text(200, 1)
    chain = [generate_text(300, 2)]
    for step in range(15):
        chain.append(replace_words(chain[-1], 4, step))
    variants = [replace_words(original, 1 + seed % 6, seed) for seed in range(120)]
    unrelated = [f"{boilerplate} {generate_text(40, 100 + seed)}" for seed in range(60)]
    texts = [
        original,
        original,
        original.upper().replace(" ", ", "),
        *chain,
        *variants,
        *unrelated,
    ]
    cluster_ids = assert_equals_brute_force(
        mark_near_copies(make_documents(spark, texts)), dict(enumerate(texts))
    )
    assert [cluster_ids[doc_id] for doc_id in (1, 2, 18)] == [0, 0, 3]
    assert all(
        cluster_ids[doc_id] == doc_id for doc_id in range(len(texts) - 60, len(texts))
    )


def test_finds_near_duplicates_regardless_of_cluster_size(spark):
    small_cluster_text = generate_text(150, 0)
    large_cluster_text = generate_text(150, 1)
    texts = [
        small_cluster_text,
        replace_words(small_cluster_text, 3, 0),
        large_cluster_text,
        *(replace_words(large_cluster_text, 3, seed) for seed in range(1, 300)),
    ]
    cluster_ids = dict(
        mark_near_copies(make_documents(spark, texts))
        .select("doc_id", "class_id")
        .collect()
    )
    assert [cluster_ids[doc_id] for doc_id in range(len(texts))] == [0] * 2 + [2] * 300


def test_borderline_variants_are_not_paired_with_every_cluster_member(
    spark, monkeypatch
):
    def make_variant(*edits):
        words = generate_text(150, 0).split()
        for edit in edits:
            words[5 + 5 * (edit % 28)] = f"new{edit}"
        return " ".join(words)

    def record_pair_count(*args, original_open_pairs=near_dedup._open_pairs):
        pair_counts.append((pairs_df := original_open_pairs(*args)).count())
        return pairs_df

    pair_counts = []
    monkeypatch.setattr(near_dedup, "_open_pairs", record_pair_count)
    # Four edits put a text just below the similarity threshold. Only even-indexed borderline variants
    # have a close variant that contains one of their edits and no other edit.
    borderline_variants = [make_variant(*range(4 * n, 4 * n + 4)) for n in range(100)]
    close_variants = [
        make_variant(4 * n, 4 * n + 2_805) if n % 2 else make_variant(4 * n)
        for n in range(100)
    ]
    texts = [make_variant(), *close_variants, *borderline_variants]
    cluster_ids = assert_equals_brute_force(
        mark_near_copies(make_documents(spark, texts)), dict(enumerate(texts))
    )
    assert [cluster_ids[101 + n] for n in range(100)] == [
        101 + n if n % 2 else 0 for n in range(100)
    ]
    assert 0 < sum(pair_counts) < 5 * len(texts)


def test_clusters_truncated_variants_with_shared_edits_when_original_is_missing(spark):
    rng, texts = Random(0), []
    for _ in range(250):
        words = generate_text(120, 0).split()
        for index in rng.sample(range(120), rng.randint(3, 5)):
            words[index] = rng.choice(["", "one", "two words"])
        texts.append(" ".join(words[: rng.randint(105, 120)]))
    cluster_ids = assert_equals_brute_force(
        mark_near_copies(make_documents(spark, texts)), dict(enumerate(texts))
    )
    assert 1 < len(set(cluster_ids.values())) < len(set(texts))


def test_boilerplate_is_downweighted(spark):
    footer = generate_text(60, 0)
    article = generate_text(140, 1)
    texts = [
        article,
        f"{article} {footer}",
        *(f"{generate_text(140, seed)} {footer}" for seed in range(2, 100)),
    ]
    assert mark_near_copies(make_documents(spark, texts)).where(
        "NOT kept"
    ).collect() == [(1, 0, 2, False)]


def test_batched_similarities_match_single_pair_results():
    rng = np.random.default_rng(0)
    features = mix64(np.arange(60, dtype=np.uint64))
    vectors = [
        (rng.permutation(features)[:size], rng.random(size, np.float32) + 1)
        for size in (1, 9, 40, 60)
    ]
    left_indices, right_indices = rng.integers(len(vectors), size=(2, 50))
    expected = [
        weighted_jaccard(vectors[left], vectors[right])
        for left, right in zip(left_indices, right_indices)
    ]
    assert pair_similarities(
        vectors, left_indices, right_indices
    ).tolist() == pytest.approx(expected, abs=1e-12)


def test_finds_edge_between_members_dissimilar_to_bucket_representative(spark):
    def make_vector_row(node, features):
        hashes = mix64(np.array(features, np.uint64))
        weights = np.ones(len(features), np.float32)
        return node, float(len(features)), 0.0, hashes.tobytes(), weights.tobytes(), [7]

    features = {
        1: range(100),
        2: range(500, 600),
        3: range(505, 605),
        4: range(900, 1_000),
        5: range(10, 110),
    }
    schema = "node long, shared double, private double, shingles binary, weights binary, buckets array<long>"
    vectors_df = table(
        spark, [make_vector_row(*entry) for entry in features.items()], schema
    )
    assert sorted(cluster_vectors(vectors_df, 0.8).collect()) == [(3, 2), (5, 1)]


def test_handles_edge_case_rows(spark):
    actual = Counter(mark_near_copies(make_edge_case_documents(spark)).collect())
    clustered_rows = [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (None, 1, 3, False),
        (6, 6, 2, True),
        (6, 6, 2, False),
    ]
    singleton_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6, None, -(2**63), 2**63 - 1)
    ]
    assert actual == Counter(clustered_rows + singleton_rows)
    assert_conflicting_columns_preserved(
        deduplicated_rows := drop_near_duplicates(
            make_edge_case_documents(spark)
        ).collect()
    )
    assert Counter(row[:4] for row in deduplicated_rows) == Counter(
        {row for row in EDGE_CASE_ROWS if row[1] or row[0] == 1}
    )


def test_handles_empty_input(spark):
    assert mark_near_copies(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("size", "spread"), [(3, 1.0), (300, 0.2), (300, 1.5)])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, spread):
    rng = np.random.default_rng(size)
    features = mix64(np.arange(1, size + 2, dtype=np.uint64))
    left, right = zip(
        [features[1:], features[:-1]],
        rng.lognormal(1, spread, (2, size)).astype(np.float32),
    )
    sampler = WeightedSampler(10_000)
    collision_rate = np.mean(sampler.sample(left) == sampler.sample(right))
    assert collision_rate == pytest.approx(weighted_jaccard(left, right), abs=0.02)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(200, n) for n in range(100, 150)]
        + [(300, 300)]
    )
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = {
        node: root
        for node, root in find_connected_components(range(600), edges).items()
        if node != root
    }
    assert sorted(
        connected_components(table(spark, edges, "a long, b long")).collect()
    ) == sorted(expected.items())
