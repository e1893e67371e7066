"""Test that budgets follow the weight hierarchy and each leaf samples its epochs in order until its budget is met."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fleetmeter.llm import mixing, queries
from fleetmeter.llm.mixing import MixLevel, MixConfig, mix_sources, plan_budgets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.builders import table

MIXTURE_LEVELS = (MixLevel("lang", {"en": 3, "xx": 0}), MixLevel("source"))


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (80, [30, 30, 10, 10]),
        (400, [50, 250, 50, 50]),
        (1_000, [50, 400, 275, 275]),
        (1_001, [50, 400, 276, 275]),
        (10**15, [50, 400, 1_000, 2_000]),
    ],
    ids=["plenty", "a sibling helps", "a cousin helps", "odd total", "all exhausted"],
)
def test_shortfall_is_reallocated_to_siblings_first(spark, total, budgets):
    token_counts = {
        ("en", "a"): 25,
        ("en", "b"): 200,
        ("de", "a"): 500,
        ("de", None): 1_000,
        ("de", "c"): 0,
        ("xx", "a"): 9,
    }
    leaves_df = table(
        spark,
        [(list(path), count) for path, count in token_counts.items()],
        "path array<string>, tokens long",
    )
    allocations = plan_budgets(
        leaves_df, MixConfig(MIXTURE_LEVELS, total_tokens=total)
    ).collect()
    assert {tuple(leaf.path): leaf.budget for leaf in allocations} == dict(
        zip(token_counts, budgets)
    )


def test_each_leaf_samples_in_seeded_order_until_budget_is_met(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", (2, 4))
    rows = [
        (
            n,
            generate_text(1 + n % 23, n),
            "en" if n % 3 == 0 else "de",
            "hot" if n % 7 else "rare",
        )
        for n in range(900)
    ]
    docs_df = documents(spark, rows)
    config = MixConfig(MIXTURE_LEVELS, total_tokens=9_000, max_epochs=3)
    candidate_rows = (
        mix_sources(docs_df, replace(config, total_tokens=10**9))
        .orderBy("epoch", "draw")
        .collect()
    )
    mixed_rows = mix_sources(docs_df.repartition(5), config).collect()

    remaining_budgets = {tuple(row.leaf): row.leaf_budget for row in mixed_rows}
    expected = []
    assert sum(remaining_budgets.values()) == 9_000
    for row in candidate_rows:
        if remaining_budgets[tuple(row.leaf)] > 0:
            expected.append((row.doc_id, row.epoch))
        remaining_budgets[tuple(row.leaf)] -= len(row.text.split())
    assert sorted((row.doc_id, row.epoch) for row in mixed_rows) == sorted(expected)
    assert {row.epoch for row in mixed_rows} == {0, 1, 2}
    assert [row.doc_id for row in candidate_rows[:900]] != [
        row.doc_id for row in candidate_rows[900:1_800]
    ]


def test_seed_changes_sampling_order(spark):
    sort_keys = (
        replace(MixConfig(MIXTURE_LEVELS), seed=seed).draw(F.col("id"), F.lit(0))
        for seed in (0, 1)
    )
    assert len(set(spark.range(1).select(*sort_keys).first())) == 2


def test_query_matches_domain_weights(spark, data_dir):
    mixed_df = queries.training_mix(spark, data_dir)
    assert_native_plan(mixed_df)
    token_counts_by_leaf = defaultdict(list)
    budgets = Counter()
    for row in mixed_df.orderBy("epoch", "draw").collect():
        token_counts_by_leaf[row.domain, row.lang, row.source, row.leaf_budget].append(
            row.n_tokens
        )
    for (domain, _, _, budget), token_counts in token_counts_by_leaf.items():
        assert sum(token_counts[:-1]) < budget <= sum(token_counts)
        budgets[domain] += budget
    total = 0.8 * sum(
        len(doc.text.split())
        for doc in queries.load_documents(spark, data_dir).collect()
    )
    weights = queries.TRAINING_MIX.levels[0].weights
    assert budgets == pytest.approx(
        {domain: weight * total for domain, weight in weights.items()}, abs=2
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = mix_sources(
        make_edge_case_documents(spark), MixConfig(MIXTURE_LEVELS, corpus_share=2.0)
    ).collect()
    assert_conflicting_columns_preserved(rows)
    nonempty_leaf_rows = [
        row for row in EDGE_CASE_ROWS if row[2:] not in [(None, "src1"), (None, None)]
    ]
    assert Counter(row[:4] for row in rows) == Counter(2 * nonempty_leaf_rows)
    assert (
        mix_sources(make_documents(spark, []), MixConfig(MIXTURE_LEVELS)).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        MixLevel("lang", {"en": -1})
