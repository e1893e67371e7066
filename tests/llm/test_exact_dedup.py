"""Test that exact deduplication compares full text, regardless of group size or hash collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetmeter.llm import queries
from fleetmeter.llm.exact_dedup import drop_exact_duplicates, mark_copies
from fleetmeter.llm.expressions import sha256_bytes
from fleetmeter.llm.queries_sql import EXACT_COPIES
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    make_documents,
    make_edge_case_documents,
)
from tests.support.compare import assert_same_rows, run_sql


def test_query_matches_reference_sql(spark, data_dir):
    marked_df = queries.exact_copies(spark, data_dir)
    assert_same_rows(
        marked_df,
        run_sql(
            data_dir, EXACT_COPIES, documents=queries.load_documents(spark, data_dir)
        ),
    )
    assert_native_plan(marked_df)


@pytest.mark.parametrize(
    "digest", [sha256_bytes, F.length], ids=["strong", "colliding"]
)
def test_deduplicates_large_groups_without_merging_similar_texts(spark, digest):
    docs_df = make_documents(
        spark,
        ["same", "Same", "same ", "é", "e\u0301", *["same", "same", "tame"] * 700],
    ).repartition(11)
    expected = run_sql("", EXACT_COPIES, documents=docs_df).drop_columns("text_sha256")
    assert_same_rows(mark_copies(docs_df, digest=digest).drop("digest"), expected)
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(docs_df, digest=digest).collect()
    ) == [1, 2, 3, 4, 2_103, 2_104]


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    expected = run_sql("", EXACT_COPIES, documents=docs_df).drop_columns("text_sha256")
    assert_same_rows(mark_copies(docs_df).drop("digest"), expected)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert_native_plan(deduplicated_df)
    assert_conflicting_columns_preserved(rows := deduplicated_df.collect())
    assert Counter(row[:4] for row in rows) == Counter(
        {row for row in EDGE_CASE_ROWS if row[1] is not None}
    )


def test_preserves_null_text_and_breaks_ties_deterministically(spark):
    rows = [(1, ""), (2, None), (3, "th", "en"), (3, "th", "de")]
    for ordered_rows in (rows, rows[::-1]):
        assert sorted(
            row[:3]
            for row in drop_exact_duplicates(documents(spark, ordered_rows)).collect()
        ) == [
            (2, None, None),
            (3, "th", "en"),
        ]


def test_handles_empty_input(spark):
    assert (
        mark_copies(make_documents(spark, [])).collect()
        == drop_exact_duplicates(make_documents(spark, [])).collect()
        == []
    )
