"""Test that each pipeline stage's output feeds the next and that all stages handle edge cases and empty input."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from fleetmeter.llm.staging import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_drops_only_expected_rows(spark):
    languages = list(SYLLABLES)
    clean_rows = [
        (
            100 + n,
            generate_text(200, 100 + n, languages[n % 3]),
            languages[n % 3],
            f"src{n % 20}",
        )
        for n in range(300)
    ]
    # A synthetic string of random letters that resembles no language.
    gibberish = (
        500,
        "".join(Random(1).choices("bcfjkmpquvxz ", k=1_200)),
        "en",
        "src0",
    )
    duplicate = (501, clean_rows[0][1], None, "src1")
    near_duplicate = (502, replace_words(clean_rows[3][1], 2, 0), "en", "src2")
    docs_df = with_conflicting_columns(
        documents(
            spark, [*clean_rows, gibberish, duplicate, near_duplicate, *EDGE_CASE_ROWS]
        )
    )

    columns = docs_df.columns
    results = [docs_df.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        assert_conflicting_columns_preserved(results[-1])
        docs_df = materialize(stage(spark, docs_df, ""), name)
        results.append(docs_df.collect())
    (
        input_ids,
        lang_filtered_ids,
        exact_deduped_ids,
        near_deduped_ids,
        mixed_ids,
        encoded_ids,
    ) = (Counter(row.doc_id for row in rows) for rows in results)

    assert set(input_ids - lang_filtered_ids) - {-(2**63)} == {500, 1, 2, 3, 4, None}
    assert [row.lang for row in results[1] if row.doc_id == 501] == ["en"]
    assert lang_filtered_ids - exact_deduped_ids == Counter([100, 6])
    assert exact_deduped_ids - near_deduped_ids == Counter([502])
    assert set(mixed_ids) < set(near_deduped_ids) and max(mixed_ids.values()) >= 2
    assert encoded_ids == mixed_ids
    assert all(
        row.round_trip_ok and row.n_tokens == len(row.token_ids) > 0
        for row in results[-1]
    )


def test_mixing_and_tokenization_handle_unfiltered_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumns(
        {"epoch": F.lit("mine"), "n_tokens": F.lit("mine")}
    )
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, docs_df, "")
    assert mixed_df.columns == docs_df.columns and set() < set(
        mixed_df.collect()
    ) <= set(docs_df.collect())
    encoded_rows = corpus_pipeline.tokenize(spark, docs_df, "").collect()
    assert all(row.round_trip_ok for row in encoded_rows)
    assert Counter((row.doc_id, row.n_tokens > 0) for row in encoded_rows) == Counter(
        (doc_id, bool(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
