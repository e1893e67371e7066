"""Test that fingerprints give unbiased Jaccard estimates over five-word shingles, even when most bins are empty."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmeter.llm.fingerprints import Fingerprinter, to_hex, with_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_native_plan,
    replace_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.builders import table


def shingles(words):
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(*texts):
    left, right = (shingles(text.split()) for text in texts)
    return len(left & right) / len(left | right)


def compute_estimation_errors(spark, pairs, fingerprinter):
    pairs_df = table(spark, pairs, "one string, other string")
    for column in ("one", "other"):
        pairs_df = with_fingerprints(pairs_df, fingerprinter, column, column)
    estimates = pairs_df.select(
        fingerprinter.likeness(F.col("one"), F.col("other"))
    ).collect()
    return np.array(
        [
            estimate - jaccard(*pair)
            for (estimate,), pair in zip(estimates, pairs, strict=True)
        ]
    )


@pytest.mark.parametrize(
    ("words", "changes", "fingerprinter"),
    [
        (16, 1, Fingerprinter()),
        (100, 5, Fingerprinter(bits=1)),
        (100, 5, Fingerprinter(bins=128, bits=16)),
        (2_000, 200, Fingerprinter()),
    ],
)
def test_estimates_are_unbiased_with_low_variance(spark, words, changes, fingerprinter):
    pairs = [
        (text := generate_text(words, seed), replace_words(text, changes, seed))
        for seed in range(150)
    ]
    errors = compute_estimation_errors(spark, pairs, fingerprinter)
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.06


def test_unrelated_texts_have_low_similarity_even_with_single_shingle(spark):
    pairs = [(f"word{n}", f"other{n}") for n in range(100)] + [
        (generate_text(300, n), generate_text(300, 500 + n)) for n in range(50)
    ]
    errors = compute_estimation_errors(spark, pairs, Fingerprinter())
    assert errors.min() >= 0 and errors.max() < 0.08


def test_handles_edge_case_rows_and_empty_input(spark):
    fingerprinted_df = with_fingerprints(make_edge_case_documents(spark))
    assert_native_plan(fingerprinted_df)
    fingerprint = F.col("fingerprint")
    rows = fingerprinted_df.withColumns(
        {
            "hex": to_hex(fingerprint),
            "alike": Fingerprinter().likeness(fingerprint, fingerprint),
        }
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        len(row.hex) == 256 and row.alike == 1 for row in rows
    )
    words = [tuple((row.text or "").split()) for row in rows]
    assert (
        len(set(words))
        == len({row.hex for row in rows})
        == len({*zip(words, (row.hex for row in rows))})
    )
    assert with_fingerprints(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        Fingerprinter(bins=100)
