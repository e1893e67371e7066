"""Test language identification on held-out texts and rejection of out-of-distribution texts."""

import zlib
from random import Random

import numpy as np
import pytest

from fleetmeter.llm import queries
from fleetmeter.llm.language import (
    UNDETERMINED,
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

LATIN_TO_CYRILLIC = str.maketrans("thernaigwsdoly", "тхернаигвсдолы")
TRAINING_CONFIG = TrainingConfig(sample_per_language=150)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(1 + n % 150, n, lang), lang)
        for lang in SYLLABLES
        for n in range(400)
    ]
    return documents(
        spark,
        rows
        + [
            (n, generate_text(100, n).translate(LATIN_TO_CYRILLIC), "en")
            for n in range(150)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, TRAINING_CONFIG)


def test_held_out_accuracy_on_realistic_corpus(spark, data_dir):
    rows = (
        queries.document_languages(spark, data_dir)
        .join(queries.load_documents(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 < row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99
    assert np.mean([row.rejected for row in rows if row.held_out]) <= 0.02


def test_accepts_secondary_scripts_and_short_texts_but_rejects_gibberish(spark, model):
    expected_langs = {
        generate_text(num_words, 999, lang): lang
        for lang in SYLLABLES
        for num_words in (2, 30, 5_000)
    }
    expected_langs[generate_text(100, 999).translate(LATIN_TO_CYRILLIC)] = "en"
    # Synthetic strings of random letters that resemble no language.
    gibberish = [
        "".join(Random(1).choices(letters, k=600))
        for letters in ("abcdefghijklmnopqrstuvwxyz ", "山川林田中")
    ]
    rows = (
        identify_languages(make_documents(spark, [*expected_langs, *gibberish]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in rows[:-2]] == [
        (lang, False) for lang in expected_langs.values()
    ]
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in rows[-2:])
    assert model.languages.count("en") > 1


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_language_model(labelled.repartition(3), TRAINING_CONFIG)
    assert (
        np.array_equal(refitted_model.centroids, model.centroids)
        and refitted_model.floors == model.floors
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    rows = identify_languages(docs_df, fit_language_model(docs_df)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred == (row.lang or row.lang_pred)
                and row.lang_pred in SYLLABLES
            )
        else:
            assert (row.lang_pred, row.score, row.rejected) == (UNDETERMINED, 0, True)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "42", "en"), (2, "th", None)]],
    ids=["no rows", "nothing to learn"],
)
def test_empty_model_rejects_only_texts_without_letters(spark, rows):
    empty_model = fit_language_model(documents(spark, rows))
    predictions_df = identify_languages(
        make_documents(spark, ["th", None]), empty_model
    ).select("lang_pred", "rejected")
    assert predictions_df.collect() == [(UNDETERMINED, False), (UNDETERMINED, True)]
    assert identify_languages(make_documents(spark, []), empty_model).collect() == []


def test_raises_when_labels_exceed_max_languages(labelled):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(labelled, TrainingConfig(max_languages=2))
