"""Grammars decompress any span losslessly, and the token store matches tokenizing each full document."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from fleetmeter.llm import queries
from fleetmeter.llm.grammar import MIN_PAIR_COUNT, compress
from fleetmeter.llm.token_store import TokenStore
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    get_vocabulary_file,
)

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def tokenizer_path():
    return get_vocabulary_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def packed(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID],
        "<u4",
    ).tobytes()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 20)),
        max_size=12,
    ),
    st.data(),
)
def test_any_span_round_trips_and_no_frequent_pair_remains(phrases, data):
    tokens = [token for phrase, repeats in phrases for token in phrase * repeats]
    grammar = compress(np.array(tokens, np.int32))
    start, end = sorted(data.draw(st.integers(0, len(tokens))) for _ in range(2))
    assert grammar.extract(0, len(grammar)).tolist() == tokens
    assert grammar.extract(start, end).tolist() == tokens[start:end]
    pair_counts = Counter(
        pair for pair in pairwise(grammar.sequence.tolist()) if pair[0] != pair[1]
    )
    assert max(pair_counts.values(), default=0) < MIN_PAIR_COUNT


def test_most_frequent_pair_is_replaced_first():
    grammar = compress(np.array([1, 2, 3, 4, 1, 2, 3, 5, 1, 2, 3, 6, 1, 2, 3, 7, 2, 3]))
    assert grammar.rules.tolist() == [[2, 3], [1, 8]]
    assert grammar.expansion_lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [9, 4, 9, 5, 9, 6, 9, 7, 8]
    with pytest.raises(IndexError):
        grammar.extract(0, 19)


@pytest.mark.parametrize(
    "tokens", [np.zeros(100_000, int), np.tile(np.arange(1_000), 100)]
)
def test_compresses_runs_and_repeated_sequences(tokens):
    grammar = compress(tokens)
    assert len(grammar.sequence) + grammar.rules.size < len(tokens) / 40
    assert np.array_equal(grammar.extract(0, len(tokens)), tokens)


def test_stores_all_edge_case_rows_in_order(spark, tmp_path, tokenizer_path, packed):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_edge_case_documents(spark), tokenizer_path, EOS_TOKEN_ID, shard_tokens=50
    )
    rows = store.documents().orderBy("start").collect()
    assert Counter((row.doc_id, row.tokens) for row in rows) == Counter(
        (row[0], packed(row[1])) for row in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_reads_spans_across_documents_shards_and_parts(
    spark, tmp_path, tokenizer_path, packed
):
    texts = [generate_text(40, seed % 7) for seed in range(120)]
    store = TokenStore(spark, str(tmp_path))
    token_bytes = b"".join(map(packed, texts))
    store.write(
        make_documents(spark, texts), tokenizer_path, EOS_TOKEN_ID, shard_tokens=900
    )
    for start, end in [
        (0, 1),
        (777, 5_000),
        (50, 50),
        (9_000, 10**9),
        (10**9, 10**9 + 1),
    ]:
        assert (
            b"".join(row.tokens for row in sorted(store.span(start, end).collect()))
            == token_bytes[4 * start : 4 * end]
        )


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path, tokenizer_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents(spark, []), tokenizer_path, EOS_TOKEN_ID)
    assert store.documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(make_documents(spark, ["th"]), tokenizer_path, EOS_TOKEN_ID)


def test_query_matches_tokenizer_on_realistic_corpus(spark, data_dir, packed):
    expected, start = [], 0
    for doc in queries.load_documents(spark, data_dir).orderBy("doc_id").collect():
        tokens = packed(doc.text)
        expected.append((doc.doc_id, start, len(tokens) // 4, zlib.crc32(tokens)))
        start += len(tokens) // 4
    assert sorted(queries.compressed_token_files(spark, data_dir).collect()) == expected
