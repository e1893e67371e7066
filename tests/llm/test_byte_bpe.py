"""Test that token IDs match tiktoken, offsets match whole-text encoding, and decoding restores the input."""

import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from fleetmeter.llm import queries
from fleetmeter.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    bytes_to_unicode,
    decode_tokens,
    encode_texts,
)
from fleetmeter.llm.word_memo import CachedTokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    get_vocabulary_file,
)
from tests.support.builders import table

EDGE_CASE_TEXTS = st.lists(
    st.text(
        " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'sdlé\u0301Σİ1.,~«…推\U0001f680",
        max_size=30,
    )
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_byte_vocabulary()


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(
        bytes.split,
        Path(get_vocabulary_file("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=["bytes", "words", "uncut"])
def memo_and_plain(request, vocabulary, by_ranks):
    """A tokenizer with a cache small enough to force evictions, and the whole-text reference encoder it must match."""
    if request.param == "bytes":
        return CachedTokenizer(vocabulary.tokenizer_json, capacity_bytes=500), by_ranks
    tokenizer = Tokenizer.from_file(get_vocabulary_file("word_bpe_49k.json"))
    if request.param == "uncut":
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    return (
        CachedTokenizer(tokenizer.to_str(), capacity_bytes=500),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=EDGE_CASE_TEXTS)
@example(texts=["\n\n", "1"])
def test_cached_encoding_matches_whole_text_encoding(memo_and_plain, texts):
    cached_tokenizer, reference_encode = memo_and_plain
    ids, offsets = cached_tokenizer.encode(pa.array(["sliced away", *texts])[1:])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference_encode, texts))


def test_edge_case_rows_round_trip_with_correct_ids_and_offsets(
    spark, vocabulary, by_ranks
):
    rows = decode_tokens(
        encode_texts(make_edge_case_documents(spark), vocabulary), vocabulary
    ).collect()
    reference_tokenizer = Tokenizer.from_str(vocabulary.tokenizer_json)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        text = row.text or ""
        assert row.token_ids == by_ranks(text)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == reference_tokenizer.encode(text).offsets
        )
        assert (row.decoded_text, row.decoded_bytes) == (text, text.encode())


def test_decodes_split_characters_and_unknown_ids(spark, vocabulary, by_ranks):
    ids = by_ranks("\U0001f680")
    sequences = [ids[:1], ids[1:], [-1, None, 2**40, *by_ranks("a")], None, []]
    head, tail, unknown, null, empty = decode_tokens(
        table(spark, [(sequence,) for sequence in sequences], "token_ids array<long>"),
        vocabulary,
    ).collect()
    assert head.decoded_text == "\ufffd"
    assert (head.decoded_bytes + tail.decoded_bytes).decode() == "\U0001f680"
    assert (unknown.decoded_text, null.decoded_text, empty.decoded_text) == (
        "\ufffd" * 3 + "a",
        "",
        "",
    )


def test_handles_invalid_utf8_and_empty_input(spark, vocabulary):
    invalid_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert (
        decode_tokens(encode_texts(invalid_df, vocabulary), vocabulary)
        .first()
        .decoded_text
        == "a\ufffdb"
    )
    assert (
        decode_tokens(
            encode_texts(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_every_byte_maps_to_unique_character_and_requires_token():
    assert len(set(bytes_to_unicode())) == 256 and bytes_to_unicode()[ord(" ")] == "Ġ"
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary.from_ranks({b"a": 0})


def test_query_round_trips_realistic_corpus(spark, data_dir, by_ranks):
    def build_expected_row(doc):
        ids = np.array(by_ranks(doc.text), "<u4")
        return (
            doc.doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )

    docs = queries.load_documents(spark, data_dir).collect()
    assert sorted(queries.byte_bpe_round_trip(spark, data_dir).collect()) == sorted(
        map(build_expected_row, docs)
    )
