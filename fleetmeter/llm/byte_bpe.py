"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

The ``tokenizers`` library merges characters, not bytes, so every byte is mapped to a printable character.
Decoding inverts that mapping. A token may hold only part of a UTF-8 character, so the bytes of all tokens are
concatenated before they are decoded as text.
"""

import base64
import json
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from fleetmeter.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from fleetmeter.llm.expressions import unpack_row, valid_utf8_or_empty, pack_row
from fleetmeter.llm.staging import limit_arrow_batches, cache_per_worker
from fleetmeter.llm.word_memo import CachedTokenizer
from fleetmeter.schema import to_ddl

# Standard byte-level BPE pre-tokenization pattern: contractions, then runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_COLUMNS = {
    **dict.fromkeys(("token_ids", "token_starts", "token_ends"), "array<int>"),
    "packed_ids": "binary",
}
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def bytes_to_unicode() -> str:
    """Return the byte-to-character table. Visible characters map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, count(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, stored as a JSON-serialized ``tokenizers`` tokenizer."""

    tokenizer_json: str

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary with ranks as token ids. Adjacent pairs that form a token merge, lowest rank first."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        byte_to_char = bytes_to_unicode()
        vocab = {
            token.decode("latin-1").translate(byte_to_char): rank
            for token, rank in ranks.items()
        }
        pairs = (
            (token[:i], token[i:])
            for token in sorted(vocab, key=vocab.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in pairs if left in vocab and right in vocab
        ]
        tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())


def _build_token_byte_table(tokenizer_json: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with an extra final entry for unknown ids."""
    vocab = json.loads(tokenizer_json)["model"]["vocab"]
    char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
    token_bytes = [_REPLACEMENT_BYTES] * (max(vocab.values()) + 2)
    for token, token_id in vocab.items():
        token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
    return pa.array(token_bytes, pa.binary())


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    # Reinterpret as unsigned so that negative ids are also out of range and map to the unknown entry.
    ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
    data, byte_offsets = flatten_bytes(
        token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
    )
    return to_binary_array(
        data,
        byte_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )


def _decoded_columns(decoded: Column) -> dict[str, Column]:
    return {
        "decoded_bytes": decoded,
        "decoded_text": F.make_valid_utf8(decoded.cast("string")),
    }


class _Encoder:
    def __init__(self, tokenizer_json: str) -> None:
        self._memo = CachedTokenizer(tokenizer_json)
        self.token_bytes = _build_token_byte_table(tokenizer_json)
        self._token_sizes = pc.binary_length(self.token_bytes).to_numpy()

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the token columns. Tokens cover the input bytes without gaps, so offsets follow from their sizes."""
        ids, token_offsets = self._memo.encode(texts)
        data, text_offsets = flatten_bytes(texts)
        # char_counts[i] counts the characters that start before byte i, skipping UTF-8 continuation bytes (10xxxxxx).
        char_counts = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, dtype=np.int32, out=char_counts[1:])
        byte_offsets = lengths_to_offsets(self._token_sizes[ids])
        text_char_offsets = np.repeat(
            char_counts[text_offsets[:-1]], np.diff(token_offsets)
        )
        starts = char_counts[1:][byte_offsets[:-1]] - 1 - text_char_offsets
        ends = char_counts[byte_offsets[1:]] - text_char_offsets
        list_offsets = pa.array(token_offsets, pa.int32())
        columns = [
            pa.ListArray.from_arrays(list_offsets, pa.array(values))
            for values in (ids, starts, ends)
        ]
        return [*columns, to_binary_array(ids, token_offsets)]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Tokenize the full text without special tokens, adding ``token_ids``, ``token_starts`` and ``token_ends``.

    Offsets are zero-based code point positions with an exclusive end. Tokens that share a character each span the
    whole character. Null or empty text has no tokens. Rows are encoded independently, so duplicates are preserved
    and empty input produces empty output.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, the format data loaders expect. With
    ``decode``, the columns of ``decode_tokens`` are added as well, which avoids a second Python process per task.
    """
    limit_arrow_batches(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, vocabulary.tokenizer_json
    )
    fields = _TOKEN_COLUMNS | ({"bytes": "binary"} if decode else {})

    @F.arrow_udf(to_ddl(fields))
    def encode(texts: pa.Array) -> pa.Array:
        columns = get_encoder().encode(texts)
        if decode:
            columns.append(_decode(columns[0], get_encoder().token_bytes))
        return pa.StructArray.from_arrays(columns, list(fields))

    encoded = docs.select(
        pack_row(), encode(valid_utf8_or_empty(text_col)).alias("tokens")
    )
    tokens = F.col("tokens")
    decoded = _decoded_columns(tokens["bytes"]) if decode else {}
    return unpack_row(
        encoded, **{name: tokens[name] for name in _TOKEN_COLUMNS}, **decoded
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, adding ``decoded_bytes`` and ``decoded_text``.

    If the ids start or end mid-character, the partial bytes are kept so that adjacent chunks can be concatenated,
    and the text shows U+FFFD. An unknown or null id gives U+FFFD in both columns. A null list is treated as empty.
    """
    limit_arrow_batches(df.sparkSession)
    get_token_bytes = cache_per_worker(
        df.sparkSession, _build_token_byte_table, vocabulary.tokenizer_json
    )

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, get_token_bytes())

    decoded = df.select(
        pack_row(), decode(F.col(ids_col).try_cast("array<int>")).alias("bytes")
    )
    return unpack_row(decoded, **_decoded_columns(F.col("bytes")))
