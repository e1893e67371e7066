"""Tokenize Arrow batches with the ``tokenizers`` library, caching token ids per distinct word.

Most words in a corpus are repeats. Each batch is split before every space or line feed that precedes a word, and
between a letter and ASCII punctuation. Only cache misses are encoded, and the ids are reassembled with vectorized
operations. This is equivalent to encoding full texts for any tokenizer that already splits at those boundaries,
such as byte-level BPE with the standard pattern and tokenizers that split on whitespace and punctuation. Other
tokenizers are detected by probing their pre-tokenizer, and fall back to encoding full texts.
"""

import os
import string
from collections.abc import Iterator
from functools import partial
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetmeter.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

# UTF-8 lead bytes of all non-ASCII whitespace characters. To be safe, they are never treated as a word start.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORD_BATCH_SIZE = 4096
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))


def _byte_mask(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's offset into that array."""
    data, offsets = flatten_bytes(texts)
    starts_word = np.arange(256) > ord(" ")
    starts_word[_WHITESPACE_LEAD_BYTES] = False
    # Spaces, line feeds and all common punctuation come before the letters in ASCII.
    positions = np.flatnonzero(data[:-1] < ord("A"))
    prev_bytes = data[positions - 1]
    curr_bytes = data[positions]
    next_bytes = data[1:][positions]
    before_word = _byte_mask(" \n").take(curr_bytes) & starts_word.take(next_bytes)
    after_letter = _byte_mask(string.punctuation).take(curr_bytes) & _byte_mask(
        string.ascii_letters
    ).take(prev_bytes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = before_word | after_letter
    # Don't split at a text's last byte: its lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _pretokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [
        pretoken for pretoken, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    ]


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin letters and leading whitespace to their pre-tokenized form, if they stay within one pre-token."""
    char_mapping = {}
    if all(token.special for token in tokenizer.get_added_tokens_decoder().values()):
        for prefix, char in [*product([""], " \n"), *product("a", _LATIN_LETTERS)]:
            pretokens = _pretokenize(tokenizer, f"{prefix}{char}a")
            if (
                len(pretokens) == 1
                and pretokens[0].startswith(prefix)
                and pretokens[0].endswith("a")
            ):
                char_mapping[ord(char)] = pretokens[0][len(prefix) : -1]
    return char_mapping


def _split_preserves_pretokens(tokenizer: Tokenizer) -> bool:
    """Check that splitting into words leaves pre-tokens unchanged, probing each character class around a boundary."""
    pretokenize = partial(_pretokenize, tokenizer)
    probe = "".join(
        map("".join, product("sS1.é \n", f" \n{string.punctuation}", "sS1.é \n"))
    )
    words = _split_into_words(pa.array([probe]))[0].cast(pa.string()).to_pylist()
    return tokenizer.pre_tokenizer is not None and pretokenize(probe) == [
        *chain.from_iterable(map(pretokenize, words))
    ]


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        yield words[start : start + _WORD_BATCH_SIZE].cast(pa.string()).to_numpy(
            zero_copy_only=False
        ).tolist()


class CachedTokenizer:
    """A tokenizer with a per-word token id cache, bounded by ``capacity_bytes``.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, capacity_bytes: int = 48 << 20) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _split_preserves_pretokens(self._tokenizer)
        self._capacity_bytes = capacity_bytes
        self._spellings = _build_char_mapping(self._tokenizer) if self._by_word else {}
        spaces, letters = (
            "".join(c for c in chars if ord(c) in self._spellings)
            for chars in (" \n", _LATIN_LETTERS)
        )
        self._plain_word = f"^(?:{'|'.join(spaces)})?[{letters}]+$" if letters else "^$"
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Texts must not be null."""
        if not self._by_word:
            data, offsets = flatten_bytes(self._encode_each(texts.to_pylist()))
            return data.view(np.int32), offsets // 4
        words, text_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        data, word_offsets = flatten_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return data.view(np.int32), word_offsets[text_offsets] // 4

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as one binary value per word, encoding any cache misses."""
        if self._known.nbytes > self._capacity_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = self._known[: len(self._known) // 2].combine_chunks()
        indices = pc.index_in(self._known["word"], value_set=words)
        hit_ids = self._known["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices, miss_ids = self._learn(
            words, np.delete(np.arange(len(words)), hit_indices)
        )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return pa.concat_arrays([*hit_ids.chunks, miss_ids]).take(order)

    def _learn(
        self, words: pa.Array, indices: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Encode and cache the words at ``indices``. Return the reordered indices and the corresponding token ids."""
        is_plain = pc.match_substring_regex(
            words.take(indices).cast(pa.string()), self._plain_word
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_idx = indices[is_plain]
        other_idx = indices[~is_plain]
        encoded = [*map(self._encode_plain, _iter_word_batches(words.take(plain_idx)))]
        encoded += map(self._encode_each, _iter_word_batches(words.take(other_idx)))
        indices = np.concatenate([plain_idx, other_idx])
        ids = pa.chunked_array(encoded, pa.binary()).combine_chunks()
        if len(indices):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": words.take(indices), "ids": ids})]
            )
        return indices, ids

    def _encode_plain(self, words: list[str]) -> pa.Array:
        """Encode letter-only words on a fast path: each is a single pre-token, so the model is called directly."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            ids += [token.id for token in tokenize(word.translate(self._spellings))]
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, np.int32), np.array(offsets))

    def _encode_each(self, texts: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(lengths)
        )
