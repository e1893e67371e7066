"""TF-IDF vectors over the word shingles of a corpus, with exact document frequencies.

A corpus has about as many distinct shingles as words, so their frequencies do not fit on a single machine. Texts are
processed in blocks of a few megabytes. Each block's distinct shingle hashes and partial counts are shuffled by hash
range. Reducers sum the counts and return totals only for shingles that occur in multiple texts. Hashes are
shuffled as packed arrays, and even a shingle found in every text costs only one entry per block.

A shingle unique to one text can never match, so all such shingles of a text are collapsed into one sum, its
``private`` weight. This does not affect any similarity.

IDF is normalized per text. The more near duplicates a text has, the more common its shingles are, so with raw IDF
a few edits would outweigh all the content that the duplicates share.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmeter.llm.arrays import (
    all_characters,
    to_binary_array,
    to_code_points,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    find_runs,
)
from fleetmeter.llm.staging import limit_arrow_batches, cache_per_worker, materialize
from fleetmeter.llm.weighted_minhash import SparseVector

SketchFn = Callable[[SparseVector], np.ndarray]

_BLOCK_BYTES = 4 << 20
_COUNTS_SCHEMA = "block long, shingles binary, counts binary"
_VECTOR_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "shared": pa.float64(),
        "private": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


class Shingler:
    """Hashes the word shingles of a text. Words are lowercased runs of letters and digits."""

    def __init__(self, shingle_words: int) -> None:
        self._shingle_words = shingle_words
        self._is_in_word = np.strings.isalnum(all_characters())

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct 64-bit shingle hashes and their counts. A text with too few words is one shingle."""
        word_hashes = self._word_hashes(text)
        width = min(self._shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * 0x9E3779B97F4A7C15 + word_hashes[offset : offset + len(hashes)]
            )
        sorted_hashes = np.sort(mix64(hashes))
        starts, counts = find_runs(sorted_hashes)
        return sorted_hashes[starts], counts

    def _word_hashes(self, text: str) -> np.ndarray:
        """Hash each word by mixing the sum of its (position, character) hashes."""
        code_points = to_code_points(f" {text.lower()} ")
        in_word = self._is_in_word.take(code_points)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        lengths = boundaries[1::2] - boundaries[::2]
        starts = np.cumsum(lengths) - lengths
        word_chars = code_points.compress(in_word)
        positions = np.arange(len(word_chars)) - np.repeat(starts, lengths)
        return mix64(
            np.add.reduceat(
                mix64((positions << 32 | word_chars).view(np.uint64)), starts
            )
        )


def _count_block_shingles(
    block: int, texts: Iterable[str], shingler: Shingler, num_ranges: int
) -> pa.RecordBatch:
    """Compute a block's partial document frequencies, packed into one row per hash range."""
    sorted_hashes = np.sort(np.concatenate([shingler.count(text)[0] for text in texts]))
    starts, counts = find_runs(sorted_hashes)
    shingles = sorted_hashes[starts]
    range_ids = ((shingles >> 32) * num_ranges >> 32).astype(np.int64)
    range_starts, range_sizes = find_runs(range_ids)
    return pa.record_batch(
        {
            "range": range_ids[range_starts],
            "block": np.full(len(range_starts), block),
            "shingles": to_binary_array(shingles, lengths_to_offsets(range_sizes)),
            "counts": to_binary_array(
                counts.astype(np.int32), lengths_to_offsets(range_sizes)
            ),
        }
    )


def _merge_block_counts(asked: pa.Table) -> pa.Table:
    """Sum the partial counts of one hash range and return, per block, its shingles with a total above 1."""
    data, offsets = flatten_bytes(asked["shingles"])
    shingles = data.view(np.uint64)
    counts = flatten_bytes(asked["counts"])[0].view(np.int32)
    order = np.argsort(shingles)
    starts, sizes = find_runs(shingles[order])
    totals = np.empty(len(shingles), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts, dtype=np.int64), sizes
    )
    shared_indices = np.flatnonzero(totals > 1)
    block_offsets = np.searchsorted(shared_indices, offsets // shingles.itemsize)
    columns = {
        "block": asked["block"],
        "shingles": to_binary_array(shingles[shared_indices], block_offsets),
        "counts": to_binary_array(totals[shared_indices], block_offsets),
    }
    return pa.table(columns).filter(pa.array(np.diff(block_offsets) > 0))


class _DocumentFrequencies:
    """Document frequency lookup for a block's shingles, built from the merged counts."""

    def __init__(self, merged_counts: pa.Table) -> None:
        shingles = flatten_bytes(merged_counts["shingles"])[0].view(np.uint64)
        order = np.argsort(shingles)
        # Append a max-value sentinel so that searchsorted always returns a valid index.
        self._shingles = np.append(shingles[order], np.uint64(2**64 - 1))
        self._counts = np.append(
            flatten_bytes(merged_counts["counts"])[0].view(np.int64)[order], 1
        )

    def of(self, shingles: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._shingles, shingles)
        return np.where(self._shingles[indices] == shingles, self._counts[indices], 1)


def _normalize_idf(idf: np.ndarray, baseline_fraction: float) -> np.ndarray:
    """Divide a text's IDF values by their baseline mean, capping the result at 1.

    The baseline is the most common ``baseline_fraction`` of the shingles, which excludes a near duplicate's edits. An
    edit thus weighs about as much as what it replaces, while boilerplate within a rarer text still has low weight.
    """
    baseline = np.sort(idf)[: max(1, math.ceil(baseline_fraction * len(idf)))]
    return np.minimum(idf / baseline.mean(), 1) if len(idf) else idf


def _build_vector(
    shingles: np.ndarray, weights: np.ndarray, is_shared: np.ndarray, sketch: SketchFn
) -> dict:
    """Build a vector row of the shared shingles, followed by one private shingle holding the total private weight."""
    private_weight = weights[~is_shared].sum(keepdims=True).astype(np.float32)
    shared_weights = weights[is_shared].astype(np.float32)
    placeholder = shingles[~is_shared][:1]
    vector = np.concatenate([shingles[is_shared], placeholder]), np.concatenate(
        [shared_weights, private_weight[: len(placeholder)]]
    )
    return {
        "shared": shared_weights.sum(dtype=np.float64),
        "private": float(private_weight[0]),
        "shingles": vector[0].tobytes(),
        "weights": vector[1].tobytes(),
        "buckets": sketch(vector),
    }


def build_shingle_vectors(
    texts: DataFrame, shingle_words: int, min_shared: float, sketch: SketchFn
) -> DataFrame:
    """Build TF-IDF vectors for texts with at least a ``min_shared`` fraction of their weight in shared shingles.

    ``texts`` is a materialized table of distinct texts in no particular order, with ``node`` numbering each file's rows
    consecutively, and ``size`` in bytes. A shingle's weight is ``(1 + ln tf) * min(1, idf / baseline)``, where ``idf``
    is ``1 + ln((1 + N) / (1 + df))`` and ``baseline`` is its mean over the most common ``min_shared`` fraction of the
    text's shingles.

    The result has ``node``, the weight sums ``shared`` and ``private``, packed ``shingles`` and ``weights``, and the
    ``buckets`` returned by ``sketch``. Shared shingles are sorted by ascending document frequency, then by hash.
    """
    spark = texts.sparkSession
    limit_arrow_batches(spark)
    num_texts, corpus_bytes = texts.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0)) + 1
    ).first()
    num_ranges = math.ceil(corpus_bytes / _BLOCK_BYTES)
    blocks = texts.select(
        F.expr(f"node div {1 + num_texts // num_ranges}").alias("block"), "node", "text"
    )
    get_shingler = cache_per_worker(spark, Shingler, shingle_words)

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, size in zip(*find_runs(block_ids), strict=True):
                yield _count_block_shingles(
                    block_ids[start],
                    batch["text"].slice(start, size).to_pylist(),
                    get_shingler(),
                    num_ranges,
                )

    def vectorize_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        frequencies = _DocumentFrequencies(block_counts)
        vectors = []
        for node, text in zip(
            block["node"].to_pylist(), block["text"].to_pylist(), strict=True
        ):
            shingles, term_freqs = get_shingler().count(text)
            doc_freqs = frequencies.of(shingles)
            idf = 1 + np.log((1 + num_texts) / (1 + doc_freqs))
            weights = (1 + np.log(term_freqs)) * _normalize_idf(idf, min_shared)
            if (
                len(shingles)
                and weights[doc_freqs > 1].sum() >= min_shared * weights.sum()
            ):
                order = np.argsort(doc_freqs, kind="stable")
                vectors.append(
                    {
                        "node": node,
                        **_build_vector(
                            shingles[order],
                            weights[order],
                            doc_freqs[order] > 1,
                            sketch,
                        ),
                    }
                )
        return pa.Table.from_pylist(vectors, _VECTOR_SCHEMA)

    partial_counts = blocks.drop("node").mapInArrow(
        count_shingles, f"range long, {_COUNTS_SCHEMA}"
    )
    merged_counts = materialize(
        partial_counts.groupBy("range").applyInArrow(
            _merge_block_counts, _COUNTS_SCHEMA
        ),
        "shingle-counts",
    )
    return (
        blocks.groupBy("block")
        .cogroup(merged_counts.groupBy("block"))
        .applyInArrow(vectorize_block, from_arrow_schema(_VECTOR_SCHEMA))
    )


def unpack(shingles: bytes, weights: bytes) -> SparseVector:
    """Deserialize a vector's packed binary columns into NumPy arrays."""
    return np.frombuffer(shingles, np.uint64), np.frombuffer(weights, np.float32)
