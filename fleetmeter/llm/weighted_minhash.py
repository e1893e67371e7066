"""Weighted Jaccard similarity and its estimation by improved consistent weighted sampling (ICWS; Ioffe, 2010).

A sparse vector is a pair of arrays: distinct, well-mixed 64-bit feature hashes and their positive weights.
"""

from collections.abc import Sequence

import numpy as np

from fleetmeter.llm.arrays import mix64, lengths_to_offsets, find_runs

SparseVector = tuple[np.ndarray, np.ndarray]

_FEATURE_BATCH_SIZE = 128


def weighted_jaccard(one: SparseVector, other: SparseVector) -> float:
    """Return the sum of per-feature minimum weights divided by the sum of per-feature maximum weights."""
    _, left_idx, right_idx = np.intersect1d(
        one[0], other[0], assume_unique=True, return_indices=True
    )
    overlap = np.minimum(one[1][left_idx], other[1][right_idx]).sum(dtype=np.float64)
    return overlap / (
        one[1].sum(dtype=np.float64) + other[1].sum(dtype=np.float64) - overlap
    )


def pair_similarities(
    vectors: Sequence[SparseVector], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``weighted_jaccard`` for index pairs into non-empty vectors. Fastest when ``left_idx`` is sorted."""
    features, codes = np.unique(
        np.concatenate([vector[0] for vector in vectors]), return_inverse=True
    )
    weights = np.concatenate([vector[1] for vector in vectors])
    lengths = np.array([len(vector[0]) for vector in vectors])
    offsets = lengths_to_offsets(lengths)
    left_weights = np.zeros(len(features), weights.dtype)
    overlaps = np.empty(len(left_idx))
    for start, size in zip(*find_runs(left_idx), strict=True):
        left_slice = slice(offsets[left_idx[start]], offsets[left_idx[start] + 1])
        candidates = right_idx[start : start + size]
        bounds = lengths_to_offsets(lengths[candidates])
        gather_idx = np.arange(bounds[-1]) + np.repeat(
            offsets[candidates] - bounds[:-1], lengths[candidates]
        )
        left_weights[codes[left_slice]] = weights[left_slice]
        min_weights = np.minimum(left_weights[codes[gather_idx]], weights[gather_idx])
        overlaps[start : start + size] = np.add.reduceat(
            min_weights, bounds[:-1], dtype=np.float64
        )
        left_weights[codes[left_slice]] = 0
    totals = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
    return overlaps / (totals[left_idx] + totals[right_idx] - overlaps)


def prefix_of(
    vector: SparseVector, shared: float, needed: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features for prefix filtering and the remaining weight from each one onward.

    A feature is in the prefix if an overlap of ``needed`` can still start there. Only the first ``shared`` of the
    vector's total weight can be matched.
    """
    remaining = shared - np.cumsum(vector[1], dtype=np.float64) + vector[1]
    return vector[0][remaining >= needed], remaining[remaining >= needed]


class WeightedSampler:
    """Weighted MinHash sampler. Two vectors' samples collide with probability equal to their similarity."""

    def __init__(self, num_samples: int, seed: int = 0) -> None:
        hashes = mix64(
            np.arange(1, 5 * num_samples + 1, dtype=np.uint64)
            + mix64(np.array([seed], np.uint64))
        )
        self._multipliers = (hashes.astype(np.uint32) | 1).reshape(5, num_samples, 1)

    def sample(self, vector: SparseVector) -> np.ndarray:
        """Return the MinHash signature: for each sample, a hash of the selected feature and its quantized weight."""
        features = vector[0]
        log_weights = np.log(vector[1], dtype=np.float32)
        sample_idx = np.arange(self._multipliers.shape[1])
        min_keys = np.full(len(sample_idx), np.inf, np.float32)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch = slice(start, start + _FEATURE_BATCH_SIZE)
            uniform = self._uniforms(features[batch])
            # r, c, beta and t follow the paper's notation. r and c are drawn from Gamma(2, 1).
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(log_weights[batch] / r + beta)
            keys = np.log(c) - r * (t - beta + 1)
            min_idx = keys.argmin(axis=1)
            hashes = mix64(
                features[batch][min_idx]
                + t[sample_idx, min_idx].astype(np.int64).view(np.uint64)
            )
            signature = np.where(
                keys[sample_idx, min_idx] < min_keys, hashes, signature
            )
            min_keys = np.minimum(keys[sample_idx, min_idx], min_keys)
        return signature

    def band_keys(self, vector: SparseVector, bands: int) -> np.ndarray:
        """Return one signed 64-bit key per LSH band, seeded with the band index so keys differ across bands."""
        keys = np.arange(bands, dtype=np.uint64)
        for row in self.sample(vector).reshape(-1, bands):
            keys = mix64(keys + row)
        return keys.view(np.int64)

    def _uniforms(self, features: np.ndarray) -> np.ndarray:
        """Return five uniform values in (0, 1) per sample and feature, determined only by that pair and the seed."""
        bits = self._multipliers * features.astype(np.uint32)
        bits += (features >> 32).astype(np.uint32)
        bits ^= bits >> 16
        bits *= 0x7FEB352D
        bits >>= 9
        uniform = bits.view(np.int32).astype(np.float32)
        uniform += 0.5
        uniform *= 2.0**-23
        return uniform
