"""Word shingling, 8-bit MinHash signatures and Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from threatsift.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_segments,
    mix64,
    sizes_to_offsets,
)
from threatsift.llm.words import split_words

# Probability that two distinct minima collide after truncation to one byte.
_COLLISION_PROBABILITY = 1 / 256
_POSTERIOR_GRID = 2000
_BITSET_WORDS_PER_BATCH = 1 << 20


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all `size`-word shingles and the shingle count per text.

    Duplicates are retained. A text shorter than `size` has one shingle, or none if it has no words.
    """
    words = split_words(texts)
    counts = np.clip(words.counts - size + 1, np.minimum(words.counts, 1), None)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words.starts) + size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.starts)) + size * words.owners()] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset - size]
    text_ids, offset = expand_segments(counts)
    return (
        mix64(rolling_hashes[words.bounds[text_ids] + size * text_ids + offset]),
        counts,
    )


def signatures(
    hashes: np.ndarray, counts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute each text's MinHash signature, keeping one byte of the minimum per permutation."""
    odd_hashes = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    multipliers = mix64(np.arange(n_permutations)).astype(np.uint32) | np.uint32(1)
    nonempty = np.flatnonzero(counts)
    starts = sizes_to_offsets(counts)[nonempty]
    permuted = np.empty_like(odd_hashes)
    minima = [
        np.minimum.reduceat(np.multiply(odd_hashes, m, out=permuted), starts)
        for m in multipliers
    ]
    values = np.zeros((len(counts), n_permutations), np.uint8)
    values[nonempty] = (np.stack(minima, axis=1) >> np.uint32(1)).astype(np.uint8)
    return values


def compute_min_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches out of `n_compared` for `P(Jaccard >= threshold) >= tolerance`.

    Uses a uniform prior, which errs towards keeping pairs because most real candidates are
    dissimilar. A pair that matches on every value is always kept.
    """
    jaccard = (np.arange(_POSTERIOR_GRID) + 0.5) / _POSTERIOR_GRID
    match_prob = jaccard + (1 - jaccard) * _COLLISION_PROBABILITY
    matches = np.arange(n_compared)[:, None]
    log_likelihood = matches * np.log(match_prob) + (n_compared - matches) * np.log1p(
        -match_prob
    )
    posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    tail_prob = posterior[:, jaccard >= threshold].sum(axis=1) / posterior.sum(axis=1)
    return int((tail_prob < tolerance).sum())


def exact_jaccard(
    hashes: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of texts using shingle bitsets."""
    unique_hashes, bit_indices = np.unique(hashes, return_inverse=True)
    width = len(unique_hashes) // 64 + 1
    bitsets = np.zeros(len(counts) * width, np.uint64)
    word_indices = np.repeat(np.arange(len(counts)) * width, counts) + bit_indices // 64
    np.bitwise_or.at(
        bitsets, word_indices, np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    )
    bitsets = bitsets.reshape(-1, width)
    set_sizes = np.bitwise_count(bitsets).sum(axis=1)
    intersection_sizes = np.empty(len(left))
    batch_size = max(1, _BITSET_WORDS_PER_BATCH // width)
    for start in range(0, len(left), batch_size):
        pairs = slice(start, start + batch_size)
        intersection_sizes[pairs] = np.bitwise_count(
            bitsets[left[pairs]] & bitsets[right[pairs]]
        ).sum(axis=1)
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
