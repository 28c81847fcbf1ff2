"""HyperMinHash sketches of word-shingle sets (Yu and Weber, "MinHash in LogLog space", 2017).

The top bits of a shingle's hash select a bucket. A 16-bit register encodes each bucket's minimum
remainder like a float: the number of leading zeros, then the ten bits after the first set bit.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from quarterbook.llm.words import LOWER_CASED, Words, hash_ngrams

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY = 0

# Truncate the remainder so that a double can represent it exactly.
_REMAINDER_BITS = 53

# For each bucket, a fixed random permutation of all buckets to probe when it is empty.
_DENSIFICATION_BUCKETS = np.argsort(
    mix64(np.arange(BUCKETS**2, dtype=np.uint64) + GOLDEN_GAMMA).reshape(BUCKETS, -1)
)
_DENSIFICATION_BUCKETS = _DENSIFICATION_BUCKETS.astype(np.uint8)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    A text with fewer than ``size`` words yields one shingle; a text with no words yields none.
    """
    words = Words(texts, LOWER_CASED)
    # Zero-pad each text so that a short text's shingle does not depend on the next text.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], size - 1), 0)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (size - 1)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    shingles = hash_ngrams(padded, size).take(concat_ranges(starts, counts))
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_offsets(shingles, offsets_to_parent_indices(offsets))[
        :-1
    ]
    return shingles.take(distinct_indices), distinct_indices.searchsorted(offsets)


def sketch(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a row of ``BUCKETS`` registers for each sorted shingle set."""
    register_indices = offsets_to_parent_indices(offsets) * BUCKETS + (
        shingles >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = find_run_offsets(register_indices)[:-1]
    remainders = (
        shingles[min_indices]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _REMAINDER_BITS)
    )
    fractions, bit_lengths = np.frexp(np.maximum(remainders, 1).astype(float))
    leading_zeros = _REMAINDER_BITS - bit_lengths
    mantissas = np.ldexp(2 * fractions - 1, MANTISSA_BITS).astype(np.int32)
    registers = np.full((len(offsets) - 1) * BUCKETS, EMPTY, np.uint16)
    registers[register_indices[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(-1, BUCKETS)


def rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate <= ``miss_rate`` at ``similarity``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (BUCKETS // w) <= miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit LSH key per band of ``width`` registers for each sketch.

    Sketches are densified first; otherwise all short texts would collide on their empty bands
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    dense = registers.copy()
    rows, buckets = np.nonzero(
        (registers == EMPTY) & registers.any(axis=1, keepdims=True)
    )
    for probe_buckets in _DENSIFICATION_BUCKETS.T:
        dense[rows, buckets] = fill_values = registers[rows, probe_buckets[buckets]]
        rows = rows[fill_values == EMPTY]
        buckets = buckets[fill_values == EMPTY]
        if not len(rows):
            break
    num_bands = BUCKETS // width
    keys = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (len(dense), 1))
    for row in range(width):
        keys = mix64(keys * GOLDEN_GAMMA + dense[:, row : num_bands * width : width])
    return keys.view(np.int64)


def estimate_jaccard(
    query_sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate one set's Jaccard similarity to others and count each pair's non-empty buckets.

    Short registers can collide by chance. The collisions expected for disjoint sets of these sizes
    are subtracted in proportion to the estimated dissimilarity.
    """
    num_occupied = np.count_nonzero(other_sketches | query_sketch, axis=1)
    matches = np.count_nonzero(other_sketches == query_sketch, axis=1) - (
        BUCKETS - num_occupied
    )
    collisions = expected_collisions(size, other_sizes)
    return (
        np.maximum(matches - collisions, 0) / (num_occupied - collisions),
        num_occupied,
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate the number of register collisions between disjoint sets of the given sizes.

    Two bucket minima collide if they fall into the same quantization step, whose mean relative
    width is 2^-MANTISSA_BITS / (2 ln 2). Integrating over exponential minima gives the ratio.
    """
    both_occupied = (
        BUCKETS * np.expm1(-size / BUCKETS) * np.expm1(-other_sizes / BUCKETS)
    )
    step = 0.5**MANTISSA_BITS / (2 * np.log(2))
    return both_occupied * step * size * other_sizes / (size + other_sizes) ** 2.0
