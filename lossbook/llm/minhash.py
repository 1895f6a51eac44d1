"""Shingle sets, MinHash samples, LSH band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two documents cancel in the XOR of their
sketches, so the result encodes only their differences. At high similarity, a 64-byte sketch is therefore nearly as
accurate as the full kilobyte of samples.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lossbook.llm.arrays import (
    Words,
    batch_bounds,
    lengths_to_bounds,
    deterministic_random,
    mix64,
    concat_ranges,
    segment_sums,
)

NUM_PERMUTATIONS = 256
NUM_BANDS = 32
SKETCH_BITS = 512

# Maximum probability that a pair exactly at the threshold shares no band.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# Number of standard errors an estimate may fall below the threshold before the pair is pruned.
_STANDARD_ERRORS = 5
_SHINGLE_BATCH_SIZE = 1 << 16

_PERMUTATIONS = deterministic_random(NUM_PERMUTATIONS, seed=1).astype(np.uint32) | 1
_SAMPLE_KEYS = deterministic_random(NUM_PERMUTATIONS, seed=2)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, and per-text bounds.

    Lowercasing and whitespace splitting are ASCII-only. Shorter texts yield one shingle, or none if they have no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    size = len(words.codes) + width * len(texts)
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes[words.codes]
    window_hashes = sum(
        padded[offset:][:size] * (key | 1)
        for offset, key in enumerate(deterministic_random(width, seed=3))
    )

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = mix64(window_hashes[concat_ranges(starts, counts)])
    bounds = lengths_to_bounds(counts)
    for start, stop in itertools.pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    return shingles[is_new[:-1]], lengths_to_bounds(segment_sums(is_new[:-1], bounds))


def hash_shingle_sets(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a 128-bit fingerprint of each shingle set."""
    return np.column_stack(
        [segment_sums(shingles, bounds), segment_sums(mix64(shingles), bounds)]
    )


def minhash_samples(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each set's MinHash signature: its minimum under each permutation, hashed with that permutation's key."""
    sizes = np.diff(bounds)
    shingles32 = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(sizes)
    min_hashes = np.zeros((len(sizes), NUM_PERMUTATIONS), np.uint64)
    for start, stop in itertools.pairwise(
        batch_bounds(sizes[non_empty], _SHINGLE_BATCH_SIZE)
    ):
        rows = non_empty[start:stop]
        values, offsets = (
            shingles32[bounds[rows[0]] : bounds[rows[-1] + 1]],
            bounds[rows] - bounds[rows[0]],
        )
        min_hashes[rows] = np.transpose(
            [np.minimum.reduceat(values * factor, offsets) for factor in _PERMUTATIONS]
        )
    return mix64(min_hashes + _SAMPLE_KEYS)


def band_keys(samples: np.ndarray, threshold: float) -> np.ndarray:
    """Return one LSH bucket key per band, using the widest bands within the false negative limit at ``threshold``."""
    widths = [
        width
        for width in range(1, NUM_PERMUTATIONS // NUM_BANDS + 1)
        if (1 - threshold**width) ** NUM_BANDS <= _MAX_FALSE_NEGATIVE_RATE
    ]
    if not widths:
        raise ValueError(
            f"{NUM_BANDS} bands cannot find pairs with a similarity as low as {threshold}"
        )
    return (
        samples.reshape(len(samples), NUM_BANDS, -1)[:, :, : widths[-1]]
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Compress each row of samples into a parity bitmap, packed as 64-bit words."""
    bit_indices = (samples % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    parity = np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    return np.packbits(parity).view("<u8").reshape(len(samples), -1)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from pairs of odd sketches. The logarithm corrects for bit collisions."""
    hamming_distance = np.bitwise_count(left ^ right).sum(axis=-1)
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1e-9)
    )


def estimate_lower_bound(threshold: float) -> float:
    """Return a high-confidence lower bound on the estimated similarity of a pair at the threshold."""
    flips_per_bit = 2 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
    sampling_variance = threshold * (1 - threshold) / NUM_PERMUTATIONS
    sketch_variance = (
        SKETCH_BITS
        * (math.exp(4 * flips_per_bit) - 1 - 4 * flips_per_bit)
        / (4 * NUM_PERMUTATIONS) ** 2
    )
    return threshold - _STANDARD_ERRORS * math.sqrt(sampling_variance + sketch_variance)
