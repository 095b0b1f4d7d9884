"""Shingle sets, MinHash LSH bands and odd sketches for near-duplicate detection.

An odd sketch flips one bit for each MinHash sample (Mitzenmacher, Pagh and Pham, "Efficient
Estimation for High Similarities using Odd Sketches", 2014). Samples that two texts share cancel in
the XOR of their sketches, so every bit measures the symmetric difference, which is small for
near-duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from cabstand.llm import batches
from cabstand.llm.words import extend_hashes, hash_buckets, hash_words, split_words

SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, sketch array<long>"
)

_SKETCH_INDEX_BITS = 10
SKETCH_BITS = 2**_SKETCH_INDEX_BITS
# A pair is pruned only if its estimate is this many standard errors below the threshold.
_MARGIN_STD_ERRORS = 6


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of word shingles of at least ``threshold``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text with no words yields none. Shingles are
    stored as 64-bit hashes. With the default bands, the false negative rate is three in a million
    at similarity 0.8 and seven in a billion at 0.85; a lower threshold needs fewer
    ``band_samples``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    bands: int = 32
    band_samples: int = 5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]."
            )
        if not 0 < self.bands * self.band_samples <= self.samples:
            raise ValueError("The bands must fit into the samples.")

    @property
    def max_sketch_distance(self) -> int:
        """The largest Hamming distance expected between the sketches of near-duplicates."""
        flips = 2 * self.samples * (1 - self.threshold)
        sampling_variance = 2 * flips * self.threshold
        parity_variance = SKETCH_BITS / 4 * math.expm1(4 * flips / SKETCH_BITS) - flips
        flips += _MARGIN_STD_ERRORS * math.sqrt(sampling_variance + parity_variance)
        return math.ceil(SKETCH_BITS / 2 * -math.expm1(-2 * flips / SKETCH_BITS))

    def estimate(self, distance: int) -> float:
        """Estimate Jaccard similarity from the Hamming ``distance`` between two sketches."""
        if 2 * distance >= SKETCH_BITS:
            return 0.0
        flips = -SKETCH_BITS / 2 * math.log1p(-2 * distance / SKETCH_BITS)
        return max(0.0, 1 - flips / (2 * self.samples))

    def is_reached[Count](self, intersection_size: Count, union_size: Count) -> Count:
        """Check the Jaccard threshold using integer arithmetic on ints, arrays or columns."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, offsets = split_words(texts)
        lengths = np.diff(offsets)
        # Zero-pad each text so that a short text still yields one full shingle.
        starts = offsets[:-1] + self.shingle_words * np.arange(len(texts))
        padded = np.zeros(len(words) + self.shingle_words * len(texts), np.uint64)
        padded[batches.ranges(starts, lengths)] = hash_words(words)
        shingles = padded
        for shift in range(1, self.shingle_words):
            shingles = extend_hashes(shingles[:-1], padded[shift:])
        ends = starts + np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        shingles = shingles.view(np.int64)
        return [
            batches.distinct(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return ``shingle_sets`` as an Arrow list array."""
        sets = self.shingle_sets(texts)
        return batches.to_list_array(
            np.concatenate(sets), batches.lengths_to_offsets([len(s) for s in sets])
        )

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.BooleanArray:
        """Return whether each pair is a near-duplicate, using exact Jaccard similarity."""
        results = []
        for left, right in zip(
            self.shingle_sets(left_texts), self.shingle_sets(right_texts), strict=True
        ):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            results.append(
                overlap > 0
                and self.is_reached(overlap, len(left) + len(right) - overlap)
            )
        return pa.array(results, pa.bool_())

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, 128-bit set digest, LSH band keys and odd sketch."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(s) for s in sets], np.int64)
        minhashes = self._minima(np.concatenate(sets), sizes)
        sample_hashes = extend_hashes(
            minhashes, np.arange(self.samples, dtype=np.uint64)
        )

        bands = sample_hashes[:, : self.bands]
        for row in range(1, self.band_samples):
            bands = extend_hashes(
                bands, sample_hashes[:, row * self.bands : (row + 1) * self.bands]
            )

        row_ids = np.arange(len(texts) + 1)
        bit_indices = (
            hash_buckets(sample_hashes, _SKETCH_INDEX_BITS)
            + SKETCH_BITS * row_ids[:-1, None]
        )
        parities = np.zeros(SKETCH_BITS * len(texts), np.uint8)
        np.bitwise_xor.at(parities, bit_indices.ravel(), np.uint8(1))
        return batches.to_struct_array(
            n_shingles=sizes,
            digest=pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
            bands=batches.to_list_array(
                bands.ravel().view(np.int64), row_ids * self.bands
            ),
            sketch=batches.to_list_array(
                np.packbits(parities).view(np.int64), row_ids * (SKETCH_BITS // 64)
            ),
        )

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values under ``samples`` multiplicative permutations."""
        low_bit = np.uint32(1)
        values = hash_buckets(shingles.view(np.uint64), 32).astype(np.uint32) | low_bit
        non_empty = np.flatnonzero(sizes)
        starts = batches.lengths_to_offsets(sizes)[non_empty]
        minhashes = np.zeros((len(sizes), self.samples), np.uint64)
        permuted = np.empty_like(values)
        for sample in range(self.samples):
            multiplier = (
                np.uint32(xxhash.xxh32_intdigest(b"permutation", sample)) | low_bit
            )
            np.multiply(values, multiplier, out=permuted)
            minhashes[non_empty, sample] = np.minimum.reduceat(permuted, starts)
        return minhashes
