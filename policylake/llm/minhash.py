"""Shingle sets and b-bit MinHash sketches. See Li and König, "b-Bit Minwise Hashing"."""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from policylake.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    unique_per_row,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
)
from policylake.llm.words import NON_WHITESPACE, Words

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, signature binary, bands array<bigint>"
)

# Takes a member index and an array of candidate indices, and returns a boolean mask of matches.
Matcher = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the MinHash sketch derived from them.

    Two texts match if the Jaccard similarity of their shingle sets is at least `threshold`. The LSH
    bands and the minimum estimate for exact verification each have a false negative rate of at most
    `miss_rate` for a pair at the threshold. The rate is much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 256
    bits: int = 2
    miss_rate: float = 5e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        if self.minima % 64 or not 64 <= self.minima <= 1024 or not 1 <= self.bits <= 8:
            raise ValueError(
                "minima must be a multiple of 64 up to 1024, with 1 to 8 bits each"
            )

    @cached_property
    def band_size(self) -> int:
        """The largest band size that satisfies `miss_rate`, which minimizes false positives."""
        valid_sizes = (
            size
            for size in range(1, self.minima + 1)
            if (1 - self.threshold**size) ** (self.minima // size) <= self.miss_rate
        )
        return max(valid_sizes, default=1)

    @cached_property
    def least_estimate(self) -> float:
        """The `miss_rate` quantile of the similarity estimate for a pair at the threshold."""
        n = self.minima
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        cdf = accumulate(
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(sum(prob <= self.miss_rate for prob in cdf))

    def sketch(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[bytes], pa.Array, pa.Array]:
        """Compute SKETCH_SCHEMA columns. Texts with no words get an empty signature and bands."""
        _, _, hashes, offsets = Words(texts, NON_WHITESPACE).windows(self.shingle_words)
        shingles, offsets = unique_per_row(hashes, offsets)
        sizes = np.diff(offsets)
        fingerprints = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets.tolist())
        ]
        minima = self._minima(shingles, offsets[:-1][sizes > 0])
        # Store one bit plane per retained bit. Two minima differ if they differ in any plane.
        low_bits = minima.astype(np.uint8)
        planes = np.packbits(
            np.hstack([low_bits >> bit & 1 for bit in range(self.bits)]), axis=1
        )
        n_bands = self.minima // self.band_size
        bands = (
            minima[:, : n_bands * self.band_size]
            .reshape(-1, n_bands, self.band_size)
            .sum(axis=2)
        )
        sketch_offsets = sizes_to_offsets(sizes > 0)
        return (
            sizes,
            fingerprints,
            to_binary_array(planes.ravel(), sketch_offsets * planes.shape[1]),
            to_list_array(bands.ravel().view(np.int64), sketch_offsets * n_bands),
        )

    def estimates(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from uint64 signature rows, correcting for collisions."""
        planes = (others ^ signature).reshape(len(others), self.bits, -1)
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        return self._corrected(self.minima - mismatches)

    def plausible(self, signatures: list[bytes]) -> Matcher:
        """Return an approximate matcher for pairs whose similarity may reach the threshold."""
        rows = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), -1
        )
        return (
            lambda idx, others: self.estimates(rows[idx], rows[others])
            >= self.least_estimate
        )

    def confirmed(self, texts: list[bytes]) -> Matcher:
        """Return an exact Jaccard matcher that compares full shingle sets rather than hashes."""
        words = Words(pa.array(texts, pa.large_binary()), NON_WHITESPACE)
        starts, lengths, _, offsets = words.windows(self.shingle_words)
        encoded = words.phrases(starts, lengths).dictionary_encode()
        shingles, offsets = unique_per_row(
            encoded.indices.to_numpy().astype(np.intp), offsets
        )
        sizes = np.diff(offsets)
        count_intersections = _make_intersection_counter(shingles, offsets)
        numer, denom = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )

        def matches(idx: int, others: np.ndarray) -> np.ndarray:
            intersections = count_intersections(idx, others)
            return denom * intersections >= numer * (
                sizes[idx] + sizes[others] - intersections
            )

        return matches

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        collision_prob = 2.0**-self.bits
        return (n_matches / self.minima - collision_prob) / (1 - collision_prob)

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under each permutation (multiplication by an odd number)."""
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64))
        values = mix64(shingles).astype(np.uint32) | 1
        minima = np.empty((self.minima, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for minima_row, factor in zip(minima, seeds.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts, out=minima_row
            )
        # Rehash, because a product's low bits depend only on the shingle's low bits.
        return mix64(np.ascontiguousarray(minima.T) + seeds)


def _make_intersection_counter(
    values: np.ndarray, offsets: np.ndarray
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that computes intersection sizes between sets of small integers.

    Values that occur in more than 1/32 of the sets use bitsets. The rest use an inverted index.
    """
    n_sets = len(offsets) - 1
    set_ids = offsets_to_row_indices(offsets)
    counts = np.bincount(values)
    is_common = counts > max(n_sets // 32, 1)
    in_bitset = is_common[values]
    bitsets = np.zeros((n_sets, -(-is_common.sum() // 64) * 64), bool)
    bitsets[set_ids[in_bitset], np.cumsum(is_common)[values[in_bitset]] - 1] = True
    bitsets = np.packbits(bitsets, axis=1).view(np.uint64)
    counts[is_common] = 0
    postings = set_ids[~in_bitset][np.argsort(values[~in_bitset])]
    starts = sizes_to_offsets(counts)

    def count_intersections(idx: int, others: np.ndarray) -> np.ndarray:
        query = values[offsets[idx] : offsets[idx + 1]]
        rare_counts = np.bincount(
            postings[concat_ranges(starts[query], counts[query])], minlength=n_sets
        )
        return rare_counts[others] + np.bitwise_count(
            bitsets[others] & bitsets[idx]
        ).sum(1, np.int64)

    return count_intersections
