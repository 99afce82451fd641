"""Per-task steps of the similarity join: shingling, MinHash signatures, candidate pruning and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from caretally.llm.text import lengths_to_offsets, split_words

HASH_BYTES = 2
"""A signature stores 16 bits of each MinHash value, so different values collide with probability 1/65,536."""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_SLICE = 2_048

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters and operations for Jaccard matching with MinHash locality-sensitive hashing (LSH).

    Two texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. Pairs that match on all `band_hashes` MinHash values in any of the `bands` are candidates. Their values
    are compared `step` at a time, and a pair is pruned once its probability of reaching the threshold falls below
    `tolerance`. With the defaults, the false negative rate is about one in twenty million for a pair exactly at the
    threshold, and under one in ten billion for a pair at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_hashes: int = 4
    step: int = 32
    tolerance: float = 1e-9

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        words = split_words(texts)
        vocab_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                words.distinct.cast(pa.binary()).to_numpy(False),
            ),
            np.uint64,
        )
        for start, stop in pairwise(words.offsets.tolist()):
            word_hashes = vocab_hashes.take(words.codes[start:stop])
            shingles = np.zeros(
                max(len(word_hashes) - self.shingle_words + 1, 1), np.uint64
            )
            for offset in range(min(self.shingle_words, len(word_hashes))):
                shingles = (
                    shingles ^ (shingles >> 29)
                ) * _HASH_MULTIPLIER + word_hashes[offset : offset + len(shingles)]
            shingles.sort()
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature: for each hash function, a short hash of the shingle that minimises it."""
        min_shingles = shingles[:0]
        for start in range(0, len(shingles), _SHINGLES_PER_SLICE):
            candidates = np.concatenate(
                [min_shingles, shingles[start : start + _SHINGLES_PER_SLICE]]
            )
            hash_values = np.multiply.outer(
                self._multipliers.astype(np.uint32), candidates.astype(np.uint32) | 1
            )
            min_shingles = candidates[hash_values.argmin(axis=1)]
        return (min_shingles * self._multipliers >> 48).astype("<u2").tobytes()

    def posteriors(self, num_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each possible number of matches, under a uniform prior.

        This is the tail of a beta distribution, which reduces to a binomial sum for integer parameters.
        """
        trials, t = num_compared + 1, self.threshold
        return list(
            accumulate(
                math.comb(trials, k) * t**k * (1 - t) ** (trials - k)
                for k in range(trials)
            )
        )

    def prune(self, signatures: np.ndarray, pairs: Pairs) -> Pairs:
        """Return the row pairs that may still reach the threshold after all their MinHash values are compared."""
        (left, right), matches = pairs, 0
        for start, stop, min_matches in self._checkpoints:
            signature_slice = signatures[:, start:stop]
            matches = matches + np.count_nonzero(
                signature_slice[left] == signature_slice[right], axis=1
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def verify(self, shingle_sets: Sequence[np.ndarray], pairs: Pairs) -> Pairs:
        """Return the pairs whose Jaccard similarity meets the threshold, using integer arithmetic so ties qualify."""
        left, right = pairs
        if len(left) > 4 * len(shingle_sets):
            intersection_sizes = _dense_intersection_sizes(shingle_sets, pairs)
        else:
            intersection_sizes = np.array(
                [
                    len(
                        np.intersect1d(
                            shingle_sets[a], shingle_sets[b], assume_unique=True
                        )
                    )
                    for a, b in zip(*pairs)
                ],
                int,
            )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        threshold = self._exact_threshold
        is_linked = (
            intersection_sizes * threshold.denominator
            >= (sizes[left] + sizes[right] - intersection_sizes) * threshold.numerator
        )
        return left[is_linked], right[is_linked]

    def links(self, table: pa.Table, pairs: Pairs) -> Pairs:
        """Prune row pairs by `signature`, then verify the remaining pairs on their `text`."""
        shingle_sets = list(self.shingle_sets(table["text"].combine_chunks()))
        return self.verify(
            shingle_sets, self.prune(to_signature_matrix(table["signature"]), pairs)
        )

    def is_within_half_distance(
        self, shingles: np.ndarray, centroid: np.ndarray
    ) -> bool:
        """Return whether the Jaccard distance between two sets is at most half the maximum allowed for a link."""
        intersection_size = len(np.intersect1d(shingles, centroid, assume_unique=True))
        return 2 * intersection_size >= (
            len(shingles) + len(centroid) - intersection_size
        ) * (1 + self._exact_threshold)

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.array(
            [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(self.hashes)],
            np.uint64,
        )

    @cached_property
    def _checkpoints(self) -> list[tuple[int, int, int]]:
        """The (start, stop) signature range of each pruning step, and the cumulative matches needed to pass it."""
        ranges = pairwise([*range(0, self.hashes, self.step), self.hashes])
        return [
            (start, stop, sum(p < self.tolerance for p in self.posteriors(stop)[:-1]))
            for start, stop in ranges
        ]


def to_signature_matrix(signatures: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
        len(signatures), -1
    )


def lowest_connected(num_rows: int, pairs: Pairs) -> np.ndarray:
    """Return the lowest row index in each row's connected component, treating `pairs` as edges."""
    parent, (left, right) = np.arange(num_rows), pairs
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent


def _dense_intersection_sizes(
    shingle_sets: Sequence[np.ndarray], pairs: Pairs
) -> np.ndarray:
    """Compute intersection sizes for a dense tile as products of the binary text-by-shingle incidence matrix.

    Only shingles that occur in at least two texts are included.
    """
    text_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )
    shingles = np.concatenate(shingle_sets)
    counts = np.unique(shingles, return_counts=True)[1]
    text_indices = text_indices[np.argsort(shingles)][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    offsets = lengths_to_offsets(counts)
    intersection_sizes = np.zeros(len(pairs[0]), np.int64)
    for start in range(0, len(counts), _SHINGLES_PER_SLICE):
        slice_counts = counts[start : start + _SHINGLES_PER_SLICE]
        incidence = np.zeros((len(shingle_sets), len(slice_counts)), np.float32)
        incidence[
            text_indices[offsets[start] : offsets[start + len(slice_counts)]],
            np.repeat(np.arange(len(slice_counts)), slice_counts),
        ] = 1
        intersection_sizes += (incidence @ incidence.T)[pairs].astype(np.int64)
    return intersection_sizes
