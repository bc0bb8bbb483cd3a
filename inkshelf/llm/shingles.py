"""Executor-side shingle operations: hashing, signatures and Jaccard comparison within a block."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import count
from math import comb

import numpy as np
import xxhash

_SHINGLES_PER_BATCH = 2048


class MinMaxHasher:
    """Banded min-max hashing (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

    Each permutation yields two signature values: the set's minimum and maximum. Each matches between
    two sets with probability equal to their Jaccard similarity, and the two are negatively
    correlated. This gives an unbiased estimate with lower variance than MinHash, using half the hash
    evaluations. Minima fill the first half of the bands and maxima the second, so the values within
    a band are independent.
    """

    def __init__(self, shingle_words: int, bands: int, band_rows: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._places = rng.integers(0, 2**64, shingle_words, np.uint64) | 1
        # Multiplying by an odd number permutes the 32-bit values.
        self.permutations = (
            rng.integers(0, 2**32, bands * band_rows // 2, np.uint32) | 1
        )
        self._mixers = rng.integers(0, 2**64, (bands, band_rows), np.uint64) | 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of all distinct shingles in a UTF-8 text."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        num_shingles = max(1, len(words) - len(self._places) + 1)
        position_factors = enumerate(self._places[: len(words)])
        shingles = np.sort(
            sum(
                word_hashes[pos : pos + num_shingles] * factor
                for pos, factor in position_factors
            )
        )
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima of a non-empty shingle set, followed by the maxima."""
        values = (shingles >> 32).astype(np.uint32)
        minima = maxima = values[0] * self.permutations
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = (
                self.permutations[:, None] * values[start : start + _SHINGLES_PER_BATCH]
            )
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of the signature."""
        bands = self.signature(shingles).reshape(self._mixers.shape)
        return (bands * self._mixers).sum(axis=1).view(np.int64)


def compute_min_bands(
    similarity: float, band_rows: int, extra_matches: int, max_miss_probability: float
) -> int:
    """Return the smallest even band count that meets the false negative target.

    A pair with the given ``similarity`` is missed if it matches in ``extra_matches`` bands or fewer.
    """
    p_match = similarity**band_rows
    for bands in count(2 * (extra_matches // 2 + 1), 2):
        miss_probabilities = (
            comb(bands, hits) * p_match**hits * (1 - p_match) ** (bands - hits)
            for hits in range(extra_matches + 1)
        )
        if sum(miss_probabilities) <= max_miss_probability:
            return bands


def find_spanning_edges(
    nodes: np.ndarray, shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges over ``nodes``, linking those whose sets meet the Jaccard ``threshold``.

    A node may have several sets. Each set is compared only with unvisited sets, so a block of
    near-duplicates takes a single pass, and there are always fewer edges than nodes.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, shingle_counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts[shingle_ids] > 1
    shingle_ids, set_ids = (
        shingle_ids[is_shared],
        np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared],
    )
    offsets = np.searchsorted(set_ids, np.arange(len(shingle_sets) + 1))

    def meets_threshold(intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return threshold.denominator * intersection >= threshold.numerator * union

    def is_similar_to(pivot: int) -> np.ndarray:
        in_pivot = np.zeros(len(shingle_counts), bool)
        in_pivot[shingle_ids[offsets[pivot] : offsets[pivot + 1]]] = True
        intersection = np.bincount(
            set_ids[in_pivot[shingle_ids]], minlength=len(shingle_sets)
        )
        return meets_threshold(intersection, sizes + sizes[pivot] - intersection)

    unvisited = meets_threshold(np.diff(offsets), sizes)
    while unvisited.any():
        root = nodes[unvisited].min()
        frontier, pivots = [root], []
        while True:
            newly_visited = unvisited & np.isin(nodes, frontier)
            unvisited &= ~newly_visited
            pivots.extend(np.flatnonzero(newly_visited))
            if not pivots or not unvisited.any():
                break
            frontier = np.unique(nodes[unvisited & is_similar_to(pivots.pop())])
            yield from ((root, node) for node in frontier)
