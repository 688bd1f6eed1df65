"""Hashed shingle sets and their parity sketches.

A sketch is an array of 64-bit segments in which each shingle flips one bit. Shingles shared by two sets cancel out,
so both the Hamming distance between their sketches and the number of differing segments are lower bounds on the
size of their symmetric difference.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studylake.llm.batches import TokenizedBatch, hash_strings, hash_integers

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# The pigeonhole principle requires one more segment than can differ. Extra segments let a set skip frequent ones.
_SEGMENTS_PER_DIFFERENCE = 1.25
_EXTRA_SEGMENTS = 6


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes. A shorter text is hashed as one shingle."""
    batch = TokenizedBatch(pc.ascii_lower(texts))
    return [
        _shingle_set(word_hashes, width)
        for word_hashes in batch.by_text(hash_strings(batch.vocabulary)[batch.codes])
    ]


def _shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
    hashes = np.sort(hash_integers(hashes))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


class SizeBands:
    """Builds parity sketches by set size band for a given Jaccard `threshold`.

    Band `b` covers pairs whose smaller set size has bit length `b`. All sketches in a band have the same length.
    """

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self._shared = threshold.numerator
        self._differing = threshold.denominator - threshold.numerator

    def bands_of(self, size: int) -> range:
        """Return the band for this set size and any lower bands that could contain a match."""
        min_match_size = -(-size * self._shared // (self._shared + self._differing))
        return (
            range(min_match_size.bit_length(), size.bit_length() + 1)
            if size
            else range(0)
        )

    def n_segments(self, band: int) -> int:
        """Return the number of segments per sketch in `band`."""
        return (
            math.ceil(self._max_difference(2**band - 1) * _SEGMENTS_PER_DIFFERENCE)
            + _EXTRA_SEGMENTS
        )

    def min_equal_segments(self, size: int, band: int) -> int:
        """Return the minimum number of segments that a set shares with any match in `band`."""
        return self.n_segments(band) - self._max_difference(min(size, 2**band - 1))

    def sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Compute a set's parity sketch, with one 64-bit integer per segment."""
        return _xor_segments(1 << (shingles & 63), self._borders(shingles, band))

    def segment_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Compute one join key per segment. Sets with the same shingles in a segment get the same key.

        Segments have only a few bits set, so many would collide in a large corpus. The key therefore also includes
        the XOR of the full hashes, in which shared shingles cancel out in the same way.
        """
        checksums = _xor_segments(shingles, self._borders(shingles, band))
        segment_ids = np.arange(len(checksums), dtype=np.uint64) << 8 | band
        return (
            hash_integers(self.sketch(shingles, band)) ^ checksums
        ) + segment_ids * _HASH_MULTIPLIER

    def is_within(self, difference: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Check whether pairs with the given symmetric difference size meet the Jaccard threshold."""
        return (
            2 * difference * self._shared
            <= (summed_sizes - difference) * self._differing
        )

    def _max_difference(self, smaller_size: int) -> int:
        return smaller_size * self._differing // self._shared

    def _borders(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return segment boundaries. A hash's high bits select its segment, so segments are contiguous once sorted."""
        n_segments = self.n_segments(band)
        return np.searchsorted(
            (shingles >> 32) * n_segments >> 32,
            np.arange(n_segments + 1, dtype=np.uint64),
        )


def _xor_segments(values: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    prefix_xor = np.zeros(len(values) + 1, np.uint64)
    np.bitwise_xor.accumulate(values, out=prefix_xor[1:])
    return prefix_xor[boundaries[1:]] ^ prefix_xor[boundaries[:-1]]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
