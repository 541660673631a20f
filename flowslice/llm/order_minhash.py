"""Order MinHash sketches and the alignment-based text similarity they estimate.

A text is represented as a sequence of k-mers (shingles of k words), ignoring case and punctuation.
The similarity of two texts is the fraction of matching columns in the optimal alignment of those
sequences. It equals their multiset Jaccard similarity when the shared k-mers are in the same order,
and decreases when passages are reordered. See Marçais et al., "Locality-sensitive hashing for the
edit distance" (2019).
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from flowslice.llm.words import HASH_BASE, TokenizedTexts, mix64, rolling_hashes

PARITY_WORDS = 8
HASHES_PER_STEP = 1 << 22
ROWS_PER_STEP = 1024

# Floating-point tolerance, so a similarity exactly at the threshold still passes.
EPSILON = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Order-sensitive MinHash with LSH banding.

    Each sketch holds the ``minima`` smallest k-mers under one hash function, in text order.
    Sketches of texts with similarity ``s`` collide with a probability of about ``s ** minima``.
    With the defaults, 99.9% of pairs at similarity 0.8 match on all sketches of at least one band.
    """

    kmer_words: int = 5
    minima: int = 3
    sketches_per_band: int = 2
    bands: int = 24

    def kmers(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's k-mer hashes. A text of 1 to k - 1 words yields a single k-mer."""
        tokenized = TokenizedTexts(texts)
        word_hashes = tokenized.hashes()
        kmer_hashes = rolling_hashes(word_hashes, self.kmer_words)
        return [
            (
                kmer_hashes[start : end - self.kmer_words + 1]
                if end - start >= self.kmer_words
                else rolling_hashes(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(tokenized.bounds.tolist())
        ]

    def band_keys(self, labelled_kmers: np.ndarray) -> np.ndarray:
        """Return one LSH key per band for `label_occurrences` output, or no keys if it is empty."""
        if not len(labelled_kmers):
            return np.empty(0, np.int64)
        num_sketches = self.bands * self.sketches_per_band
        multipliers = _odd_hash_constants(num_sketches).astype(np.uint32)
        kmers32 = labelled_kmers.astype(np.uint32)
        step = max(HASHES_PER_STEP // len(labelled_kmers), 1)
        positions = np.zeros((num_sketches, self.minima), np.intp)
        for start in range(0, num_sketches, step):
            hashes = np.multiply.outer(multipliers[start : start + step], kmers32)
            for rank in range(min(self.minima, len(labelled_kmers))):
                positions[start : start + step, rank] = min_indices = hashes.argmin(
                    axis=1
                )
                hashes[np.arange(len(hashes)), min_indices] = 0xFFFFFFFF
        positions.sort(axis=1)
        weighted = labelled_kmers[positions.ravel()] * _odd_hash_constants(
            positions.size
        )
        return weighted.reshape(self.bands, -1).sum(axis=1).view(np.int64)


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Make repeated k-mers unique by mixing the occurrence index into each hash."""
    sorted_kmers = np.sort(kmers)
    if not (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        return kmers
    occurrence_index = np.empty(len(kmers), np.uint64)
    sort_order = np.argsort(kmers, kind="stable")
    occurrence_index[sort_order] = np.arange(len(kmers)) - sorted_kmers.searchsorted(
        sorted_kmers
    )
    return kmers + mix64(occurrence_index * HASH_BASE)


def parity_bits(labelled_kmers: np.ndarray) -> np.ndarray:
    """Build a parity bitmap in which each k-mer toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their k-mer sets.
    """
    num_bits = 64 * PARITY_WORDS
    counts = np.bincount(
        (labelled_kmers >> np.uint64(40)).astype(np.intp) % num_bits, minlength=num_bits
    )
    return np.packbits(counts & 1).view(np.int64)


def similarity(left: np.ndarray, right: np.ndarray, threshold: float) -> float:
    """Return the similarity of two k-mer sequences, or 0 if it is below ``threshold``."""
    total_length = len(left) + len(right)
    min_matches = max(
        math.ceil(total_length * threshold / (1 + threshold) - EPSILON), 1
    )
    if min(len(left), len(right)) < min_matches:
        return 0.0
    # Drop k-mers that occur in only one text, since they are gaps in every alignment.
    left, right = _filter_shared_values(left, right), _filter_shared_values(right, left)
    if min(len(left), len(right)) < min_matches:
        return 0.0
    matches = (
        len(left)
        if np.array_equal(left, right)
        else banded_matches(left, right, min_matches)
    )
    return matches / (total_length - matches) if matches >= min_matches else 0.0


def banded_matches(left: np.ndarray, right: np.ndarray, min_matches: int) -> int:
    """Compute the length of the longest common subsequence (LCS) by banded alignment.

    The result is exact if the length is at least ``min_matches``; otherwise it is some value below
    ``min_matches``. An alignment with that many matches has few gaps, so it stays in a band around
    the diagonal. Each matrix row within the band is packed into one integer, with a 0 bit where
    the match count increases, and updated with the bit-parallel step of Crochemore et al. (2001).
    """
    row = low = high = prefix_matches = 0
    for start in range(0, len(left), ROWS_PER_STEP):
        symbols = left[start : start + ROWS_PER_STEP]
        shift = max(start - (len(left) - min_matches), 0) - low
        prefix_matches += shift - (row & _low_bits_mask(shift)).bit_count()
        next_high = min(start + len(symbols) + len(right) - min_matches, len(right))
        row = (row | _low_bits_mask(next_high - high) << high - low) >> shift
        low, high = low + shift, next_high
        match_masks = defaultdict(int)
        band = right[low:high]
        for position in np.flatnonzero(np.isin(band, symbols)).tolist():
            match_masks[int(band[position])] |= 1 << position
        band_mask = _low_bits_mask(high - low)
        for symbol in symbols.tolist():
            matched = row & match_masks[symbol]
            row = (row + matched | row - matched) & band_mask
    return prefix_matches + high - low - row.bit_count()


def _low_bits_mask(count: int) -> int:
    return (1 << count) - 1


def _filter_shared_values(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    sorted_others = np.sort(others)
    return values[
        sorted_others.take(sorted_others.searchsorted(values), mode="clip") == values
    ]


@cache
def _odd_hash_constants(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * HASH_BASE) | np.uint64(1)
