"""Shingle sets and their min-max signatures (Ji, Li, Yan, Tian and Zhang, "Min-Max Hash for Jaccard Similarity").

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity,
and the same holds for the maximum. Keeping both gives two unbiased samples per hashing pass. They are drawn
without replacement, so their mean has slightly lower variance than the mean of two minima.
"""

import math

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words
    produces one shingle, and an empty text produces none.
    """
    words = text.encode().lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return word_hashes
    n_shingles = max(len(words) - shingle_words + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_words, len(words))):
        shingles = (shingles ^ shingles >> 29) * _ODD_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


class MinMaxHasher:
    """Compute min-max signatures and band keys for locality-sensitive hashing (LSH).

    The number of bands is chosen so that a pair at `similarity` shares no band with probability at most `miss_rate`.
    Half of the bands hold minima and half maxima, so the values within one band are independent.
    """

    def __init__(
        self,
        similarity: float,
        miss_rate: float = 1e-6,
        rows_per_band: int = 6,
        seed: int = 0,
    ):
        band_miss_prob = 1 - similarity**rows_per_band
        self.bands = (
            2 * math.ceil(math.log(miss_rate, band_miss_prob) / 2)
            if band_miss_prob
            else 2
        )
        self.permutations = self.bands * rows_per_band // 2
        rng = np.random.default_rng(seed)
        self._factors = (
            rng.integers(1 << 32, size=(self.permutations, 1), dtype=np.uint32) | 1
        )
        self._offsets = rng.integers(
            1 << 32, size=(self.permutations, 1), dtype=np.uint32
        )
        self._band_factors = (
            rng.integers(1 << 64, size=(self.bands, rows_per_band), dtype=np.uint64) | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima of a non-empty shingle set, followed by the maxima."""
        elements = (shingles >> 32).astype(np.uint32)
        minima = np.full(self.permutations, np.iinfo(np.uint32).max, np.uint32)
        maxima = np.zeros(self.permutations, np.uint32)
        for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * elements[start : start + _SHINGLE_BATCH_SIZE]
            permuted += self._offsets
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def sketch(
        self, shingles: np.ndarray
    ) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the set's size, a digest identifying the set, and one key per band, or (0, None, None) if empty."""
        if not len(shingles):
            return 0, None, None
        band_keys = (
            self.signature(shingles).reshape(self.bands, -1) * self._band_factors
        ).sum(axis=1)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            band_keys.view(np.int64),
        )
