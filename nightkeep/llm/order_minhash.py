"""Order-sensitive text similarity: MinHash sketches find candidates, and alignment verifies them.

A text is represented as a sequence of shingles (word n-grams). The *similarity* of two texts is
based on the length of their longest common subsequence (LCS)::

    lcs_length / (len(one) + len(other) - lcs_length)

It equals the Jaccard index of the shingles if they are distinct and the shared ones appear in the
same order, and is lower if passages were reordered.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from nightkeep.llm.words import HASH_MULTIPLIER, hash_ngrams, mix_hashes

HASHES_PER_PASS = 1 << 20
PARITY_BITS_PER_SHINGLE = 4
STRIP = 2048
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters and operations for near-duplicate detection.

    Two texts collide on a given sketch with probability about ``similarity ** minima``. With the
    defaults, the false negative rate for a pair at the threshold is about three in a million.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 24
    minima: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.sketches, self.minima) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                f"counts must be positive and the similarity in (0, 1]: {self}"
            )

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return shingle hashes in text order. A text shorter than one shingle is hashed whole."""
        return hash_ngrams(words, min(self.shingle_words, len(words)))

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one sketch per hash function, combining its lowest-hash shingles in text order."""
        labelled = label_occurrences(shingles)
        minima = min(self.minima, len(labelled))
        batch_size = max(1, HASHES_PER_PASS // len(labelled))
        positions = np.empty((self.sketches, minima), np.int64)
        for start in range(0, self.sketches, batch_size):
            hashes = self._multipliers[start : start + batch_size, None] * labelled
            positions[start : start + batch_size] = hashes.argpartition(minima - 1)[
                :, :minima
            ]
        signature = self._multipliers
        for selected in labelled[np.sort(positions)].T:
            signature = (signature + selected) * HASH_MULTIPLIER
        return signature.view(np.int64)

    @property
    def matched_share(self) -> float:
        """The minimum LCS length of two similar texts, as a fraction of their combined length."""
        return self.similarity / (1 + self.similarity)

    def matches_needed(self, length: int, other_length: int | np.ndarray) -> np.ndarray:
        """Return the minimum LCS length for texts of these lengths to meet the threshold."""
        return np.ceil(
            self.matched_share * (length + other_length) - ROUNDING_TOLERANCE
        ).astype(np.int64)

    def shortest_partner(self, length: int) -> int:
        """Return the minimum shingle count of a text similar to one with ``length`` shingles."""
        return math.ceil(self.similarity * length - ROUNDING_TOLERANCE)

    def are_similar(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        return has_common_subsequence(
            one, other, int(self.matches_needed(len(one), len(other)))
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix_hashes(
            np.arange(1, self.sketches + 1, dtype=np.uint64) * HASH_MULTIPLIER
        ) | np.uint64(1)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so repeated shingles get distinct hashes."""
    order = np.argsort(shingles, kind="stable")
    sorted_hashes = shingles[order]
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[order] = np.arange(len(shingles)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    return mix_hashes(shingles + occurrence * HASH_MULTIPLIER)


def parity_words(length: int) -> int:
    """Return the parity bitmap size for ``length`` shingles, in 64-bit words (a power of two)."""
    return 1 << (PARITY_BITS_PER_SHINGLE * length // 64).bit_length()


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of unmatched shingles.
    The bound still holds after XOR-folding a bitmap in half to match the size of a smaller one.
    """
    n_bits = 64 * parity_words(len(shingles))
    counts = np.bincount(
        (shingles % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(counts & 1).tobytes()


def has_common_subsequence(one: np.ndarray, other: np.ndarray, min_length: int) -> bool:
    """Return whether the sequences have a common subsequence of at least ``min_length`` items."""
    # Drop items found on only one side (never match), then the common prefix and suffix (always do).
    one, other = one[_isin_sorted(one, other)], other[_isin_sorted(other, one)]
    for _ in range(2):
        overlap = min(len(one), len(other))
        n_common = int(np.append(one[:overlap] != other[:overlap], True).argmax())
        one = one[n_common:][::-1]
        other = other[n_common:][::-1]
        min_length = min_length - n_common
    if min_length <= 0 or min(len(one), len(other)) < min_length:
        return min_length <= 0
    # A narrow band suffices for near-identical texts. The widest covers every qualifying alignment.
    one, other = one.tolist(), other.tolist()
    band_width = STRIP
    while True:
        target = max(min_length, min(len(one), len(other)) - band_width)
        if (
            _banded_lcs_length(one, other, len(one) - target, len(other) - target)
            >= min_length
        ):
            return True
        if target == min_length:
            return False
        band_width *= 4


def _isin_sorted(items: np.ndarray, reference: np.ndarray) -> np.ndarray:
    reference = np.sort(reference)
    return reference.take(np.searchsorted(reference, items), mode="clip") == items


def _banded_lcs_length(
    one: list[int], other: list[int], max_lag: int, max_lead: int
) -> int:
    """Return the LCS length within a band limiting how far ``other`` lags or leads ``one``.

    The LCS table is computed bit-parallel, in strips of ``one``. Each row of a strip is an integer
    whose zero bits mark where the LCS length increases; carries propagate to the next strip.
    """
    carries, lcs_length = bytearray(len(other)), 0
    for start in range(0, len(one), STRIP):
        strip = one[start : start + STRIP]
        match_masks: dict[int, int] = {}
        for position, item in enumerate(strip):
            match_masks[item] = match_masks.get(item, 0) | 1 << position
        row_bits = full_mask = (1 << len(strip)) - 1
        for row in range(
            max(0, start - max_lag), min(len(other), start + len(strip) + max_lead)
        ):
            matches = row_bits & match_masks.get(other[row], 0)
            total = row_bits + matches + carries[row]
            carries[row] = total >> len(strip)
            row_bits = (total | (row_bits - matches)) & full_mask
        lcs_length += len(strip) - row_bits.bit_count()
    return lcs_length
