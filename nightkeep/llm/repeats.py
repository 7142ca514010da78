"""Find substrings repeated across a host's pages, concatenated into a single token stream.

A token is a word or a block-start marker. A *phrase* is a fixed-length token n-gram within one
page. Any longer repeated substring consists of overlapping repeated phrases, so suffixes only need
to be sorted up to the phrase length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightkeep.llm.batches import lengths_to_offsets
from nightkeep.llm.words import HASH_MULTIPLIER, hash_ngrams, hash_words

BLOCK_START = HASH_MULTIPLIER
HASH_BITS = 64


def hash_prefix(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the ``n_bits`` most significant bits of each hash."""
    return hashes >> np.uint64(HASH_BITS - n_bits)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens, then by position, using prefix doubling.

    Returns the start positions in sorted order and a rank for each position. Two suffixes have the
    same rank if and only if their first ``depth`` tokens are equal.
    """
    size = len(tokens)
    rank = np.unique(tokens, return_inverse=True)[1]
    sorted_depth = 1
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        rank_pairs = rank * (size + 1)
        rank_pairs[:-step] += rank[step:] + 1
        rank = np.unique(rank_pairs, return_inverse=True)[1]
        sorted_depth = sorted_depth + step
    return np.sort(rank * size + np.arange(size)) % max(size, 1), rank


class TokenStream:
    """The concatenated tokens of a set of pages, each given as a list of text blocks."""

    def __init__(self, pages: pa.ListArray, phrase_tokens: int) -> None:
        word_hashes, word_offsets = hash_words(pc.split_pattern(pages.flatten(), " "))
        self._phrase_tokens = phrase_tokens
        self._tokens = np.insert(word_hashes, word_offsets[:-1], BLOCK_START)
        self._block_bounds = word_offsets + np.arange(len(word_offsets))
        page_offsets = self._block_bounds[
            lengths_to_offsets(pages.value_lengths().to_numpy())
        ]
        self._page_at = np.repeat(
            np.arange(len(pages), dtype=np.int32), np.diff(page_offsets)
        )
        self._phrase_at = hash_ngrams(self._tokens, phrase_tokens)
        remaining_tokens = page_offsets[1:][self._page_at] - np.arange(
            len(self._tokens)
        )
        self._starts_phrase = remaining_tokens >= phrase_tokens

    def phrase_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all distinct phrases and the number of pages containing each."""
        order, rank = suffix_array(self._tokens, self._phrase_tokens)
        order = order[self._starts_phrase[order]]
        # Suffixes with the same prefix are adjacent, and ordered by page within each such group.
        is_new_phrase = np.diff(rank[order], prepend=-1) != 0
        is_new_page = is_new_phrase | (np.diff(self._page_at[order], prepend=-1) != 0)
        page_counts = np.bincount(np.cumsum(is_new_phrase)[is_new_page] - 1)
        return self._phrase_at[order[is_new_phrase]], page_counts

    def repeated_phrases(self, min_pages: float) -> np.ndarray:
        """Return the hashes of phrases that occur on at least ``min_pages`` distinct pages."""
        phrases, page_counts = self.phrase_counts()
        return phrases[page_counts >= min_pages]

    def phrases_under(self, prefixes: np.ndarray, n_bits: int) -> np.ndarray:
        """Return the distinct phrase hashes whose leading ``n_bits`` bits are in ``prefixes``."""
        phrases = self._phrase_at[self._starts_phrase[: len(self._phrase_at)]]
        matches_prefix = pc.is_in(
            hash_prefix(phrases, n_bits), pa.array(prefixes, pa.uint64())
        )
        return np.unique(phrases[matches_prefix.to_numpy(zero_copy_only=False)])

    def pages_with(self, phrases: np.ndarray) -> np.ndarray:
        """Count the pages containing each phrase. ``phrases`` must be distinct."""
        positions, indices = self._find(phrases)
        unique_pairs = np.unique(
            self._page_at[positions].astype(np.int64) * len(phrases) + indices
        )
        return np.bincount(unique_pairs % max(len(phrases), 1), minlength=len(phrases))

    def coverage(
        self, phrases: np.ndarray, weights: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each block, yield the maximum weight of any phrase covering each word (0 if none)."""
        positions, indices = self._find(phrases)
        max_weights = np.zeros(len(self._tokens), weights.dtype)
        for offset in range(self._phrase_tokens):
            max_weights[positions + offset] = np.maximum(
                max_weights[positions + offset], weights[indices]
            )
        bounds = self._block_bounds.tolist()
        return (max_weights[start + 1 : end] for start, end in zip(bounds, bounds[1:]))

    def _find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and its index in ``phrases``."""
        indices = pc.index_in(self._phrase_at, pa.array(phrases, pa.uint64()))
        indices = indices.fill_null(-1).to_numpy()
        positions = np.flatnonzero((indices >= 0) & self._starts_phrase[: len(indices)])
        return positions, indices[positions]
