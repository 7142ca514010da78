"""Hash words and word n-grams to 64-bit values that are deterministic across machines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from nightkeep.llm.batches import lengths_to_offsets

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase each text and split it on whitespace. A blank text yields one empty word."""
    return pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))


def hash_words(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the list offsets, hashing each distinct word once."""
    encoded = words.flatten().dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[encoded.indices.to_numpy()], lengths_to_offsets(
        words.value_lengths().to_numpy()
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``ngram_size`` words, indexed by start position."""
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= HASH_MULTIPLIER
    return mix_hashes(ngram_hashes)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the high and low bits of each hash. The mapping is bijective, so adds no collisions."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))
