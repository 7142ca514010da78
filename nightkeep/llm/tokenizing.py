"""Tokenize full texts, producing the same token ids as the ``tokenizers`` library.

Ids are stored in a binary column as little-endian unsigned 32-bit integers. Words repeat across a
corpus, so texts are split at boundaries no token can span, and each worker caches encoded words.
"""

import json
import os
import string
import struct
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from nightkeep.llm.batches import Columns, from_binary, map_slices, to_binary
from nightkeep.llm.corpus import select_texts

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 72 << 20
CACHE_ENTRY_BYTES = 120
CACHE_RETAIN_FRACTION = 0.8
WORDS_PER_CALL = 256

# A split pattern used by word-level tokenizers; its matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_BYTES = list(b" \t\n\r")
# In UTF-8, every whitespace character begins with one of these bytes.
_FIRST_BYTES_OF_SPACE = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PUNCTUATION_BYTES = frozenset(string.punctuation.encode())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's content, whose size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def tokenize(
    documents: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text.

    A null text is treated as empty. ``end_id`` is appended if given.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def encode_texts(batch: pa.RecordBatch) -> Columns:
        return {
            "ids": to_binary(
                *library_encoder(definition.value).encode(batch["text"], end_id)
            )
        }

    return map_slices(select_texts(documents), encode_texts, "doc_id long, ids binary")


class WordEncoder:
    """Encodes texts word by word with ``encode_words``, using a size-bounded cache.

    If the tokenizer's tokens might span words, each text is treated as a single word.
    """

    def __init__(
        self, config: dict, encode_words: Callable[[list[str]], Iterable[Sequence[int]]]
    ) -> None:
        self._encode_words = encode_words
        self._cuts_texts = _respects_word_boundaries(config)
        # Never split inside a special token, or in the whitespace before it, which the tokenizer
        # treats as the end of a text.
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._marks = list(_PUNCTUATION_BYTES.difference(*special_tokens))
        self._begin_no_word = [
            *_FIRST_BYTES_OF_SPACE,
            *(token[0] for token in special_tokens),
        ]
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = from_binary(texts, np.uint8)
        split_points = (
            self._word_bounds(data, text_offsets) if self._cuts_texts else text_offsets
        )
        words = to_binary(data, split_points).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, word_offsets = from_binary(
            self._ids_of(distinct).take(words.indices), TOKEN_ID_DTYPE
        )
        offsets = word_offsets[np.searchsorted(split_points, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split texts into words.

        These are text boundaries, the last space before each word, and punctuation after a letter.
        """
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        word_ends = np.flatnonzero(is_letter[:-1] > is_letter[1:]) + 1
        spaces = np.flatnonzero(data[:-1] <= ord(" "))
        precedes_word = np.isin(data[spaces], _SPACE_BYTES, kind="table")
        precedes_word &= np.isin(
            data[spaces + 1], self._begin_no_word, invert=True, kind="table"
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_ends] = np.isin(data[word_ends], self._marks, kind="table")
        is_boundary[spaces] = precedes_word
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            for i, ids in zip(
                indices, self._encode_words([words[j].decode() for j in indices])
            ):
                encoded[i] = self._known[words[i]] = struct.pack(f"<{len(ids)}I", *ids)
                self._known_bytes += CACHE_ENTRY_BYTES + len(words[i]) + len(encoded[i])
        if self._known_bytes > CACHE_BYTES:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while self._known_bytes > CACHE_BYTES * CACHE_RETAIN_FRACTION:
                self._known_bytes -= CACHE_ENTRY_BYTES + sum(
                    map(len, self._known.popitem())
                )
        return pa.array(encoded, pa.large_binary())


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> WordEncoder:
    """Return this worker's cached encoder for a tokenizer JSON, with truncation and padding off."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            word.ids
            for word in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    return WordEncoder(json.loads(definition), encode_words)


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids when encoding word by word."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    if not pre_tokenizer:
        return False
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            splits_words = True
        case {
            "type": "Split",
            "behavior": "Removed",
            "invert": True,
            "pattern": pattern,
        }:
            splits_words = pattern == {"Regex": _WORD_PATTERN}
        case _:
            splits_words = False
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    safe_steps = [
        {"type": "NFC"},
        {"type": "NFD"},
        {"type": "Lowercase"},
        collapse_whitespace,
    ]
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    needs_context = any(
        any(
            [
                token["lstrip"],
                token["rstrip"],
                token["single_word"],
                token["normalized"],
            ]
        )
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    return (
        splits_words and not needs_context and all(step in safe_steps for step in steps)
    )
