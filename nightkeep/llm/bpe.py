"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

A word's symbols form a doubly linked list. A priority queue orders candidate merges by rank, and
entries invalidated by an earlier merge are skipped when popped, so a word of n symbols takes
O(n log n). Decoding concatenates vocabulary strings. Only normalization and pre-tokenization are
delegated to the ``tokenizers`` library, because the output depends on its Unicode tables.

All three operators are row-wise and need no shuffle. Null text is treated as empty and produces no
token IDs; null and duplicate ``doc_id`` values pass through; other columns are ignored.
"""

import heapq
import json
import re
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nightkeep.llm.batches import Columns, from_binary, map_slices, to_binary
from nightkeep.llm.corpus import select_texts
from nightkeep.llm.tokenizing import TOKEN_ID_DTYPE, WordEncoder, broadcast_tokenizer

_TOMBSTONE = -1
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
)
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids``. No special tokens are added."""
    definition = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {"ids": to_binary(*_get_codec(definition.value).encode(batch["text"]))}

    return map_slices(
        select_texts(documents_df), encode_batch, "doc_id long, ids binary"
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and ``decoded``.

    Null ``ids`` decode to an empty string, and out-of-vocabulary IDs are skipped.
    """
    definition = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "decoded": _get_codec(definition.value).decode(
                *from_binary(batch["ids"], TOKEN_ID_DTYPE)
            )
        }

    ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    return map_slices(ids_df, decode_batch, "doc_id long, decoded string")


def round_trip(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``ids`` and ``decoded``."""
    definition = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(definition.value)
        ids, offsets = codec.encode(batch["text"])
        return {"ids": to_binary(ids, offsets), "decoded": codec.decode(ids, offsets)}

    schema = "doc_id long, ids binary, decoded string"
    return map_slices(select_texts(documents_df), round_trip_batch, schema)


def merge_symbols(
    word: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE ``merges`` (pair -> (rank, merged ID)), lowest rank first and leftmost on ties."""
    # A single sentinel node sits both before the first symbol (as index -1) and after the last.
    symbols = [*word, _TOMBSTONE]
    prev_index = list(range(-1, len(word)))
    next_index = list(range(1, len(word) + 2))
    queue: list[tuple[int, int, int]] = []

    def push_candidate(left: int, right: int) -> None:
        if merge := merges.get((symbols[left], symbols[right])):
            heapq.heappush(queue, (merge[0], left, merge[1]))

    for position in range(len(word) - 1):
        push_candidate(position, position + 1)
    while queue:
        rank, left, merged_id = heapq.heappop(queue)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) != (rank, merged_id):
            continue
        symbols[left], symbols[right] = merged_id, _TOMBSTONE
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        push_candidate(prev_index[left], left)
        push_candidate(left, next_index[left])
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class Codec:
    """BPE encoder and decoder for a tokenizer file, operating on one batch of texts at a time."""

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        _validate_bpe_settings(settings)
        model = settings["model"]
        self._vocabulary = vocabulary = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(settings | empty_model))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        self._words = WordEncoder(settings, lambda words: map(self._encode_text, words))

        self._is_byte_level = settings["decoder"] is not None
        token_to_bytes = _decode_byte_level_token if self._is_byte_level else str.encode
        bytes_by_id = {
            token_id: token_to_bytes(token) for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        # IDs beyond the vocabulary map to a trailing null entry.
        self._tokens = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )
        self._is_token = self._tokens.is_valid().to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and per-text offsets."""
        return self._words.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token IDs into texts. Tokens are space-separated if no decoder is configured."""
        unknown_indices = np.flatnonzero(~self._is_token.take(ids, mode="clip"))
        ids = np.delete(ids, unknown_indices)
        offsets = offsets - np.searchsorted(unknown_indices, offsets)
        tokens = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._tokens.take(ids)
        )
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for index, segment in enumerate(self._at_special.split(text)):
            if index % 2:
                ids.append(self._special[segment])
                continue
            for word in self._split(segment):
                symbols = map(
                    self._vocabulary.get, [*word[:-1], word[-1] + self._word_end]
                )
                ids += merge_symbols(
                    [s for s in symbols if s is not None], self._merges
                )
        return ids

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    return Codec(definition)


def _decode_byte_level_token(token: str) -> bytes:
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


def _validate_bpe_settings(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        o
        for o in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[o] for t in settings["added_tokens"])
    ]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"the tokenizer file uses what is not supported: {', '.join(unsupported)}"
        )
