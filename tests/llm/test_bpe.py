"""Test BPE encoding and decoding against the reference ``tokenizers`` library."""

import hashlib
import json
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nightkeep.llm import bpe, queries, tokenizing
from nightkeep.llm.batches import split_by_offsets
from nightkeep.llm.tokenizing import library_encoder, tokenize
from nightkeep.sources.scratch import create_local_df
from tests.llm.support import (
    BYTE_BPE,
    WORD_BPE,
    collect_multiset,
    make_documents_df,
    token_ids_to_bytes,
    library,
    encode_with_reference,
    make_edge_case_rows,
    read_stored_rows,
)

FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u0085\x1c\u0301",
    "  ",
    "the",
    "'s",
    "É",
    "12",
    "<|endoftext|>",
]
FRAGMENTS += [*",.'<|=_", "LL", "\u0338"]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
TEXTS = st.lists(TEXT, min_size=1)


@cache
def encoders(path):
    tokenizer_json = Path(path).read_text()
    return bpe.Codec(tokenizer_json), library_encoder(tokenizer_json)


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference(path, texts):
    expected = [encode_with_reference(path, text) for text in texts]
    for encoder in encoders(path):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in split_by_offsets(ids, offsets)
        ] == expected
    decoded = encoders(path)[0].decode(ids, offsets).to_pylist()
    assert decoded == [
        library(path).decode(ids, skip_special_tokens=False) for ids in expected
    ]


@given(word=st.lists(st.integers(0, 1), max_size=30))
def test_merge_symbols_matches_naive_lowest_rank_scan(word):
    merges = {
        (0, 0): (0, 2),
        (0, 1): (1, 3),
        (2, 2): (2, 4),
        (1, 3): (3, 5),
        (2, 1): (4, 6),
    }
    expected = list(word)
    while candidates := [
        (merges[p], i) for i, p in enumerate(pairwise(expected)) if p in merges
    ]:
        (_, merged_id), i = min(candidates)
        expected[i : i + 2] = [merged_id]
    assert bpe.merge_symbols(word, merges) == expected


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_encodes_edge_case_rows(spark, path):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    expected = Counter(
        (doc_id, token_ids_to_bytes(encode_with_reference(path, text)))
        for doc_id, text in make_edge_case_rows()
    )
    assert collect_multiset(bpe.encode(documents_df, path)) == expected
    assert collect_multiset(tokenize(documents_df, path)) == expected


def test_byte_level_round_trip_is_lossless(spark):
    encoded_df = bpe.encode(make_documents_df(spark, make_edge_case_rows()), BYTE_BPE)
    assert collect_multiset(bpe.decode(encoded_df, BYTE_BPE)) == Counter(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_decode_ignores_null_and_unknown_ids(spark):
    ids = [9_999_999, *encode_with_reference(WORD_BPE, "a b"), 49_408]
    encoded_df = create_local_df(
        spark, [(1, None), (2, token_ids_to_bytes(ids))], "doc_id long, ids binary"
    )
    assert collect_multiset(bpe.decode(encoded_df, WORD_BPE)) == Counter(
        [(1, ""), (2, "a</w> b</w>")]
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(make_documents_df(spark, []), WORD_BPE).isEmpty()


def test_encodes_full_text_when_tokens_may_span_words():
    config = json.loads(Path(BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "one\ntwo three"
    ids, _ = library_encoder(tokenizer_json).encode(pa.array([text]))
    assert np.array_equal(ids, Tokenizer.from_str(tokenizer_json).encode(text).ids)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    encoder = library_encoder(Path(BYTE_BPE).read_text())
    text = " ".join(map(str, range(500)))
    for _ in range(2):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_with_reference(
            BYTE_BPE, text
        )
        assert len(encoder._known) < 20


def test_rejects_unsupported_options():
    config = json.loads(Path(WORD_BPE).read_text())
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.Codec(json.dumps(config))


def test_job_digests_match_reference(spark, medium_dir):
    expected = Counter()
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        ids = encode_with_reference(WORD_BPE, text)
        decoded = library(WORD_BPE).decode(ids, skip_special_tokens=False)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids_to_bytes(ids), decoded.encode())
        )
        expected[doc_id, len(ids), *digests] += 1
    assert collect_multiset(queries.bpe_round_trip(spark, medium_dir)) == expected
