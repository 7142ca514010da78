"""Test that sequence packing uses best-fit decreasing, preserves all tokens and leaves no gaps."""

import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from nightkeep.llm import queries
from nightkeep.llm.packing import OpenWindows, assemble_sequences, pack, pack_documents
from nightkeep.sources.scratch import create_local_df
from tests.llm.support import (
    BYTE_BPE,
    collect_multiset,
    make_documents_df,
    token_ids_to_bytes,
    encode_with_reference,
    make_edge_case_rows,
    read_stored_rows,
)


def expected_pieces(rows, window):
    for doc_id, text in rows:
        ids = [*encode_with_reference(BYTE_BPE, text), 1]
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            yield doc_id, start, len(chunk), len(ids), token_ids_to_bytes(chunk)


def check_contiguous_lengths(chunks):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return list(sequence_lengths.values())


def make_tokenized_df(spark, lengths):
    rows = [
        (doc_id, token_ids_to_bytes([doc_id] * length))
        for doc_id, length in enumerate(lengths)
    ]
    return create_local_df(spark, [*rows, (99, None)], "doc_id long, ids binary")


@given(window=st.integers(1, 40), data=st.data())
def test_place_selects_best_fit_window(window, data):
    windows = OpenWindows(window, first_id=0)
    free_space = {}
    for length in data.draw(st.lists(st.integers(1, window))):
        best_fit = min(
            (space for space in free_space.values() if space >= length), default=window
        )
        sequence_id, offset = windows.place(length)
        assert free_space.get(sequence_id, window) == best_fit == window - offset
        free_space[sequence_id] = best_fit - length


def test_packs_longest_chunks_first_and_breaks_ties_by_id(spark):
    chunks_df = pack(make_tokenized_df(spark, [3, 6, 3, 17, 0, 1]), window=10, pools=1)
    assert collect_multiset(
        chunks_df.select("doc_id", "start", "length", "sequence_id", "offset")
    ) == Counter(
        [
            (3, 0, 10, 0, 0),
            (3, 10, 7, 1, 0),
            (1, 0, 6, 2, 0),
            (0, 0, 3, 1, 7),
            (2, 0, 3, 2, 6),
            (5, 0, 1, 2, 9),
        ]
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks_df = pack(make_tokenized_df(spark, [4, 5, 1]), window=7, pools=1)
    assert collect_multiset(
        assemble_sequences(chunks_df, window=7, pad_id=9)
    ) == Counter(
        [
            (0, 6, token_ids_to_bytes([1, 1, 1, 1, 1, 2, 9])),
            (1, 4, token_ids_to_bytes([0, 0, 0, 0])),
        ]
    )


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(spark):
    results = [
        pack_documents(
            make_documents_df(spark, make_edge_case_rows(), n),
            BYTE_BPE,
            window=512,
            end_id=1,
            documents_per_pool=4,
        ).collect()
        for n in (1, 5)
    ]
    assert Counter(results[0]) == Counter(results[1])
    actual = Counter(
        (c.doc_id, c.start, c.length, c.doc_tokens, c.ids) for c in results[0]
    )
    assert actual == Counter(expected_pieces(make_edge_case_rows(), 512))
    assert max(check_contiguous_lengths(results[0])) == 512


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(
        make_documents_df(spark, []), BYTE_BPE, window=8, end_id=1
    ).isEmpty()


def test_job_packs_all_tokens_with_low_padding_overhead(spark, medium_dir):
    chunks = queries.pack_sequences(spark, medium_dir).collect()
    expected = expected_pieces(
        read_stored_rows(medium_dir, "documents", "doc_id", "text"), 2048
    )
    assert Counter(
        (c.doc_id, c.start, c.length, c.doc_tokens, c.ids_crc32) for c in chunks
    ) == (Counter((*metadata, zlib.crc32(ids)) for *metadata, ids in expected))
    lengths = check_contiguous_lengths(chunks)
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)
