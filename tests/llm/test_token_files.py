"""Tests for token files: minimum-width bit packing, ordering and random access."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightkeep.llm import queries
from nightkeep.llm.bit_packing import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack_bits,
    unpack_bits,
)
from nightkeep.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    WORD_BPE,
    collect_multiset,
    make_documents_df,
    token_ids_to_bytes,
    encode_with_reference,
    make_edge_case_rows,
    read_stored_rows,
)


def expected_in_file_order(rows):
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*encode_with_reference(WORD_BPE, text), 1]
        yield doc_id, offset, len(ids), token_ids_to_bytes(ids)
        offset += len(ids)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 150)
    packed_int = sum(int(value) << (bits * index) for index, value in enumerate(ids))
    assert pack_bits(ids, bits) == packed_int.to_bytes(192 * bits // 8, "little")
    assert np.array_equal(unpack_bits(pack_bits(ids, bits), bits)[:150], ids)


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [required_bit_width(max_id) for max_id in (0, 1, 2, 32_767, 49_407)] == [
        1,
        1,
        2,
        15,
        16,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


@pytest.mark.parametrize("size", [0, 1, 4090, 4096, 10_000])
def test_shard_reader_supports_random_access(size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 1 << 13, size)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, 13)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    content = stream.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    for start, end in [
        (0, size),
        *np.sort(rng.integers(0, size + 1, (30, 2))).tolist(),
    ]:
        assert np.array_equal(reader.read(start, end - start), ids[start:end])
    with pytest.raises(IndexError):
        reader.read(size, 1)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    output_path = tmp_path / "with space"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        documents = make_documents_df(spark, make_edge_case_rows())
        write_token_files(documents, WORD_BPE, str(output_path), end_id=1, shard_ids=20)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(list(output_path.glob("shards/*.tokens"))) > 3
    (output_path / "shards" / "00000000-000000-lost.tokens").write_bytes(
        b"left by a failed attempt"
    )

    expected = list(expected_in_file_order(make_edge_case_rows()))
    assert collect_multiset(read_token_files(spark, str(output_path))) == Counter(
        expected
    )
    filtered_df = read_token_files(
        spark, str(output_path), F.col("doc_id").isin(7, 100)
    )
    assert collect_multiset(filtered_df) == Counter(
        row for row in expected if row[0] in (7, 100)
    )


def test_empty_table_round_trips(spark, output_dir):
    write_token_files(make_documents_df(spark, []), WORD_BPE, output_dir, end_id=1)
    assert read_token_files(spark, output_dir).isEmpty()


def test_export_report_matches_file_contents(spark, medium_dir, tmp_path):
    expected = list(
        expected_in_file_order(
            read_stored_rows(medium_dir, "documents", "doc_id", "text")
        )
    )
    actual = collect_multiset(
        queries.export_token_files(spark, medium_dir, str(tmp_path))
    )
    assert actual == Counter(
        (*index_fields, zlib.crc32(ids)) for *index_fields, ids in expected
    )
    n_bytes = sum(path.stat().st_size for path in tmp_path.glob("shards/*"))
    assert n_bytes == pytest.approx(2 * sum(row[2] for row in expected), rel=0.01)
