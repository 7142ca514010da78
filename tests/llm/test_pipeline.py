"""Check that the packed output reflects every pipeline stage. The test credential is fake."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    BYTE_BPE,
    library,
    read_stored_rows,
    with_conflicting_columns,
)

SECRET = 'token = "0123456789abcdef0123456789abcdef"'


@pytest.fixture
def clean_texts(small_dir):
    quality = dict(read_stored_rows(small_dir, "labels", "doc_id", "quality"))
    texts = dict(read_stored_rows(small_dir, "documents", "doc_id", "text"))
    return [
        (doc_id, text)
        for doc_id, text in texts.items()
        if quality.get(doc_id) and len(text) > 2000
        if sum(text[1000:1030] in other for other in texts.values()) == 1
    ]


def test_pipeline_filters_deduplicates_and_redacts(
    spark, small_dir, tmp_path, clean_texts
):
    (
        (dup_id, dup_text),
        (near_dup_id, near_dup_text),
        (secret_id, secret_text),
        (clean_id, clean_text),
    ) = clean_texts[:4]
    documents = pq.read_table(f"{small_dir}/documents.parquet")
    injected_texts = {
        1000: "$$$ ".join(dup_text.split()),
        1001: dup_text,
        1002: f"{near_dup_text} and then",
        1003: None,
        secret_id: f"{secret_text} {SECRET}",
    }
    rows = [row for row in documents.to_pylist() if row["doc_id"] != secret_id]
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows * 2, documents.schema), tmp_path / "documents.parquet"
    )
    shutil.copy(f"{small_dir}/labels.parquet", tmp_path)

    ids_by_doc = {}
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    texts = {
        doc_id: library(BYTE_BPE).decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert not {1000, dup_id, 1002, 1003} & texts.keys()
    assert [texts[1001], texts[near_dup_id], texts[clean_id]] == [
        dup_text,
        near_dup_text,
        clean_text,
    ]
    assert texts[secret_id] == f'{secret_text} [REDACTED]"'


def test_stages_accept_empty_input_and_preserve_schema(spark, small_dir):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    )
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir)
        assert result.isEmpty() and (name == "packing" or result.dtypes == docs.dtypes)
