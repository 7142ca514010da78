"""Test exact deduplication against a dict-based reference, across merge tree shapes."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nightkeep.llm import exact_dedup
from nightkeep.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    uses_python_worker,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_dedup(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, doc_ids in groups.items():
        keep_id = choose((key for key in doc_ids if key is not None), default=None)
        for index, doc_id in enumerate(doc_ids):
            is_kept = index == doc_ids.index(keep_id)
            yield doc_id, keep_id, len(doc_ids), is_kept, hashlib.sha256(text).digest()


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in", "partitions"),
    [("smallest", min, 2, 11), ("largest", max, 3, 11), ("largest", max, 8, 1)],
)
def test_duplicate_groups_match_reference(spark, keep, choose, fan_in, partitions):
    rng = random.Random(fan_in)
    texts = ["Hot", "hOT", "É", "é", "Éa", "ÉA", "K", "\u212a", "hot "]
    rows = [(1000 + n, rng.choice([*texts, str(n // 3), str(n)])) for n in range(400)]
    rows += [
        *make_edge_case_rows(),
        (None, "hot"),
        (-(2**63), "edge"),
        (2**63 - 1, "EDGE"),
    ]
    result_df = exact_duplicates(
        make_documents_df(spark, rows, partitions), keep=keep, fan_in=fan_in
    )
    assert collect_multiset(result_df.select(*COLUMNS, "digest")) == Counter(
        reference_dedup(rows, choose)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_hashes = exact_dedup._hashes
    monkeypatch.setattr(
        exact_dedup, "_hashes", lambda text: original_hashes(F.substring(text, 1, 1))
    )
    rows = [
        (1, "ab"),
        (2, "ac"),
        (3, "AB"),
        (3, "AB"),
        (4, "ad"),
        (5, "b"),
        (6, "c"),
        (7, "C"),
    ]
    result_df = exact_duplicates(make_documents_df(spark, rows)).select(*COLUMNS)
    assert collect_multiset(result_df) == Counter(
        row[:-1] for row in reference_dedup(rows, min)
    )


def test_dedup_keeps_one_full_row_per_text_without_python_worker(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(documents_df, keep="largest")
    assert deduped_df.columns == documents_df.columns and not uses_python_worker(
        deduped_df
    )
    expected = set(make_edge_case_rows()) - {(-5, None), (None, None)}
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(expected)
    assert deduped_df.select("row", "doc_key").distinct().collect() == [
        ("row", "doc_key")
    ]


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(make_documents_df(spark, [])).isEmpty()
