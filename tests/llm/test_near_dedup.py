"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightkeep.llm import near_dedup, order_minhash, queries
from nightkeep.llm.near_dedup import drop_near_duplicates, near_duplicates
from nightkeep.llm.order_minhash import (
    OrderMinHash,
    has_common_subsequence,
    label_occurrences,
)
from nightkeep.llm.words import hash_words, split_lowercase_words
from nightkeep.sources.scratch import create_local_df
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_random_words,
    read_stored_rows,
)

SEQUENCES = st.lists(st.integers(0, 5), min_size=1, max_size=40)


def lcs_length(left, right):
    row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row[-1]


def brute_force_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingles[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        ]
    counts = {
        doc_id: Counter(doc_shingles) for doc_id, doc_shingles in shingles.items()
    }
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        min_overlap = 4 * (len(shingles[left]) + len(shingles[right])) / 9
        if (
            cluster_ids[left] == cluster_ids[right]
            or (counts[left] & counts[right]).total() < min_overlap
        ):
            continue
        if lcs_length(shingles[left], shingles[right]) >= min_overlap:
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                key: low if old_id == high else old_id
                for key, old_id in cluster_ids.items()
            }
    return cluster_ids


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = make_random_words(
            rng, rng.randrange(2)
        )
    return words


@settings(max_examples=300, deadline=None)
@given(one=SEQUENCES, other=SEQUENCES, strip=st.integers(1, 9))
def test_banded_alignment_finds_longest_common_subsequence(one, other, strip):
    expected_length = lcs_length(one, other)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "STRIP", strip)
        assert has_common_subsequence(np.array(one), np.array(other), expected_length)
        assert not has_common_subsequence(
            np.array(one), np.array(other), expected_length + 1
        )
    blocks = SequenceMatcher(None, one, other).get_matching_blocks()
    assert expected_length >= sum(block.size for block in blocks)


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=400)
    shingles = np.random.default_rng(0).integers(0, 2**63, 900).astype(np.uint64)

    def match_rate(other):
        return np.mean(minhash.sketch(shingles) == minhash.sketch(other))

    assert match_rate(np.append(shingles[:800], shingles[800:] + 1)) == pytest.approx(
        0.8**4, abs=0.07
    )
    assert match_rate(np.roll(shingles, 450)) == pytest.approx(2 / 16, abs=0.05)
    assert match_rate(np.tile(shingles, 2)) == pytest.approx(1 / 16, abs=0.05)
    assert len(set(label_occurrences(np.zeros(50, np.uint64)))) == 50


@pytest.mark.parametrize("tile_size", [4, 1024])
def test_matches_brute_force_on_variants_edit_chains_and_shared_passages(
    spark, tile_size
):
    rng = random.Random(tile_size)
    base, passage, revision = (
        make_random_words(rng, 150),
        make_random_words(rng, 80),
        make_random_words(rng, 120),
    )
    texts = [apply_random_edits(rng, base, rng.randrange(1, 9)) for _ in range(70)]
    texts += [passage + make_random_words(rng, rng.randrange(5, 60)) for _ in range(60)]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(30)]
    texts += [
        base[75:] + base[:75],
        base[:20],
        *(make_random_words(rng, 50) for _ in range(20)),
    ]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    result_df = near_duplicates(make_documents_df(spark, rows), tile_size=tile_size)
    expected = brute_force_clusters(rows)
    sizes = Counter(expected.values())
    assert collect_multiset(result_df.drop("doc_key")) == Counter(
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    )


def test_alignment_count_is_linear_for_skewed_groups(spark, monkeypatch):
    rng = random.Random(0)
    aligned_counts = []
    tiled_counts = []
    original_similar = near_dedup._similar
    original_tiles = near_dedup._tiles

    def record_row_counts(func, counts):
        return lambda df, *args: counts.append(df.count()) or func(df, *args)

    monkeypatch.setattr(
        near_dedup, "_similar", record_row_counts(original_similar, aligned_counts)
    )
    monkeypatch.setattr(
        near_dedup, "_tiles", record_row_counts(original_tiles, tiled_counts)
    )
    base = make_random_words(rng, 200)
    passage = make_random_words(rng, 70)
    texts = [apply_random_edits(rng, base, 2) for _ in range(1200)]
    for _ in range(600):
        passage_doc = passage + make_random_words(rng, 30)
        edit_positions = rng.sample(range(10, 190, 6), 6)
        dissimilar_doc = [
            make_random_words(rng, 1)[0] if i in edit_positions else word
            for i, word in enumerate(base)
        ]
        texts += [passage_doc, [*passage_doc, "again"], dissimilar_doc]
    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    sizes_df = (
        near_duplicates(documents_df, tile_size=32).filter("kept").select("class_size")
    )
    assert collect_multiset(sizes_df) == {(1200,): 1, (2,): 600, (1,): 600}
    assert sum(aligned_counts) < 4 * len(texts) and sum(tiled_counts) < len(texts)


def test_finds_single_duplicate_pair_in_oversized_bucket(spark):
    minhash = OrderMinHash(sketches=1, minima=1)
    rng = random.Random(0)
    passage = make_random_words(rng, 70)
    buckets = defaultdict(list)
    for _ in range(60):
        text = " ".join(passage + make_random_words(rng, 30))
        word_hashes, _ = hash_words(split_lowercase_words(pa.array([f"{text} again"])))
        buckets[minhash.sketch(minhash.shingles(word_hashes))[0]].append(text)
    largest_bucket = max(buckets.values(), key=len)
    # On ties, the last row becomes the bucket's centre, so neither duplicate is chosen.
    rows = list(enumerate([f"{largest_bucket[0]} again", *largest_bucket]))
    documents_df = create_local_df(spark, rows, "doc_id long, text string")
    result_df = near_duplicates(documents_df, minhash, tile_size=4).filter(
        "class_size > 1"
    )
    assert len(largest_bucket) > 4 and collect_multiset(
        result_df.select("doc_id", "class_id")
    ) == {(0, 0): 1, (1, 0): 1}


def test_similarity_threshold_is_inclusive(spark):
    words = make_random_words(random.Random(1), 104)
    other_words = make_random_words(random.Random(2), 104)
    texts = [words, words[:84], other_words, other_words[:83]]
    result_df = near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert dict(result_df.select("doc_id", "class_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_dedup_keeps_one_full_row_per_cluster_for_edge_cases(spark):
    long_text = make_edge_case_rows()[9][1]
    rows = [
        *make_edge_case_rows(),
        (200, " SAME\n"),
        (201, f"Now {long_text.replace('many', 'few', 9)} more"),
    ]
    documents_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = set(make_edge_case_rows()) - {(-2, ""), (1, " "), (None, None)}
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    result_df = queries.find_near_duplicates(spark, small_dir).select(
        "doc_id", "class_id"
    )
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert dict(result_df.collect()) == brute_force_clusters(rows)
