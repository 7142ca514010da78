"""Test approximate nearest neighbour search against brute force."""

import numpy as np
import pytest

from nightkeep.llm import queries
from nightkeep.llm.neighbours import BinaryQuantizer, nearest_neighbours
from nightkeep.sources.scratch import create_local_df
from tests.llm.support import read_stored_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_recall(results, rows, query_ids):
    ids, vectors = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = dict(zip(ids, unit_vectors @ unit_vectors[ids == query_id][0]))
        true_neighbours = sorted(
            set(ids) - {query_id}, key=similarities.get, reverse=True
        )[:5]
        query_results = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, neighbours, scores = zip(*query_results)
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [similarities[vec_id] for vec_id in neighbours], abs=1e-12
        )
        hits += len(set(neighbours) & set(true_neighbours))
    return hits / (5 * len(query_ids))


def test_estimates_are_unbiased_and_mostly_within_error_bounds():
    quantizer = BinaryQuantizer(seed=0)
    vectors = np.random.default_rng(1).normal(size=(600, 48))
    estimators, error_bounds = quantizer.estimators(*quantizer.encode(vectors))
    rotated = quantizer.rotate(vectors)
    exact = rotated @ rotated.T
    estimated = rotated @ estimators.T
    assert np.polyfit(exact.ravel(), estimated.ravel(), 1) == pytest.approx(
        [1, 0], abs=0.02
    )
    assert (
        np.mean(exact <= estimated + error_bounds) > 0.99 and error_bounds.max() < 0.15
    )


@pytest.mark.parametrize("dimensions", [20, 300])
def test_recall_across_blocks_with_dense_cluster(spark, dimensions):
    vectors = np.random.default_rng(1).normal(size=(1500, dimensions))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id < 500")
    results = nearest_neighbours(
        queries_df, vectors_df, 5, block_values=400 * 256
    ).collect()
    assert compute_recall(results, rows, range(0, 500, 5)) >= 0.98


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    rows = [(0, [1.0, 0.0]), (5, [2.0, 0.0]), (3, [1e300, 0.0]), (4, [0.0, 1e-300])]
    rows += [(0, [1.0, 0.0]), (5, [2.0, 0.0]), (6, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    vectors_df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 6"), vectors_df, 5
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 1.0),
        (0, 2, 5, 1.0),
        (0, 3, 4, 0.0),
    ]


def test_breaks_ties_by_id(spark):
    vectors_df = make_vectors_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(300)]
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, 3, block_values=100 * 256
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3]


def test_empty_input_returns_no_neighbours(spark):
    assert nearest_neighbours(
        make_vectors_df(spark, []), make_vectors_df(spark, []), 5
    ).isEmpty()


def test_job_meets_recall_target_on_sample_data(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "embeddings", "vec_id", "embedding")
    results = queries.find_neighbours(spark, medium_dir).collect()
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    assert (
        len(results) == 5 * len(query_ids)
        and compute_recall(results, rows, query_ids) >= 0.98
    )
