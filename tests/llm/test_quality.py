"""Evaluate the quality classifier on held-out labels. The low-quality samples are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightkeep.llm import quality, queries
from nightkeep.llm.corpus import read_corpus_table
from nightkeep.llm.quality import CoTrainingConfig, co_train
from nightkeep.llm.quality_views import (
    METADATA_SLOTS,
    LinearModel,
    fit_calibrated,
    sigmoid,
)
from nightkeep.sources.scratch import create_local_df
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_random_words,
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels").filter("doc_id % 3 != 0")
    return co_train(read_corpus_table(spark, medium_dir, "documents"), labels)


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir, model):
    held_out = read_corpus_table(spark, medium_dir, "labels").filter("doc_id % 3 = 0")
    scored = model.score(read_corpus_table(spark, medium_dir, "documents"))
    accuracy, brier_score = (
        scored.join(held_out.selectExpr("doc_id", "quality AS truth"), "doc_id")
        .selectExpr("avg(int(int(kept) = truth))", "avg(pow(quality - truth, 2))")
        .first()
    )
    assert accuracy >= 0.96 and brier_score < 0.04


def test_metadata_view_learns_unlabelled_sources_from_content_view(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        words = make_random_words(rng, 60)
        text = " ".join(words) if doc_id % 2 else "$$$ ".join(words).upper()
        rows.append(
            (doc_id, text, f"{'known' if doc_id < 300 else 'new'}-{doc_id % 2}")
        )
    documents = create_local_df(spark, rows, "doc_id long, text string, source string")
    labels = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(200)])

    def score_new_sources(model):
        scored = model.score(documents.filter("doc_id IN (898, 899)")).orderBy("doc_id")
        return [row.metadata_quality for row in scored.collect()]

    baseline = co_train(documents, labels, CoTrainingConfig(rounds=0))
    assert score_new_sources(baseline) == pytest.approx([0.5, 0.5], abs=0.1)
    co_trained = co_train(
        documents, labels, CoTrainingConfig(rounds=2, max_labelled=150)
    )
    assert score_new_sources(co_trained) == pytest.approx([0, 1], abs=0.1)
    assert co_trained.guesses[0] == {"content": 500, "metadata": 100}
    assert co_trained.guesses[1] == {"content": 700, "metadata": 700}


def test_pseudo_label_is_dropped_when_more_confident_view_disagrees(spark):
    rows = [(bytes([symbols]), [0], symbols / 255) for symbols in (0, 255)]
    features_df = create_local_df(
        spark, rows, "content binary, metadata array<int>, draw double"
    )
    content_model = LinearModel(np.array([-12.0]), 6.0)
    always_positive_model = LinearModel(np.zeros(METADATA_SLOTS), 3.0)
    pseudo_labels = quality._select_pseudo_labels(
        features_df, (content_model, always_positive_model), confidence=0.9, quota=5
    )
    assert [view_labels["label"].to_pylist() for view_labels in pseudo_labels] == [
        [1, 0],
        [1],
    ]


def test_uninformative_features_give_low_confidence():
    rng = np.random.default_rng(0)
    features = rng.random((1000, 50))
    labels = (rng.random(1000) < 0.7).astype(int)
    probabilities = sigmoid(
        fit_calibrated(features, labels, np.arange(1000), penalty=0.01)(features)
    )
    assert (
        probabilities.mean() == pytest.approx(0.7, abs=0.03)
        and probabilities.max() < 0.85
    )


def test_scores_edge_case_rows_and_rejects_blank_texts(spark, model):
    documents = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    scored = model.score(documents).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        key for key, _ in make_edge_case_rows()
    )
    assert all(0 <= row.quality <= 1 for row in scored)
    blank_results = [
        (row.quality, row.kept) for row in scored if row.doc_id in (-5, -2, 1)
    ]
    assert blank_results == [(0, False)] * 3
    filtered_df = model.keep(documents)
    assert filtered_df.columns == documents.columns
    assert collect_multiset(filtered_df.select("doc_id")) == Counter(
        (row.doc_id,) for row in scored if row.kept
    )


@pytest.mark.parametrize(
    ("labels", "chance"),
    [
        ([], 1 / 2),
        ([(4, 1), (4, 1), (7, 1), (7, 0), (10, None), (None, 0), (999, 0)], 2 / 3),
    ],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, chance):
    documents = make_documents_df(spark, make_edge_case_rows())
    scored = (
        co_train(documents, make_labels_df(spark, labels))
        .score(documents)
        .filter("doc_id > 1")
    )
    assert all(
        row.kept and row.quality == pytest.approx(chance) for row in scored.collect()
    )


def test_co_train_handles_two_labels_and_empty_input(spark):
    labels = make_labels_df(spark, [(4, 1), (100, 0)])
    for rows in (make_edge_case_rows(), []):
        documents = make_documents_df(spark, rows)
        assert co_train(documents, labels).score(documents).count() == len(rows)


def test_job_scores_every_document(spark, small_dir):
    scored = queries.score_quality(spark, small_dir).collect()
    assert sorted(row.doc_id for row in scored) == list(range(200))
    assert 0.8 < np.mean([row.kept for row in scored]) < 0.95
