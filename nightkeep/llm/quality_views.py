"""Feature extraction for the two independent co-training views, and the per-view classifier.

The *content* view uses only the text, and the *metadata* view uses only non-text columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from nightkeep.llm.batches import from_binary, split_by_offsets
from nightkeep.llm.words import hash_ngrams, hash_words, split_lowercase_words

WORD_SLOTS = 128
METADATA_SLOTS = 192
STEPS_PER_DOUBLING = 3
LEVELS = 255
FOLDS = 4
NEWTON_STEPS = 25

# Byte classes whose relative frequencies are features. All other bytes form a "symbols" class.
BYTE_KINDS = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" ",
    b"\t\n\r",
    b".,;:",
    b"!?",
    b"\"'()-",
    bytes(range(0x80, 0x100)),
)
_KIND_OF_BYTE = np.array(
    [
        next((i for i, chars in enumerate(BYTE_KINDS, 1) if byte in chars), 0)
        for byte in range(256)
    ],
    np.uint8,
)


def encode_content(texts: pa.Array) -> np.ndarray:
    """Encode each text as a uint8 vector of byte-class, repetition and hashed-word features."""
    data, byte_offsets = from_binary(texts, np.uint8)
    word_lists = split_lowercase_words(texts)
    word_hashes, word_offsets = hash_words(word_lists)
    word_lengths = np.diff(from_binary(word_lists.flatten(), np.uint8)[1])
    rows = map(
        _extract_text_features,
        split_by_offsets(_KIND_OF_BYTE[data], byte_offsets),
        split_by_offsets(word_hashes, word_offsets),
        split_by_offsets(word_lengths, word_offsets),
    )
    return np.rint(LEVELS * np.stack(list(rows))).astype(np.uint8)


def encode_metadata(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a bucket. Numbers are log-binned; null is a separate category."""
    buckets = []
    for name in columns:
        value = F.col(name) if name in documents.columns else F.lit(None)
        if name in documents.columns and isinstance(
            documents.schema[name].dataType, NumericType
        ):
            value = F.floor(
                STEPS_PER_DOUBLING * F.log2(F.abs(value.cast("double")) + 1)
            )
        buckets.append(
            F.pmod(F.xxhash64(F.lit(name), value.cast("string")), F.lit(METADATA_SLOTS))
        )
    return F.array(*buckets).cast("array<int>")


def to_feature_matrices(
    content: np.ndarray, metadata: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the compact encodings of both views to dense feature matrices."""
    multi_hot = np.zeros((len(metadata), METADATA_SLOTS))
    row_indices = np.repeat(
        np.arange(len(metadata)), metadata.value_lengths().to_numpy()
    )
    multi_hot[row_indices, metadata.flatten().to_numpy()] = 1
    return content / LEVELS, multi_hot


@dataclass(frozen=True)
class LinearModel:
    """A linear model that maps one view's features to the log-odds of high document quality."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.bias


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, groups: np.ndarray, penalty: float
) -> LinearModel:
    """Fit on all rows and calibrate on the first ``len(groups)``, which have ground-truth labels.

    Calibration fits a sigmoid to out-of-fold scores from grouped cross-validation (Platt scaling).
    An uninformative view therefore predicts the base rate of the positive class.
    """
    full_model = _fit_logistic(features, labels, penalty)
    n_labelled = len(groups)
    fold_ids = np.append(groups % FOLDS, np.full(len(labels) - n_labelled, -1))
    oof_scores = np.zeros(len(labels))
    for held_out in (fold_ids == fold for fold in range(FOLDS)):
        fold_model = _fit_logistic(
            features[~held_out], labels[~held_out], penalty, full_model
        )
        oof_scores[held_out] = fold_model(features[held_out])
    n_pos = labels[:n_labelled].sum()
    soft_labels = np.where(
        labels[:n_labelled], (n_pos + 1) / (n_pos + 2), 1 / (n_labelled - n_pos + 2)
    )
    calibrator = _fit_logistic(oof_scores[:n_labelled, None], soft_labels, 1.0)
    if calibrator.weights[0] < 0:
        calibrator = _fit_logistic(np.zeros((n_labelled, 1)), soft_labels, 1.0)
    slope = calibrator.weights[0]
    return LinearModel(
        slope * full_model.weights, slope * full_model.bias + calibrator.bias
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _extract_text_features(
    kinds: np.ndarray, words: np.ndarray, word_lengths: np.ndarray
) -> np.ndarray:
    """Return features in [0, 1]. Repetition rates are smoothed, as they are noisy in short texts."""
    class_freqs = np.bincount(kinds, minlength=len(BYTE_KINDS) + 1) / max(len(kinds), 1)
    bucket_counts = np.bincount(
        (words % WORD_SLOTS).astype(np.int64), minlength=WORD_SLOTS
    )
    sorted_words = np.sort(words)
    sorted_trigrams = np.sort(hash_ngrams(words, 3))
    counts = [
        np.count_nonzero(words[1:] == words[:-1]),
        np.count_nonzero(sorted_words[1:] == sorted_words[:-1]),
        np.count_nonzero(sorted_trigrams[1:] == sorted_trigrams[:-1]),
        bucket_counts.max(),
        *np.bincount(np.minimum(word_lengths // 2, 7), minlength=8),
    ]
    smoothed = np.array(counts) / (len(words) + 5)
    return np.concatenate(
        [np.sqrt(class_freqs), smoothed, np.sqrt(bucket_counts / len(words))]
    )


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    warm_start: LinearModel | None = None,
) -> LinearModel:
    """Fit L2-regularized logistic regression by Newton's method with backtracking line search."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-3)
    weights = (
        np.append(warm_start.weights, warm_start.bias)
        if warm_start
        else np.zeros(design_matrix.shape[1])
    )

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = design_matrix @ candidate
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + ridge @ candidate**2 / 2

    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probabilities - targets) + ridge * weights
        scaled = design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        if gradient @ step < 1e-6:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return LinearModel(weights[:-1], float(weights[-1]))
