"""Document quality scoring with co-training (Blum and Mitchell, COLT 1998).

One classifier uses the text and the other uses page metadata (see ``quality_views``). In each round,
both score all unlabelled documents, and each one's most confident predictions become pseudo-labels
for the other. Confidence is calibrated on ground-truth labels, so a weak view contributes few
pseudo-labels. The views are assumed to be conditionally independent: their log-odds are summed,
with the prior counted once.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.llm import quality_views as views
from nightkeep.llm.batches import (
    Columns,
    columns_by_name,
    from_binary,
    map_partitions,
    map_slices,
    slice_batch,
)
from nightkeep.llm.corpus import text_or_empty
from nightkeep.operators.joins import lookup
from nightkeep.operators.ranking import top_per_key
from nightkeep.shipping import ship_package
from nightkeep.sources.scratch import temporary_scratch

log = logging.getLogger(__name__)

VIEWS = ("content", "metadata")
PENALTIES = (0.03, 3.0)
MERGE_GROUPS = 256
SCORE_SCHEMA = "quality double, content_quality double, metadata_quality double"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    The classifiers are trained on a hash-based sample of at most ``max_labelled`` labelled documents,
    plus pseudo-labels. For each view and class, round ``n`` selects the top ``n * guesses_per_round``
    predictions across the corpus that meet the ``confidence`` threshold.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    rounds: int = 3
    guesses_per_round: int = 250
    confidence: float = 0.9
    max_labelled: int = 10_000


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, the prior log-odds, and pseudo-label counts by round and view."""

    metadata: Sequence[str]
    prior: float
    scores: tuple[views.LinearModel, ...] = ()
    guesses: tuple[dict[str, int], ...] = ()

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, combined and per-view quality probabilities, and ``kept``.

        Null, empty or blank text has quality 0. Null or missing metadata is a separate category.
        Null ids and duplicate rows pass through, and extra columns are ignored.
        """
        scored = documents.select("doc_id", self._chances(documents).alias("chances"))
        meets_threshold = F.col("chances.quality") >= threshold
        return scored.select("doc_id", "chances.*", meets_threshold.alias("kept"))

    def keep(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that meet the quality threshold, keeping all columns, without a shuffle."""
        return documents.filter(self._chances(documents)["quality"] >= threshold)

    def _chances(self, documents: DataFrame) -> Column:
        ship_package(documents.sparkSession)

        def predict_proba(batch: pa.RecordBatch) -> np.ndarray:
            features = views.to_feature_matrices(
                views.encode_content(batch["text"]), batch["metadata"]
            )
            view_log_odds = [model(view) for model, view in zip(self.scores, features)]
            view_log_odds = view_log_odds or [np.full(len(batch), self.prior)] * len(
                VIEWS
            )
            return views.sigmoid(
                np.array([sum(view_log_odds) - self.prior, *view_log_odds])
            )

        @F.arrow_udf(SCORE_SCHEMA)
        def score_views(
            text: pa.Array, metadata: pa.Array, has_text: pa.Array
        ) -> pa.Array:
            batches = slice_batch(pa.record_batch({"text": text, "metadata": metadata}))
            probabilities = np.hstack([predict_proba(batch) for batch in batches])
            probabilities[:2] *= has_text.to_numpy(zero_copy_only=False)
            field_names = ["quality", *(f"{view}_quality" for view in VIEWS)]
            return pa.StructArray.from_arrays(list(probabilities), field_names)

        metadata = views.encode_metadata(documents, self.metadata)
        return score_views(text_or_empty(), metadata, _has_text())


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the unlabelled documents.

    Null or conflicting labels, and labels for unknown or blank documents, are ignored. If either
    class is missing, training is skipped and the model predicts the smoothed positive rate. With no
    labels that rate is 0.5, so all non-blank documents pass the default threshold.
    """
    with temporary_scratch(documents.sparkSession, "quality") as scratch:
        encoded = scratch.save(_encode_documents(documents, labels, config.metadata))
        labelled = _sample_labelled(
            encoded.filter("label IS NOT NULL"), config.max_labelled
        )
        n_positive = int(labelled["label"].to_numpy().sum())
        prior = math.log((n_positive + 1) / (len(labelled) - n_positive + 1))
        if n_positive in (0, len(labelled)):
            return QualityModel(config.metadata, prior)
        # Keep duplicate texts in the same fold, so leakage cannot inflate a view's confidence.
        groups = (
            labelled["content"].combine_chunks().dictionary_encode().indices.to_numpy()
        )

        def fit_view(view: int, pseudo_labels: pa.Table) -> views.LinearModel:
            rows = pa.concat_tables(
                [labelled, pseudo_labels.cast(labelled.schema)]
            ).combine_chunks()
            features = _build_features(rows.to_batches()[0])[view]
            targets = rows["label"].to_numpy()
            return views.fit_calibrated(features, targets, groups, PENALTIES[view])

        models, history = (fit_view(0, labelled[:0]), fit_view(1, labelled[:0])), []
        for round_number in range(1, config.rounds + 1):
            quota = round_number * config.guesses_per_round
            pseudo_labelled = _select_pseudo_labels(
                encoded.filter("label IS NULL"), models, config.confidence, quota
            )
            models = (fit_view(0, pseudo_labelled[1]), fit_view(1, pseudo_labelled[0]))
            history.append(dict(zip(VIEWS, map(len, pseudo_labelled))))
            log.info(
                "guesses exchanged in co-training round %d: %s",
                round_number,
                history[-1],
            )
        return QualityModel(config.metadata, prior, models, tuple(history))


def _has_text() -> Column:
    return text_or_empty().rlike(r"(?U)\S")


def _encode_documents(
    documents: DataFrame, labels: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    """Encode both views of each non-blank document; add ``label`` and the sampling key ``draw``."""

    def encode_texts(batch: pa.RecordBatch) -> Columns:
        return {
            "content": [row.tobytes() for row in views.encode_content(batch["text"])]
        }

    texts = documents.filter(_has_text()).select(
        F.col("doc_id").cast("long"),
        "text",
        views.encode_metadata(documents, metadata_cols).alias("metadata"),
    )
    schema = "doc_id long, content binary, metadata array<int>"
    encoded = map_slices(texts, encode_texts, schema)
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.when(F.min("quality") == F.max("quality"), F.min("quality")).alias(
                "label"
            )
        )
    )
    sample_key = F.xxhash64("doc_id", "content", "metadata") / 2.0**64 + 0.5
    return (
        lookup(encoded, valid_labels, "doc_id")
        .withColumn("draw", sample_key)
        .drop("doc_id")
    )


def _sample_labelled(labelled: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the lowest ``draw``, prefiltering to keep the sort small."""
    fraction = (1.2 * limit + 100) / max(labelled.count(), 1)
    sample = labelled.filter(F.col("draw") <= fraction).orderBy("draw").limit(limit)
    return sample.toArrow().sort_by("draw").select([*VIEWS, "label"])


def _build_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    content = from_binary(batch["content"], np.uint8)[0].reshape(len(batch), -1)
    return views.to_feature_matrices(content, batch["metadata"])


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: Sequence[views.LinearModel],
    confidence: float,
    quota: int,
) -> list[pa.Table]:
    """For each view, return the top ``quota`` predictions per class that meet ``confidence``.

    A prediction is dropped if the other view predicts the opposite class with more than half the
    absolute log-odds.
    """

    def predict_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            view_log_odds = [
                model(features)
                for model, features in zip(models, _build_features(batch))
            ]
            for teacher, log_odds in enumerate(view_log_odds):
                has_conflict = (
                    log_odds * (log_odds + 2 * view_log_odds[1 - teacher]) < 0
                )
                is_confident = (
                    views.sigmoid(np.abs(log_odds)) >= confidence
                ) & ~has_conflict
                yield {
                    **columns_by_name(batch.filter(pa.array(is_confident))),
                    "teacher": [teacher] * np.count_nonzero(is_confident),
                    "label": (log_odds[is_confident] > 0).astype(np.int32),
                    "certainty": np.abs(log_odds[is_confident]),
                }

    schema = "content binary, metadata array<int>, label int, draw double, teacher int, certainty double"
    candidates = map_partitions(unlabelled, predict_labels, schema)
    # Merge the per-partition top-k results in two stages, so no single task receives all of them.
    for salt in (F.spark_partition_id() % MERGE_GROUPS, F.lit(0)):
        keyed = candidates.withColumn(
            "list", F.concat_ws(":", "teacher", "label", salt)
        )
        candidates = top_per_key(
            keyed, "list", [F.desc("certainty"), "draw"], quota
        ).drop("place")
    selected = candidates.toArrow().sort_by("draw")
    teachers = selected["teacher"].to_numpy()
    return [
        selected.filter(pa.array(teachers == view)).select([*VIEWS, "label"])
        for view in (0, 1)
    ]
