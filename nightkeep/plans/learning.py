"""Jobs that train a model, publish its scores, and log and store its evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightkeep import defaults
from nightkeep.functions.dates import timestamp_ntz_literal
from nightkeep.models import abuse, categories, lapses, tastes
from nightkeep.operators.joins import prevent_broadcast
from nightkeep.plans.steps import publish_and_read
from nightkeep.sources.scratch import temporary_scratch
from nightkeep.sources.warehouse import Warehouse
from nightkeep.threads import run_concurrently


def classify_new_goods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recent_from: date = defaults.RECENT_GOODS_FROM,
) -> DataFrame:
    """Predict a category for each goods code that has none or was added since ``recent_from``.

    The cutoff is inclusive. The remaining goods form the training set, and recent goods that
    already have a category form the holdout set used to measure accuracy.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    goods = categories.mark_targets(warehouse.read("goods"), recent_from)
    targets = goods.filter("is_target")
    predictions = categories.predict_categories(goods.filter("NOT is_target"), targets)
    staged = warehouse.stage("proposed_categories", predictions)
    accuracy = categories.compute_accuracy(targets, warehouse.open(staged)).first()
    return publish_and_read(warehouse, staged.noting(**accuracy.asDict()))


def predict_streak_lapse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forecast_day: date = defaults.LAPSE_FORECAST_DAY,
) -> DataFrame:
    """Predict the probability that a user does not post on ``forecast_day``.

    Only users who posted the day before are scored. Posts on or after ``forecast_day`` are held
    out and used only for evaluation.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    activity = warehouse.read("activity")
    with temporary_scratch(spark, "lapses") as scratch:
        examples = scratch.save(lapses.build_lapse_examples(activity, forecast_day))
        staged = warehouse.stage(
            "lapse_forecast", lapses.predict_lapses(examples, forecast_day)
        )
    metrics = lapses.quality(warehouse.open(staged), activity, forecast_day)
    return publish_and_read(warehouse, staged.noting(**metrics))


def recommend_content(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recent_from: date = defaults.RECENT_LIKES_FROM,
    top: int = 10,
) -> DataFrame:
    """Recommend additional articles to each user, based on likes before ``recent_from``.

    Later likes are held out to count hits for both the model and a popularity baseline.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_many("content_like", "app_content")
    with temporary_scratch(spark, "tastes") as scratch:
        all_likes = scratch.save(tastes.get_article_likes(*tables.values()))
        is_recent = F.col("liked_at") >= timestamp_ntz_literal(recent_from)
        train_likes = all_likes.filter(~is_recent)
        holdout_likes = all_likes.filter(is_recent)
        readers = tastes.cluster_readers(train_likes, scratch)
        ranks = tastes.rank_articles(train_likes, readers, scratch)
        holdout_readers = readers.join(
            prevent_broadcast(holdout_likes.select("uid").distinct()),
            "uid",
            "left_semi",
        )
        baseline_readers = holdout_readers.withColumn(
            "taste", F.lit(tastes.POPULARITY_CLUSTER)
        )
        recommendations = tastes.recommend(train_likes, readers, ranks, top)
        staged, baseline_hits = run_concurrently(
            spark,
            lambda: warehouse.stage("recommendations", recommendations),
            lambda: tastes.count_hits(
                tastes.recommend(train_likes, baseline_readers, ranks, top),
                holdout_likes,
            ),
        )
        hits = tastes.count_hits(warehouse.open(staged), holdout_likes)
    return publish_and_read(
        warehouse, staged.noting(hits=hits, most_liked_hits=baseline_hits)
    )


def detect_like_abuse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every account that likes or follows for signs of automation.

    ``live_likes`` and ``live_follows`` hold its current contribution to other users' counters.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_many("users", "activity", "activity_like", "follow")
    with temporary_scratch(spark, "abuse") as scratch:
        signals = scratch.save(abuse.compute_account_signals(*tables.values()))
        staged = warehouse.stage("abuse_scores", abuse.score_accounts(signals))
    return publish_and_read(warehouse, staged)


def abuse_review_agreement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute abuse scores and evaluate the flagged accounts against moderator reviews."""
    reviews = Warehouse(spark, data_dir, output_dir).read("account_review")
    return abuse.evaluate_against_reviews(
        detect_like_abuse(spark, data_dir, output_dir), reviews
    )
