"""Score accounts for automated liking and following.

There are too few labelled accounts for supervised learning, so each signal is compared with a
population baseline: its 95th percentile, representing a very active user. Each doubling beyond
twice the baseline adds one point, so an account needs several elevated signals or an extreme one
to be flagged. Deleted likes and follows are included, since liking and unliking is itself a tactic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.functions.dates import to_day
from nightkeep.functions.flags import NO, YES, is_not_deleted
from nightkeep.operators.joins import lookup, union_by_name

SIGNALS = (
    "n_likes",
    "repeat_likes",
    "instant_likes",
    "likes_to_one_author",
    "peak_likes_per_hour",
    "peak_hours_per_day",
    "likes_per_own_post",
    "n_follows",
    "unreturned_follows",
)
BUSY_PERCENTILE = 0.95
# A like this soon after the post was created, or before it, leaves no time to read the post.
INSTANT_SECONDS = 5
# Total points at which the score reaches 0.5 and an account is flagged as a suspect.
SUSPECT_THRESHOLD = 12.0


def compute_account_signals(
    users: DataFrame, activity: DataFrame, likes: DataFrame, follows: DataFrame
) -> DataFrame:
    """Compute ``SIGNALS`` and live like and follow counts for accounts that liked or followed."""
    deduped_likes = (
        likes.dropna(subset=["id", "activity_id", "uid"])
        .groupBy("uid", "activity_id", "id")
        .agg(
            F.min("reg_dt").alias("liked_at"),
            F.bool_or(is_not_deleted()).alias("stands"),
        )
    )
    post_counts = activity.groupBy("uid").agg(F.count_distinct("id").alias("n_posts"))
    live_users = users.filter(is_not_deleted()).select(
        "uid", F.lit(1).alias("live_rows")
    )
    metrics = union_by_name(
        _like_target_signals(deduped_likes, activity),
        _like_timing_signals(deduped_likes),
        _follow_signals(follows),
        post_counts,
        live_users,
    )
    agg_exprs = (
        F.zeroifnull(F.max(name)).alias(name) for name in metrics.drop("uid").columns
    )
    return (
        metrics.groupBy("uid")
        .agg(*agg_exprs)
        .filter("n_likes + n_follows > 0")
        .withColumn("likes_per_own_post", F.expr("n_likes / (n_posts + 1)"))
        .withColumn("is_member", F.col("live_rows") > 0)
        .select("uid", "is_member", "live_likes", "live_follows", *SIGNALS)
    )


def score_accounts(signals: DataFrame) -> DataFrame:
    """Add ``abuse_score`` (0 to 1), ``is_suspect``, and the contributing signals as ``reasons``."""
    baseline = signals.agg(
        *(F.percentile_approx(name, BUSY_PERCENTILE).alias(name) for name in SIGNALS)
    ).first()

    def score_signal(name: str) -> Column:
        return F.greatest(
            F.log2((F.col(name) + 1) / ((baseline[name] or 0) + 1)) - 1, F.lit(0.0)
        )

    total_points = sum(map(score_signal, SIGNALS))
    return signals.select(
        "uid",
        (1 - F.pow(2.0, -total_points / SUSPECT_THRESHOLD)).alias("abuse_score"),
        (total_points >= SUSPECT_THRESHOLD).alias("is_suspect"),
        F.concat_ws(
            ",", *(F.when(score_signal(name) > 0, name) for name in SIGNALS)
        ).alias("reasons"),
        *signals.drop("uid").columns,
    )


def evaluate_against_reviews(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate account count, mean score and live likes by ``is_suspect`` and review ``verdict``.

    A single flag is usually a false positive, so an account is labelled ``automated`` only if at
    least two distinct reviews flag it and form a majority. Other flagged accounts are ``disputed``.
    """
    review_label = F.col("automated_yn")
    votes = (
        reviews.dropDuplicates(["uid", "automated_yn", "reviewed_at"])
        .groupBy("uid")
        .agg(
            F.count_if(review_label == YES).alias("accusing"),
            F.count_if(review_label == NO).alias("clear"),
        )
    )
    verdict = (
        F.when(F.col("accusing") > F.greatest("clear", F.lit(1)), "automated")
        .when(F.col("accusing") > 0, "disputed")
        .when(F.col("clear") > 0, "human")
        .otherwise("unreviewed")
    )
    return (
        scores.join(votes, "uid", "left")
        .groupBy(verdict.alias("verdict"), "is_suspect")
        .agg(
            F.count("*").alias("n_accounts"),
            F.avg("abuse_score").alias("mean_score"),
            F.sum("live_likes").alias("live_likes"),
        )
    )


def _like_target_signals(likes: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute each account's like volume, instant likes, and concentration by post and author."""
    posts = activity.groupBy(F.col("id").alias("activity_id")).agg(
        F.min("uid").alias("author"), F.min("reg_dt").alias("posted_at")
    )
    is_instant = f"liked_at < posted_at + INTERVAL {INSTANT_SECONDS} SECONDS"
    per_author = (
        lookup(likes, posts, "activity_id")
        .groupBy("uid", "author")
        .agg(
            F.count("*").alias("n_likes"),
            F.count_distinct("activity_id").alias("n_liked_posts"),
            F.count_if(F.expr(is_instant)).alias("n_instant"),
            F.count_if("stands").alias("n_live"),
        )
    )
    return per_author.groupBy("uid").agg(
        F.sum("n_likes").alias("n_likes"),
        F.expr("sum(n_likes - n_liked_posts)").alias("repeat_likes"),
        F.sum("n_instant").alias("instant_likes"),
        F.expr("max(n_likes) FILTER (WHERE author IS NOT NULL)").alias(
            "likes_to_one_author"
        ),
        F.sum("n_live").alias("live_likes"),
    )


def _like_timing_signals(likes: DataFrame) -> DataFrame:
    """Compute each account's peak likes per hour and peak active hours per day.

    Round-the-clock activity suggests automation, since human users need to sleep.
    """
    return (
        likes.filter("liked_at IS NOT NULL")
        .groupBy("uid", to_day("liked_at").alias("day"), F.hour("liked_at"))
        .count()
        .groupBy("uid", "day")
        .agg(F.max("count").alias("peak"), F.count("*").alias("n_hours"))
        .groupBy("uid")
        .agg(
            F.max("peak").alias("peak_likes_per_hour"),
            F.max("n_hours").alias("peak_hours_per_day"),
        )
    )


def _follow_signals(follows: DataFrame) -> DataFrame:
    """Count each account's distinct all-time, never-reciprocated and live follows."""
    edges = (
        follows.filter("uid != following_uid")
        .withColumn("stands", is_not_deleted())
        .selectExpr(
            "stack(2, uid, following_uid, true, stands, following_uid, uid, false, false)"
            " AS (uid, other, outgoing, stands)"
        )
    )
    pairs = edges.groupBy("uid", "other").agg(
        F.bool_or("outgoing").alias("follows"),
        F.bool_and("outgoing").alias("unreturned"),
        F.bool_or("stands").alias("stands"),
    )
    return pairs.groupBy("uid").agg(
        F.count_if("follows").alias("n_follows"),
        F.count_if("unreturned").alias("unreturned_follows"),
        F.count_if("stands").alias("live_follows"),
    )
