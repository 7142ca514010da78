"""Like and reply reports, computed from child rows because stored counters are not trusted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightkeep.functions.dates import to_day
from nightkeep.functions.flags import is_not_deleted
from nightkeep.operators.counters import FOLLOWERS, LIKES, REPLIES, tally
from nightkeep.operators.joins import lookup, union_by_name
from nightkeep.operators.ranking import top_per_key


def get_active_posts(activity: DataFrame) -> DataFrame:
    """Return the distinct post ``id`` and author ``uid`` pairs among non-deleted rows."""
    return activity.filter(is_not_deleted()).select("id", "uid").dropna().distinct()


def author_engagement(
    users: DataFrame,
    activity: DataFrame,
    likes: DataFrame,
    replies: DataFrame,
    follow: DataFrame,
) -> DataFrame:
    """Count posts, likes received, replies received and followers for each non-deleted user."""
    posts = lookup(
        get_active_posts(activity), tally({LIKES: likes, REPLIES: replies}), "id"
    )
    accounts = users.filter(is_not_deleted()).select(
        "uid", F.lit(True).alias("is_member")
    )
    return (
        union_by_name(accounts, posts, tally({FOLLOWERS: follow}))
        .filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(
            F.bool_or("is_member").alias("is_member"),
            F.count("id").alias("n_posts"),
            F.zeroifnull(F.sum(LIKES.column)).alias("likes_received"),
            F.zeroifnull(F.sum(REPLIES.column)).alias("replies_received"),
            F.zeroifnull(F.sum(FOLLOWERS.column)).alias("n_followers"),
        )
        .filter("is_member")
        .drop("is_member")
    )


def top_posts_by_day(
    activity: DataFrame, likes: DataFrame, replies: DataFrame, top: int
) -> DataFrame:
    """Return each day's top non-deleted posts, ranked by likes, then replies, then lowest ID."""
    posts = (
        activity.filter(is_not_deleted())
        .select("id", to_day("reg_dt").alias("post_day"))
        .dropna()
    )
    post_metrics = (
        union_by_name(posts, tally({LIKES: likes, REPLIES: replies}))
        .groupBy(F.col("id").alias("activity_id"))
        .agg(
            F.min("post_day").alias("post_day"),
            F.zeroifnull(F.max(LIKES.column)).alias("n_likes"),
            F.zeroifnull(F.max(REPLIES.column)).alias("n_replies"),
        )
        .filter("post_day IS NOT NULL")
    )
    order_by = [F.desc("n_likes"), F.desc("n_replies"), "activity_id"]
    return top_per_key(post_metrics, "post_day", order_by, top).select(
        "post_day", "place", "activity_id", "n_likes", "n_replies"
    )


def find_duplicate_likes(likes: DataFrame) -> DataFrame:
    """Find posts where one user has multiple like IDs, each of which the like counter includes."""
    active_likes = (
        likes.filter(is_not_deleted())
        .select("activity_id", "id", "uid")
        .dropna()
        .distinct()
    )
    liker_stats = (
        active_likes.groupBy("activity_id", "uid")
        .agg(F.count("*").alias("n_ids"))
        .groupBy("activity_id")
        .agg(
            F.count("*").alias("n_likers"),
            F.count_if(F.col("n_ids") > 1).alias("repeat_likers"),
            F.max("n_ids").alias("most_by_one"),
        )
        .filter("repeat_likers > 0")
    )
    # A like ID may appear under two users, so summing the per-user counts could overcount.
    totals = active_likes.groupBy("activity_id").agg(
        F.count_distinct("id").alias("n_likes")
    )
    return totals.join(liker_stats, "activity_id")
