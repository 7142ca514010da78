"""Match posts to the likes they receive within their first hour.

The join key is post ID *and* clock hour, which distributes a popular post's likes over its whole
lifetime. Only viral hours are also salted, with the post side replicated once per salt. Likes are
batched into arrays for the shuffle. However many duplicates a post ID has, there are at most two
post-side rows per clock hour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.functions.flags import is_not_deleted
from nightkeep.operators.combiners import combine_by_key
from nightkeep.operators.joins import lookup, union_by_name, prevent_broadcast
from nightkeep.sources.scratch import ScratchSpace

N_SALTS = 8
VIRAL_LIKES = 1000
POST_HOUR_KEY = ["activity_id", "hour"]


def first_hours(activity: DataFrame) -> DataFrame:
    """Return the early-like windows for each non-deleted post and clock ``hour``.

    A window runs from ``opens_at`` to the end of the hour, or from its start until ``closes_at``.
    """
    posts = activity.filter(is_not_deleted()).select("id", "reg_dt").dropna()
    post_times = posts.groupBy("id", _epoch_hour("reg_dt")).agg(
        F.min("reg_dt").alias("first"), F.max("reg_dt").alias("last")
    )
    return post_times.selectExpr(
        "id AS activity_id",
        "stack(2, hour, first, NULL, hour + 1, NULL, last + INTERVAL 1 HOUR)"
        " AS (hour, opens_at, closes_at)",
    )


def filter_valid_likes(likes: DataFrame) -> DataFrame:
    """Return non-deleted likes with an ID, post ID and timestamp, adding their clock ``hour``."""
    columns = ("activity_id", _epoch_hour("reg_dt"), "id", "del_yn", "reg_dt")
    return likes.filter(is_not_deleted()).select(*columns).dropna()


def viral_hours(likes: DataFrame) -> DataFrame:
    """Return the (post, hour) keys with more than ``VIRAL_LIKES`` likes."""
    hourly_counts = filter_valid_likes(likes).groupBy(*POST_HOUR_KEY).count()
    return hourly_counts.filter(F.col("count") > VIRAL_LIKES).select(*POST_HOUR_KEY)


def match(
    hours: DataFrame,
    likes: DataFrame,
    salts: int = N_SALTS,
    viral: DataFrame | None = None,
) -> DataFrame:
    """Return the valid likes that fall within the ``first_hours`` windows.

    ``viral`` holds the keys to salt and defaults to ``viral_hours``. It never affects the result.
    """
    hot_keys = (viral_hours(likes) if viral is None else viral).withColumn(
        "n_salts", F.lit(salts)
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_likes = lookup(filter_valid_likes(likes), hot_keys, POST_HOUR_KEY).select(
        *POST_HOUR_KEY,
        F.pmod(F.hash("id", "reg_dt"), n_salts).alias("salt"),
        F.col("id").alias("like_id"),
        F.col("reg_dt").alias("liked_at"),
    )
    replicated_hours = lookup(hours, hot_keys, POST_HOUR_KEY).select(
        *hours.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt")
    )
    join_keys = [*POST_HOUR_KEY, "salt"]
    return (
        combine_by_key(salted_likes, join_keys)
        .join(prevent_broadcast(replicated_hours), join_keys)
        .selectExpr(
            "activity_id",
            "opens_at",
            "closes_at",
            "inline(arrays_zip(like_id, liked_at))",
        )
        .filter("liked_at >= opens_at OR liked_at < closes_at")
        .select("activity_id", "like_id", "liked_at")
    )


def find_new_matches(
    history: DataFrame, is_new: Column, salts: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the matches in which the window, the like or both are new.

    ``history`` is the union of all ``first_hours`` and ``filter_valid_likes`` rows received so far.
    """
    hours = history.filter("id IS NULL")
    likes = history.filter("id IS NOT NULL")
    new_hours = hours.filter(is_new)
    new_likes = likes.filter(is_new)

    def match_likes(hours: DataFrame, likes: DataFrame) -> DataFrame:
        return match(hours, likes, salts, scratch.save(viral_hours(likes)))

    matches = match_likes(_prune_by_range(hours, new_likes), new_likes)
    old_likes = _prune_by_range(likes.filter(~is_new), new_hours)
    return (
        matches
        if old_likes.isEmpty()
        else matches.union(match_likes(new_hours, old_likes))
    )


def one_per_like(matches: DataFrame) -> DataFrame:
    """Deduplicate matches by post and like ID, keeping the earliest timestamp."""
    return matches.groupBy("activity_id", "like_id").agg(
        F.min("liked_at").alias("liked_at")
    )


def aggregate_per_post(likes: DataFrame) -> DataFrame:
    """Compute each post's early-like count and first like time from ``one_per_like`` output."""
    return likes.groupBy("activity_id").agg(
        F.count("*").alias("early_likes"), F.min("liked_at").alias("first_like_at")
    )


def _prune_by_range(df: DataFrame, other: DataFrame) -> DataFrame:
    """Filter ``df`` to the post ID and hour ranges of ``other`` to enable file skipping."""
    ranges = other.agg(
        *(F.array(F.min(name), F.max(name)) for name in POST_HOUR_KEY)
    ).first()
    for name, (low, high) in zip(POST_HOUR_KEY, ranges):
        df = df.filter(F.col(name).between(low, high))
    return df


def _epoch_hour(timestamp: str) -> Column:
    return F.expr(f"unix_date(to_date({timestamp})) * 24L + hour({timestamp})").alias(
        "hour"
    )
