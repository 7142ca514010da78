"""Engagement reports for posts and their authors."""

from pyspark.sql import DataFrame, SparkSession

from nightkeep.operators import engagement, sketches
from nightkeep.sources.warehouse import Warehouse

POSTS_AND_REACTIONS = ("activity", "activity_like", "reply")


def author_engagement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate actual like and reply counts by post author, along with follower counts."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_many("users", *POSTS_AND_REACTIONS, "follow")
    return engagement.author_engagement(*tables.values())


def top_activities_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Return each day's top posts, ranked by actual like and reply counts."""
    tables = Warehouse(spark, data_dir, output_dir).read_many(*POSTS_AND_REACTIONS)
    return engagement.top_posts_by_day(*tables.values(), top)


def repeated_activity_likes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find posts whose like counter is inflated by duplicate likes from the same user."""
    return engagement.find_duplicate_likes(
        Warehouse(spark, data_dir, output_dir).read("activity_like")
    )


def approx_author_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct users who liked or replied to each author's posts."""
    tables = Warehouse(spark, data_dir, output_dir).read_many(*POSTS_AND_REACTIONS)
    return sketches.estimate_author_reach(*tables.values())


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day, based on posting activity."""
    activity = Warehouse(spark, data_dir, output_dir).read("activity")
    return sketches.estimate_active_users(activity, windows=(1, 7, 30))
