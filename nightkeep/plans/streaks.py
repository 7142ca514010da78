"""Daily rollover jobs that reset streaks and push counts, plus streak reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightkeep import defaults
from nightkeep.operators import streaks
from nightkeep.plans import steps
from nightkeep.sources.day_folders import read_all_posts
from nightkeep.sources.warehouse import Warehouse


def clear_push_fatigue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate ``push_fatigue`` to reset every user's push count.

    The day's pushes are saved as a version first, since no other copy exists once they are
    cleared. Returns the row counts before and after, and the remaining columns.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if warehouse.current("push_fatigue").includes_snapshot:
        warehouse.overwrite("push_fatigue", warehouse.read("push_fatigue"))
    cleared_version = warehouse.publish(steps.clear_push_fatigue(warehouse))
    after_df = warehouse.read("push_fatigue")
    return after_df.agg(
        F.lit(cleared_version.notes["rows_before"]).cast("long").alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.lit(",".join(after_df.columns)).alias("columns_after"),
    )


def reset_streaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    posts_dir: str | None = None,
) -> DataFrame:
    """Reset the streak of every user with no posts on the calendar day before ``as_of``.

    If ``posts_dir`` points to the date-partitioned output of ``stream_activity_ingest``, only one
    partition and the quarantine are read.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    posts = read_all_posts(spark, posts_dir) if posts_dir else None
    staged = steps.reset_streaks(warehouse, steps.NightlyParams(as_of), posts)
    return steps.publish_and_read(warehouse, staged)


def reset_streaks_zoned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    zone: str = defaults.ZONE,
) -> DataFrame:
    """Reset streaks using midnight in ``zone`` as the day boundary. Post timestamps are in UTC."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    params = steps.NightlyParams(as_of, zone=zone)
    return steps.publish_and_read(warehouse, steps.reset_streaks(warehouse, params))


def rebuild_streaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Recompute every stored streak from the posts, correcting for missed runs and late data."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    activity = warehouse.read_many("users", "activity")["activity"]
    staged = steps.stage_update(
        warehouse,
        "users",
        lambda users: streaks.rebuild_streaks(users, activity, as_of),
        {"streaks_corrected": ["continue_num"]},
    )
    return steps.publish_and_read(warehouse, staged)


def lapsed_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """List the users whose streak will be reset by the run for ``as_of``."""
    tables = Warehouse(spark, data_dir, output_dir).read_many("users", "activity")
    return streaks.find_lapsed_users(*tables.values(), as_of)


def streak_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every streak in each user's history, with its first day, last day and length."""
    return streaks.streak_runs(Warehouse(spark, data_dir, output_dir).read("activity"))


def daily_lapses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Count first-time, retained, returning and lapsed users for each day before ``as_of``."""
    return streaks.daily_lapses(
        Warehouse(spark, data_dir, output_dir).read("activity"), as_of
    )


def retention_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that still posts in each later week."""
    tables = Warehouse(spark, data_dir, output_dir).read_many("users", "activity")
    return streaks.retention_cohorts(*tables.values())


def push_load_and_lapses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Compute the lapse rate by yesterday's push count per user. Run before the nightly resets."""
    tables = Warehouse(spark, data_dir, output_dir).read_many(
        "users", "activity", "push_fatigue"
    )
    return streaks.compute_lapse_rate_by_push_count(*tables.values(), as_of)
