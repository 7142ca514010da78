"""Daily posting streaks. A post counts toward a streak even if it was later deleted.

Posts are first deduplicated to one row per user and day, so every window partition is bounded by
the number of calendar days, regardless of how often a user posts.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightkeep.functions.dates import (
    Period,
    previous_day_period,
    to_day,
    timestamp_ntz_literal,
    week_start,
)
from nightkeep.operators.joins import union_by_name
from nightkeep.operators.updates import KeyedUpdate, update_from
from nightkeep.schemas import POST_DAY


def get_active_days(activity: DataFrame) -> DataFrame:
    """Return one row per ``uid`` and calendar ``day`` on which that user posted."""
    posts = activity.filter("uid IS NOT NULL AND reg_dt IS NOT NULL")
    return posts.select("uid", to_day("reg_dt").alias("day")).distinct()


def filter_posts_by_period(activity: DataFrame, period: Period) -> DataFrame:
    """Filter posts to ``period``, pruning partitions if the table is partitioned by day."""
    if POST_DAY in activity.columns:
        last_day = (period.end - timedelta.resolution).date()
        activity = activity.filter(
            F.col(POST_DAY).between(period.start.date(), last_day)
        )
    return activity.filter(period.covers("reg_dt"))


def find_lapsed_users(
    users: DataFrame, activity: DataFrame, as_of: date, time_zone: str | None = None
) -> DataFrame:
    """Return the ID and streak of users on a streak who did not post the day before ``as_of``.

    If ``time_zone`` is given, it sets the day boundaries and post timestamps are treated as UTC.
    """
    streak_status = _get_streak_status(
        users, activity, previous_day_period(as_of, time_zone)
    )
    return streak_status.filter("has_lapsed").select("uid", "continue_num")


def build_streak_reset_update(
    users: DataFrame, activity: DataFrame, as_of: date, time_zone: str | None = None
) -> KeyedUpdate:
    """Build an update that resets the streak to 0 on every row of a lapsed user."""
    lapsed = find_lapsed_users(users, activity, as_of, time_zone).select(
        "uid", F.lit(True).alias("_lapsed")
    )
    streak = F.when(F.col("_lapsed"), 0).otherwise(F.col("continue_num"))
    return KeyedUpdate(lapsed, {"continue_num": streak})


def reset_streaks(
    users: DataFrame, activity: DataFrame, as_of: date, time_zone: str | None = None
) -> DataFrame:
    """Return ``users`` with streaks reset to 0 for those found by ``find_lapsed_users``."""
    return update_from(
        users, "uid", build_streak_reset_update(users, activity, as_of, time_zone)
    )


def rebuild_streaks(users: DataFrame, activity: DataFrame, as_of: date) -> DataFrame:
    """Recompute each user's streak as consecutive posting days ending the day before ``as_of``."""
    active_days = get_active_days(
        activity.filter(F.col("reg_dt") < timestamp_ntz_literal(as_of))
    )
    recency_rank = F.row_number().over(Window.partitionBy("uid").orderBy(F.desc("day")))
    streaks = (
        active_days.withColumn(
            "unbroken", F.datediff(F.lit(as_of), "day") == recency_rank
        )
        .filter("unbroken")
        .groupBy("uid")
        .agg(F.count("*").alias("_streak"))
    )
    update = KeyedUpdate(streaks, {"continue_num": F.zeroifnull("_streak")})
    return update_from(users, "uid", update)


def streak_runs(activity: DataFrame) -> DataFrame:
    """Return every maximal run of consecutive posting days (gaps and islands).

    ``is_longest`` flags each user's longest run, with ties going to the most recent.
    """
    day_rank = F.row_number().over(Window.partitionBy("uid").orderBy("day"))
    run_length_window = Window.partitionBy("uid").orderBy(
        F.desc("n_days"), F.desc("first_day")
    )
    return (
        get_active_days(activity)
        .withColumn("run", F.unix_date("day") - day_rank)
        .groupBy("uid", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_days"),
        )
        .drop("run")
        .withColumn("is_longest", F.row_number().over(run_length_window) == 1)
    )


def summarize_streaks(activity: DataFrame) -> DataFrame:
    """Return each user's last posting day, latest and longest streaks, and active day count.

    Uses a single aggregation whose state is each user's set of days, so it supports streaming.
    """
    streak_expr = """
        aggregate(
            days,
            named_struct('day', CAST(NULL AS date), 'latest', 0L, 'longest', 1L),
            (so_far, day) -> if(
                datediff(day, so_far.day) = 1,
                named_struct(
                    'day', day,
                    'latest', so_far.latest + 1,
                    'longest', greatest(so_far.longest, so_far.latest + 1)),
                named_struct('day', day, 'latest', 1L, 'longest', so_far.longest)))
    """
    return (
        activity.filter("uid IS NOT NULL AND reg_dt IS NOT NULL")
        .groupBy("uid")
        .agg(F.sort_array(F.collect_set(to_day("reg_dt"))).alias("days"))
        .withColumn("walked", F.expr(streak_expr))
        .selectExpr(
            "uid",
            "walked.day AS last_day",
            "walked.latest AS latest_streak",
            "walked.longest AS longest_streak",
            "bigint(size(days)) AS active_days",
        )
    )


def daily_lapses(activity: DataFrame, as_of: date) -> DataFrame:
    """Count users who started, continued, resumed or broke a streak each day before ``as_of``."""
    user_window = Window.partitionBy("uid").orderBy("day")
    day_gaps = get_active_days(
        activity.filter(F.col("reg_dt") < timestamp_ntz_literal(as_of))
    ).select(
        "day",
        F.datediff("day", F.lag("day").over(user_window)).alias("since_previous"),
        F.datediff(F.lead("day").over(user_window), "day").alias("until_next"),
    )
    same_day_event = (
        F.when(F.col("since_previous").isNull(), "first")
        .when(F.col("since_previous") == 1, "kept")
        .otherwise("returned")
    )
    next_day_event = F.when(~F.col("until_next").eqNullSafe(1), "lapsed")
    events = day_gaps.select(
        F.stack(
            F.lit(2), "day", same_day_event, F.date_add("day", 1), next_day_event
        ).alias("activity_day", "event")
    )
    return (
        events.filter(
            F.col("event").isNotNull() & (F.col("activity_day") < F.lit(as_of))
        )
        .groupBy("activity_day")
        .agg(
            F.count_if(F.col("event") != "lapsed").alias("n_active"),
            *(
                F.count_if(F.col("event") == event).alias(f"n_{event}")
                for event in ("kept", "first", "returned", "lapsed")
            ),
        )
    )


def retention_cohorts(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute the fraction of each weekly sign-up cohort that posted, by week since sign-up."""
    cohorts = (
        users.filter("uid IS NOT NULL AND reg_dt IS NOT NULL")
        .groupBy("uid")
        .agg(week_start(F.min("reg_dt")).alias("cohort_week"))
    )
    active_weeks = (
        activity.select("uid", week_start("reg_dt").alias("week")).dropna().distinct()
    )
    active_counts = (
        active_weeks.join(cohorts, "uid")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7)").alias("week_no"),
        )
        .agg(F.count("*").alias("n_active"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    return active_counts.join(cohort_sizes, "cohort_week").selectExpr(
        "cohort_week",
        "week_no",
        "cohort_size",
        "n_active",
        "n_active / cohort_size AS retention",
    )


def compute_lapse_rate_by_push_count(
    users: DataFrame, activity: DataFrame, push_fatigue: DataFrame, as_of: date
) -> DataFrame:
    """Compute the previous day's lapse rate for users on a streak, by pushes received that day."""
    previous_day = previous_day_period(as_of)
    push_counts = (
        push_fatigue.filter(previous_day.covers("sent_at"))
        .groupBy("uid")
        .agg(F.count_distinct("sent_at").alias("n_pushes"))
    )
    return (
        _get_streak_status(users, activity, previous_day)
        .join(push_counts, "uid", "left")
        .groupBy(F.zeroifnull("n_pushes").alias("n_pushes"))
        .agg(F.count("*").alias("n_users"), F.count_if("has_lapsed").alias("n_lapsed"))
        .withColumn("lapse_rate", F.col("n_lapsed") / F.col("n_users"))
    )


def _get_streak_status(
    users: DataFrame, activity: DataFrame, previous_day: Period
) -> DataFrame:
    """Return the maximum stored streak and ``has_lapsed`` for each user with a positive streak."""
    streaks = users.filter("continue_num > 0").select("uid", "continue_num")
    posts = filter_posts_by_period(activity, previous_day).select(
        "uid", F.lit(True).alias("posted")
    )
    return (
        union_by_name(streaks, posts)
        .filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(
            F.max("continue_num").alias("continue_num"),
            (F.count("posted") == 0).alias("has_lapsed"),
        )
        .filter("continue_num IS NOT NULL")
    )
