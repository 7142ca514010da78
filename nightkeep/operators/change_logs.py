"""Change log replay for posts, likes and replies.

Each log row holds a ``version_num`` and the deletion flag after that write. Rows may be missing,
duplicated or out of order, so the *state* of an id comes from its highest version. If rows for
that version conflict, a non-deleted row takes precedence.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightkeep.functions.dates import to_day
from nightkeep.functions.flags import is_not_deleted
from nightkeep.operators.joins import lookup, union_by_name

LIKE_KEY = ("activity_id", "id")
# Nightly job run times, as offsets from midnight.
RESET_TIME = timedelta(minutes=5)
RECOUNT_TIMES = {
    "like_cnt": timedelta(hours=3),
    "reply_cnt": timedelta(hours=3, minutes=15),
}


def extract_like_states(like_log: DataFrame) -> DataFrame:
    """Return the like key and ``state`` of each log row with a non-null key and version."""
    return like_log.dropna(subset=[*LIKE_KEY, "version_num"]).select(
        *LIKE_KEY, _versioned_state()
    )


def latest_states(writes: DataFrame) -> DataFrame:
    """Return the latest state per like from ``extract_like_states`` or this function's output."""
    return writes.groupBy(*LIKE_KEY).agg(F.max("state").alias("state"))


def compute_like_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the change in each post's active and withdrawn likes from the ``incoming`` states."""
    combined = union_by_name(existing.withColumn("before", F.col("state")), incoming)
    per_like = combined.groupBy(*LIKE_KEY).agg(
        *(F.max(name).alias(name) for name in ("before", "state"))
    )

    def compute_delta(is_active: bool) -> Column:
        after, before = (
            F.col(f"{name}.live").eqNullSafe(is_active) for name in ("state", "before")
        )
        return F.sum(after.cast("long") - before.cast("long"))

    return per_like.groupBy(F.col("activity_id").alias("id")).agg(
        compute_delta(True).alias("like_cnt"),
        compute_delta(False).alias("withdrawn_cnt"),
    )


def find_incorrect_resets(
    activity: DataFrame, activity_log: DataFrame, as_of: date
) -> DataFrame:
    """Find days before ``as_of`` that extended a streak but whose posts all arrived after reset.

    A post's arrival time is the earliest ``arrived_at`` for its id, falling back to ``reg_dt``.
    """
    arrivals = activity_log.groupBy("id").agg(F.min("arrived_at").alias("arrived_at"))
    posts = activity.select("id", "uid", "reg_dt", to_day("reg_dt").alias("missed_day"))
    day = F.col("missed_day")
    posting_days = (
        lookup(posts.filter(F.isnotnull("uid") & (day < F.lit(as_of))), arrivals, "id")
        .groupBy("uid", day)
        .agg(F.min(F.coalesce("arrived_at", "reg_dt")).alias("first_arrived_at"))
    )
    # Gaps and islands: the day minus its row number is constant across consecutive days.
    streak_id = F.unix_date(day) - F.row_number().over(
        Window.partitionBy("uid").orderBy(day)
    )
    streak_window = Window.partitionBy("uid", "run")
    streaks = posting_days.withColumn("run", streak_id).select(
        *posting_days.columns,
        F.row_number()
        .over(streak_window.orderBy(day))
        .cast("long")
        .alias("true_streak"),
        (F.max(day).over(streak_window) == F.lit(as_of - timedelta(days=1))).alias(
            "still_running"
        ),
    )
    is_late = _first_day_seen("first_arrived_at", RESET_TIME) > F.date_add(day, 1)
    return streaks.filter(is_late & (F.col("true_streak") > 1))


def build_counter_history(
    activity_log: DataFrame, child_logs: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Return each post counter's value for every day through ``as_of`` when a recount changed it.

    ``child_logs`` maps counter names to change logs. Changes are first aggregated to one row per
    id and day, so window partition sizes are bounded by the number of days.
    """

    def extract_changes(
        log: DataFrame, counter_name: str, post_key: str, child_id: Column
    ) -> DataFrame:
        return log.dropna(subset=[post_key, "id", "version_num", "arrived_at"]).select(
            F.col(post_key).alias("activity_id"),
            F.lit(counter_name).alias("counter_name"),
            child_id.alias("child"),
            _first_day_seen("arrived_at", RECOUNT_TIMES[counter_name]).alias(
                "recount_day"
            ),
            _versioned_state(),
        )

    changes = union_by_name(
        *(
            extract_changes(log, name, "activity_id", F.col("id"))
            for name, log in child_logs.items()
        ),
        *(
            extract_changes(activity_log, name, "id", F.lit(None))
            for name in child_logs
        ),
    ).filter(F.col("recount_day") <= F.lit(as_of))
    counter_key = ("activity_id", "counter_name")
    record_window = Window.partitionBy(*counter_key, "child").orderBy("recount_day")
    deltas = (
        changes.groupBy(*counter_key, "child", "recount_day")
        .agg(F.max("state").alias("state"))
        .withColumn("live", F.max("state").over(record_window)["live"].cast("int"))
        .withColumn("turn", F.col("live") - F.lag("live", 1, 0).over(record_window))
    )
    counter_window = Window.partitionBy(*counter_key).orderBy("recount_day")
    counter_value = F.sum("children").over(counter_window) * F.sum("post").over(
        counter_window
    )
    return (
        deltas.groupBy(*counter_key, "recount_day")
        .agg(
            F.expr("sum(nvl2(child, turn, 0)) children"),
            F.expr("sum(nvl2(child, 0, turn)) post"),
        )
        .select(*counter_key, "recount_day", counter_value.alias("counter_value"))
        .withColumn(
            "net_change",
            F.col("counter_value") - F.lag("counter_value", 1, 0).over(counter_window),
        )
        .filter("net_change != 0")
    )


def _versioned_state() -> Column:
    return F.struct(
        "version_num", is_not_deleted().eqNullSafe(True).alias("live")
    ).alias("state")


def _first_day_seen(arrival_column: str, job_time: timedelta) -> Column:
    """Return the first day on which the row is visible to a job that runs at ``job_time``."""
    return F.date_add(to_day(F.col(arrival_column) - F.lit(job_time)), 1)
