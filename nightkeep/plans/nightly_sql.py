"""Expected nightly tables and reports (default parameters), as DuckDB reference queries."""

from nightkeep.plans import catalog_sql, counters_sql, feed_sql, streaks_sql
from nightkeep.plans.counters_sql import (
    ACTUAL_FOLLOWER_COUNT,
    ACTUAL_FOLLOWING_COUNT,
    ACTUAL_LIKE_COUNT,
    ACTUAL_POST_COUNT,
    ACTUAL_REPLY_COUNT,
)


def _diff_counts_sql(before: str, after: str) -> str:
    return f"""
        (SELECT count(*) FROM {before}) AS rows_before,
        (SELECT count(*) FROM {after}) AS rows_after,
        (SELECT count(*) FROM (FROM {after} EXCEPT ALL FROM {before})) AS rows_changed"""


_STREAK_AFTER_RESET = streaks_sql.streak_after_reset_sql(streaks_sql.LAPSED_USERS)

USERS_AFTER_NIGHTLY_RUN = f"""
    SELECT * REPLACE (
        {_STREAK_AFTER_RESET} AS continue_num, {ACTUAL_POST_COUNT} AS activity_num,
        {ACTUAL_FOLLOWING_COUNT} AS following_num, {ACTUAL_FOLLOWER_COUNT} AS follower_num)
    FROM users p"""

ACTIVITY_AFTER_NIGHTLY_RUN = f"""
    SELECT * REPLACE ({ACTUAL_LIKE_COUNT} AS like_cnt, {ACTUAL_REPLY_COUNT} AS reply_cnt) FROM activity p"""

TABLES_AFTER_NIGHTLY_RUN = {
    "push_fatigue": "FROM push_fatigue LIMIT 0",
    "users": USERS_AFTER_NIGHTLY_RUN,
    "feed_products": feed_sql.LATEST_PRODUCTS,
    "goods": catalog_sql.GOODS_AFTER_SYNC,
    "activity": ACTIVITY_AFTER_NIGHTLY_RUN,
    "app_content": counters_sql.CONTENT_WITH_LIKES_RECOUNTED,
}

# One CTE per job, holding the state of its target table after that job in a sequential run.
_SEQUENTIAL_JOB_CTES = f"""
    verdict AS MATERIALIZED (SELECT {catalog_sql.LATEST_RUN_IS_VALID} AS is_sound),
    clear_push_fatigue AS (FROM push_fatigue LIMIT 0),
    reset_streaks AS ({streaks_sql.USERS_WITH_STREAKS_RESET}),
    load_feed AS MATERIALIZED (
        FROM ({feed_sql.LATEST_PRODUCTS}) WHERE (FROM verdict)
        UNION ALL FROM feed_products WHERE NOT (FROM verdict)),
    delist_missing_goods AS (
        FROM ({catalog_sql.goods_after_delisting_sql("load_feed")}) WHERE (FROM verdict)
        UNION ALL FROM goods WHERE NOT (FROM verdict)),
    insert_new_goods AS (
        FROM delist_missing_goods
        UNION ALL FROM ({catalog_sql.inserted_goods_sql("load_feed")}) WHERE (FROM verdict)),
    recount_activity_likes AS ({counters_sql.ACTIVITY_WITH_LIKES_RECOUNTED}),
    recount_activity_replies AS ({ACTIVITY_AFTER_NIGHTLY_RUN}),
    recount_content_likes AS ({counters_sql.CONTENT_WITH_LIKES_RECOUNTED}),
    recount_user_activity AS (SELECT * REPLACE ({ACTUAL_POST_COUNT} AS activity_num) FROM reset_streaks p),
    recount_follows AS ({USERS_AFTER_NIGHTLY_RUN})"""

_LAST_JOB_BY_TABLE = {
    "push_fatigue": "clear_push_fatigue",
    "users": "recount_follows",
    "feed_products": "load_feed",
    "goods": "insert_new_goods",
    "activity": "recount_activity_replies",
    "app_content": "recount_content_likes",
}

CHANGES_PER_TABLE = f"WITH {_SEQUENTIAL_JOB_CTES} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {_diff_counts_sql(table, job)}"
    for table, job in _LAST_JOB_BY_TABLE.items()
)

_STATE_BEFORE_JOB = {
    "clear_push_fatigue": "push_fatigue",
    "reset_streaks": "users",
    "load_feed": "feed_products",
    "delist_missing_goods": "goods",
    "insert_new_goods": "delist_missing_goods",
    "recount_activity_likes": "activity",
    "recount_activity_replies": "recount_activity_likes",
    "recount_content_likes": "app_content",
    "recount_user_activity": "reset_streaks",
    "recount_follows": "recount_user_activity",
}

CHANGES_PER_JOB_ACROSS_RESTART = f"WITH {_SEQUENTIAL_JOB_CTES} " + " UNION ALL ".join(
    f"""SELECT {job_no} AS job_no, '{job}' AS job_name, {1 if job_no < 5 else 2} AS attempt,
        {_diff_counts_sql(before, job)}"""
    for job_no, (job, before) in enumerate(_STATE_BEFORE_JOB.items(), start=1)
)

_STANDALONE_JOBS = (
    ("clear_push_fatigue", "push_fatigue", "FROM push_fatigue LIMIT 0"),
    ("reset_streaks", "users", streaks_sql.USERS_WITH_STREAKS_RESET),
    ("load_feed", "feed_products", feed_sql.LATEST_PRODUCTS),
    ("delist_missing_goods", "goods", catalog_sql.GOODS_AFTER_DELISTING),
    ("insert_new_goods", "goods", catalog_sql.GOODS_AFTER_INSERTING),
    ("recount_activity_likes", "activity", counters_sql.ACTIVITY_WITH_LIKES_RECOUNTED),
    (
        "recount_activity_replies",
        "activity",
        counters_sql.ACTIVITY_WITH_REPLIES_RECOUNTED,
    ),
    ("recount_content_likes", "app_content", counters_sql.CONTENT_WITH_LIKES_RECOUNTED),
    ("recount_user_activity", "users", counters_sql.USERS_WITH_POSTS_RECOUNTED),
    ("recount_follows", "users", counters_sql.USERS_WITH_FOLLOWS_RECOUNTED),
)

CHANGES_PER_STANDALONE_JOB = " UNION ALL ".join(
    f"SELECT '{job}' AS job_name, '{table}' AS table_name, {_diff_counts_sql(table, f'({after})')}"
    for job, table, after in _STANDALONE_JOBS
)
