"""DuckDB reference queries for the counter jobs."""


def live_count_sql(
    parent: str, key: str, child: str, foreign_key: str, distinct_column: str
) -> str:
    """Build a distinct count over active children of ``p``, or 0 if its key has no active row."""
    return f"""
        CASE WHEN p.{key} IN (SELECT {key} FROM {parent} WHERE del_yn = 'N')
             THEN (SELECT count(DISTINCT c.{distinct_column}) FROM {child} c
                   WHERE c.{foreign_key} = p.{key} AND c.del_yn = 'N')
             ELSE 0 END"""


ACTUAL_LIKE_COUNT = live_count_sql(
    "activity", "id", "activity_like", "activity_id", "id"
)
ACTUAL_REPLY_COUNT = live_count_sql("activity", "id", "reply", "activity_id", "id")
ACTUAL_LIKER_COUNT = live_count_sql(
    "app_content", "id", "content_like", "content_id", "uid"
)
ACTUAL_POST_COUNT = live_count_sql("users", "uid", "activity", "uid", "id")
ACTUAL_FOLLOWING_COUNT = """
    (SELECT count(DISTINCT f.following_uid) FROM follow f WHERE f.uid = p.uid AND f.del_yn = 'N')"""
ACTUAL_FOLLOWER_COUNT = """
    (SELECT count(DISTINCT f.uid) FROM follow f WHERE f.following_uid = p.uid AND f.del_yn = 'N')"""

ACTIVITY_WITH_LIKES_RECOUNTED = (
    f"SELECT * REPLACE ({ACTUAL_LIKE_COUNT} AS like_cnt) FROM activity p"
)

ACTIVITY_WITH_REPLIES_RECOUNTED = (
    f"SELECT * REPLACE ({ACTUAL_REPLY_COUNT} AS reply_cnt) FROM activity p"
)

CONTENT_WITH_LIKES_RECOUNTED = (
    f"SELECT * REPLACE ({ACTUAL_LIKER_COUNT} AS like_cnt) FROM app_content p"
)

USERS_WITH_POSTS_RECOUNTED = (
    f"SELECT * REPLACE ({ACTUAL_POST_COUNT} AS activity_num) FROM users p"
)

USERS_WITH_FOLLOWING_RECOUNTED = f"""
    SELECT * REPLACE ({ACTUAL_FOLLOWING_COUNT} AS following_num) FROM users p"""

USERS_WITH_FOLLOWERS_RECOUNTED = f"""
    SELECT * REPLACE ({ACTUAL_FOLLOWER_COUNT} AS follower_num) FROM users p"""

USERS_WITH_FOLLOWS_RECOUNTED = f"""
    SELECT * REPLACE ({ACTUAL_FOLLOWING_COUNT} AS following_num, {ACTUAL_FOLLOWER_COUNT} AS follower_num)
    FROM users p"""

_CHANGED_SINCE_WATERMARK = "greatest(reg_dt, del_dt) >= TIMESTAMP '2024-01-15 03:00:00'"

ACTIVITY_AFTER_INCREMENTAL_RECOUNT = f"""
    SELECT * REPLACE (
        CASE WHEN id IN (SELECT activity_id FROM activity_like WHERE {_CHANGED_SINCE_WATERMARK})
             THEN {ACTUAL_LIKE_COUNT} ELSE like_cnt END AS like_cnt,
        CASE WHEN id IN (SELECT activity_id FROM reply WHERE {_CHANGED_SINCE_WATERMARK})
             THEN {ACTUAL_REPLY_COUNT} ELSE reply_cnt END AS reply_cnt)
    FROM activity p"""

COUNTER_DRIFT = f"""
    SELECT *, stored_value - true_value AS drift
    FROM (
        SELECT 'users.activity_num', uid, activity_num, {ACTUAL_POST_COUNT} FROM users p
        UNION ALL SELECT 'users.following_num', uid, following_num, {ACTUAL_FOLLOWING_COUNT} FROM users p
        UNION ALL SELECT 'users.follower_num', uid, follower_num, {ACTUAL_FOLLOWER_COUNT} FROM users p
        UNION ALL SELECT 'activity.like_cnt', id, like_cnt, {ACTUAL_LIKE_COUNT} FROM activity p
        UNION ALL SELECT 'activity.reply_cnt', id, reply_cnt, {ACTUAL_REPLY_COUNT} FROM activity p
        UNION ALL SELECT 'app_content.like_cnt', id, like_cnt, {ACTUAL_LIKER_COUNT} FROM app_content p
    ) readings(counter_name, parent_id, stored_value, true_value)
    WHERE stored_value IS DISTINCT FROM true_value"""

_CASE_INSENSITIVE_COUNTS = [
    ("users", "uid", "activity_num", ACTUAL_POST_COUNT),
    ("users", "uid", "following_num", ACTUAL_FOLLOWING_COUNT),
    ("users", "uid", "follower_num", ACTUAL_FOLLOWER_COUNT),
    ("activity", "id", "like_cnt", ACTUAL_LIKE_COUNT),
    ("activity", "id", "reply_cnt", ACTUAL_REPLY_COUNT),
    ("app_content", "id", "like_cnt", ACTUAL_LIKER_COUNT),
]
COUNTERS_RECOUNTED_CASE_INSENSITIVE = " UNION ALL ".join(f"""
    SELECT '{table}.{column}' AS counter_name, {key} AS parent_id, del_yn,
           {count_sql.replace("del_yn = 'N'", "del_yn SIMILAR TO '[Nn] *'")} AS counter_value
    FROM {table} p""" for table, key, column, count_sql in _CASE_INSENSITIVE_COUNTS)
