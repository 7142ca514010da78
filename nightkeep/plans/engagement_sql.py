"""DuckDB reference queries for the engagement reports, with exact counts for the estimates."""

from nightkeep.plans.counters_sql import (
    ACTUAL_FOLLOWER_COUNT,
    ACTUAL_LIKE_COUNT,
    ACTUAL_REPLY_COUNT,
)
from nightkeep.plans.streaks_sql import ACTIVE_DAYS

AUTHOR_ENGAGEMENT = f"""
    WITH posts AS (
        SELECT uid, id, {ACTUAL_LIKE_COUNT} AS n_likes, {ACTUAL_REPLY_COUNT} AS n_replies
        FROM (SELECT DISTINCT uid, id FROM activity WHERE del_yn = 'N') p),
    authors AS (
        SELECT uid, {ACTUAL_FOLLOWER_COUNT} AS n_followers
        FROM (SELECT DISTINCT uid FROM users WHERE del_yn = 'N' AND uid IS NOT NULL) p)
    SELECT uid, count(id) AS n_posts, coalesce(sum(n_likes), 0)::BIGINT AS likes_received,
           coalesce(sum(n_replies), 0)::BIGINT AS replies_received, n_followers
    FROM authors LEFT JOIN posts USING (uid)
    GROUP BY uid, n_followers"""

TOP_POSTS_BY_DAY = f"""
    SELECT post_day,
           (row_number() OVER (
               PARTITION BY post_day ORDER BY n_likes DESC, n_replies DESC, id))::INT AS place,
           id AS activity_id, n_likes, n_replies
    FROM (
        SELECT *, {ACTUAL_LIKE_COUNT} AS n_likes, {ACTUAL_REPLY_COUNT} AS n_replies
        FROM (
            SELECT id, min(reg_dt)::DATE AS post_day FROM activity
            WHERE del_yn = 'N' AND id IS NOT NULL AND reg_dt IS NOT NULL GROUP BY id) p)
    QUALIFY place <= 10"""

DUPLICATE_LIKES = """
    SELECT activity_id, count(DISTINCT id) AS n_likes, count(DISTINCT uid) AS n_likers,
           count(DISTINCT uid) FILTER (by_liker > 1) AS repeat_likers, max(by_liker) AS most_by_one
    FROM (
        SELECT *, count(DISTINCT id) OVER (PARTITION BY activity_id, uid) AS by_liker
        FROM activity_like
        WHERE del_yn = 'N' AND id IS NOT NULL AND activity_id IS NOT NULL AND uid IS NOT NULL)
    GROUP BY activity_id HAVING most_by_one > 1"""

EXACT_AUTHOR_REACH = """
    SELECT a.uid, count(DISTINCT r.uid) AS reach
    FROM activity a JOIN (FROM activity_like UNION ALL FROM reply) r ON r.activity_id = a.id
    WHERE a.del_yn = 'N' AND r.del_yn = 'N' AND a.uid IS NOT NULL AND r.uid IS NOT NULL
    GROUP BY a.uid"""

EXACT_ACTIVE_USERS = f"""
    WITH days AS ({ACTIVE_DAYS})
    SELECT activity_day, count(DISTINCT uid) FILTER (day = activity_day) AS users_1d,
           count(DISTINCT uid) FILTER (day > activity_day - 7) AS users_7d,
           count(DISTINCT uid) AS users_30d
    FROM (SELECT DISTINCT day AS activity_day FROM days)
    JOIN days ON day BETWEEN activity_day - 29 AND activity_day
    GROUP BY activity_day"""
