"""DuckDB reference queries for each streaming job's output after all input is processed."""

from nightkeep.plans.counters_sql import CONTENT_WITH_LIKES_RECOUNTED
from nightkeep.plans.feed_sql import LISTINGS
from nightkeep.plans.nightly_sql import (
    ACTIVITY_AFTER_NIGHTLY_RUN,
    USERS_AFTER_NIGHTLY_RUN,
)
from nightkeep.plans.streaks_sql import STREAK_RUNS

ACTIVITY_COUNTERS = f"""
    SELECT DISTINCT id, like_cnt, reply_cnt FROM ({ACTIVITY_AFTER_NIGHTLY_RUN}) WHERE id IS NOT NULL"""

USER_COUNTERS = f"""
    SELECT DISTINCT uid, activity_num, following_num, follower_num
    FROM ({USERS_AFTER_NIGHTLY_RUN}) WHERE uid IS NOT NULL"""

ARTICLE_LIKERS = f"""
    SELECT DISTINCT id, like_cnt FROM ({CONTENT_WITH_LIKES_RECOUNTED}) WHERE id IS NOT NULL"""

DAILY_PUSHES = """
    SELECT uid, sent_at::DATE AS push_day, count(DISTINCT sent_at) AS n_pushes,
           min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM push_fatigue WHERE uid IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY ALL"""

USER_STREAKS = f"""
    SELECT uid, max(last_day) AS last_day, arg_max(n_days, first_day) AS latest_streak,
           max(n_days) AS longest_streak, sum(n_days)::BIGINT AS active_days
    FROM ({STREAK_RUNS}) GROUP BY uid"""

LANDED_POSTS = """
    SELECT destination, count(*) AS n_rows, count(DISTINCT uid) AS n_users
    FROM (
        SELECT DISTINCT *, reg_dt::DATE::VARCHAR AS destination FROM activity
        WHERE id IS NOT NULL AND uid IS NOT NULL AND reg_dt IS NOT NULL
        UNION ALL
        SELECT *, 'quarantine' FROM activity WHERE id IS NULL OR uid IS NULL OR reg_dt IS NULL)
    GROUP BY destination"""

EARLY_LIKES = """
    SELECT activity_id, count(DISTINCT id) AS early_likes, min(reg_dt) AS first_like_at
    FROM activity_like l
    WHERE del_yn = 'N' AND id IS NOT NULL AND EXISTS (
        SELECT 1 FROM activity a
        WHERE a.id = l.activity_id AND a.del_yn = 'N'
            AND l.reg_dt >= a.reg_dt AND l.reg_dt < a.reg_dt + INTERVAL 1 HOUR)
    GROUP BY activity_id"""

LATEST_LISTINGS = f"""
    SELECT goodsCode AS goods_code, goodsName AS goods_name, salePrice AS sale_price,
           discountPrice AS discount_price,
           min(run_id) OVER (PARTITION BY goodsCode) AS first_run_id, run_id AS last_run_id
    FROM ({LISTINGS}) WHERE goodsCode IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY goodsCode ORDER BY run_id DESC, response_id DESC, place DESC) = 1"""

LIKE_BALANCES = """
    WITH last_writes AS (
        FROM activity_like_log WHERE id IS NOT NULL AND version_num IS NOT NULL
        QUALIFY version_num = max(version_num) OVER (PARTITION BY id, activity_id)),
    likes AS (
        SELECT activity_id, count(*) FILTER (del_yn = 'N') > 0 AS stands FROM last_writes
        WHERE activity_id IN (SELECT id FROM activity WHERE del_yn = 'N') GROUP BY id, activity_id)
    SELECT id, count(*) FILTER (stands) AS like_cnt, count(*) FILTER (NOT stands) AS withdrawn_cnt
    FROM (SELECT DISTINCT id FROM activity WHERE id IS NOT NULL) posts
    LEFT JOIN likes ON activity_id = id GROUP BY id"""
