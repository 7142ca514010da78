"""Expected output of the change-log reports (default parameters), as DuckDB reference queries."""

INCORRECT_RESETS = """
    WITH days AS (
        SELECT uid, reg_dt::DATE AS day,
               min(coalesce((SELECT min(arrived_at) FROM activity_log l WHERE l.id = a.id), reg_dt))
                   AS arrived
        FROM activity a WHERE uid IS NOT NULL AND reg_dt < DATE '2024-01-16' GROUP BY ALL),
    starts AS (
        SELECT uid, day FROM days d
        WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.uid = d.uid AND e.day = d.day - 1))
    SELECT uid, day AS missed_day, arrived AS first_arrived_at,
           day - (SELECT max(s.day) FROM starts s WHERE s.uid = d.uid AND s.day <= d.day) + 1
               AS true_streak,
           (SELECT count(*) FROM days e WHERE e.uid = d.uid AND e.day >= d.day)
               = DATE '2024-01-16' - day AS still_running
    FROM days d ANTI JOIN starts USING (uid, day)
    WHERE arrived >= day + INTERVAL '1 day 5 minutes'"""


def _counter_changes_sql(name: str, log_table: str, recount_time: str) -> str:
    """Build a query for the daily changes to counter ``name``.

    Each post is recounted on every day a write to it or its child rows could first become visible.
    """
    return f"""
        WITH posts AS (FROM activity_log WHERE COLUMNS(* EXCLUDE del_yn) IS NOT NULL),
        children AS (FROM {log_table} WHERE COLUMNS(* EXCLUDE del_yn) IS NOT NULL),
        days AS (
            SELECT DISTINCT post, arrived_at::DATE + later::INT AS day
            FROM (SELECT id AS post, arrived_at FROM posts
                  UNION SELECT activity_id, arrived_at FROM children), range(2) r(later)
            WHERE day <= DATE '2024-01-16'),
        post_rows AS (
            SELECT post, day, del_yn FROM days JOIN posts ON id = post
            WHERE arrived_at < day + TIME '{recount_time}'
            QUALIFY version_num = max(version_num) OVER (PARTITION BY post, day)),
        child_rows AS (
            SELECT post, day, id, del_yn FROM days JOIN children ON activity_id = post
            WHERE arrived_at < day + TIME '{recount_time}'
            QUALIFY version_num = max(version_num) OVER (PARTITION BY post, day, id)),
        counted AS (
            SELECT post, day, count(DISTINCT id) AS n
            FROM days LEFT JOIN (
                FROM child_rows JOIN post_rows USING (post, day, del_yn) WHERE del_yn = 'N'
            ) live USING (post, day) GROUP BY ALL)
        SELECT post AS activity_id, '{name}' AS counter_name, day AS recount_day,
               n AS counter_value,
               n - lag(n, 1, 0) OVER (PARTITION BY post ORDER BY day) AS net_change
        FROM counted QUALIFY net_change <> 0"""


COUNTER_HISTORY = f"""
    ({_counter_changes_sql("like_cnt", "activity_like_log", "03:00")})
    UNION ALL ({_counter_changes_sql("reply_cnt", "reply_log", "03:15")})"""
