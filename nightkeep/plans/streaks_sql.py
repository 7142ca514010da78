"""DuckDB reference queries for the streak and push jobs with their default parameters."""


def lapsed_users_sql(start: str, end: str) -> str:
    """Build a query for users with an active streak and no posts in ``[start, end)``."""
    return f"""
        SELECT uid, max(continue_num) AS continue_num
        FROM users u
        WHERE uid IS NOT NULL AND continue_num > 0 AND NOT EXISTS (
            SELECT 1 FROM activity a
            WHERE a.uid = u.uid AND a.reg_dt >= '{start}' AND a.reg_dt < '{end}')
        GROUP BY uid"""


def streak_after_reset_sql(lapsed_query: str) -> str:
    """Build an expression that resets the streak of the users returned by ``lapsed_query``."""
    return f"CASE WHEN uid IN (SELECT uid FROM ({lapsed_query})) THEN 0 ELSE continue_num END"


ACTIVE_DAYS = """
    SELECT DISTINCT uid, reg_dt::DATE AS day FROM activity
    WHERE uid IS NOT NULL AND reg_dt IS NOT NULL"""

PUSH_FATIGUE_CLEARED = """
    SELECT count(*) AS rows_before, 0::BIGINT AS rows_after, 'uid,sent_at' AS columns_after
    FROM push_fatigue"""

LAPSED_USERS = lapsed_users_sql("2024-01-15", "2024-01-16")

USERS_WITH_STREAKS_RESET = f"""
    SELECT * REPLACE ({streak_after_reset_sql(LAPSED_USERS)} AS continue_num) FROM users"""

_LAPSED_IN_SEOUL = lapsed_users_sql("2024-01-14 15:00:00", "2024-01-15 15:00:00")

USERS_WITH_STREAKS_RESET_IN_ZONE = f"""
    SELECT * REPLACE ({streak_after_reset_sql(_LAPSED_IN_SEOUL)} AS continue_num) FROM users"""

STREAK_RUNS = f"""
    WITH days AS ({ACTIVE_DAYS}),
    firsts AS (SELECT d.* FROM days d ANTI JOIN days e ON e.uid = d.uid AND e.day = d.day - 1),
    lasts AS (SELECT d.* FROM days d ANTI JOIN days e ON e.uid = d.uid AND e.day = d.day + 1)
    SELECT f.uid, f.day AS first_day, l.day AS last_day, (l.day - f.day + 1)::BIGINT AS n_days,
           row_number() OVER (PARTITION BY f.uid ORDER BY l.day - f.day DESC, f.day DESC) = 1
               AS is_longest
    FROM firsts f ASOF JOIN lasts l ON f.uid = l.uid AND f.day <= l.day"""

USERS_WITH_STREAKS_REBUILT = f"""
    SELECT u.* REPLACE (coalesce(DATE '2024-01-16' - r.first_day, 0)::BIGINT AS continue_num)
    FROM users u
    LEFT JOIN (SELECT * FROM ({STREAK_RUNS}) WHERE '2024-01-15' BETWEEN first_day AND last_day) r
        ON r.uid = u.uid"""

DAILY_LAPSES = f"""
    WITH days AS ({ACTIVE_DAYS}),
    today AS (SELECT *, day = min(day) OVER (PARTITION BY uid) AS is_first FROM days)
    SELECT coalesce(t.day, y.day + 1) AS activity_day,
           count(t.uid) AS n_active,
           count(*) FILTER (t.uid = y.uid) AS n_kept,
           count(*) FILTER (is_first) AS n_first,
           count(*) FILTER (NOT is_first AND y.uid IS NULL) AS n_returned,
           count(*) FILTER (t.uid IS NULL) AS n_lapsed
    FROM today t FULL JOIN days y ON y.uid = t.uid AND y.day + 1 = t.day
    GROUP BY 1 HAVING activity_day < '2024-01-16'"""

RETENTION_COHORTS = """
    WITH cohorts AS (
        SELECT uid, date_trunc('week', min(reg_dt))::DATE AS cohort_week,
               count(*) OVER (PARTITION BY cohort_week) AS cohort_size
        FROM users WHERE uid IS NOT NULL AND reg_dt IS NOT NULL GROUP BY uid)
    SELECT cohort_week, ((a.reg_dt::DATE - cohort_week) // 7)::INT AS week_no, cohort_size,
           count(DISTINCT uid) AS n_active, count(DISTINCT uid) / cohort_size AS retention
    FROM cohorts JOIN activity a USING (uid)
    WHERE a.reg_dt >= cohort_week
    GROUP BY 1, 2, 3"""

LAPSE_RATE_BY_PUSH_COUNT = f"""
    SELECT n_pushes, count(*) AS n_users, count(*) FILTER (has_lapsed) AS n_lapsed,
           n_lapsed / n_users AS lapse_rate
    FROM (
        SELECT (SELECT count(DISTINCT sent_at) FROM push_fatigue p
                WHERE p.uid = u.uid AND sent_at::DATE = '2024-01-15') AS n_pushes,
               uid IN (SELECT uid FROM ({LAPSED_USERS})) AS has_lapsed
        FROM (SELECT DISTINCT uid FROM users WHERE uid IS NOT NULL AND continue_num > 0) u)
    GROUP BY n_pushes"""
