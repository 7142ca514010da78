"""DuckDB reference query for the account erasure report."""

from nightkeep.plans import counters_sql as true

_NOT_ERASED = "coalesce({} NOT IN (FROM erased), true)".format
_ON_REMAINING_POST = "coalesce(activity_id NOT IN (FROM gone_posts), true)"
_RETAIN_CONDITIONS = {
    "users": _NOT_ERASED("uid"),
    "activity": _NOT_ERASED("uid"),
    "activity_like": f"{_NOT_ERASED('uid')} AND {_ON_REMAINING_POST}",
    "reply": f"{_NOT_ERASED('uid')} AND {_ON_REMAINING_POST}",
    "follow": f"{_NOT_ERASED('uid')} AND {_NOT_ERASED('following_uid')}",
    "app_content": "true",
    "content_like": _NOT_ERASED("uid"),
    "push_fatigue": _NOT_ERASED("uid"),
}
_HAS_COUNTER_DRIFT = {
    "users": f"""activity_num IS DISTINCT FROM {true.ACTUAL_POST_COUNT}
        OR following_num IS DISTINCT FROM {true.ACTUAL_FOLLOWING_COUNT}
        OR follower_num IS DISTINCT FROM {true.ACTUAL_FOLLOWER_COUNT}""",
    "activity": f"""like_cnt IS DISTINCT FROM {true.ACTUAL_LIKE_COUNT}
        OR reply_cnt IS DISTINCT FROM {true.ACTUAL_REPLY_COUNT}""",
    "app_content": f"like_cnt IS DISTINCT FROM {true.ACTUAL_LIKER_COUNT}",
}
_PURGED_TABLE_CTES = ", ".join(
    f"{table} AS (FROM main.{table} WHERE {condition})"
    for table, condition in _RETAIN_CONDITIONS.items()
)
_REPORT_ROWS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM main.{table}) AS rows_before,
           count(*) AS rows_after,
           count(*) FILTER ({_HAS_COUNTER_DRIFT.get(table, "false")}) AS rows_changed
    FROM {table} p""" for table in _RETAIN_CONDITIONS)

CHANGES_PER_PURGED_TABLE = f"""
    WITH erased AS (
        SELECT uid FROM main.users WHERE del_yn = 'Y' AND uid IS NOT NULL
        EXCEPT SELECT uid FROM main.users WHERE del_yn = 'N'),
    gone_posts AS (
        SELECT id FROM main.activity WHERE id IS NOT NULL
        EXCEPT SELECT id FROM main.activity WHERE {_NOT_ERASED("uid")}),
    {_PURGED_TABLE_CTES} {_REPORT_ROWS}"""
