"""DuckDB reference queries for the database jobs."""

from nightkeep.plans.counters_sql import USERS_WITH_FOLLOWS_RECOUNTED

EXTRACTED_LIKES = (
    "SELECT id, activity_id, uid, del_yn, reg_dt, del_dt FROM activity_like"
)

CORRECTED_USERS = USERS_WITH_FOLLOWS_RECOUNTED
