"""Tests for resetting and rebuilding streaks and clearing push counts."""

from datetime import date, timedelta

from nightkeep import schemas
from nightkeep.functions.dates import previous_day_period
from nightkeep.operators import streaks
from nightkeep.plans import streaks as jobs
from nightkeep.sources.warehouse import Warehouse
from tests.support import parse_ts, to_multiset, create_df, records, write_tables

AS_OF = date(2024, 1, 16)


def test_streak_resets_unless_user_posted_on_previous_calendar_day(spark):
    # uid, user del_yn, initial streak, reg_dt and del_yn of their only post, expected streak
    cases = [
        (1, "N", 3, "2024-01-15 00:00:00", "N", 3),
        (2, "N", 3, "2024-01-15 23:59:59.999999", "N", 3),
        (3, "N", 3, "2024-01-16 00:00:00", "N", 0),
        (4, "N", 3, "2024-01-14 23:59:59", "N", 0),
        (5, "N", 3, "2024-01-15 12:00:00", "Y", 3),
        (6, "Y", 3, None, "N", 0),
        (7, "N", None, None, "N", None),
        (8, "N", -1, None, "N", -1),
        (9, "N", 2, None, "N", 0),
        (9, "N", -1, None, "N", 0),
        (9, "N", None, None, "N", 0),
        (None, "N", 3, None, "N", 3),
    ]
    users = create_df(
        spark, "users", records("uid del_yn continue_num", *(c[:3] for c in cases))
    )
    posts = [(uid, time and parse_ts(time), flag) for uid, _, _, time, flag, _ in cases]
    activity = create_df(spark, "activity", records("uid reg_dt del_yn", *posts))
    result = streaks.reset_streaks(users, activity, AS_OF)
    assert to_multiset(result.select("uid", "continue_num")) == to_multiset(
        (c[0], c[-1]) for c in cases
    )
    lapsed = streaks.find_lapsed_users(users, activity, AS_OF)
    assert to_multiset(lapsed) == to_multiset([(3, 3), (4, 3), (6, 3), (9, 2)])


def test_previous_day_period_handles_time_zones_and_dst():
    assert previous_day_period(AS_OF, "Asia/Seoul") == (
        parse_ts("2024-01-14 15:00"),
        parse_ts("2024-01-15 15:00"),
    )
    start, end = previous_day_period(date(2024, 3, 11), "America/New_York")
    assert (start, end - start) == (parse_ts("2024-03-10 05:00"), timedelta(hours=23))


def test_rebuild_streaks_has_unbounded_lookback(spark):
    days_ago = [-1, 0, *range(1, 401), 402]
    posts = [(1, parse_ts("2024-01-16 09:00") - timedelta(days=n)) for n in days_ago]
    activity = create_df(spark, "activity", records("uid reg_dt", *posts, *posts))
    users = create_df(
        spark, "users", records("uid continue_num", (1, 0), (2, 5), (None, 5))
    )
    rebuilt = streaks.rebuild_streaks(users, activity, AS_OF)
    assert to_multiset(rebuilt.select("uid", "continue_num")) == to_multiset(
        [(1, 400), (2, 0), (None, 0)]
    )


def test_reset_is_noop_after_rebuild(spark, messy_dir, output_dir):
    rebuilt = jobs.rebuild_streaks(spark, messy_dir, output_dir)
    assert to_multiset(jobs.reset_streaks(spark, messy_dir, output_dir)) == to_multiset(
        rebuilt
    )


def test_clear_push_fatigue_preserves_schema_and_allows_appends(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path, push_fatigue=[{"uid": 1}, {"uid": 1}, {}])
    for rows_before in (3, 0):
        report = jobs.clear_push_fatigue(spark, data_dir, output_dir)
        assert to_multiset(report) == to_multiset([(rows_before, 0, "uid,sent_at")])
    warehouse = Warehouse(spark, data_dir, output_dir)
    assert warehouse.read("push_fatigue").schema == schemas.PUSH_FATIGUE
    warehouse.append("push_fatigue", create_df(spark, "push_fatigue", [{"uid": 2}]))
    assert to_multiset(warehouse.read("push_fatigue")) == to_multiset([(2, None)])
