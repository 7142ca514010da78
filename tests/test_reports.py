"""Report tests against hand-computed results on small inputs with nulls, duplicates and ties."""

from datetime import date
from decimal import Decimal

import pytest

from nightkeep.cli import JOBS
from nightkeep.threads import map_concurrently
from tests.support import (
    parse_ts,
    to_multiset,
    build_response_body,
    records,
    build_response_rows,
    write_tables,
)


def jan_date(day):
    return date(2024, 1, day)


def jan_ts(day, time="12:00"):
    return parse_ts(f"{jan_date(day)} {time}")


def build_priced_product(code, price, rate=None):
    return {
        "goodsCode": code,
        "salePrice": 10,
        "discountPrice": price,
        "discountRate": rate,
    }


def build_active_rows(columns, *rows):
    return [row | {"del_yn": "N"} for row in records(columns, *rows)]


# The second run has a malformed page, so it is skipped. The third has duplicate listings of A.
FIRST, BROKEN, THIRD, LAST = (f"2024-01-1{i}" for i in range(4))
FEED_RESPONSES = build_response_rows(
    {
        FIRST: [
            build_response_body(
                build_priced_product("A", 9),
                build_priced_product("B", None),
                build_priced_product(None, 1),
            )
        ],
        BROKEN: [build_response_body(build_priced_product("A", 1)), "{"],
        THIRD: [
            build_response_body(
                build_priced_product("A", 9), build_priced_product("C", 5)
            ),
            build_response_body(
                build_priced_product("A", 7), build_priced_product("A", 8)
            ),
            build_response_body(),
        ],
        LAST: [
            build_response_body(
                build_priced_product("A", 8, 20), build_priced_product("B", None)
            )
        ],
    }
)
ACTIVITIES = records(
    "uid reg_dt del_yn",
    *((1, jan_ts(day), "N") for day in (10, 11, 11, 14)),
    (1, jan_ts(13, "00:00"), "Y"),
    (2, jan_ts(11, "23:59:59"), None),
    (2, jan_ts(16), "N"),
    (3, None, "N"),
    (None, jan_ts(12), "N"),
)
USERS = [
    *build_active_rows("uid", (1,), (1,), (2,), (3,), (4,), (None,)),
    {"uid": 5, "del_yn": "n"},
]
FOLLOWS = [
    *build_active_rows(
        "uid following_uid",
        (1, 2),
        (1, 2),
        (2, 1),
        (1, 3),
        (1, 1),
        (5, 1),
        (1, 5),
        (None, 1),
    ),
    {"uid": 3, "following_uid": 1, "del_yn": "Y"},
]
WRITE_COLUMNS = "id activity_id version_num del_yn arrived_at"

CASES = {
    "orphan_audit": (
        {
            "users": records("uid del_yn", (1, "N"), (1, "Y"), (2, None), (None, "N")),
            "activity": [
                *build_active_rows("id uid", (7, 1), (7, 1), (8, 2), (9, 3), (9, None)),
                {"id": 6},
            ],
            "reply": build_active_rows("activity_id uid", (6, 1), (7, 1)),
            "follow": build_active_rows("uid following_uid", (1, 2)),
        },
        [
            ("activity.uid", 5, 1, 1, 1, 2),
            ("reply.uid", 2, 0, 0, 0, 2),
            ("reply.activity_id", 2, 0, 0, 1, 1),
            ("follow.uid", 1, 0, 0, 0, 1),
            ("follow.following_uid", 1, 0, 0, 1, 0),
            ("activity_like.uid", 0, 0, 0, 0, 0),
            ("activity_like.activity_id", 0, 0, 0, 0, 0),
            ("content_like.uid", 0, 0, 0, 0, 0),
            ("content_like.content_id", 0, 0, 0, 0, 0),
        ],
    ),
    "repeated_key_audit": (
        {
            "users": records(
                "uid del_yn", *[(1, None)] * 3, (2, "N"), (2, None), *[(None, "N")] * 4
            ),
            "follow": records("uid following_uid", (1, 2), (2, 1), (1, None)),
            "goods": records("goods_code", ("a",), ("A",), ("A ",)),
        },
        [
            ("users", 9, 4, 2, 2, 1, 3),
            ("follow", 3, 1, 2, 0, 0, 1),
            ("goods", 3, 0, 3, 0, 0, 1),
            *(
                (name, 0, 0, 0, 0, 0, 0)
                for name in ("activity", "activity_like", "reply")
            ),
            *((name, 0, 0, 0, 0, 0, 0) for name in ("app_content", "content_like")),
            ("feed_products", 0, 0, 0, 0, 0, 0),
        ],
    ),
    "flag_audit": (
        {
            "users": [
                {"del_yn": flag} for flag in ("N", "N", "n  ", " N", "N\n", "", None)
            ],
            "goods": [{"del_yn": "Y", "sale_yn": "N "}],
        },
        [
            ("users", "del_yn", "N", 2, False),
            ("users", "del_yn", "n  ", 1, True),
            *(("users", "del_yn", flag, 1, False) for flag in (" N", "N\n", "", None)),
            ("goods", "del_yn", "Y", 1, False),
            ("goods", "sale_yn", "N ", 1, True),
        ],
    ),
    "catalog_price_drift": (
        {
            "goods": build_active_rows(
                "goods_code sale_yn discount_price",
                *[("A", "Y", 9)] * 2,
                ("B", "Y", None),
                ("C", "y", 1),
                (None, "Y", 1),
            ),
            "feed_products": records(
                "goodsCode discountPrice",
                *[
                    ("A", 9),
                    ("A", 7),
                    ("A", 7),
                    ("A", None),
                    ("B", None),
                    ("C", 2),
                    (None, 2),
                ],
            ),
        },
        [("A", None, 9, None, 7, -2), ("A", None, 9, None, None, None)],
    ),
    "relist_candidates": (
        {
            "goods": build_active_rows(
                "goods_code sale_yn buy_cnt",
                *[
                    ("A", "N", 2),
                    ("A", "N", 2),
                    ("B", "N", None),
                    ("B", "n", 1),
                    (None, "N", 1),
                ],
            ),
            "feed_products": records(
                "goodsCode discountPrice",
                ("A", 9),
                ("A", 7),
                ("A", None),
                ("B", None),
                (None, 1),
            ),
        },
        [("A", None, None, True, 7)] * 2 + [("B", None, None, False, None)],
    ),
    "lookalike_codes": (
        {
            "goods": records(
                "goods_code sale_yn",
                *[("ab ", "Y"), ("ab ", None), ("Ab", "Y"), (" ab", "Y"), (None, "Y")],
            ),
            "feed_products": records("goodsCode", ("Ab",), ("AB",), ("AB",), (None,)),
        },
        [("ab ", "AB", 2, 1)],
    ),
    "expiring_goods": (
        {
            "goods": build_active_rows(
                "goods_code sale_yn", *((code, "Y") for code in "AABCD"), ("B", "N")
            ),
            "feed_products": records(
                "goodsCode endDate",
                *[("A", "20240115"), ("A", None), ("B", "2024-07-14T23:59:59")],
                *[("C", "2024-01-01"), ("C", "2024.07.15"), ("D", "2024-02-30")],
            ),
        },
        [("A", None, None, jan_date(15), -1)] * 2
        + [("B", None, None, date(2024, 7, 14), 180)],
    ),
    "feed_changes": (
        {"feed_responses": FEED_RESPONSES},
        [
            (THIRD, "A", "repriced", 10, 10, 9, 8),
            (THIRD, "B", "removed", 10, None, None, None),
            (THIRD, "C", "added", None, 10, None, 5),
            (LAST, "B", "added", None, 10, None, None),
            (LAST, "C", "removed", 10, None, 5, None),
        ],
    ),
    "feed_run_health": (
        {"feed_responses": FEED_RESPONSES},
        [
            (FIRST, True, 0, 0, 3, 1, 2, None, None, None),
            (BROKEN, False, 1, 0, 1, 0, 1, FIRST, 1, 0.5),
            (THIRD, True, 0, 1, 4, 0, 2, FIRST, 1, 0.5),
            (LAST, True, 0, 0, 2, 0, 2, THIRD, 1, 0.5),
        ],
    ),
    "product_price_history": (
        {"feed_responses": FEED_RESPONSES},
        [
            ("A", FIRST, THIRD, 10, 9, None, 1),
            ("A", THIRD, LAST, 10, 8, None, 1),
            ("A", LAST, None, 10, 8, Decimal(20), 1),
            ("B", FIRST, THIRD, 10, None, None, 1),
            ("B", LAST, None, 10, None, None, 1),
            ("C", THIRD, LAST, 10, 5, None, 1),
        ],
    ),
    "repeated_activity_likes": (
        {
            "activity_like": build_active_rows(
                "activity_id id uid",
                *[
                    (1, 1, 5),
                    (1, 2, 5),
                    (1, 3, 5),
                    (1, 3, 6),
                    (1, 4, None),
                    (1, None, 6),
                ],
                *[(2, 9, 5), (2, 9, 5), (None, 1, 5), (None, 2, 5)],
            )
        },
        [(1, 3, 2, 1, 3)],
    ),
    "author_engagement": (
        {
            "users": USERS,
            "follow": FOLLOWS,
            "activity": [
                *build_active_rows("id uid", (7, 1), (7, 1), (7, 2), (8, 1), (None, 1)),
                {"id": 9, "uid": 1},
            ],
            "activity_like": build_active_rows(
                "id activity_id", (1, 7), (1, 7), (1, 8), (None, 7), (2, 9)
            ),
            "reply": build_active_rows("id activity_id", (1, 8)),
        },
        [(1, 2, 2, 1, 3), (2, 1, 1, 0, 1), (3, 0, 0, 0, 1), (4, 0, 0, 0, 0)],
    ),
    "top_activities_by_day": (
        {
            "activity": build_active_rows(
                "id reg_dt",
                *((n, jan_ts(2)) for n in range(13)),
                (0, jan_ts(1)),
                (20, None),
            ),
            "activity_like": build_active_rows(
                "id activity_id", (1, 11), (1, 11), (1, 12), (None, 3)
            ),
            "reply": build_active_rows("id activity_id", (1, 12), (1, 10)),
        },
        [
            (jan_date(1), 1, 0, 0, 0),
            (jan_date(2), 1, 12, 1, 1),
            (jan_date(2), 2, 11, 1, 0),
            (jan_date(2), 3, 10, 0, 1),
        ]
        + [(jan_date(2), 3 + post_id, post_id, 0, 0) for post_id in range(1, 8)],
    ),
    "live_follow_counts": (
        {"users": USERS, "follow": FOLLOWS},
        [(1, 2, 1, 1), (2, 1, 1, 1), (3, 0, 1, 0), (4, 0, 0, 0)],
    ),
    "follower_history": (
        {
            "follow": records(
                "uid following_uid del_yn reg_dt del_dt",
                *[
                    (1, 9, "Y", jan_ts(1), jan_ts(4)),
                    (1, 9, None, jan_ts(2), jan_ts(5)),
                    (2, 9, "Y", jan_ts(5), jan_ts(7)),
                ],
                *[
                    (3, 9, "Y", jan_ts(2), jan_ts(2, "23:00")),
                    (4, 9, "Y", jan_ts(2), None),
                ],
                (5, 9, "N", None, None),
                *[(9, 9, "N", jan_ts(8), jan_ts(9))] * 2,
            )
        },
        [(9, jan_date(1), 1, 1), (9, jan_date(7), 0, -1), (9, jan_date(8), 1, 1)],
    ),
    "friend_circles": (
        {
            "users": USERS,
            "follow": FOLLOWS + build_active_rows("uid following_uid", (2, 4), (4, 2)),
        },
        [(1, 1, 3), (2, 1, 3), (4, 1, 3), (3, 3, 1)],
    ),
    "streak_runs": (
        {"activity": ACTIVITIES},
        [
            (1, jan_date(10), jan_date(11), 2, False),
            (1, jan_date(13), jan_date(14), 2, True),
            (2, jan_date(11), jan_date(11), 1, False),
            (2, jan_date(16), jan_date(16), 1, True),
        ],
    ),
    "daily_lapses": (
        {"activity": ACTIVITIES},
        [
            (jan_date(10), 1, 0, 1, 0, 0),
            (jan_date(11), 2, 1, 1, 0, 0),
            (jan_date(12), 0, 0, 0, 0, 2),
            (jan_date(13), 1, 0, 0, 1, 0),
            (jan_date(14), 1, 1, 0, 0, 0),
            (jan_date(15), 0, 0, 0, 0, 1),
        ],
    ),
    "retention_cohorts": (
        {
            "users": records(
                "uid reg_dt",
                (1, jan_ts(7)),
                (1, jan_ts(8)),
                (2, jan_ts(15)),
                (3, jan_ts(1)),
                (4, None),
            ),
            "activity": ACTIVITIES,
        },
        [(jan_date(1), 1, 2, 1, 0.5), (jan_date(15), 0, 1, 1, 1.0)],
    ),
    "push_load_and_lapses": (
        {
            "users": records(
                "uid continue_num", (1, 3), (1, 0), (2, 1), (3, 1), (4, 0), (None, 2)
            ),
            "activity": records(
                "uid reg_dt", (1, jan_ts(15, "00:00")), (2, jan_ts(16, "00:00"))
            ),
            "push_fatigue": records(
                "uid sent_at",
                *[
                    (1, jan_ts(15)),
                    (1, jan_ts(15)),
                    (2, jan_ts(15)),
                    (3, jan_ts(14)),
                    (3, None),
                    (4, jan_ts(15)),
                ],
            ),
        },
        [(0, 1, 1, 1.0), (1, 2, 1, 0.5)],
    ),
    "wrongly_reset_streaks": (
        {
            "activity": records(
                "id uid reg_dt",
                *((day, 1, jan_ts(day)) for day in (10, 11, 12, 14, 15, 16)),
                *[(None, 2, jan_ts(14)), (15, 2, jan_ts(15)), (None, 2, jan_ts(15))],
            ),
            "activity_log": records(
                "id arrived_at",
                *[
                    (10, jan_ts(13)),
                    (11, jan_ts(12, "00:05")),
                    (12, jan_ts(13, "00:04:59")),
                    (12, jan_ts(15)),
                ],
                *[(15, jan_ts(16)), (15, None), (16, jan_ts(18)), (None, jan_ts(20))],
            ),
        },
        [
            (1, jan_date(11), jan_ts(12, "00:05"), 2, False),
            (1, jan_date(15), jan_ts(16), 2, True),
        ],
    ),
    "activity_counter_history": (
        {
            "activity_log": records(
                "id version_num del_yn arrived_at",
                (1, 1, "N", jan_ts(2)),
                (1, 2, "Y", jan_ts(8, "03:10")),
            ),
            "activity_like_log": records(
                WRITE_COLUMNS,
                *[
                    (1, 1, 1, "N", jan_ts(1)),
                    (2, 1, 2, "Y", jan_ts(3)),
                    (2, 1, 1, "N", jan_ts(4)),
                ],
                *[
                    (3, 1, 1, "N", jan_ts(5, "03:00")),
                    (3, 1, 1, "Y", jan_ts(5)),
                    (4, 2, 1, "N", jan_ts(1)),
                ],
            ),
            "reply_log": records(
                WRITE_COLUMNS,
                (1, 1, 1, "N", jan_ts(5, "03:00")),
                (2, 1, None, "N", jan_ts(1)),
            ),
        },
        [
            (1, "like_cnt", jan_date(3), 1, 1),
            (1, "like_cnt", jan_date(6), 2, 1),
            (1, "like_cnt", jan_date(9), 0, -2),
            (1, "reply_cnt", jan_date(5), 1, 1),
            (1, "reply_cnt", jan_date(8), 0, -1),
        ],
    ),
    "stream_like_withdrawals": (
        {
            "activity": records(
                "id del_yn", (1, "N"), (1, "Y"), (2, "Y"), (3, "N"), (None, "N")
            ),
            "activity_like_log": records(
                "id activity_id version_num del_yn",
                *[
                    (1, 1, 1, "N"),
                    (2, 1, 2, "Y"),
                    (3, 1, 2, "Y"),
                    (4, 1, 1, "N"),
                    (5, 2, 1, "N"),
                ],
                *[
                    (1, 1, 2, None),
                    (2, 1, 1, "N"),
                    (3, 1, 3, "N"),
                    (4, 1, 1, "Y"),
                    (6, 9, 1, "N"),
                ],
                (7, 1, None, "N"),
            ),
        },
        [(1, 2, 2), (2, 0, 0), (3, 0, 0)],
    ),
    "recount_counters_case_blind": (
        {
            "app_content": records(
                "id del_yn", (1, "n "), (1, "Y"), (2, " N"), (None, "N")
            ),
            "content_like": records(
                "content_id uid del_yn",
                (1, 1, "n"),
                (1, 2, "N  "),
                (1, 3, "N\t"),
                (2, 1, "N"),
            ),
        },
        [
            ("app_content.like_cnt", *row)
            for row in [(1, "n ", 2), (1, "Y", 2), (2, " N", 0), (None, "N", 0)]
        ],
    ),
    "purge_deleted_users": (
        {
            "users": records(
                "uid del_yn activity_num following_num follower_num",
                *[
                    (1, "Y", 0, 0, 0),
                    (1, "n", 0, 0, 0),
                    (2, "Y", 1, 0, 0),
                    (2, "N", 1, 1, 1),
                ],
                (None, "Y", 0, 0, 0),
            ),
            "activity": build_active_rows(
                "id uid like_cnt reply_cnt", (7, 1, 0, 0), (8, 1, 2, 0), (8, 2, 2, 0)
            ),
            "activity_like": build_active_rows(
                "id activity_id uid", (1, 7, 2), (2, 8, 1), (3, 8, 2), (4, 99, None)
            ),
            "follow": build_active_rows("uid following_uid", (1, 2), (2, 1)),
            "push_fatigue": [{"uid": 1}, {"uid": 2}, {"uid": 2}, {}],
        },
        [
            ("users", 5, 3, 1),
            ("activity", 3, 1, 1),
            ("activity_like", 4, 2, 0),
            ("follow", 2, 0, 0),
            ("push_fatigue", 4, 3, 0),
            *((name, 0, 0, 0) for name in ("reply", "app_content", "content_like")),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Collect each selected job's rows concurrently, since jobs this small are mostly idle."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    data_dirs = {
        job: write_tables(tmp_path_factory.mktemp(job), **CASES[job][0])
        for job in (item.callspec.params["job"] for item in module_tests)
    }
    return map_concurrently(
        spark, lambda job: to_multiset(JOBS[job](spark, data_dirs[job])), data_dirs
    )


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == to_multiset(CASES[job][1])
