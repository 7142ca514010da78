"""Small synthetic tables with frequent nulls, duplicates, ties and boundary values."""

import random
from datetime import timedelta
from decimal import Decimal

from tests.support import parse_ts, build_response_body, build_response_rows

BOUNDARY_INTEGERS = [-(2**63), 0, 2**63 - 1, None]
FLAGS = ["N"] * 12 + ["Y", "Y", "Y", None, "n", "N ", "N\n", ""]
CODES = [f"G{number}" for number in range(14)] + ["g1", "G2 ", ""]
NAMES = [
    "Iced Latte L",
    "iced latteL",
    "Iced Latte M",
    "녹차 라떼 🍵 세트",
    "녹차 라떼 🍵",
    "ab",
    None,
]
END_DATES = [
    "20240115",
    "2024-07-14T23:59:59",
    "2024.07.15",
    "2024-02-30",
    "2024",
    "",
    None,
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every input table, keyed by table name."""
    choice = random.Random(seed).choice
    uids, post_ids, article_ids = (
        [*range(1, count), *BOUNDARY_INTEGERS] for count in (22, 30, 16)
    )

    def random_ts():
        day = parse_ts("2024-01-16") - timedelta(
            days=choice([0, 1, 1, 1, 2, 2, 3, 4, 5, 9, 30, 31, 45])
        )
        seconds = choice(
            [0, 0, 1, 3599, 3600, 3 * 3600, 15 * 3600 - 1, 15 * 3600, 84600, 86399]
        )
        return choice([day + timedelta(seconds=seconds)] * 12 + [None])

    def random_count():
        return choice([None, -1, 0, 1, 2, 3])

    def random_price():
        return choice([None, 900, 1000, 1000])

    def random_rate():
        return choice([None, Decimal("0.00"), Decimal("2.50"), Decimal("2.50")])

    def generate_rows(count: int, **columns) -> list[dict]:
        rows = [
            {
                name: spec() if callable(spec) else choice(spec)
                for name, spec in columns.items()
            }
            for _ in range(count)
        ]
        return rows + rows[: count // 8]

    def generate_page(*extra_products: dict) -> str:
        products = generate_rows(
            5,
            goodsCode=CODES[3:],
            goodsName=NAMES,
            salePrice=[1000, 1000, "1000", " 999.5 ", "1,000", None],
            discountPrice=[900, 900, "", 800],
            discountRate=[2.5, 2.5, "2.495", 1000],
            Content=["x", None, {"goodsCode": "nested"}],
        )
        return build_response_body(*products, *extra_products)

    event_columns = {"del_yn": FLAGS, "reg_dt": random_ts, "del_dt": random_ts}
    changelog_columns = {
        "version_num": [None, 1, 1, 2, 3],
        "del_yn": FLAGS,
        "arrived_at": random_ts,
    }
    return {
        "users": generate_rows(
            45,
            uid=uids,
            del_yn=FLAGS,
            reg_dt=random_ts,
            continue_num=random_count,
            activity_num=random_count,
            following_num=random_count,
            follower_num=random_count,
        ),
        "activity": generate_rows(
            130,
            id=post_ids,
            uid=uids,
            reg_dt=random_ts,
            del_yn=FLAGS,
            like_cnt=random_count,
            reply_cnt=random_count,
        ),
        "activity_like": generate_rows(
            300,
            id=[*range(40), *BOUNDARY_INTEGERS],
            activity_id=post_ids,
            uid=uids,
            **event_columns,
        ),
        "reply": generate_rows(
            80,
            id=[*range(30), None],
            activity_id=[*post_ids, 99],
            uid=uids,
            **event_columns,
        ),
        "follow": generate_rows(260, uid=uids, following_uid=uids, **event_columns),
        "app_content": generate_rows(
            24, id=article_ids, del_yn=FLAGS, like_cnt=random_count
        ),
        "content_like": generate_rows(
            200, content_id=article_ids, uid=uids, **event_columns
        ),
        "push_fatigue": generate_rows(90, uid=uids, sent_at=random_ts),
        "feed_products": generate_rows(
            20,
            goodsCode=CODES[5:],
            goodsName=NAMES,
            brandName=["Cafe", "Cafe", "cafe", None],
            salePrice=random_price,
            discountPrice=random_price,
            discountRate=random_rate,
            endDate=END_DATES,
        ),
        "goods": generate_rows(
            24,
            goods_code=[*CODES[:10], "g6", "G7 "],
            goods_name=NAMES,
            brand_name=["Cafe", "Cafe", "cafe", None],
            sale_price=random_price,
            discount_price=random_price,
            discount_rate=random_rate,
            sale_yn=["Y", "Y", "Y", "N", "N", "n", None],
            buy_cnt=random_count,
            category_id=[None, 0, 1, 2, 2, 3],
            mod_dt=random_ts,
            **event_columns,
        ),
        "feed_responses": build_response_rows(
            {
                "2024-01-12": [generate_page(), generate_page()],
                "2024-01-10": [
                    generate_page(),
                    build_response_body(),
                    generate_page({}),
                ],
                "2024-01-11": [build_response_body()],
                "2024-01-13": [generate_page(), generate_page()[:-9], None, ""],
                "2024-01-14": [generate_page(), generate_page(), generate_page()],
                "2024-01-16": [generate_page(), build_response_body(), generate_page()],
            }
        ),
        "activity_log": generate_rows(90, id=post_ids, **changelog_columns),
        "activity_like_log": generate_rows(
            400,
            id=[1, 2, *BOUNDARY_INTEGERS],
            activity_id=[*post_ids, 99],
            **changelog_columns,
        ),
        "reply_log": generate_rows(
            150, id=[1, 2, None], activity_id=post_ids, **changelog_columns
        ),
    }
