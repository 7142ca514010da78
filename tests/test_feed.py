"""Tests for vendor response validation and type casting. All response bodies are synthetic."""

import hashlib
import json
import logging
import random
from decimal import Decimal

from nightkeep import schemas
from nightkeep.operators import feed
from nightkeep.plans import feed as jobs
from nightkeep.plans.steps import FEED_ISSUES
from nightkeep.sources.response_files import read_response_files, save_response_files
from nightkeep.sources.warehouse import Warehouse
from tests.support import (
    parse_ts,
    to_multiset,
    create_df,
    build_response_body,
    records,
    build_response_rows,
    write_tables,
)

SINGLE_PRODUCT_JSON = '"result":{"goodsList":[{"goodsCode":"A"}]}'
EXPECTED_STATUS_BY_BODY = {
    f'{{"code":"0000",{SINGLE_PRODUCT_JSON}}}': ("ok", 1),
    f'\n {{ {SINGLE_PRODUCT_JSON},\r\n"code" : "\\u0030000", "more": [1] }}\n': (
        "ok",
        1,
    ),
    '{"code":"0000","result":{"goodsList":[{},{},{"limitDay":{"x":1}}]}}': ("ok", 3),
    '{"code":"0000","result":{"goodsList":[]}}': ("empty", 0),
    '{"code":"0000","result":{"goodsList":null}}': ("empty", 0),
    '{"code":"0000","result":{"GoodsList":[{}]}}': ("empty", 0),
    '{"code":"0000","result":{}}': ("empty", 0),
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "null",
            "<html>",
            '{"code":"0000"}',
            '{"code":"0000","result":null}',
            '{"code":"0000","result":[]}',
            '{"code":"0000","result":""}',
            '{"code":"0000","result":"{}"}',
            '{"code":"0000","result":{"goodsList":{"goodsCode":"A"}}}',
            '{"code":"0000","result":{"goodsList":""}}',
            '{"code":"0000","result":{"goodsList":[{},null]}}',
            '{"code":"0000","result":{"goodsList":[{},1]}}',
            '{"code":"0000","result":{"goodsList":[[{}]]}}',
            '{"code":"0000","result":{"goodsList":[{"salePrice":NaN}]}}',
            '{"code":"0000","result":{"goodsList":[{"content":{unquoted}}]}}',
            '{"code":"0000","result":{"goodsList":[{},]}}',
            "{'code':'0000','result':{}}",
            f"{{{SINGLE_PRODUCT_JSON}}}",
            f'{{"code":0,{SINGLE_PRODUCT_JSON}}}',
            f'{{"code":0000,{SINGLE_PRODUCT_JSON}}}',
            f'{{"code":"0000 ",{SINGLE_PRODUCT_JSON}}}',
            f'{{"Code":"0000",{SINGLE_PRODUCT_JSON}}}',
            f'{{"code":"0000",{SINGLE_PRODUCT_JSON}',
            f'[{{"code":"0000",{SINGLE_PRODUCT_JSON}}}]',
            f'{{"code":"0000",{SINGLE_PRODUCT_JSON}}} and more',
            f'{{"code":"0000",{SINGLE_PRODUCT_JSON}}},{{}}',
            f'{{"code":"0000",{SINGLE_PRODUCT_JSON}}}]}}',
        ],
        ("invalid", 0),
    ),
}


def create_responses_df(spark, bodies):
    return create_df(
        spark, "feed_responses", build_response_rows({"2024-01-16": bodies})
    )


def load_staged_values(spark, field, json_literals):
    """Map each JSON literal to its staging table value when loaded into ``field``."""
    bodies = [
        '{"code":"0000","result":{"goodsList":[{"goodsCode":"%d", "%s" : %s }]}}'
        % (n, field, text)
        for n, text in enumerate(json_literals)
    ]
    loaded = dict(
        feed.load_feed(create_responses_df(spark, bodies))
        .select("goodsCode", field)
        .collect()
    )
    return {text: loaded[str(n)] for n, text in enumerate(json_literals)}


def get_expected_status(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "invalid"
    if not isinstance(document, dict) or document.get("code") != "0000":
        return "invalid"
    if not isinstance(document.get("result"), dict):
        return "invalid"
    products = document["result"].get("goodsList")
    if products is None or products == []:
        return "empty"
    is_list_of_objects = isinstance(products, list) and all(
        isinstance(p, dict) for p in products
    )
    return "ok" if is_list_of_objects else "invalid"


def test_classifies_responses_as_ok_empty_or_invalid(spark):
    rows = feed.with_status(
        create_responses_df(spark, EXPECTED_STATUS_BY_BODY)
    ).collect()
    assert {
        row.body: (row.status, row.n_products) for row in rows
    } == EXPECTED_STATUS_BY_BODY


def test_fuzzed_body_status_matches_strict_parser(spark):
    rng = random.Random(5)
    valid_body = build_response_body(
        {"goodsCode": "A", "content": {"a": [1.5]}}, {"limitDay": 3}
    )
    bodies = []
    for _ in range(3000):
        body = valid_body
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            patch = rng.choice(
                [*'{}[]",: 0e-\\\n', "", "", "null", "[]", "{}", ",{}", ",null"]
            )
            body = body[:offset] + patch + body[offset + rng.choice([0, 0, 1, 2, 9]) :]
        bodies.append(body)
    expected = {
        response_id: get_expected_status(body)
        for response_id, body in enumerate(bodies, start=1)
    }
    assert set(expected.values()) == {"ok", "empty", "invalid"}
    for operator in (feed.with_status, feed.listings):
        status_df = operator(create_responses_df(spark, bodies)).select(
            "response_id", "status"
        )
        assert dict(status_df.collect()) == expected


def test_product_fields_map_to_staging_columns(spark):
    product = {
        name: position if name in feed.NUMBER_FIELDS else f' {name} "한글"\\\t\n'
        for position, name in enumerate(feed.PRODUCT_FIELDS)
    }
    unknown_fields = {
        "unknown": 1,
        "GOODSCODE": "other",
        "bundle": {"goodsCode": "inner"},
    }
    staging_df = feed.load_feed(
        create_responses_df(spark, [build_response_body(product | unknown_fields)])
    )
    assert staging_df.schema == schemas.FEED_PRODUCTS
    assert [row.asDict() for row in staging_df.collect()] == [product]


def test_integer_cast_rounds_or_returns_null(spark):
    expected = {
        "30": 30,
        '"030"': 30,
        '" 30.0 "': 30,
        '"+.5"': 1,
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999999": 2,
        "1e3": 1000,
        "1e-999999999": 0,
        "0e99": 0,
        "9007199254740993.4": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.4": -(2**63),
        **dict.fromkeys(
            ["9223372036854775807.5", "1e999", "null", "true", "[1]", '{"a":1}']
        ),
        **dict.fromkeys(
            ['"4,500"', '""', '"none"', '"30\\n"', '"３０"', '"0x1e"', '"1d"', '"NaN"']
        ),
    }
    assert load_staged_values(spark, "salePrice", expected) == expected


def test_numeric_casts_respect_column_range_and_scale(spark):
    expected_days = {"2147483647": 2**31 - 1, "2147483648": None}
    assert load_staged_values(spark, "limitDay", expected_days) == expected_days
    expected_rates = {
        "7": Decimal("7.00"),
        "2.345": Decimal("2.35"),
        '"-2.345"': Decimal("-2.35"),
        "0.0049999999999999999999": Decimal("0.00"),
        "999.994": Decimal("999.99"),
        "999.995": None,
        "1000": None,
    }
    assert load_staged_values(spark, "discountRate", expected_rates) == expected_rates


def test_non_string_values_in_string_field_keep_raw_json(spark):
    nested = '{"a" : [1.0, "\\u00e9}"],\n"content":{}}'
    json_literals = ["30", "false", "1.50", "-0", "1E+2", "[ ]", nested]
    assert load_staged_values(spark, "content", json_literals) == {
        text: text for text in json_literals
    }


def test_json_like_text_inside_strings_is_preserved(spark):
    terms = 'see "mdCode": 1.50 and "content": {"a": 1}\\' * 3000
    body = build_response_body(
        {"content": terms, "mdCode": [1], "endDate": {"terms": terms}}
    )
    (row,) = feed.load_feed(create_responses_df(spark, [body])).collect()
    assert (row.content, row.mdCode, row.endDate) == (
        terms,
        "[1]",
        json.dumps({"terms": terms}),
    )


def test_field_quality_counts_duplicate_keys_once(spark):
    body = '{"code":"0000","result":{"goodsList":[{"limitDay":1,"limitDay":"x","a":null},{}]}}'
    assert to_multiset(
        feed.field_quality(create_responses_df(spark, [body])).drop("run_id")
    ) == to_multiset([("limitDay", True, 1, 1, 0, 1), ("a", False, 1, 1, 1, 0)])


def test_load_overwrites_staging_and_reports_feed_issues(
    spark, tmp_path, output_dir, caplog
):
    data_dir = write_tables(
        tmp_path,
        feed_products=[{"goodsCode": "stale"}],
        feed_responses=build_response_rows(
            {
                "2024-01-16": [
                    build_response_body({"goodsCode": "A"}, {"goodsCode": "A"}, {}),
                    "<html>",
                    build_response_body(),
                ],
                "2024-01-15": [build_response_body({"goodsCode": "older"}), "<older>"],
            }
        ),
    )
    with caplog.at_level(logging.WARNING, "nightkeep"):
        staging_df = jobs.load_feed(spark, data_dir, output_dir)
    assert to_multiset(staging_df.select("goodsCode")) == to_multiset(
        [("A",), ("A",), (None,)]
    )
    issues_df = Warehouse(spark, data_dir, output_dir).read(FEED_ISSUES)
    assert to_multiset(issues_df.select("severity", "body")) == to_multiset(
        [("error", "<html>"), ("warning", build_response_body())]
    )
    assert [record.levelname for record in caplog.records] == ["ERROR", "WARNING"]


def test_response_files_round_trip_byte_for_byte(spark, tmp_path):
    expected = [
        (1, "2024-01-16", "no line end"),
        (2, "2024-01-16", "no line end"),
        (3, "007", "\ufeffa\r\nb\rc\n\n"),
        (-4, "a/b=c %41+:밤", "\x00한글🍵"),
        (5, "", "\n"),
    ]
    rows = records("response_id run_id body", *expected, (6, "x", ""), (7, "x", None))
    responses_df = create_df(
        spark,
        "feed_responses",
        [r | {"fetched_at": parse_ts("2024-01-16")} for r in rows],
    )
    folder = str(tmp_path / "saved pages")
    assert save_response_files(responses_df, folder) == len(expected)
    assert save_response_files(responses_df, folder) == len(expected)
    assert to_multiset(
        read_response_files(spark, folder).drop("fetched_at")
    ) == to_multiset(expected)
    assert to_multiset(
        jobs.scan_feed_files(spark, str(tmp_path), folder=folder)
    ) == to_multiset(
        (
            response_id,
            run_id,
            len(body.encode()),
            hashlib.sha256(body.encode()).hexdigest(),
        )
        for response_id, run_id, body in expected
    )


def test_saved_files_can_be_loaded_into_staging(spark, tmp_path, empty_dir, output_dir):
    run_folder = tmp_path / "pages" / "run_id=2024-01-16"
    run_folder.mkdir(parents=True)
    (run_folder / "1.json").write_text(build_response_body({"goodsCode": "A"}))
    jobs.import_response_files(
        spark, empty_dir, output_dir, folder=str(run_folder.parent)
    )
    assert to_multiset(
        jobs.load_feed(spark, empty_dir, output_dir).select("goodsCode")
    ) == to_multiset("A")
