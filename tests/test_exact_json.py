"""Test exact JSON parsing across nesting depths, lengths and formats using synthetic pages."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from nightkeep.functions.exact_json import parse_document
from nightkeep.functions.json_text import needs_exact_parse
from nightkeep.operators import feed
from tests.support import create_df, build_response_body, build_response_rows

SINGLE_FIELD_SCHEMA = StructType().add("a", StringType())
JSON_FRAGMENTS = [
    *'[]{},: \n"\\',
    '"k"',
    '"k":',
    "1.50",
    "-",
    "0",
    "e5",
    "null",
    "true",
    "nul",
]


def with_product(fields):
    return '{"code":"0000","result":{"goodsList":[{' + fields + "}]}}"


def build_nested_json(depth):
    return "[ " * depth + "1.50" + " ]" * depth


def create_responses_df(spark, bodies):
    return create_df(
        spark, "feed_responses", build_response_rows({"2024-01-16": bodies})
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map("".join))
def test_parse_document_agrees_with_stdlib_json(value):
    text = '{"a":' + value + "}"
    try:
        expected = json.loads(text)["a"]
    except ValueError:
        assert parse_document(text, SINGLE_FIELD_SCHEMA) is None
    else:
        actual = parse_document(text, SINGLE_FIELD_SCHEMA)["a"]
        assert expected == (
            actual if isinstance(expected, str | None) else json.loads(actual)
        )


def test_values_parse_exactly_regardless_of_size_or_format(spark):
    padding, long_text = " " * 17, "x" * 20_000_001
    cases = {
        **{
            f'"goodsName":{build_nested_json(depth)}': (build_nested_json(depth), None)
            for depth in (17, 100, 5000)
        },
        f'"goodsName"{padding}:1.50,"salePrice"{padding}:{padding}2.4999999999999999999': (
            "1.50",
            2,
        ),
        r'"goods\u004eame":1.50': ("1.50", None),
        '"goodsName":"x","salePrice":' + "1" * 1001: ("x", None),
        '"salePrice":2.5' + "0" * 1001: (None, 3),
        f'"unknown":{build_nested_json(1001)},"salePrice":7': (None, 7),
        f'"goodsName":"{long_text}"': (long_text, None),
    }
    pages = create_responses_df(spark, map(with_product, cases))
    parsed_rows = feed.listings(pages, ["goodsName", "salePrice"]).collect()
    assert [row[-2:] for row in sorted(parsed_rows)] == list(cases.values())
    assert feed.with_status(pages).filter(
        "status = 'ok' AND n_products = 1"
    ).count() == len(cases)


def test_trailing_text_cannot_spoof_end_sentinel(spark):
    sentinel = ',{"_end_7f3a9c51d2e8":true}'
    bodies = [
        build_response_body({}) + sentinel,
        build_response_body({}) + sentinel + "]}",
        with_product(f'"a":{build_nested_json(2000)[:-1]}'),
    ]
    statuses = (
        feed.with_status(create_responses_df(spark, bodies)).select("status").collect()
    )
    assert statuses == [("invalid",)] * 3


def test_typical_pages_do_not_need_python_fallback(spark):
    product = {
        "goodsName": "café <b>: 1.50",
        "goodsNo": 12,
        "discountRate": 2.5,
        "mdCode": 7,
    }
    pretty_body = json.dumps(
        json.loads(build_response_body(product)), indent=2, separators=(",", " : ")
    )
    bodies = [build_response_body(product), pretty_body]
    needs_fallback = needs_exact_parse(
        F.col("body"), ["goodsName", "mdCode"], feed.NUMBER_FIELDS
    )
    assert create_responses_df(spark, bodies).filter(needs_fallback).isEmpty()
