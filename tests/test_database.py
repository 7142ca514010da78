"""Tests for JDBC loads, extracts and updates against an embedded database."""

import logging

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from nightkeep import schemas
from nightkeep.sources import database as jdbc
from tests.support import (
    parse_ts,
    to_multiset,
    create_df,
    records,
)

LIKES = records(
    "id del_yn reg_dt",
    (-(2**63), "N ", parse_ts("2024-03-10 02:30:00.123456")),
    (2**63 - 1, "", parse_ts("2024-11-03 01:30")),
    (None, "n", None),
    (None, "n", None),
    *((number, None, parse_ts("1999-12-31 23:59:59")) for number in range(20)),
)


@pytest.fixture
def database(spark):
    with jdbc.embedded_database(spark) as embedded_db:
        yield embedded_db


def test_partitioned_read_returns_each_row_exactly_once(spark, database):
    likes = create_df(spark, "activity_like", LIKES)
    for database.connections in (1, 3, 7):
        assert database.replace_rows("likes", likes) == len(LIKES)
        extracted = database.read("likes", schemas.REACTION, split_by="id")
        assert extracted.rdd.getNumPartitions() == database.connections
        assert extracted.schema == schemas.REACTION
        assert to_multiset(extracted) == to_multiset(likes)


def test_outlier_ids_do_not_skew_read_partitions(spark, database):
    ids = [*range(2000), 2**62, -(2**40)]
    database.replace_rows(
        "likes", create_df(spark, "activity_like", [{"id": key} for key in ids])
    )
    extracted = database.read("likes", schemas.REACTION, split_by="id")
    partition_sizes = [
        row["count"]
        for row in extracted.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == len(ids)
        and max(partition_sizes) < 1.3 * len(ids) / database.connections
    )


def test_update_by_string_key_is_case_and_whitespace_sensitive(spark, database):
    codes = ("A", "A ", "A  ", "a")
    goods = create_df(
        spark, "goods", [{"goods_code": code, "sale_yn": "Y"} for code in codes]
    )
    database.replace_rows(
        "goods", goods, createTableColumnTypes="goods_code VARCHAR(20)"
    )
    for _ in range(2):
        database.ensure_index("goods", "goods_code")
    delisted_df = create_df(spark, "goods", [{"goods_code": "A ", "sale_yn": "N"}])
    updates_df = delisted_df.select("goods_code", "sale_yn")
    assert database.update_by_key("goods", "goods_code", updates_df) == 1
    stored_rows = database.read("goods", schemas.GOODS, "buy_cnt").collect()
    assert [row.goods_code for row in stored_rows if row.sale_yn == "N"] == ["A "]


def test_failed_swap_preserves_existing_rows(spark, database):
    pushes = create_df(
        spark, "push_fatigue", [{"uid": uid} for uid in (1, 2, 3, 2**40)]
    )
    database.replace_rows(
        "pushes", pushes.filter("uid = 1"), createTableColumnTypes="uid INT"
    )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        database.swap_rows("pushes", pushes)
    assert to_multiset(
        database.read("pushes", schemas.PUSH_FATIGUE, "uid")
    ) == to_multiset([(1, None)])
    assert database.swap_rows("pushes", pushes.filter("uid IN (2, 3)")) == 2
    assert database.truncate("pushes") == 2


def test_replace_rows_preserves_table_schema(spark, database):
    likes = create_df(spark, "activity_like", LIKES)
    database.replace_rows("likes", likes)
    database.replace_rows("likes", likes.select("id").filter("id = 3"))
    assert to_multiset(database.read("likes", schemas.REACTION, "id")) == to_multiset(
        [(3, *[None] * 5)]
    )


def test_reloads_when_task_retry_writes_duplicates(spark, database, monkeypatch):
    original_write, calls = jdbc.Database._write, []

    def write_duplicates_once(self, table, df, mode):
        original_write(self, table, df, mode)
        if not calls:
            original_write(self, table, df.limit(3), "append")
        calls.append(mode)

    monkeypatch.setattr(jdbc.Database, "_write", write_duplicates_once)
    likes = create_df(spark, "activity_like", LIKES)
    database.replace_rows("likes", likes)
    assert to_multiset(database.read("likes", schemas.REACTION, "id")) == to_multiset(
        likes
    )


def test_append_rows_is_atomic(spark, database):
    pushes = create_df(spark, "push_fatigue", [{"uid": uid} for uid in (1, 2, 2**40)])
    database.replace_rows(
        "pushes", pushes.filter("uid = 1"), createTableColumnTypes="uid INT"
    )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        database.append_rows("pushes", pushes.repartition(3))
    assert database.append_rows("pushes", pushes.filter("uid < 3")) == 2
    assert database.truncate("pushes") == 3
