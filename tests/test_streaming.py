"""Tests for streaming jobs: incremental input, restarts and batch replays."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from nightkeep.cli import JOBS
from nightkeep.operators import combiners, early_likes
from nightkeep.operators.joins import union_by_name
from nightkeep.plans import feed_sql
from nightkeep.schemas import SchemaError
from nightkeep.sources.scratch import temporary_scratch
from nightkeep.sources.warehouse import Warehouse
from nightkeep.streaming import results_sql, upserts
from nightkeep.streaming.feed import RESPONSES_QUARANTINE
from nightkeep.streaming.posts import POSTS_BY_DAY, stream_early_likes
from nightkeep.streaming.runtime import STATE_SETTINGS, Arrivals
from tests.messy import generate_messy_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    parse_ts,
    to_multiset,
    create_df,
    records,
    session_settings,
    write_tables,
)

STREAMS = {
    "stream_activity_counters": (
        ("activity_like", "reply"),
        results_sql.ACTIVITY_COUNTERS,
    ),
    "stream_activity_ingest": (("activity",), results_sql.LANDED_POSTS),
    "stream_content_likes": (("content_like",), results_sql.ARTICLE_LIKERS),
    "stream_early_likes": (("activity", "activity_like"), results_sql.EARLY_LIKES),
    "stream_feed_products": (("feed_responses",), results_sql.LATEST_LISTINGS),
    "stream_like_withdrawals": (("activity_like_log",), results_sql.LIKE_BALANCES),
    "stream_push_fatigue": (("push_fatigue",), results_sql.DAILY_PUSHES),
    "stream_streaks": (("activity",), results_sql.USER_STREAKS),
    "stream_user_counters": (("activity", "follow"), results_sql.USER_COUNTERS),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def arrivals(tmp_path):
    return Arrivals(str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def deliver(tmp_path):
    def write_next_file(table, rows):
        table_dir = tmp_path / "inbox" / table
        table_dir.mkdir(parents=True, exist_ok=True)
        filename = f"{len(list(table_dir.iterdir()))}.parquet"
        pyarrow.parquet.write_table(
            create_arrow_table(table, rows), table_dir / filename
        )

    return write_next_file


@pytest.mark.parametrize("job", STREAMS)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, messy_dir, output_dir, arrivals, deliver, monkeypatch, job
):
    tables, sql = STREAMS[job]
    rows = generate_messy_tables(seed=1)
    original_upsert = upserts.UpsertTable.upsert
    monkeypatch.setattr(upserts, "FOLDERS_PER_MERGE", 2)

    def fail_after_upsert(self, changes, batch_id):
        original_upsert(self, changes, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped before the stream noted its progress")

    for table in tables:
        random.Random(3).shuffle(rows[table])
        deliver(table, rows[table][0::3])
        deliver(table, rows[table][1::3])
    if job == "stream_activity_ingest":
        JOBS[job](spark, messy_dir, output_dir, arrivals=arrivals)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="noted"
        ):
            patch.setattr(upserts.UpsertTable, "upsert", fail_after_upsert)
            JOBS[job](spark, messy_dir, output_dir, arrivals=arrivals)
    for table in tables:
        deliver(table, rows[table][2::3])

    assert_matches_sql(
        JOBS[job](spark, messy_dir, output_dir, arrivals=arrivals), messy_dir, sql
    )
    assert_matches_sql(
        JOBS["show_stream"](spark, messy_dir, output_dir, name=job), messy_dir, sql
    )
    assert not spark.streams.active
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def test_batched_backfill_quarantines_each_invalid_response_once(
    spark, messy_dir, output_dir
):
    for _ in range(2):
        JOBS["stream_feed_products"](spark, messy_dir, output_dir)
    warehouse = Warehouse(spark, messy_dir, output_dir)
    assert warehouse.latest(RESPONSES_QUARANTINE).notes["batch_id"] == 2
    invalid_ids_sql = (
        f"SELECT response_id FROM ({feed_sql.RESPONSE_STATUS}) WHERE status = 'invalid'"
    )
    expected_sql = f"FROM feed_responses WHERE response_id IN ({invalid_ids_sql})"
    assert_matches_sql(warehouse.read(RESPONSES_QUARANTINE), messy_dir, expected_sql)


def test_stream_continues_from_inbox_after_in_place_backfill(
    spark, tmp_path, output_dir, arrivals, deliver
):
    pushes = [
        {"uid": 1, "sent_at": parse_ts(f"2024-01-15 0{hour}:00")} for hour in range(5)
    ]
    snapshot = tmp_path / "snapshot" / "push_fatigue.parquet"
    snapshot.mkdir(parents=True)
    for i, push in enumerate(pushes[:3]):
        pyarrow.parquet.write_table(
            create_arrow_table("push_fatigue", [push]), snapshot / f"{i}"
        )
    count_pushes = partial(
        JOBS["stream_push_fatigue"], spark, str(snapshot.parent), output_dir
    )
    source_with_backfill = replace(arrivals, backfill=True)
    deliver("push_fatigue", [])
    assert count_pushes(arrivals=source_with_backfill).first().n_pushes == 3
    assert not list((tmp_path / "output").glob("backfill_*/write=*"))

    deliver("push_fatigue", pushes[2:])
    old_mtime = parse_ts("2001-01-01").timestamp()
    os.utime(tmp_path / "inbox" / "push_fatigue" / "1.parquet", (old_mtime, old_mtime))
    assert count_pushes(arrivals=source_with_backfill).first().n_pushes == 5
    with pytest.raises(ValueError, match="was begun with"):
        count_pushes(arrivals=arrivals)


def test_running_stream_matches_like_that_arrives_before_its_post(
    spark, empty_dir, output_dir, arrivals, deliver
):
    row = {
        "id": 1,
        "activity_id": 1,
        "del_yn": "N",
        "reg_dt": parse_ts("2024-01-15 09:00"),
    }
    deliver("activity_like", [row])
    deliver("activity", [])
    polling_source = replace(arrivals, every="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_early_likes, spark, empty_dir, output_dir, arrivals=polling_source
        )
        try:
            while len(queries := spark.streams.active) < 2 and not future.done():
                time.sleep(0.1)
            for query in queries:
                query.processAllAvailable()
            deliver("activity", [row])
            for query in queries * 2:
                query.processAllAvailable()
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_multiset(future.result()) == to_multiset([(1, 1, row["reg_dt"])])


def test_accepts_empty_inbox_but_rejects_missing_column(
    spark, tmp_path, empty_dir, arrivals
):
    inbox = tmp_path / "inbox" / "content_like"
    inbox.mkdir(parents=True)
    assert JOBS["stream_content_likes"](spark, empty_dir, arrivals=arrivals).isEmpty()
    invalid_table = create_arrow_table("content_like", [{"uid": 1}]).drop_columns(
        "del_yn"
    )
    pyarrow.parquet.write_table(invalid_table, inbox / "0.parquet")
    with pytest.raises(SchemaError, match="content_like.del_yn is missing"):
        JOBS["stream_content_likes"](spark, empty_dir, arrivals=arrivals)


def test_late_post_merges_adjacent_streaks(
    spark, empty_dir, output_dir, arrivals, deliver
):
    def run_with_posts_on(*days):
        deliver(
            "activity",
            [{"uid": 1, "reg_dt": parse_ts(f"2024-01-0{day} 12:00")} for day in days],
        )
        return to_multiset(
            JOBS["stream_streaks"](spark, empty_dir, output_dir, arrivals=arrivals)
        )

    assert run_with_posts_on(1, 2, 4) == to_multiset([(1, date(2024, 1, 4), 1, 2, 3)])
    assert run_with_posts_on(3, 3) == to_multiset([(1, date(2024, 1, 4), 4, 4, 4)])


def test_batch_replay_is_idempotent_and_reset_prunes_partitions(
    spark, tmp_path, empty_dir, output_dir, arrivals, deliver
):
    posts = records(
        "id uid reg_dt",
        (1, 1, parse_ts("2024-01-15 09:00")),
        (2, 2, parse_ts("2024-01-14 09:00")),
    )
    deliver("activity", [*posts, {}])
    initial_rows = to_multiset(
        JOBS["stream_activity_ingest"](spark, empty_dir, output_dir, arrivals=arrivals)
    )
    # Deleting the checkpoint commit files makes the queries replay the batch as uncommitted.
    commit_files = list((tmp_path / "output").glob("streams/*/checkpoints/*/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    deliver("activity", posts)
    replayed = JOBS["stream_activity_ingest"](
        spark, empty_dir, output_dir, arrivals=arrivals
    )
    assert to_multiset(replayed) == initial_rows

    # Another day's files are deliberately corrupted, so reading them would fail.
    for partition_file in (tmp_path / "output" / POSTS_BY_DAY).rglob(
        "reg_day=2024-01-14/*.parquet"
    ):
        partition_file.write_text("not parquet")
    data_dir = write_tables(
        tmp_path / "data", users=records("uid continue_num", (1, 4), (2, 4))
    )
    users = JOBS["reset_streaks"](
        spark, data_dir, posts_dir=f"{output_dir}/{POSTS_BY_DAY}"
    )
    assert to_multiset(users.select("uid", "continue_num")) == to_multiset(
        [(1, 4), (2, 0)]
    )


def test_quarantined_post_preserves_streak_and_files_per_day_is_capped(
    spark, tmp_path, output_dir, arrivals, deliver
):
    yesterday = parse_ts("2024-01-15 08:00")
    posts = [{"id": post_id, "uid": 1, "reg_dt": yesterday} for post_id in range(200)]
    deliver("activity", [*posts, {"uid": 2, "reg_dt": yesterday}])
    users_with_streaks = [{"uid": uid, "continue_num": 5} for uid in (1, 2, 3)]
    data_dir = write_tables(tmp_path / "data", users=users_with_streaks)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        ingest = JOBS["stream_activity_ingest"]
        ingest(spark, data_dir, output_dir, arrivals=arrivals, files_per_day=2)
    assert len(list((tmp_path / "output" / POSTS_BY_DAY).rglob("*.parquet"))) <= 2
    users = JOBS["reset_streaks"](
        spark, data_dir, posts_dir=f"{output_dir}/{POSTS_BY_DAY}"
    )
    assert to_multiset(users.select("uid", "continue_num")) == to_multiset(
        [(1, 5), (2, 5), (3, 0)]
    )


def test_show_table_returns_one_row_per_key_for_streamed_table(
    spark, tmp_path, output_dir
):
    likes = [{"content_id": 1, "uid": uid, "del_yn": "N"} for uid in range(6)]
    data_dir = write_tables(tmp_path / "data", content_like=likes)
    JOBS["stream_content_likes"](spark, data_dir, output_dir)
    result = JOBS["show_table"](
        spark, data_dir, output_dir, table="app_content_tallies"
    )
    assert to_multiset(result.select("id", "like_cnt")) == to_multiset([(1, 6)])
    write_tables(tmp_path / "data", content_like=likes[:1])
    with pytest.raises(ValueError, match="was begun from"):
        JOBS["stream_content_likes"](spark, data_dir, output_dir)


def test_salting_spreads_hot_key_across_partitions(spark):
    posts = create_df(
        spark,
        "activity",
        [{"id": 1, "del_yn": "N", "reg_dt": parse_ts("2024-01-15 08:00")}],
    )
    likes = spark.range(8000).selectExpr(
        "id",
        "1L + id div 8000 AS activity_id",
        "'N' AS del_yn",
        "timestamp_ntz '2024-01-15 08:30' AS reg_dt",
    )
    streaming_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, streaming_settings):
        matches = early_likes.match(early_likes.first_hours(posts), likes, salts=32)
        partition_sizes = to_multiset(
            matches.selectExpr("spark_partition_id()")
        ).values()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 6


def test_salting_does_not_inflate_storage_for_posts_with_few_likes(
    spark, tmp_path, output_dir
):
    active_fields = {"del_yn": "N", "reg_dt": parse_ts("2024-01-15 08:30")}
    rows = [
        {"id": post_id, "activity_id": post_id, **active_fields}
        for post_id in range(6000)
    ]
    data_dir = write_tables(tmp_path / "data", activity=rows, activity_like=rows)
    like_counts = stream_early_likes(spark, data_dir, output_dir, salts=32)
    assert to_multiset(like_counts) == to_multiset(
        (row["id"], 1, row["reg_dt"]) for row in rows
    )
    files = (path for path in Path(output_dir).rglob("*") if path.is_file())
    assert sum(path.stat().st_size for path in files) < 150 * len(rows)


def test_incremental_join_matches_new_rows_on_either_side_once(spark, monkeypatch):
    monkeypatch.setattr(early_likes, "VIRAL_LIKES", 2)
    active_fields = {"del_yn": "N", "reg_dt": parse_ts("2024-01-15 08:30")}

    def build_events(post_ids, liked_post_ids, is_new):
        posts = create_df(
            spark,
            "activity",
            [{"id": post_id, **active_fields} for post_id in post_ids],
        )
        rows = [
            {"id": n, "activity_id": post_id, **active_fields}
            for post_id in liked_post_ids
            for n in range(post_id)
        ]
        likes = early_likes.filter_valid_likes(create_df(spark, "activity_like", rows))
        return union_by_name(early_likes.first_hours(posts), likes).withColumn(
            "is_new", F.lit(is_new)
        )

    events = union_by_name(
        build_events([2, 3], [3, 4], False), build_events([1, 4, 6], [1, 2, 5], True)
    )
    with temporary_scratch(spark, "trial") as scratch:
        matches = to_multiset(
            early_likes.find_new_matches(events, F.col("is_new"), 8, scratch)
        )
    assert matches == to_multiset(
        (post_id, n, active_fields["reg_dt"])
        for post_id in (1, 2, 4)
        for n in range(post_id)
    )


def test_first_hour_window_includes_start_and_excludes_end(spark):
    post_times = ["2024-01-15 23:30", "2024-01-15 23:40", "2024-01-16 00:50"]
    posts = create_df(
        spark,
        "activity",
        [{"id": 1, "del_yn": "N", "reg_dt": parse_ts(t)} for t in post_times],
    )
    is_early = {
        "2024-01-15 23:29:59.999999": False,
        "2024-01-15 23:30": True,
        "2024-01-16 00:39:59.999999": True,
        "2024-01-16 00:40": False,
        "2024-01-16 00:50": True,
        "2024-01-16 01:50": False,
    }
    rows = [
        {"id": 1, "activity_id": 1, "del_yn": "N", "reg_dt": parse_ts(t)}
        for t in is_early
    ]
    matches = early_likes.match(
        early_likes.first_hours(posts), create_df(spark, "activity_like", rows)
    )
    assert {row.liked_at for row in matches.collect()} == {
        parse_ts(t) for t in is_early if is_early[t]
    }


def test_combine_by_key_emits_one_deduplicated_row_per_key_per_batch(spark):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "nullif(id % 7, 0) AS value",
        "if(id % 3 = 0, NULL, 1) AS key",
        "string(id % 2) AS other",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
    ):
        combined_rows = combiners.combine_by_key(df, ["key"]).collect()
    assert len(combined_rows) == 2 * 6
    assert {len(row.value) for row in combined_rows} == {7 * 2}
    unpacked = {
        (v, row.key, other)
        for row in combined_rows
        for v, other in zip(row.value, row.other)
    }
    assert unpacked == set(to_multiset(df))


def test_upsert_compaction_preserves_all_keys(
    spark, empty_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(upserts, "FOLDERS_PER_MERGE", 3)
    warehouse = Warehouse(spark, empty_dir, output_dir)

    def build_changes(batch_id):
        return spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
            "n", F.lit(batch_id)
        )

    def get_max_per_key(df):
        return df.groupBy("id").agg(F.max("n").alias("n"))

    table = upserts.UpsertTable(
        warehouse, "counts", build_changes(0).schema, get_max_per_key
    )
    folder_counts = []
    for batch_id in range(10):
        table.upsert(build_changes(batch_id), batch_id)
        folder_counts.append(len(warehouse.latest("counts").folders))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert len(list(Path(output_dir).glob("counts/write=*"))) == 6
    assert to_multiset(table.read()) == to_multiset(
        (key, min(key, 9)) for key in range(11)
    )
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        table.upsert(build_changes(0), 0)
