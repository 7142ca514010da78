"""Tests for recomputing denormalized counters."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightkeep.operators import counters
from nightkeep.operators.changes import TrackedUpdate, compare_tables
from nightkeep.plans import counters as jobs
from nightkeep.plans.nightly import run_nightly
from nightkeep.sources.warehouse import Warehouse
from tests.support import parse_ts, to_multiset, create_df, records, write_tables

PARENT_ROWS = [
    (1, "N"),
    (2, "Y"),
    (3, "N"),
    (4, None),
    (None, "N"),
    (5, "Y"),
    (5, "N"),
    (6, "n"),
]
CHILD_ROWS = [
    (10, 1, 7, "N"),
    (10, 1, 7, "N"),
    (11, 1, 7, "N"),
    (12, 1, None, "N"),
    (13, 1, 8, "Y"),
    (14, 1, 8, None),
    (14, 1, 8, "N "),
    (None, 1, 7, "N"),
    (15, 2, 7, "N"),
    (16, 4, 7, "N"),
    (17, 99, 7, "N"),
    (18, None, 7, "N"),
    (19, 5, 7, "N"),
    (19, 5, 7, "Y"),
    (20, 6, 7, "N"),
]

ids = st.sampled_from([None, 1, 2, 3])
flag_strategy = st.sampled_from(["N", "N", "Y", None])


@pytest.mark.parametrize(
    ("counter", "child_columns", "first_parent_count"),
    [
        (counters.LIKES, "id activity_id uid del_yn", 3),
        (counters.REPLIES, "id activity_id uid del_yn", 3),
        (counters.POSTS, "id uid unused del_yn", 3),
        (counters.ARTICLE_LIKERS, "unused content_id uid del_yn", 1),
    ],
)
def test_counts_distinct_active_children(
    spark, counter, child_columns, first_parent_count
):
    parent = create_df(
        spark, counter.parent, records(f"{counter.key} del_yn", *PARENT_ROWS)
    )
    child = create_df(spark, counter.child, records(child_columns, *CHILD_ROWS))
    recounted = counters.recount(parent, {counter: child})
    expected = {1: first_parent_count, 5: 1}
    assert to_multiset(
        recounted.select(counter.key, "del_yn", counter.column)
    ) == to_multiset((key, flag, expected.get(key, 0)) for key, flag in PARENT_ROWS)


def test_follow_counters_ignore_account_status(spark):
    users = create_df(
        spark, "users", records("uid del_yn", (1, "N"), (2, "Y"), (3, "N"), (4, "N"))
    )
    active_follows = [(1, 2), (1, 2), (1, 1), (1, 99), (1, None), (2, 1), (99, 3)]
    rows = records(
        "uid following_uid del_yn",
        *((*pair, "N") for pair in active_follows),
        (3, 1, "Y"),
    )
    follow = create_df(spark, "follow", rows)
    recounted = counters.recount(
        users, {counters.FOLLOWING: follow, counters.FOLLOWERS: follow}
    )
    assert to_multiset(
        recounted.select("uid", "following_num", "follower_num")
    ) == to_multiset([(1, 3, 2), (2, 1, 1), (3, 0, 1), (4, 0, 0)])


def test_recount_preserves_extra_columns_and_column_order(spark):
    posts = create_df(spark, "activity", [{"id": 1}]).select(
        F.lit("hi").alias("post.text"), "*"
    )
    recounted = counters.recount(
        posts, {counters.LIKES: create_df(spark, "activity_like", [])}
    )
    assert recounted.columns == posts.columns
    assert recounted.first()["post.text"] == "hi"


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    posts=st.lists(st.tuples(ids, flag_strategy, ids), max_size=12),
    likes=st.lists(st.tuples(ids, ids, flag_strategy), max_size=20),
)
def test_recount_is_idempotent_and_change_counts_agree(spark, posts, likes):
    original = create_df(spark, "activity", records("id del_yn like_cnt", *posts))
    children = {
        counters.LIKES: create_df(
            spark, "reply", records("id activity_id del_yn", *likes)
        )
    }
    recounted = counters.recount(original, children)
    assert to_multiset(counters.recount(recounted, children)) == to_multiset(recounted)
    assert to_multiset(recounted.drop("like_cnt")) == to_multiset(
        original.drop("like_cnt")
    )

    n_changed = (to_multiset(recounted) - to_multiset(original)).total()
    tracked = TrackedUpdate(
        original, lambda df: counters.recount(df, children), {"n": ["like_cnt"]}
    )
    assert tracked.counts().first().rows_changed == n_changed
    assert tuple(compare_tables(original, recounted).first()) == (
        len(posts),
        len(posts),
        n_changed,
    )


def test_changes_are_reported_per_counter(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        users=records(
            "uid following_num follower_num", (1, 1, 0), (2, 0, None), (3, 5, 5)
        ),
        follow=records("uid following_uid del_yn", (1, 2, "N")),
    )
    jobs.recount_follows(spark, data_dir, output_dir)
    jobs.recount_follows(spark, data_dir, output_dir)
    second_metrics, first_metrics = (
        v.notes for v in Warehouse(spark, data_dir, output_dir).history("users")
    )
    assert (
        first_metrics["following_num_changed"],
        first_metrics["follower_num_changed"],
    ) == (1, 2)
    assert (first_metrics["rows_changed"], second_metrics["rows_changed"]) == (2, 0)


def test_no_counter_drift_after_nightly_run(spark, messy_dir, output_dir):
    run_nightly(spark, messy_dir, output_dir)
    assert jobs.counter_drift(spark, messy_dir, output_dir).isEmpty()


def test_incremental_recount_advances_watermark_only_after_write(
    spark, tmp_path, output_dir, monkeypatch
):
    def write_snapshot(name, *likes):
        return write_tables(
            tmp_path / name,
            activity=records("id del_yn like_cnt", (1, "N", 9), (2, "N", 9)),
            activity_like=records("id activity_id del_yn reg_dt", *likes),
        )

    def run_recount(data_dir, run_ts):
        posts = jobs.recount_activity_incremental(
            spark, data_dir, output_dir, run_ts=parse_ts(run_ts)
        )
        return dict(posts.select("id", "like_cnt").collect())

    def raise_disk_full(*_):
        raise OSError("disk full")

    first_like = (1, 1, "N", parse_ts("2024-01-15 12:00"))
    second_like = (2, 2, "N", parse_ts("2024-01-16 12:00"))
    assert run_recount(write_snapshot("first", first_like), "2024-01-16 03:00") == {
        1: 1,
        2: 9,
    }
    second_snapshot_dir = write_snapshot("second", first_like, second_like)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "stage", raise_disk_full)
        run_recount(second_snapshot_dir, "2024-01-17 03:00")
    assert run_recount(second_snapshot_dir, "2024-01-17 03:00") == {1: 9, 2: 1}
