"""Tests for state across runs: snapshot refreshes, restores, version expiry and recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet
import pytest

from nightkeep.plans import archive, catalog, counters, erasure, nightly, versions
from nightkeep.sources.warehouse import Warehouse
from tests.support import (
    create_arrow_table,
    parse_ts,
    to_multiset,
    create_df,
    build_response_body,
    records,
    build_response_rows,
    write_tables,
)

ON_SALE_ROWS = records("goods_code sale_yn", ("a ", "Y"), ("B", "Y"))


def test_second_nightly_run_uses_refreshed_snapshot(spark, tmp_path, output_dir):
    users = records("uid del_yn continue_num", (1, "N", 4), (2, "N", 1))
    posts = records(
        "id uid del_yn reg_dt",
        (1, 1, "N", parse_ts("2024-01-15 09:00")),
        (2, 1, "N", parse_ts("2024-01-16 09:00")),
        (3, 2, "N", parse_ts("2024-01-16 10:00")),
    )
    data_dir = write_tables(tmp_path / "data", users=users[:1], activity=posts[:1])
    nightly.run_nightly(spark, data_dir, output_dir)
    write_tables(tmp_path / "data", users=users, activity=posts)
    nightly.run_nightly(spark, data_dir, output_dir, as_of=date(2024, 1, 17))
    tables = Warehouse(spark, data_dir, output_dir).read_many("users", "activity")
    user_counters = tables["users"].select("uid", "continue_num", "activity_num")
    assert (
        to_multiset(user_counters) == to_multiset([(1, 4, 2), (2, 1, 1)])
        and tables["activity"].count() == 3
    )


def test_new_snapshot_file_supersedes_appended_versions(spark, tmp_path, output_dir):
    def add_file(uid):
        (tmp_path / "users.parquet").mkdir(exist_ok=True)
        arrow_table = create_arrow_table("users", [{"uid": uid}])
        pyarrow.parquet.write_table(
            arrow_table, tmp_path / "users.parquet" / f"{uid}.parquet"
        )

    def open_warehouse():
        return Warehouse(spark, str(tmp_path), output_dir)

    add_file(1)
    open_warehouse().append("users", create_df(spark, "users", [{"uid": 2}]))
    assert to_multiset(open_warehouse().read("users").select("uid")) == to_multiset(
        [(1,), (2,)]
    )
    add_file(3)
    assert to_multiset(open_warehouse().read("users").select("uid")) == to_multiset(
        [(1,), (3,)]
    )
    with pytest.raises(ValueError, match="extends"):
        open_warehouse().version("users", 1)


def test_resume_nightly_rejects_changed_snapshot(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "data")
    with pytest.raises(nightly.NightlyRunInterrupted):
        nightly.resume_nightly(spark, data_dir, output_dir, stop_in="reset_streaks")
    write_tables(tmp_path / "data", users=[{"uid": 1}])
    with pytest.raises(ValueError, match="other parameters"):
        nightly.resume_nightly(spark, data_dir, output_dir)


@pytest.mark.parametrize("policy_of_load", ["skip", "propagate"])
def test_run_job_leaves_catalog_unchanged_after_bad_feed(
    spark, tmp_path, output_dir, policy_of_load
):
    data_dir = write_tables(
        tmp_path,
        goods=ON_SALE_ROWS,
        feed_products=[{"goodsCode": "stale"}],
        feed_responses=build_response_rows(
            {"2024-01-16": [build_response_body({"goodsCode": "C"}), "{"]}
        ),
    )
    nightly.run_job(
        spark, data_dir, output_dir, name="load_feed", on_bad_feed=policy_of_load
    )
    for name in ("delist_missing_goods", "insert_new_goods"):
        goods = nightly.run_job(spark, data_dir, output_dir, name=name)
        assert to_multiset(goods) == to_multiset(
            create_df(spark, "goods", ON_SALE_ROWS)
        )


def test_case_insensitive_sync_keeps_near_match_codes_on_sale(spark, tmp_path):
    response_body = build_response_body(
        *({"goodsCode": code} for code in ("A", " b", "c", "C"))
    )
    responses = build_response_rows({"2024-01-16": [response_body]})
    data_dir = write_tables(tmp_path, goods=ON_SALE_ROWS, feed_responses=responses)
    synced = catalog.sync_catalog_case_blind(spark, data_dir).select(
        "goods_code", "sale_yn"
    )
    assert to_multiset(synced) == to_multiset(
        [("a ", "Y"), ("B", "N"), (" b", "N"), ("c", "N"), ("C", "N")]
    )


def test_archives_late_duplicate_of_archived_like(spark, tmp_path, output_dir):
    deleted_likes = [{"id": 1, "del_yn": "Y", "del_dt": parse_ts("2023-12-01 10:00")}]
    data_dir = write_tables(tmp_path, activity_like=deleted_likes)
    archive.archive_deleted_likes(spark, data_dir, output_dir)
    late_duplicate = create_df(spark, archive.LIKES_TABLE, deleted_likes)
    Warehouse(spark, data_dir, output_dir).append(archive.LIKES_TABLE, late_duplicate)
    expected = to_multiset([("2023-12-01", 2), ("kept", 0)])
    assert (
        to_multiset(archive.archive_deleted_likes(spark, data_dir, output_dir))
        == expected
    )
    versions.restore_table(
        spark, data_dir, output_dir, table=archive.LIKES_TABLE, version=2
    )
    assert (
        to_multiset(archive.archive_deleted_likes(spark, data_dir, output_dir))
        == expected
    )


def test_restore_rolls_back_incremental_recount_progress(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        activity=[{"id": 1, "del_yn": "N", "like_cnt": 0}],
        activity_like=records(
            "id activity_id del_yn reg_dt", (1, 1, "N", parse_ts("2024-01-15 12:00"))
        ),
    )
    counters.recount_activity_incremental(spark, data_dir, output_dir)
    restored = versions.restore_table(
        spark, data_dir, output_dir, table="activity", version=0
    )
    assert restored.first().like_cnt == 0
    assert (
        counters.recount_activity_incremental(spark, data_dir, output_dir)
        .first()
        .like_cnt
        == 1
    )
    with pytest.raises(LookupError):
        versions.restore_table(spark, data_dir, output_dir, table="activity", version=9)


def test_expiry_deletes_only_current_run_folders_and_reports_others(
    spark, empty_dir, output_dir
):
    def write_user(warehouse, write_method, uid):
        folder = write_method(
            warehouse, "users", create_df(spark, "users", [{"uid": uid}])
        ).folders[-1]
        return Path(folder.removeprefix("file:"))

    previous_run, current_run = (
        Warehouse(spark, empty_dir, output_dir) for _ in range(2)
    )
    expired = write_user(previous_run, Warehouse.overwrite, 1)
    unpublished = write_user(previous_run, Warehouse.stage, 9)
    replaced = write_user(current_run, Warehouse.overwrite, 2)
    abandoned = write_user(current_run, Warehouse.stage, 9)
    base = write_user(current_run, Warehouse.overwrite, 3)
    for uid in (4, 5):
        write_user(current_run, Warehouse.append, uid)

    assert (
        current_run.expire(["users"], keep=2)
        > 0
        == current_run.expire(["users"], keep=2)
    )
    assert [
        path
        for path in (expired, unpublished, replaced, abandoned, base)
        if not path.exists()
    ] == [
        replaced,
        abandoned,
    ]
    assert [
        current_run.open(current_run.version("users", n)).count() for n in (4, 5)
    ] == [2, 3]
    with pytest.raises(LookupError):
        current_run.version("users", 3)
    unreferenced = versions.expire_versions(spark, empty_dir, output_dir).select(
        "folder", "state"
    )
    assert to_multiset(unreferenced) == to_multiset(
        [(f"file:{expired}", "expired"), (f"file:{unpublished}", "unpublished")]
    )
    with pytest.raises(ValueError):
        versions.expire_versions(spark, empty_dir, output_dir, keep=0)


@pytest.mark.parametrize("stop_before", ["activity", "users"])
def test_resumed_purge_matches_uninterrupted_purge(
    spark, messy_dir, tmp_path, monkeypatch, stop_before
):
    original_publish = Warehouse.publish

    def publish_or_interrupt(self, version):
        if version.table == stop_before:
            raise InterruptedError
        return original_publish(self, version)

    def run_purge(output_name):
        erasure.purge_deleted_users(spark, messy_dir, str(tmp_path / output_name))
        warehouse = Warehouse(spark, messy_dir, str(tmp_path / output_name))
        tables = warehouse.read_many(*erasure.ACCOUNT_COLUMNS)
        return {table: to_multiset(df) for table, df in tables.items()}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", publish_or_interrupt)
        run_purge("stopped")
    assert run_purge("stopped") == run_purge("unstopped")
