"""Tests for running, interrupting and resuming the nightly pipeline."""

import json
from pathlib import Path

import pytest

from nightkeep.operators import counters
from nightkeep.plans import catalog_sql, feed_sql, nightly, nightly_sql, versions
from nightkeep.plans.catalog import insert_new_goods, sync_catalog_unguarded
from nightkeep.plans.nightly_sql import TABLES_AFTER_NIGHTLY_RUN
from nightkeep.sources.warehouse import Warehouse
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    parse_ts,
    to_multiset,
    build_response_body,
    build_response_rows,
    write_tables,
)


def assert_nightly_outputs(spark, data_dir, output_dir):
    warehouse = Warehouse(spark, data_dir, output_dir)
    for table, sql in TABLES_AFTER_NIGHTLY_RUN.items():
        assert_matches_sql(warehouse.read(table), data_dir, sql)


def list_files(folder):
    return set(Path(folder).rglob("*"))


def test_nightly_run_writes_each_table_once(spark, messy_dir, output_dir):
    nightly.run_nightly(spark, messy_dir, output_dir)
    assert_nightly_outputs(spark, messy_dir, output_dir)
    warehouse = Warehouse(spark, messy_dir, output_dir)
    assert {warehouse.latest(table).number for table in TABLES_AFTER_NIGHTLY_RUN} == {1}


def test_interrupted_run_resumes_from_saved_state(spark, messy_dir, output_dir):
    with pytest.raises(nightly.NightlyRunInterrupted):
        nightly.resume_nightly(spark, messy_dir, output_dir, stop_in="insert_new_goods")
    warehouse = Warehouse(spark, messy_dir, output_dir)
    after_delisting_sql = catalog_sql.goods_after_delisting_sql(
        f"({feed_sql.LATEST_PRODUCTS})"
    )
    assert_matches_sql(warehouse.read("goods"), messy_dir, after_delisting_sql)
    with pytest.raises(ValueError, match="other parameters"):
        nightly.resume_nightly(
            spark, messy_dir, output_dir, run_ts=parse_ts("2024-01-16 09:00")
        )

    report_df = nightly.resume_nightly(spark, messy_dir, output_dir)
    assert [row.attempt for row in report_df.orderBy("job_no").collect()] == [1] * 4 + [
        2
    ] * 6
    assert_nightly_outputs(spark, messy_dir, output_dir)
    published_jobs = [
        v.notes["job"]
        for table in TABLES_AFTER_NIGHTLY_RUN
        for v in warehouse.history(table)
    ]
    assert sorted(published_jobs) == sorted(nightly.JOBS)

    files_before_rerun = list_files(output_dir)
    assert to_multiset(
        nightly.resume_nightly(spark, messy_dir, output_dir)
    ) == to_multiset(report_df)
    assert list_files(output_dir) == files_before_rerun


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (nightly.run_nightly, nightly_sql.CHANGES_PER_TABLE),
        (nightly.rehearse_restart, nightly_sql.CHANGES_PER_JOB_ACROSS_RESTART),
    ],
    ids=["at_once", "across_a_restart"],
)
def test_invalid_feed_blocks_only_catalog_jobs(spark, tmp_path, output_dir, job, sql):
    invalid_feed = build_response_rows(
        {"2024-01-16": [build_response_body({"goodsCode": "new"}), "<html>"]}
    )
    data_dir = write_tables(
        tmp_path, **generate_messy_tables(seed=2) | {"feed_responses": invalid_feed}
    )
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, sql)
    for table in ("goods", "feed_products"):
        stored_df = Warehouse(spark, data_dir, output_dir).read(table)
        assert_matches_sql(stored_df, data_dir, f"FROM {table}")


def test_failed_job_raises_and_other_tables_are_published(
    spark, messy_dir, output_dir, monkeypatch
):
    original_counter_update = counters.counter_update

    def fail_activity_update(parent, children, comparison):
        if counters.LIKES in children:
            raise OSError("disk full")
        return original_counter_update(parent, children, comparison)

    monkeypatch.setattr(counters, "counter_update", fail_activity_update)
    with pytest.raises(ExceptionGroup, match="failed for activity"):
        nightly.run_nightly(spark, messy_dir, output_dir)
    warehouse = Warehouse(spark, messy_dir, output_dir)
    assert [
        table for table in TABLES_AFTER_NIGHTLY_RUN if not warehouse.latest(table)
    ] == ["activity"]


def test_running_jobs_individually_matches_nightly_run(spark, messy_dir, output_dir):
    for name in nightly.JOBS:
        nightly.run_job(spark, messy_dir, output_dir, name=name)
    assert_nightly_outputs(spark, messy_dir, output_dir)
    with pytest.raises(ValueError, match="none of the nightly jobs"):
        nightly.run_job(spark, messy_dir, name="recount")


def test_earlier_version_can_be_restored(spark, messy_dir, output_dir):
    def restore(version):
        return versions.restore_table(
            spark, messy_dir, output_dir, table="goods", version=version
        )

    v1_rows = to_multiset(insert_new_goods(spark, messy_dir, output_dir))
    assert to_multiset(sync_catalog_unguarded(spark, messy_dir, output_dir)) != v1_rows
    assert_matches_sql(restore(0), messy_dir, "FROM goods")
    assert to_multiset(restore(1)) == v1_rows
    assert (
        to_multiset(versions.show_table(spark, messy_dir, output_dir, table="goods"))
        == v1_rows
    )
    history_df = versions.table_history(
        spark, messy_dir, output_dir, table="goods", last=2
    )
    restored_versions = {
        row.version: json.loads(row.notes)["restored_version"]
        for row in history_df.collect()
    }
    assert restored_versions == {4: 1, 3: 0}
    with pytest.raises(LookupError):
        restore(9)


def test_dry_run_writes_nothing(spark, messy_dir, output_dir):
    assert nightly.change_report(spark, messy_dir, output_dir).count() == len(
        nightly.JOBS
    )
    assert not Path(output_dir).exists()
