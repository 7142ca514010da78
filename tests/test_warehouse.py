"""Tests for schema validation on read and atomic publishing of table versions."""

import pyarrow
import pyarrow.parquet
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nightkeep.plans import archive, archive_sql, catalog, counters
from nightkeep.plans.audits import scan_tables
from nightkeep.plans.nightly import run_nightly
from nightkeep.schemas import TABLES, SchemaError
from nightkeep.sources.folders import Folder, Journal
from nightkeep.sources.scratch import new_scratch_path, temporary_scratch
from nightkeep.sources.warehouse import Warehouse
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    parse_ts,
    to_multiset,
    create_df,
    build_response_body,
    build_response_rows,
    session_settings,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path, output_dir):
    return Warehouse(
        spark, write_tables(tmp_path / "snapshot", users=[{"uid": 1}]), output_dir
    )


def collect_sorted_uids(users_df):
    return sorted(row.uid for row in users_df.collect())


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    follow = create_arrow_table("follow", []).drop_columns(["uid", "del_yn"])
    follow = follow.append_column("uid", pyarrow.array([], pyarrow.int32()))
    pyarrow.parquet.write_table(follow, tmp_path / "follow.parquet")
    expected = "follow.uid is int, not bigint; follow.del_yn is missing"
    with pytest.raises(SchemaError, match=expected):
        scan_tables(spark, data_dir)


def test_jobs_preserve_undeclared_columns(spark, tmp_path, output_dir):
    tables = {
        "goods": [{"goods_code": "A"}],
        "feed_products": [{"goodsCode": "B"}],
        "feed_responses": build_response_rows(
            {"2024-01-16": [build_response_body({"goodsCode": "C"})]}
        ),
    }
    for name in TABLES:
        extended_table = create_arrow_table(name, tables.get(name, [{}])).add_column(
            0, "status", [[7]]
        )
        pyarrow.parquet.write_table(extended_table, tmp_path / f"{name}.parquet")
    for job in (catalog.insert_new_goods, run_nightly, catalog.replay_catalog):
        job(spark, str(tmp_path), output_dir)
    output_tables = Warehouse(spark, str(tmp_path), output_dir).read_many(
        "goods", "users"
    )
    statuses = dict(output_tables["goods"].select("goods_code", "status").collect())
    assert statuses == {"A": 7, "B": None, "C": None}
    assert output_tables["users"].first().status == 7


def test_overwrite_append_and_truncate(spark, warehouse):
    original_df = warehouse.read("users")
    warehouse.append("users", create_df(spark, "users", [{"uid": 2}]))
    assert collect_sorted_uids(warehouse.read("users")) == [1, 2]
    warehouse.overwrite(
        "users", warehouse.read("users").withColumn("uid", F.col("uid") * 10)
    )
    warehouse.append("users", warehouse.read("users"))
    assert collect_sorted_uids(warehouse.read("users")) == [10, 10, 20, 20]
    warehouse.truncate("users")
    assert collect_sorted_uids(warehouse.read("users")) == []
    assert collect_sorted_uids(original_df) == [1]
    row_counts = [
        warehouse.open(version).count() for version in warehouse.history("users")
    ]
    assert row_counts == [0, 4, 2, 2]


def test_append_rejects_mismatched_schema(spark, warehouse):
    with pytest.raises(SchemaError):
        warehouse.append("users", spark.range(1).toDF("uid"))


@pytest.mark.parametrize("write", [Warehouse.overwrite, Warehouse.append])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    users_df = create_df(
        spark, "users", [{"uid": uid} for uid in range(8)]
    ).repartition(4, "uid")
    failing_expr = F.when(F.col("uid") == 5, F.raise_error(F.lit("broken"))).otherwise(
        F.col("uid")
    )
    with pytest.raises(PySparkException, match="broken"):
        write(warehouse, "users", users_df.withColumn("uid", failing_expr))
    assert collect_sorted_uids(warehouse.read("users")) == [1]


def test_newer_snapshot_supersedes_published_versions(
    spark, warehouse, tmp_path, output_dir
):
    warehouse.truncate("users")
    newer_warehouse = Warehouse(
        spark, write_tables(tmp_path / "newer", users=[{"uid": 2}]), output_dir
    )
    assert collect_sorted_uids(newer_warehouse.read("users")) == [2]


def test_journal_numbers_records_sequentially_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert [journal.add({"n": n}) for n in range(1, 12)] == list(range(1, 12))
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_text("0000000011.json", "{}")
    assert list(journal.newest_first()) == [(n, {"n": n}) for n in range(11, 0, -1)]


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "other").write_text("kept")
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert new_scratch_path(spark, "trial").startswith(f"file:{tmp_path}/")
            with temporary_scratch(spark, "trial") as scratch:
                assert scratch.save_counted(spark.range(5))[1] == 5
                assert len(list(tmp_path.iterdir())) == 2
    assert [entry.name for entry in tmp_path.iterdir()] == ["other"]


def test_interrupted_archive_recovers_without_loss_or_duplicates(
    spark, messy_dir, output_dir, monkeypatch
):
    original_publish = Warehouse.publish

    def fail_on_likes_publish(self, version):
        if version.table == archive.LIKES_TABLE:
            raise InterruptedError
        return original_publish(self, version)

    likes_before = to_multiset(Warehouse(spark, messy_dir).read(archive.LIKES_TABLE))
    archive.archive_deleted_likes(
        spark, messy_dir, output_dir, cutoff=parse_ts("2023-12-10")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", fail_on_likes_publish)
        archive.archive_deleted_likes(spark, messy_dir, output_dir)
    for _ in range(2):
        report_df = archive.archive_deleted_likes(spark, messy_dir, output_dir)
        assert_matches_sql(report_df, messy_dir, archive_sql.LIKES_PER_DESTINATION)

    warehouse = Warehouse(spark, messy_dir, output_dir)
    archived_df = warehouse.read(archive.ARCHIVE_TABLE).drop(archive.PARTITION_COLUMN)
    assert (
        to_multiset(archived_df) + to_multiset(warehouse.read(archive.LIKES_TABLE))
        == likes_before
    )
    recounted_df = counters.recount_activity_likes(spark, messy_dir, output_dir)
    assert to_multiset(recounted_df) == to_multiset(
        counters.recount_activity_likes(spark, messy_dir)
    )


def test_newer_snapshot_archives_only_additional_rows(spark, tmp_path, output_dir):
    deleted_like = {"id": 1, "del_yn": "Y", "del_dt": parse_ts("2023-12-01 10:00")}
    for copies in (2, 3):
        data_dir = write_tables(
            tmp_path / f"{copies}", activity_like=[deleted_like] * copies + [{}]
        )
        report_df = archive.archive_deleted_likes(spark, data_dir, output_dir)
        assert to_multiset(report_df) == to_multiset(
            [("2023-12-01", copies), ("kept", 1)]
        )
