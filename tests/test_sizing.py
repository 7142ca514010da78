"""Tests for jobs whose task count must scale with row count."""

import pytest

from nightkeep import sizing
from nightkeep.cli import JOBS
from nightkeep.plans import audits_sql, follows_sql, history_sql
from tests.support import assert_matches_sql, parse_ts, session_settings, write_tables

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)


def verify_job_and_get_max_tasks(spark, job_name, data_dir, sql) -> int:
    """Verify a job's output against the SQL and return the maximum task count of any stage."""
    sc = spark.sparkContext
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    sc.setLocalProperty("spark.jobGroup.id", data_dir)
    try:
        result = JOBS[job_name](spark, data_dir)
        assert_matches_sql(result, data_dir, sql)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        result.sparkSession is spark
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY) == original_partitions
    )
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(data_dir))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numCompletedTasks for stage in stages if stage)


def test_sized_session_is_created_only_for_large_inputs_and_inherits_settings(spark):
    assert sizing.get_sized_session(spark, 100) is spark
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Seoul"}):
        session = sizing.get_sized_session(spark, 3000)
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Seoul"
    assert (
        session.range(3000).selectExpr("id % 900").distinct().rdd.getNumPartitions()
        == 30
    )


def test_suggestion_tasks_scale_with_path_count_excluding_hubs(spark, tmp_path):
    edges = {
        (uid, (uid + step * step) % 60) for uid in range(60) for step in range(1, 7)
    }
    edges |= {edge for uid in range(60) for edge in ((uid, 60), (60, uid))}
    data_dir = write_tables(
        tmp_path,
        users=[{"uid": uid, "del_yn": "N"} for uid in range(61)],
        follow=[
            {"uid": src, "following_uid": dst, "del_yn": "N"} for src, dst in edges
        ],
    )
    # 480 edges and 2,940 enumerated paths need 35 tasks. Adding the hub's 3,600 paths would need 71.
    assert (
        35
        <= verify_job_and_get_max_tasks(
            spark, "follow_suggestions", data_dir, follows_sql.SUGGESTIONS
        )
        < 71
    )


def test_counter_history_tasks_scale_with_log_row_count(spark, tmp_path):
    def build_log_row(index, **ids):
        arrived_at = parse_ts(f"2024-01-{10 + index % 7} 08:00")
        flag = "N" if index % 5 else "Y"
        return {
            **ids,
            "version_num": index % 3,
            "del_yn": flag,
            "arrived_at": arrived_at,
        }

    data_dir = write_tables(
        tmp_path,
        activity_log=[build_log_row(n, id=n % 50) for n in range(100)],
        activity_like_log=[
            build_log_row(n, id=n // 2, activity_id=n // 40) for n in range(2000)
        ],
        reply_log=[build_log_row(n, id=n, activity_id=1) for n in range(900)],
    )
    sql = history_sql.COUNTER_HISTORY
    assert (
        verify_job_and_get_max_tasks(spark, "activity_counter_history", data_dir, sql)
        == 30
    )


def test_duplicate_key_audit_tasks_scale_with_row_count(spark, tmp_path):
    likes = [
        {"id": n % 2500 or None, "uid": n % 2500 if n % 2 else n} for n in range(3000)
    ]
    data_dir = write_tables(tmp_path, activity_like=likes)
    assert (
        verify_job_and_get_max_tasks(
            spark, "repeated_key_audit", data_dir, audits_sql.DUPLICATE_KEYS
        )
        == 30
    )
