"""Tests for running jobs from the command line."""

import shutil

import pytest

from nightkeep import cli
from nightkeep.plans import nightly, streaks_sql
from nightkeep.sources.warehouse import Warehouse
from nightkeep.streaming import results_sql
from tests.support import assert_matches_sql


def test_every_nightly_job_is_a_command():
    assert nightly.JOBS.keys() <= cli.JOBS.keys()
    assert "run_nightly" in cli.build_parser().format_help()


def test_job_receives_options_and_publishes_output(
    spark, messy_dir, output_dir, tmp_path
):
    options = [
        "--as-of",
        "2024-01-16",
        "--zone",
        "UTC",
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(["reset_streaks_zoned", messy_dir, "--output-dir", output_dir, *options])
    published = Warehouse(spark, messy_dir, output_dir).read("users")
    for users in (published, spark.read.parquet(str(tmp_path / "result"))):
        assert_matches_sql(users, messy_dir, streaks_sql.USERS_WITH_STREAKS_RESET)


def test_run_nightly_requires_as_of_and_run_ts(messy_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run_nightly", messy_dir])
    assert "required: --as-of, --run-ts" in capsys.readouterr().err


def test_streaming_job_reads_from_inbox_dir(spark, messy_dir, tmp_path):
    inbox = tmp_path / "inbox" / "push_fatigue"
    inbox.mkdir(parents=True)
    shutil.copy(f"{messy_dir}/push_fatigue.parquet", inbox)
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "stream_push_fatigue",
            "unused",
            "--inbox-dir",
            str(inbox.parent),
            "--save",
            result_path,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(result_path), messy_dir, results_sql.DAILY_PUSHES
    )
