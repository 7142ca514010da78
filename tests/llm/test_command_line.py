"""Tests for the corpus job CLI."""

from nightkeep.llm.__main__ import main


def test_cli_passes_directories_to_job_and_saves_result(spark, small_dir, tmp_path):
    output_args = [
        "--output-dir",
        str(tmp_path / "tokens"),
        "--save",
        str(tmp_path / "report"),
    ]
    main(["export_token_files", small_dir, *output_args])
    assert spark.read.parquet(str(tmp_path / "report")).count() == 200
    assert list(tmp_path.glob("tokens/shards/*.tokens"))
