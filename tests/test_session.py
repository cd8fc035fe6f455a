"""Session helpers and the command-line runner."""

from __future__ import annotations

import os

from heliocrop import __main__ as cli
from heliocrop.session import checkpoint_root, work_path


def test_work_paths_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_cli_lists_and_runs_a_job(spark, small_dir, tmp_path, capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "transform_job" in listed and "refresh" in listed
    assert "weather_tables_seasonal" in cli.available_jobs()
    out = str(tmp_path / "seasonal")
    cli.available_jobs()["weather_tables_seasonal"](spark, small_dir).write.parquet(out)
    assert os.path.isdir(out) and spark.read.parquet(out).count() >= 0
