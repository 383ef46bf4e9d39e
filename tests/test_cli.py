"""The command-line entry point."""

from changelane.__main__ import job_names, main
from changelane.session import new_work_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "assign_keys" in listed and "late_arrivals" in listed


def test_runs_a_job_to_parquet(spark, small_dir):
    out = new_work_dir(spark, "test_cli") + "/result"
    assert main(["message_trace_totals", small_dir, "--output", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() > 0
