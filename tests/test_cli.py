"""The command-line runner runs a named job on the active session."""

from plantflow.__main__ import job_names, main
from tests.helpers import data_dir


def test_cli_lists_and_runs_jobs(spark, capsys):
    names = job_names()
    assert "mart_count_status" in names and "stream_refresh" in names and "_store" not in names
    main(["mart_count_status", data_dir("sf0.001"), "--show", "3"])
    out = capsys.readouterr().out
    assert "status_description" in out and "count" in out
