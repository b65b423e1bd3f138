"""Tests for the command-line interface."""

import pytest

from termweave import ResultTable
from termweave.__main__ import main

pytestmark = pytest.mark.usefixtures("spark")


def test_search_command_succeeds_only_after_indexing(odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["search", str(tmp_path), "old lanez"])
    assert "not searchable" in capsys.readouterr().err
    main(
        [
            "index",
            f"{odd_dir}/tracks.parquet",
            str(tmp_path),
            "--key",
            "track_id",
            "--weights",
            "name=A",
            "city=B",
        ]
    )
    main(["search", str(tmp_path), "old lanez", "--limit", "5"])
    assert "Old Lane" in capsys.readouterr().out


def test_jobs_command_lists_job_and_run_command_writes_results(
    spark, odd_dir, tmp_path, capsys
):
    main(["jobs"])
    assert "route_queries: Whether each request" in capsys.readouterr().out
    main(["run", "route_queries", odd_dir, "--out-dir", str(tmp_path)])
    assert (
        ResultTable(spark, str(tmp_path / "results" / "route_queries")).read().count()
        == 500
    )
