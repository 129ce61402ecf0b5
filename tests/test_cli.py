import re
from pathlib import Path

import pytest

from tablegate import cli
from tablegate.plans.catalog import get_file_jobs_by_name, get_jobs_by_name
from tests.helpers import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_documented_job_list_is_up_to_date():
    jobs_markdown = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^- `(\w+)`", jobs_markdown, re.MULTILINE)) == sorted(
        get_jobs_by_name() | get_file_jobs_by_name()
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in get_jobs_by_name() if name not in help_text] == []


def test_passes_options_to_job_and_saves_result(spark, small_data, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["table_preview", small_data, "--count", "2", "--save-to", output_path]
        )
        == 0
    )
    assert set(collect_sorted_rows(spark.read.parquet(output_path), "row_no")) == {
        (1,),
        (2,),
    }


def test_strict_mode_exits_nonzero_on_failed_check(awkward_data, capsys):
    assert cli.main(["query_result_check", awkward_data, "--show", "1"]) == 0
    assert cli.main(["query_result_check", awkward_data, "--strict"]) == 1
    assert "verdict(s) failed" in capsys.readouterr().err
