"""Tests for the command-line interface."""

import pytest

from quayside import __main__ as command_line
from quayside.catalog import load_jobs
from tests.compare import collect_sorted_rows
from tests.datasets import HORSES


def test_every_job_is_listed_with_a_summary(capsys):
    command_line.main(["list"])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 3
    ] == list(load_jobs())


def test_describe_shows_options_and_defaults(capsys):
    command_line.main(["describe", "load_yearly_files"])
    assert {"  files_dir: required", "  state: 'SP'"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_string_options_are_not_coerced():
    options = command_line.parse_options(
        load_jobs()["load_yearly_files"], ["files_dir=007", "years=[2024, 2025]"]
    )
    assert options == {"files_dir": "007", "years": [2024, 2025]}


@pytest.mark.parametrize(
    ("options", "complaint"),
    [(["year=1"], "has no option 'year'"), ([], "needs the options")],
)
def test_unknown_or_missing_options_exit_with_error_message(capsys, options, complaint):
    with pytest.raises(SystemExit):
        command_line.main(["run", "load_yearly_files", "nowhere", *options])
    assert complaint in capsys.readouterr().err


def test_run_writes_the_result(spark, example_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    command_line.main(
        [
            "run",
            "filter_product",
            example_dir,
            f"code={HORSES}",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "year", "value_usd"
    ) == [(2024, 2_000_000)]
