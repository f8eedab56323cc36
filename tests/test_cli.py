from datetime import date
from pathlib import Path

import pytest

from skyledger.cli import build_parser, find_jobs, main
from tests.builders import collect_sorted_column


def test_help_lists_every_job_with_its_description():
    help_text = " ".join(build_parser().format_help().split())
    for name, job in find_jobs().items():
        assert f"{name} {job.__doc__.split()[0]}" in help_text


def test_documented_job_list_is_up_to_date():
    doc_lines = (
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text().splitlines()
    )
    expected = [f"| `{name}` | {job.__doc__} |" for name, job in find_jobs().items()]
    assert [line for line in doc_lines if line.startswith("| `")] == expected


def test_passes_options_to_job_and_saves_result(spark, small_dir, folder):
    options = [
        "--data-dir",
        small_dir,
        "--month",
        "2024-03-01",
        "--save-to",
        f"{folder}/out",
    ]
    main(["dashboard_temperature_trend", *options])
    assert {
        row_date.replace(day=1)
        for row_date in collect_sorted_column(
            spark.read.parquet(f"{folder}/out"), "Date"
        )
    } == {date(2024, 3, 1)}


def test_data_dir_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["fact_weather"])
    assert "--data-dir" in capsys.readouterr().err
