"""Tests for the CLI, excluding the landing-folder commands."""

from datetime import date

import pytest

from tests.comparison import assert_matches_definition
from tests.tables import make_receipt_line, write_tables
from tillroll.catalog import JOBS
from tillroll.cli import main
from tillroll.definitions import has_definition
from tillroll.plans.publishing import REPORTS
from tillroll.sinks.tables import StoredTable


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ] == list(JOBS)


def test_run_saves_result(spark, data_dir, output):
    main(["run", "pack_sizes", data_dir, "--save", output])
    assert_matches_definition(spark.read.parquet(output), data_dir, "pack_sizes")


@pytest.mark.parametrize(
    ("job", "options", "column", "smallest"),
    [
        (
            "forecast_weekly_spend",
            ["--start", "2025-04-07"],
            "week_start",
            date(2025, 4, 7),
        ),
        ("backfill_late_months", ["--closed-at", "2025-03-10T12:00"], "late_lines", 1),
        ("spend_change_split", ["--year", "2026"], "dropped_cents", 399),
        ("unified_spending", ["--single-file", "--places", "A"], "cost", None),
    ],
)
def test_run_forwards_job_specific_options(
    spark, tmp_path, output, job, options, column, smallest
):
    main(
        [
            "run",
            job,
            write_tables(tmp_path, receipt_lines_b=[make_receipt_line(1)]),
            "--save",
            output,
            *options,
        ]
    )
    assert spark.read.parquet(output).agg({column: "min"}).first()[0] == smallest


def test_run_rejects_output_option_for_job_without_sink(data_dir, output, capsys):
    with pytest.raises(SystemExit):
        main(["run", "pack_sizes", data_dir, "--output", output])
    assert "unrecognized arguments: --output" in capsys.readouterr().err


def test_reports_from_stored_lines_match_reports_from_source_tables(
    spark, data_dir, output
):
    main(["run", "spending_lines", data_dir, "--output", f"{output}/lines"])
    main(["publish", f"{output}/lines", output])
    for name in REPORTS:
        published_df = StoredTable(spark, f"{output}/{name}").read()
        if has_definition(name):
            assert_matches_definition(published_df, data_dir, name)
        else:
            assert not published_df.isEmpty()
