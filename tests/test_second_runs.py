"""Test incremental loads: run each stateful job on half of the files, then on all of them with the same ``output``."""

import inspect
from contextlib import nullcontext
from itertools import groupby

import pytest

from tests import plain_files
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    query_definition,
    collect_rows,
)
from tests.stops import stopped_at
from tests.tables import read_rows, write_tables
from tillroll.catalog import JOBS
from tillroll.plans.spending.purchases import SPENDING_LINE_COLUMNS, monthly_table
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sinks.sheet import Sheet

# These jobs return only the rows added by the current run.
APPENDING_JOBS = ["receipts_to_spending", "reclassify_spending"]
# The results of these jobs depend on row arrival order.
ARRIVAL_ORDER_JOBS = [
    "append_to_sheet",
    "export_whole_sheet",
    "stream_receipts_to_sheet",
]
ARRIVAL_ORDER_JOBS += ["compact_spending_table", "backfill_late_months"]
JOBS_WITH_OUTPUT = [
    name for name, job in JOBS.items() if "output" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def half_dir(data_dir, tmp_path_factory) -> str:
    partial_tables = {
        name: [
            row for row in read_rows(data_dir, name) if row.get("file_id", 0) % 2 == 0
        ]
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("half"), **partial_tables)


def assert_contiguous_after_existing_rows(rows: list[tuple], data_dir: str) -> None:
    first_row_no = max(row["row_no"] for row in read_rows(data_dir, "sheet_rows")) + 1
    assert sorted(row[0] for row in rows) == list(
        range(first_row_no, first_row_no + len(rows))
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_incremental_sheet_append_writes_each_row_once(
    spark, data_dir, half_dir, output, stopped
):
    with stopped_at(Sheet, "_last_row_no") if stopped else nullcontext():
        JOBS["append_to_sheet"](spark, half_dir, output)
    appended = sorted(collect_rows(JOBS["append_to_sheet"](spark, data_dir, output)))
    expected_first_run = query_definition(half_dir, "append_to_sheet")
    assert_same_rows(appended[: len(expected_first_run)], expected_first_run)
    assert_same_rows(
        [row[2:] for row in appended],
        [row[2:] for row in query_definition(data_dir, "append_to_sheet")],
    )
    assert_contiguous_after_existing_rows(appended, data_dir)
    assert JOBS["append_to_sheet"](spark, data_dir, output).count() == len(appended)


def test_dictionary_change_does_not_duplicate_sheet_rows(
    spark, half_dir, tmp_path, output
):
    JOBS["append_to_sheet"](spark, half_dir, output)
    no_keywords_dir = write_tables(
        tmp_path / "tables", receipt_lines_b=read_rows(half_dir, "receipt_lines_b")
    )
    assert_matches_definition(
        JOBS["append_to_sheet"](spark, no_keywords_dir, output),
        half_dir,
        "append_to_sheet",
    )


def test_streaming_runs_append_to_sheet_in_order(
    spark, data_dir, half_dir, tmp_path, output
):
    JOBS["stream_receipts_to_sheet"](spark, half_dir, output, deliveries=1)
    appended = sorted(
        JOBS["stream_receipts_to_sheet"](
            spark, data_dir, output, deliveries=2
        ).collect()
    )
    assert_same_rows(
        [row[3:] for row in appended],
        plain_files.compute_expected_spending_rows(data_dir, tmp_path),
    )
    assert_contiguous_after_existing_rows(appended, data_dir)
    runs = [list(rows) for _, rows in groupby(appended, lambda row: row.run_no)]
    assert [rows[0].run_no for rows in runs] == [1, 2, 3]
    for rows in runs:
        assert [row.batch_no for row in rows] == [i // 500 for i in range(len(rows))]
        assert rows == sorted(rows, key=lambda row: (row.date or "", row.time or ""))


def test_backfill_of_late_arriving_lines_matches_full_load(
    spark, data_dir, half_dir, output
):
    def run_backfills(output_name: str, *input_dirs: str) -> list[tuple]:
        for input_dir in input_dirs:
            JOBS["backfill_late_months"](spark, input_dir, f"{output}/{output_name}")
        return collect_rows(
            monthly_table(spark, f"{output}/{output_name}")
            .read()
            .select("household_id", "month", "cents")
        )

    assert_same_rows(
        run_backfills("twice", half_dir, data_dir), run_backfills("once", data_dir)
    )


def test_compacted_table_matches_spending_lines_after_incremental_load(
    spark, data_dir, half_dir, output
):
    JOBS["compact_spending_table"](spark, half_dir, output, max_rows=200)
    monthly_stats = JOBS["compact_spending_table"](
        spark, data_dir, output, max_rows=200
    ).collect()
    stored_df = monthly_table(spark, output).read()
    assert_matches_definition(
        stored_df.select(SPENDING_LINE_COLUMNS), data_dir, "spending_lines"
    )
    aggregates = (
        "count(*), sum(cents), count(DISTINCT date_trunc('quarter', uploaded_at))"
    )
    query = f"SELECT coalesce(strftime(day, '%Y-%m'), 'unknown'), {aggregates} FROM {{}} GROUP BY 1"
    assert_same_rows(
        [month[:4] for month in monthly_stats],
        query_definition(data_dir, "purchases", query),
    )
    assert all(
        month.files_after == -(-month.lines // 200) <= month.files_before
        for month in monthly_stats
    )
