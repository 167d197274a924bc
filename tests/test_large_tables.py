"""Tests for shuffle and write volume on large tables. Size thresholds are lowered so test tables count as large."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from tests.comparison import assert_matches_definition, assert_same_rows
from tests.plans import RunMetrics, recorded, settings
from tests.tables import (
    make_category_entry,
    make_input_df,
    make_receipt_line,
    make_receipt,
    make_sale,
    make_sheet_row,
    write_file,
    write_tables,
)
from tillroll.catalog import JOBS
from tillroll.operators import copies, joins, partitioning
from tillroll.plans.categories.maintenance import reclassify
from tillroll.plans.quality.rescans import find_rescanned_receipts
from tillroll.plans.reports.stores import rollup
from tillroll.plans.spending import exports
from tillroll.plans.spending.purchases import (
    insert_new_spending_lines,
    read_classified_purchases,
)
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sinks import tables

LINE_COUNT = 6_000


@pytest.fixture(scope="module")
def many_files(tmp_path_factory) -> str:
    """Write synthetic 60-line receipts. Half belong to one household, and some are duplicated or re-uploaded."""

    def make_scanned_line(file_id: int, line_no: int) -> dict:
        return make_receipt_line(
            file_id,
            line_no,
            ["Milk 1l", ' Jam, "sweet" ', "two\nlines", "żółć\\", "", None][
                (file_id + line_no) % 6
            ],
            (file_id * line_no % 997) / 100,
            household_id=file_id % 20 * (file_id % 2),
            file_name=f"{file_id % 98}.csv",
            uploaded_at=datetime(2025, 1 + file_id % 12, 5),
            date=(
                f"2025-0{1 + file_id % 3}-0{1 + file_id % 2}" if file_id % 11 else None
            ),
            time=["10:15", "10:00", "10:59:07", "9:05", "25:71", "23:01", None][
                file_id % 7
            ],
        )

    folder = tmp_path_factory.mktemp("many-files")
    lines = [make_scanned_line(*divmod(i, 60)) for i in range(LINE_COUNT)]
    late_receipt = make_receipt(
        3, make_sale("Jam"), file_name="2.json", uploaded_at=datetime(2025, 9, 1)
    )
    rows_by_table = {
        "receipt_lines_b": lines + lines[:70],
        "receipts_a": [
            make_receipt(1, make_sale()),
            make_receipt(1, make_sale()),
            make_receipt(2, make_sale(), make_sale()),
            late_receipt,
        ],
        "category_map": [
            make_category_entry(1, "Dairy", "milk"),
            make_category_entry(2, "Sweets", "jam"),
            make_category_entry(3, "Sweets", "lines"),
        ],
        "sheet_rows": [make_sheet_row(4), make_sheet_row(9, cost=" ten ")],
    }
    for name in TABLE_SCHEMAS:
        if name.startswith("receipt"):
            rows_per_file = -(-len(rows_by_table[name]) // 4)
            for part in range(4):
                write_file(
                    folder / f"{name}.parquet" / f"{part}.parquet",
                    name,
                    rows_by_table[name][part * rows_per_file :][:rows_per_file],
                )
        else:
            write_file(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    write_tables(folder / "whole", **rows_by_table)
    return str(folder)


@pytest.fixture(autouse=True)
def small_bounds(monkeypatch):
    monkeypatch.setattr(tables, "BULK_BYTES", 0)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1_300)


def run_and_check_job(spark, input_dir: str, job_name: str, *args) -> RunMetrics:
    with recorded(spark) as metrics:
        assert_matches_definition(
            JOBS[job_name](spark, input_dir, *args), f"{input_dir}/whole", job_name
        )
    return metrics


def test_spending_lines_are_written_without_full_shuffle(spark, many_files):
    assert (
        run_and_check_job(spark, many_files, "spending_lines").shuffled_rows
        < LINE_COUNT / 4
    )


def test_deduplicates_rows_with_null_and_boundary_keys(spark):
    edge_values = (None, -1, 0, 63, 64, 2**31 - 1)
    keys = [(file_id, line_no) for file_id in edge_values for line_no in edge_values]
    df = spark.createDataFrame(
        keys + list(zip(edge_values, edge_values, strict=True)),
        "file_id long, line_no int",
    )
    assert_same_rows(copies.deduplicate_stored_rows(df), keys)


def test_household_files_written_by_tasks_match_spark_writer_output(
    spark, many_files, tmp_path, monkeypatch
):
    def run_export(name: str) -> tuple[list, dict]:
        summary_rows = sorted(
            exports.export_household_files(
                spark, many_files, str(tmp_path / name)
            ).collect()
        )
        folders = Path(tmp_path, name, "current").glob("household_id=*")
        return summary_rows, {
            folder.name: [file.read_bytes() for file in sorted(folder.iterdir())]
            for folder in folders
        }

    expected = run_export("few")
    monkeypatch.setattr(exports, "MANY_FILES", 1)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "333"}
    ), recorded(spark) as metrics:
        assert run_export("many files") == expected
    assert (
        metrics.shuffled_rows < LINE_COUNT / 4 and metrics.written_rows < 2 * LINE_COUNT
    )
    monkeypatch.setattr(exports, "LARGE_HOUSEHOLD", 1_000)
    assert run_export("many files") == expected


def test_append_and_compaction_shuffle_lines_only_once(spark, many_files):
    with recorded(spark) as metrics:
        months = JOBS["compact_spending_table"](
            spark, many_files, max_rows=700
        ).collect()
    assert sum(month.lines for month in months) == LINE_COUNT + 4
    assert all(
        month.files_before >= month.appends
        and month.files_after == -(-month.lines // 700)
        for month in months
    )
    assert metrics.shuffled_rows < 1.5 * LINE_COUNT


def test_reclassify_does_not_shuffle_or_sort_lines(spark, many_files, output):
    with recorded(spark) as metrics:
        table = insert_new_spending_lines(
            read_classified_purchases(spark, many_files), output
        )
        classified_count = table.read().filter("category != 'Other'").count()
        changes_df = reclassify(
            table,
            make_input_df(
                spark, "category_map", [make_category_entry(1, "Drinks", "milk")]
            ),
        )
    assert changes_df.count() == classified_count and {
        row.category for row in table.read().collect()
    } == {"Drinks", "Other"}
    assert metrics.shuffled_rows < LINE_COUNT / 4 and not metrics.found(
        r"month#\d+ ASC"
    )


def read_exported_records(export_dir: Path) -> list[dict]:
    texts = (
        file.read_text(encoding="utf-8")
        for file in sorted(export_dir.glob("current/*.csv"))
    )
    return [record for text in texts for record in csv.DictReader(text.splitlines())]


@pytest.mark.parametrize("single_file", [False, True])
def test_sheet_is_numbered_and_exported_without_row_level_shuffle(
    spark, many_files, output, single_file
):
    assert (
        run_and_check_job(
            spark, many_files, "export_whole_sheet", output, single_file
        ).shuffled_rows
        < LINE_COUNT / 4
    )
    row_numbers = [
        int(record["row_no"])
        for record in read_exported_records(Path(output, "export"))
    ]
    assert len(row_numbers) > LINE_COUNT and row_numbers == sorted(row_numbers)


def test_upsert_shuffles_only_lines_of_replaced_files(
    spark, many_files, large_table_plans, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert (
        run_and_check_job(spark, many_files, "upsert_replaced_files").shuffled_rows
        < LINE_COUNT / 2
    )


def test_upsert_keeps_earlier_lines_of_late_arriving_file(spark, tmp_path):
    late_upload = {"uploaded_at": datetime(2025, 9, 1)}
    intermediate_upload = {"file_name": "1.csv", "uploaded_at": datetime(2025, 4, 1)}
    folder = write_tables(
        tmp_path,
        receipt_lines_b=[
            make_receipt_line(1, 0),
            make_receipt_line(2, 0, **intermediate_upload),
            make_receipt_line(1, 1, **late_upload),
        ],
    )
    assert_same_rows(
        JOBS["upsert_replaced_files"](spark, folder).select("file_id", "line_no"),
        [(1, 0), (1, 1)],
    )


def test_rollup_does_not_shuffle_receipts_once_per_grouping_level(spark):
    columns = "id AS file_id; 1L AS household_id; DATE '2025-01-01' AS day; 2L AS cents; 0L AS saved_cents".split(
        "; "
    )
    lines_df = spark.range(1_000).selectExpr(
        *columns, "'A' AS place", "'Dairy' AS category", "'milk' AS type"
    )
    with recorded(spark) as metrics:
        totals = rollup(lines_df).collect()
    assert sorted((row.depth, *row[5:]) for row in totals) == [
        (depth, 1_000, 1_000, 1, 2_000, 0) for depth in range(5)
    ]
    assert metrics.shuffled_rows < 2_100


def test_unified_export_is_sorted_without_row_level_shuffle(spark, many_files, output):
    assert (
        run_and_check_job(spark, many_files, "unified_spending", output).shuffled_rows
        < LINE_COUNT / 4
    )
    sort_keys = [
        (record["date"], record["time"])
        for record in read_exported_records(Path(output))
    ]
    assert len(sort_keys) > LINE_COUNT and sort_keys == sorted(sort_keys)


def test_rescan_detection_joins_only_receipts_sharing_an_lsh_band(
    spark, large_table_plans
):
    name_expr = "string(if(id < 9, id + 10, id)) AS item_name"
    lines_df = spark.range(LINE_COUNT).selectExpr(
        "1L AS household_id", "id div 10 AS file_id", name_expr, "1D AS price"
    )
    with recorded(spark) as metrics:
        assert find_rescanned_receipts(lines_df).collect() == [(1, 0, 1, 9 / 11)]
    assert metrics.shuffled_rows < 7 * LINE_COUNT


def test_corrected_export_does_not_checkpoint_rows(
    spark, many_files, output, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    assert (
        run_and_check_job(spark, many_files, "corrected_spending", output).shuffled_rows
        < LINE_COUNT / 4
    )
    sort_keys = [
        (record["date"][6:], record["date"], record["time"])
        for record in read_exported_records(Path(output))
    ]
    assert len(sort_keys) > LINE_COUNT and sort_keys == sorted(sort_keys)
