"""Jobs that update stored tables minimize rewrites, recover from interruptions and are idempotent."""

from datetime import UTC, datetime

import pytest

from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    query_definition,
)
from tests.stops import stopped_at
from tests.tables import (
    make_edit,
    make_category_entry,
    make_input_df,
    make_header,
    make_receipt_line,
    make_receipt,
    make_sale,
    write_tables,
)
from tillroll.plans.categories import maintenance
from tillroll.plans.spending.purchases import monthly_table, spending_lines
from tillroll.plans.spending.updates import (
    CurrentSpendingTable,
    backfill_late_months,
    upsert_replaced_files,
)
from tillroll.sinks.tables import StoredTable
from tillroll.sources.dictionary import read_dictionary
from tillroll.storage.files import HadoopFileSystem

EARLY = datetime(2025, 3, 10)
LATE = datetime(2025, 7, 1)
LATER = datetime(2025, 9, 1)
EDITS = [
    make_edit(3, EARLY, make_category_entry(1, "Drinks", "tea")),
    make_edit(1, LATE, {"entry_no": 1}, deleted=True),
    make_edit(2, LATE, make_category_entry(3, "Bakery", "roll")),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    january_header = make_header("2025-01-05T09:00:00Z")
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        receipts_a=[
            make_receipt(
                1,
                make_sale("Tea"),
                make_sale(),
                make_sale(),
                file_name="shorter.json",
                uploaded_at=EARLY,
            ),
            make_receipt(
                2,
                make_sale("Roll"),
                file_name="shorter.json",
                uploaded_at=LATE,
                header=january_header,
            ),
            make_receipt(
                3, make_sale(), file_name="emptied.json", uploaded_at=EARLY, header=None
            ),
            make_receipt(4, file_name="emptied.json", uploaded_at=LATER),
            make_receipt(
                5,
                make_sale(),
                file_name="shorter.json",
                uploaded_at=LATE,
                household_id=2,
            ),
        ],
        receipt_lines_b=[
            *[make_receipt_line(1, date="2024-12-24", uploaded_at=EARLY)] * 2,
            # The lines of file 7 were uploaded at different times, with another version in between.
            make_receipt_line(
                7, 0, file_name="slow.csv", uploaded_at=datetime(2025, 3, 9)
            ),
            make_receipt_line(6, 0, file_name="slow.csv", uploaded_at=EARLY),
            make_receipt_line(7, 1, file_name="slow.csv", uploaded_at=LATER),
        ],
        category_map=[
            make_category_entry(1, "Hot drinks", "tea"),
            make_category_entry(2, "Dairy", "milk"),
        ],
        category_edits=EDITS,
    )


def test_spending_lines_are_partitioned_by_month_with_undated_partition(
    spark, tables, output
):
    for _ in range(2):
        assert_matches_definition(
            spending_lines(spark, tables, output), tables, "spending_lines"
        )
    assert monthly_table(spark, output).parts().keys() == {
        "2024-12",
        "2025-01",
        "2025-03",
        "undated",
    }


@pytest.mark.parametrize("month", [1, 8])
def test_upsert_result_is_independent_of_initial_load_cutoff(spark, tables, month):
    result_df = upsert_replaced_files(
        spark, tables, first_load_before=datetime(2025, month, 1, tzinfo=UTC)
    )
    assert_matches_definition(result_df, tables, "upsert_replaced_files")


@pytest.mark.parametrize("commit", [3, 4])
def test_upsert_recovers_from_interruption_and_is_idempotent(
    spark, tables, output, commit
):
    table = CurrentSpendingTable(spark, output)
    with stopped_at(HadoopFileSystem, "create_text", commit):
        upsert_replaced_files(spark, tables, output)
    assert {row.file_id for row in table.read().collect()} == (
        {1, 3, 6} if commit == 3 else {1, 2, 5, 7}
    )
    december_partition = table.lines.parts()["2024-12"]

    assert_matches_definition(
        upsert_replaced_files(spark, tables, output), tables, "upsert_replaced_files"
    )
    merged_partitions = table.lines.parts()
    assert merged_partitions["2024-12"] == december_partition
    upsert_replaced_files(spark, tables, output)
    assert table.lines.parts() == merged_partitions


def test_backfill_rewrites_only_partitions_with_late_lines(spark, tables, output):
    with stopped_at(StoredTable, "replace", call=2):
        backfill_late_months(spark, tables, output)
    table = monthly_table(spark, output)
    initial_partitions = table.parts()
    totals_sql = "SELECT household_id, strftime(day, '%Y-%m'), sum(cents) FROM {} WHERE day NOTNULL GROUP BY ALL"
    for _ in range(2):
        assert_matches_definition(
            backfill_late_months(spark, tables, output), tables, "backfill_late_months"
        )
        assert_same_rows(
            table.read().drop("closed_lines", "closed_cents"),
            query_definition(tables, "purchases", totals_sql),
        )
    assert [
        month
        for month in initial_partitions
        if table.parts()[month] == initial_partitions[month]
    ] == ["2024-12"]


def test_apply_edits_handles_out_of_order_and_duplicate_edits(spark, tables, output):
    table = StoredTable(spark, output)
    maintenance.store_dictionary(
        table, read_dictionary(spark, f"{tables}/category_map.parquet")
    )
    for edit in [*reversed(EDITS), EDITS[0]]:
        maintenance.apply_edits(table, make_input_df(spark, "category_edits", [edit]))
    assert_same_rows(
        read_dictionary(spark, output),
        [row[:-1] for row in query_definition(tables, "merge_category_edits")],
    )


def test_reclassification_changes_only_labels_and_is_idempotent(spark, tables, output):
    changes_df = maintenance.reclassify_spending(spark, tables, output)
    assert_same_rows(
        changes_df.select("old_category", "new_category"),
        [("Hot drinks", "Other"), ("Other", "Bakery")],
    )
    table = monthly_table(spark, f"{output}/spending_lines")
    categories = {"Tea": "Other", "Roll": "Bakery", "Milk 1l": "Dairy"}
    expected_rows = [
        (*row, categories[row[0]])
        for row in query_definition(
            tables, "purchases", "SELECT item_name, cents FROM {}"
        )
    ]
    assert_same_rows(
        table.read().select("item_name", "cents", "category"), expected_rows
    )

    partitions = table.parts()
    assert maintenance.reclassify_spending(spark, tables, output).isEmpty()
    assert table.parts() == partitions
