"""Test the data that sinks persist after successful writes, reruns and failed writes."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, query_definition, collect_rows
from tests.stops import stopped_at
from tests.tables import (
    make_category_entry,
    make_input_df,
    make_receipt_line,
    make_sheet_row,
    write_file,
    write_tables,
)
from tillroll.cli import main
from tillroll.plans.spending.exports import export_household_files, unified_spending
from tillroll.schemas import SPENDING_SCHEMA, SPENDING_COLUMNS
from tillroll.sinks import growing
from tillroll.sinks.csv_export import read_export, write_export
from tillroll.sinks.growing import GrowingTable
from tillroll.sinks.sheet import Sheet
from tillroll.sinks.tables import KeyedTable, StoredTable
from tillroll.sources.dictionary import read_dictionary, write_json_dictionary
from tillroll.storage.files import HadoopFileSystem


def read_csv_files(directory: Path) -> list[list[dict]]:
    def read_records(path: Path) -> list[dict]:
        with path.open(newline="", encoding="utf-8") as file:
            return list(csv.DictReader(file))

    return [read_records(path) for path in sorted(directory.glob("*.csv"))]


def with_injected_failure(df):
    return df.withColumn(
        df.columns[0], F.raise_error(F.lit("disk full")).cast("string")
    )


def test_partition_overwrite_leaves_other_partitions_untouched(spark, output):
    table = StoredTable(spark, output, partition_by="month")
    schema = "name string, month string"
    table.replace(
        spark.createDataFrame([("a", "01"), ("b", "02"), ("c", "a/b %")], schema)
    )
    original_parts = table.parts()
    snapshot_df = table.read()
    table.replace(
        spark.createDataFrame([("d", "02"), ("e", "04")], schema), ["02", "a/b %", "04"]
    )
    assert_same_rows(table.read(), [("a", "01"), ("d", "02"), ("e", "04")])
    assert_same_rows(snapshot_df, [("a", "01"), ("b", "02"), ("c", "a/b %")])
    assert table.parts()["01"] == original_parts["01"]
    assert table.unused_folders() == sorted(
        f"{output}/{original_parts[month]}" for month in ("02", "a/b %")
    )
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(table.read(), ["02"])


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, output):
    table = StoredTable(spark, output)
    df = spark.range(3).selectExpr("string(id)")
    table.append(df, "first")
    with pytest.raises(Exception, match="disk full"):
        table.replace(with_injected_failure(df))
    with stopped_at(HadoopFileSystem, "create_text"):
        table.append(df, "second")
    table.append(df, "first")
    assert_same_rows(table.read(), collect_rows(df))


def test_upsert_keeps_highest_sequence_after_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_PARTS", 2)
    table = KeyedTable(spark, output, ["id"])
    for sequence in (0, 1, 2, 1):
        table.upsert(
            spark.range(sequence, 3).selectExpr(
                "id", f"nullif({sequence}, 2) AS value"
            ),
            sequence,
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, None)])
    assert_same_rows(table.read(matching=spark.range(1, 2)), [(1, 1)])


def test_export_is_replaced_only_after_successful_write(spark, output):
    names = [
        (' Jam, "sweet" ',),
        ("back\\slash\\",),
        ("two\nlines",),
        ("żółć",),
        ("#1",),
        (None,),
    ]
    df = spark.createDataFrame(names, "name string").withColumn("pieces", F.lit(1))
    write_export(df.limit(1), output)
    write_export(df, output)
    with pytest.raises(Exception, match="disk full"):
        write_export(with_injected_failure(df), output)
    assert_same_rows(
        read_export(spark, output, "name string, pieces int").select("name"), names
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_exported_files_contain_all_rows_in_sort_order(
    spark, data_dir, output, large_table_plans, single_file
):
    result_df = unified_spending(spark, data_dir, output, single_file)
    files = read_csv_files(Path(output, "current"))
    assert (len(files) == 1) == single_file
    exported = [record for records in files for record in records]
    assert list(exported[0]) == SPENDING_COLUMNS
    expected_sort_keys = [
        (row.date or "", row.time or "")
        for row in result_df.orderBy("sort_rank").collect()
    ]
    assert [
        (record["date"], record["time"]) for record in exported
    ] == expected_sort_keys


@pytest.mark.parametrize("places", [["B"], []])
def test_export_does_not_require_tables_for_excluded_stores(
    spark, tmp_path, output, places
):
    write_file(
        tmp_path / "receipt_lines_b.parquet", "receipt_lines_b", [make_receipt_line(1)]
    )
    write_file(tmp_path / "category_map.parquet", "category_map", [])
    assert [
        row.place
        for row in unified_spending(
            spark, str(tmp_path), output, True, places
        ).collect()
    ] == places
    assert [
        [record["place"] for record in records]
        for records in read_csv_files(Path(output, "current"))
    ] == [places]


def test_export_partitions_lines_by_household_in_sort_order(
    spark, data_dir, output, tmp_path, large_table_plans
):
    export_household_files(
        spark,
        write_tables(
            tmp_path / "old", receipt_lines_b=[make_receipt_line(1, household_id=-1)]
        ),
        output,
    )
    summary_df = export_household_files(spark, data_dir, output)
    batches, lines = [], []
    for household_id in sorted(
        int(path.name.split("=")[1])
        for path in Path(output, "current").glob("household_id=*")
    ):
        for batch_no, records in enumerate(
            read_csv_files(Path(output, "current", f"household_id={household_id}"))
        ):
            batches.append(
                (
                    household_id,
                    batch_no,
                    len(records),
                    sum(int(record["cents"]) for record in records),
                )
            )
            lines += [
                (int(record["file_id"]), int(record["line_no"]), record["item_name"])
                for record in records
            ]
    assert_same_rows(
        summary_df.select("household_id", "batch_no", "row_count", "cents"), batches
    )
    order_by = (
        "household_id, day NULLS FIRST, time NULLS FIRST, place, file_id, line_no"
    )
    query = (
        "SELECT file_id, line_no, coalesce(item_name, '') FROM {} ORDER BY " + order_by
    )
    assert lines == query_definition(data_dir, "purchases", query)


def test_restarted_sheet_append_writes_each_batch_once(spark, output):
    sheet = Sheet(spark, output)
    existing_df = make_input_df(
        spark, "sheet_rows", [make_sheet_row(4), make_sheet_row(9, cost="ten")]
    )
    records = [{"cost": float(cost)} for cost in (5, 1, 1, 1, 4, 2, 3)] + [
        {},
        {"place": ""},
    ]
    df = spark.createDataFrame(records, SPENDING_SCHEMA).withColumn(
        "household_id", F.lit(1).cast("bigint")
    )
    sheet.start_from(existing_df)
    sheet.append(df, ["cost"], "march", batch_rows=3, max_batches=1)
    assert sheet.delivered("march").count() == 3
    with stopped_at(HadoopFileSystem, "create_text"):
        sheet.append(df, ["cost"], "march", batch_rows=3)
    for _ in range(2):
        sheet.start_from(existing_df)
        sheet.append(df, ["cost"], "march", batch_rows=3)
    assert_same_rows(
        sheet.delivered("march").select("row_no", "batch_no", "cost"),
        [
            (10, 0, 1.0),
            (11, 0, 1.0),
            (12, 0, 1.0),
            (13, 1, 2.0),
            (14, 1, 3.0),
            (15, 1, 4.0),
            (16, 2, 5.0),
        ],
    )
    assert_same_rows(
        sheet.read().filter("delivery IS NULL").select(existing_df.columns),
        collect_rows(existing_df),
    )
    sheet.append(df.filter("cost = 5"), ["cost"], "april")
    assert sheet.delivered("april").select("row_no", "batch_no").collect() == [(17, 0)]


def test_compaction_rewrites_only_fragmented_partitions_and_is_crash_safe(
    spark, output
):
    def count_files_per_month() -> dict:
        return dict(table.file_sizes().groupBy("partition").count().collect())

    table = GrowingTable(spark, output, partition_by="month")
    df = spark.range(40).selectExpr(
        "id", "if(id = 0, 'quiet', if(id < 9, 'a/b', 'busy')) AS month"
    )
    for i in range(5):
        table.append(df.filter(f"id % 5 = {i}"), f"append-{i}")
    single_file_parts = {
        directory for directory in table.parts() if "quiet" in directory
    }
    with stopped_at(HadoopFileSystem, "create_text"):
        table.compact(max_rows=10)
    assert count_files_per_month() == {"quiet": 1, "a/b": 5, "busy": 5}

    main(["compact", output, "--max-rows", "10"])
    assert (
        count_files_per_month() == {"quiet": 1, "a/b": 1, "busy": 4}
        and table.file_sizes().filter("rows > 10").isEmpty()
    )
    compacted_parts = table.parts()
    table.compact(max_rows=10)
    table.append(df, "append-3")
    assert (
        table.parts() == compacted_parts and single_file_parts < compacted_parts.keys()
    )
    table.append(df.limit(1), "later")
    assert_same_rows(table.read(), collect_rows(df) + collect_rows(df.limit(1)))


def test_appends_are_compacted_once_and_remain_idempotent(spark, output, monkeypatch):
    monkeypatch.setattr(growing, "UNMERGED_APPENDS", 2)
    for append_id in (0, 1, 2, 3, 1):
        table = GrowingTable(spark, output)
        table.append(spark.range(append_id, append_id + 1), str(append_id))
        table.tidy()
    assert len(table.parts()) == 2
    assert_same_rows(table.read(), [(0,), (1,), (2,), (3,)])


def test_json_dictionary_supports_manual_edits(spark, tmp_path):
    path = tmp_path / "categories.json"
    entries = [
        make_category_entry(7, "Nabiał", "Masło", None),
        make_category_entry(3, "Fruit", "apple"),
    ]
    write_json_dictionary(make_input_df(spark, "category_map", entries), str(path))
    (file,) = path.glob("part-*")
    assert json.loads(file.read_text(encoding="utf-8")) == entries[::-1]
    file.write_text(
        file.read_text(encoding="utf-8").replace("apple", "grape"), encoding="utf-8"
    )
    assert_same_rows(
        read_dictionary(spark, str(path)).select("keywords"),
        [(["grape"],), (["Masło", None],)],
    )
