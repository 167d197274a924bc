"""Test ingestion of uploaded files against the standard library's JSON and CSV parsers."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import plain_files
from tests.comparison import assert_same_rows
from tests.plain_files import filter_accepted_files, parse_csv_content, document
from tests.stops import stopped_at
from tests.tables import CSV_HEADER, make_upload, write_tables
from tillroll.plans.intake import files as jobs
from tillroll.plans.intake import ingest
from tillroll.plans.intake.ingest import SpendingStore, receipts_to_spending
from tillroll.plans.intake.monitoring import (
    file_lineage,
    gate_scheduled_runs,
    upload_error_report,
)
from tillroll.sinks.tables import StoredTable
from tillroll.streaming.uploads import stream_ingest_receipts


@pytest.fixture(scope="module")
def files(data_dir):
    return plain_files.validate_uploads(data_dir)


@pytest.fixture(scope="module")
def spending_rows(data_dir, tmp_path_factory):
    return plain_files.compute_expected_spending_rows(
        data_dir, tmp_path_factory.mktemp("parsed")
    )


def select_columns(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def get_header_dates(receipt):
    headers = [element["headerData"] for element in receipt["header"] or [] if element]
    return [
        header["date"] for header in headers if header and header["date"] is not None
    ]


def test_each_receipt_file_is_routed_once_to_its_store_directory(
    spark, data_dir, files, output
):
    for _ in range(2):
        jobs.route_files(spark, data_dir, output)
    for route in ("json", "csv"):
        routed_df = spark.read.parquet(f"{output}/*/route={route}/*.parquet").select(
            "file_id", "content"
        )
        assert_same_rows(
            routed_df,
            select_columns(
                [file for file in files if file["route"] == route], "file_id", "content"
            ),
        )


def test_invalid_files_are_quarantined_with_content_and_reason(
    spark, data_dir, files, output
):
    rejected = [file for file in files if file["reason"]]
    result_df = jobs.quarantine_bad_files(spark, data_dir, output)
    assert_same_rows(
        result_df,
        select_columns(rejected, "file_id", "household_id", "route", "reason"),
    )
    quarantine_df = StoredTable(spark, output).read()
    assert_same_rows(
        quarantine_df.select("file_id", "content"),
        select_columns(rejected, "file_id", "content"),
    )
    assert {file["reason"] for file in rejected} == {
        "empty",
        "malformed",
        "no_data",
        "bad_header",
    }


def test_json_scan_returns_one_row_per_receipt_line(spark, data_dir, files):
    expected = []
    for file in filter_accepted_files(files, "json"):
        receipt = document(file["content"])
        dates = get_header_dates(receipt)
        for line_no, element in enumerate(receipt["body"] or []):
            sale = (element or {}).get("sellLine")
            discount = (element or {}).get("discountLine")
            line_type = "sell" if sale else "discount" if discount else "other"
            values = [
                *(sale.values() if sale else [None] * 3),
                *(discount.values() if discount else [None] * 2),
            ]
            expected.append(
                (
                    file["file_id"],
                    line_no,
                    line_type,
                    *values,
                    len(dates),
                    dates[0] if dates else None,
                )
            )
    assert_same_rows(jobs.scan_json_receipts(spark, data_dir), expected)


def test_csv_scan_retains_and_flags_malformed_lines(spark, data_dir, files):
    expected = [
        (file["file_id"], *line)
        for file in filter_accepted_files(files, "csv")
        for line in parse_csv_content(file["content"])
    ]
    assert_same_rows(jobs.scan_csv_receipts(spark, data_dir), expected)


def test_json_validation_rejects_trailing_content_and_allows_internal_field_names(
    spark, tmp_path
):
    # Synthetic adversarial inputs for the JSON validation.
    malformed = [
        '{"body":[]}, {"_closed": true}]} junk',
        '{}], "values": [{"body":[]}',
        '{"body":[]} {}',
    ]
    contents = [
        *malformed,
        '{"body":[],"_closed":"x"}',
        '{"body":[],"_corrupt":"x","values":1}',
    ]
    input_dir = write_tables(
        tmp_path,
        landing_files=[
            make_upload(file_id, "json", text) for file_id, text in enumerate(contents)
        ],
    )
    rejection_reasons = dict(
        jobs.quarantine_bad_files(spark, input_dir)
        .select("file_id", "reason")
        .collect()
    )
    assert rejection_reasons == dict.fromkeys(range(len(malformed)), "malformed")


def test_csv_parsing_is_independent_of_line_length(spark, tmp_path):
    # These malformed lines are synthetic.
    templates = [
        '"open {},1,2,0,no,09:00,2025-01-02,x,y',
        '"a""{}"b,1,2,0,no,,',
        'x"{},"1",2',
        "a,1,2,0,no,t,d{}",
    ]
    fillers = [char * length for char in "z," for length in (1, 30_000)]
    content = "\n".join(
        [
            CSV_HEADER,
            *(template.format(filler) for template in templates for filler in fillers),
        ]
    )
    parsed_df = jobs.scan_csv_receipts(
        spark, write_tables(tmp_path, landing_files=[make_upload(1, "csv", content)])
    )
    assert_same_rows(parsed_df.drop("file_id"), parse_csv_content(content))


def test_recovery_resumes_after_crash_and_keeps_unrecoverable_files_quarantined(
    spark, data_dir, files, output
):
    with stopped_at(StoredTable, "append", after=True):
        jobs.recover_csv_files(spark, data_dir, output)
    candidates = [file for file in files if file["reason"] == "bad_header"]
    expected = [
        (file["file_id"], *line)
        for file in candidates
        for line in parse_csv_content(file["content"])
    ]
    assert_same_rows(jobs.recover_csv_files(spark, data_dir, output), expected)

    quarantined_ids = {
        row.file_id
        for row in StoredTable(spark, f"{output}/quarantine").read().collect()
    }
    unrecoverable_ids = {
        file["file_id"]
        for file in candidates
        if "item_name" not in file["content"].lower()
    }
    assert unrecoverable_ids and unrecoverable_ids <= quarantined_ids
    assert not quarantined_ids & {line[0] for line in expected}


def test_one_malformed_file_blocks_store_a_batch(spark, data_dir, files):
    batches = defaultdict(list)
    for file in files:
        uploaded_at = file["uploaded_at"]
        batches[
            file["household_id"],
            uploaded_at.replace(
                hour=uploaded_at.hour // 8 * 8, minute=0, second=0, microsecond=0
            ),
        ].append(file)
    expected = []
    for key, batch in batches.items():
        route_counts = Counter(file["route"] for file in batch)
        malformed_count = sum(file["reason"] == "malformed" for file in batch)
        valid_json_count = len(filter_accepted_files(batch, "json"))
        runnable_stores = "A" * (
            valid_json_count > 0 and not malformed_count
        ) + "B" * bool(filter_accepted_files(batch, "csv"))
        stores = {"AB": "both", "": "none"}.get(runnable_stores, runnable_stores)
        expected.append(
            (
                *key,
                route_counts["json"],
                route_counts["csv"],
                malformed_count,
                stores,
                0 if "A" in runnable_stores else valid_json_count,
            )
        )
    assert_same_rows(gate_scheduled_runs(spark, data_dir), expected)


def test_failed_upload_is_resolved_by_next_successful_upload_with_same_name(
    spark, data_dir, files
):
    successes = defaultdict(list)
    for file in files:
        if file["accepted"]:
            successes[file["household_id"], file["file_name"]].append(
                (file["uploaded_at"], file["file_id"])
            )
    expected = []
    for file_id, household_id, file_name, reason, uploaded_at in select_columns(
        files, "file_id", "household_id", "file_name", "reason", "uploaded_at"
    ):
        next_success = min(
            (
                success
                for success in successes[household_id, file_name]
                if success[0] > uploaded_at
            ),
            default=None,
        )
        resolution = (
            (next_success[1], (next_success[0] - uploaded_at) // timedelta(seconds=1))
            if next_success
            else (None, None)
        )
        if reason:
            expected.append((file_id, household_id, file_name, reason, *resolution))
    assert_same_rows(upload_error_report(spark, data_dir), expected)


def test_file_lineage_covers_every_upload(spark, data_dir, files, spending_rows):
    amounts_by_file = defaultdict(list)
    for row in spending_rows:
        amounts_by_file[row[0]].append(row[9])
    expected = []
    for file in files:
        amounts = amounts_by_file[file["file_id"]]
        if amounts:
            outcome = "loaded"
        elif file["accepted"]:
            outcome = (
                "no_sales" if get_header_dates(document(file["content"])) else "undated"
            )
        else:
            outcome = file["reason"] or file["route"]
        totals = (len(amounts), sum(amounts, 0.0))
        expected.append(
            (file["file_id"], file["household_id"], file["file_name"], outcome, *totals)
        )
    assert_same_rows(file_lineage(spark, data_dir), expected)


@pytest.mark.parametrize("many_receipts", [1, ingest.MANY_RECEIPTS])
def test_batch_ingestion_is_idempotent(
    spark, data_dir, spending_rows, output, monkeypatch, many_receipts
):
    monkeypatch.setattr(ingest, "MANY_RECEIPTS", many_receipts)
    assert_same_rows(
        receipts_to_spending(spark, data_dir, output),
        [row[3:] for row in spending_rows],
    )
    assert receipts_to_spending(spark, data_dir, output).isEmpty()
    assert_same_rows(SpendingStore(spark, output).spending.read(), spending_rows)


def test_streaming_ingestion_matches_batch_and_is_idempotent(
    spark, data_dir, spending_rows, output
):
    for _ in range(2):
        assert_same_rows(stream_ingest_receipts(spark, data_dir, output), spending_rows)
    assert len(SpendingStore(spark, output).spending.parts()) > 1
