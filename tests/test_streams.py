"""Streaming jobs produce the same result regardless of arrival order or interruptions."""

import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from tests.comparison import assert_matches_definition, assert_same_rows, collect_rows
from tests.stops import stopped_at
from tests.tables import (
    UPLOADED_AT,
    make_category_entry,
    make_receipt_line,
    read_rows,
    make_upload,
    write_file,
    write_tables,
)
from tillroll.catalog import JOBS
from tillroll.sinks.tables import StoredTable
from tillroll.storage.files import HadoopFileSystem

STREAMED_TABLES = ["landing_files", "receipts_a", "receipt_lines_b"]


class IncrementalInput:
    """A directory of input tables that receives new batches between job runs."""

    def __init__(self, spark, root: Path, data_dir: str):
        self._spark = spark
        self._root = root
        self._deliveries = 0
        for table in ("category_map", "households"):
            write_file(root / f"{table}.parquet", table, read_rows(data_dir, table))

    def deliver(self, **tables: list[dict]) -> None:
        self._deliveries += 1
        for table in STREAMED_TABLES:
            write_file(
                self._root / f"{table}.parquet" / f"{self._deliveries}.parquet",
                table,
                tables.get(table, []),
            )

    def run(self, job: str):
        return JOBS[job](self._spark, str(self._root), str(self._root / "output"))

    def run_with_stops(self, job: str, data_dir: str):
        """Run the job on two shuffled batches, interrupting it once before and once after a table commit."""
        tables = {table: read_rows(data_dir, table) for table in STREAMED_TABLES}
        for rows in tables.values():
            random.Random(5).shuffle(rows)
        for batch_index in (0, 1):
            self.deliver(
                **{table: rows[batch_index::2] for table, rows in tables.items()}
            )
            with stopped_at(HadoopFileSystem, "create_text", after=bool(batch_index)):
                self.run(job)
            result_df = self.run(job)
        return result_df


@pytest.fixture
def arrivals(spark, tmp_path, data_dir):
    return IncrementalInput(spark, tmp_path, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "stream_budget_alerts",
        "stream_daily_spend",
        "stream_latest_prices",
        "stream_run_summary",
        "stream_unmatched_names",
        "stream_upload_sessions",
    ],
)
def test_interrupted_stream_resumes_without_data_loss_or_double_counting(
    arrivals, data_dir, job
):
    arrivals.run_with_stops(job, data_dir)
    assert_matches_definition(arrivals.run(job), data_dir, job)


def test_receipt_deduplication_state_survives_restart(arrivals, data_dir):
    receipts_by_key = defaultdict(list)
    for row in read_rows(data_dir, "receipts_a"):
        receipts_by_key[repr([row["household_id"], row["header"], row["body"]])].append(
            row
        )
    deduplicated_rows = collect_rows(
        arrivals.run_with_stops("stream_dedup_receipts", data_dir)
    )
    rows_by_file_id = {row[1]: row for row in deduplicated_rows}
    assert len(deduplicated_rows) == len(receipts_by_key)
    for rows in receipts_by_key.values():
        (file_id,) = rows_by_file_id.keys() & {row["file_id"] for row in rows}
        headers = [
            entry["headerData"]
            for entry in rows[0]["header"] or []
            if entry and entry["headerData"]
        ]
        first_date = next(
            (header["date"] for header in headers if header["date"] is not None), None
        )
        totals = [
            entry["sellLine"]["total"] or 0
            for entry in rows[0]["body"] or []
            if entry and entry["sellLine"]
        ]
        assert rows_by_file_id[file_id] == (
            rows[0]["household_id"],
            file_id,
            first_date,
            len(totals),
            sum(totals),
        )


@pytest.mark.parametrize("job", ["stream_daily_spend", "stream_unmatched_names"])
def test_stream_handles_large_dictionary(spark, data_dir, tmp_path, job):
    tables = {
        table: read_rows(data_dir, table)
        for table in [*STREAMED_TABLES, "category_map"]
    }
    long_name = "very long " * 2_000
    tables["receipt_lines_b"] += [
        make_receipt_line(-household_id, 0, long_name, household_id=household_id)
        for household_id in (71, 72, 73)
    ]
    tables["category_map"] += [
        make_category_entry(10**6 + i, "Bulk", f"{i}ml") for i in range(5_000)
    ]
    tables["category_map"] += [make_category_entry(10**7, "Long", long_name)]
    input_dir = write_tables(tmp_path / "all", **tables)
    assert_matches_definition(
        IncrementalInput(spark, tmp_path, input_dir).run_with_stops(job, input_dir),
        input_dir,
        job,
    )


def test_duplicate_lines_count_once_and_store_one_state_row_per_file(
    spark, arrivals, tmp_path
):
    arrivals.deliver(
        receipt_lines_b=[
            make_receipt_line(1),
            make_receipt_line(1, 1),
            make_receipt_line(2**62),
            make_receipt_line(2**62 + 1),
        ]
        * 500
    )
    assert arrivals.run("stream_daily_spend").select("lines", "cents").collect() == [
        (4, 4 * 399)
    ]
    state_df = StoredTable(spark, str(tmp_path / "output" / "seen")).read()
    assert dict(state_df.select("file_id", "bits").collect()) == {
        1: 0b11,
        2**62: 1,
        2**62 + 1: 1,
    }


def test_late_lines_backdate_unmatched_name_without_double_counting(arrivals):
    def run_batch(*events: tuple[int, int]):
        upload_times = {
            household_id: UPLOADED_AT + timedelta(days) for household_id, days in events
        }
        arrivals.deliver(
            receipt_lines_b=[
                make_receipt_line(
                    household_id,
                    0,
                    "Qqq",
                    household_id=household_id,
                    uploaded_at=upload_times[household_id],
                )
                for household_id in upload_times
            ]
        )
        queue_rows = collect_rows(arrivals.run("stream_unmatched_names"))
        return [
            (
                household_count,
                (first_ts - UPLOADED_AT).days,
                (last_ts - UPLOADED_AT).days,
            )
            for _, household_count, first_ts, last_ts in queue_rows
        ]

    assert run_batch((1, 10), (2, 20), (3, 30), (4, 40)) == [(4, 10, 30)]
    assert run_batch((4, 5), (1, 7), (5, 50)) == [(5, 5, 20)]


def test_late_lines_update_and_retract_budget_alert(arrivals):
    # The household's budget is 15.00.
    for file_id, (day, price, expected_days) in enumerate(
        [(20, 16.0, [20]), (5, 15.01, [5]), (1, -20.0, [])]
    ):
        arrivals.deliver(
            receipt_lines_b=[
                make_receipt_line(file_id, price=price, date=f"2025-03-{day:02d}")
            ]
        )
        assert [
            alert.crossed_on.day
            for alert in arrivals.run("stream_budget_alerts").collect()
        ] == expected_days


def test_late_file_merges_two_upload_sessions(arrivals):
    def run_batch(*minute_offsets: int):
        files = [
            make_upload(
                offset, "csv", "", uploaded_at=UPLOADED_AT + timedelta(minutes=offset)
            )
            for offset in minute_offsets
        ]
        arrivals.deliver(landing_files=files)
        return arrivals.run("stream_upload_sessions")

    assert run_batch(0, 60).count() == 2
    assert_same_rows(
        run_batch(30), [(1, UPLOADED_AT, UPLOADED_AT + timedelta(hours=1), 3, 3)]
    )
