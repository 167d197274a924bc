"""Tests for scheduled ingestion of raw files from a landing folder. The malformed files are synthetic."""

import csv
import json
import os
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.stops import stopped_at
from tests.tables import CSV_HEADER, make_discount, make_header, make_sale
from tillroll.cli import main
from tillroll.plans.intake import ingest
from tillroll.plans.intake.files import scan_csv_receipts, scan_json_receipts
from tillroll.plans.intake.ingest import RunLog, SpendingStore, ingest_receipts
from tillroll.plans.intake.monitoring import upload_error_report
from tillroll.plans.intake.skipped import report_skipped_files
from tillroll.plans.spending.normalize import Rules
from tillroll.schemas import SPENDING_COLUMNS
from tillroll.sinks.growing import GrowingTable
from tillroll.sinks.sheet import Sheet
from tillroll.sinks.tables import StoredTable
from tillroll.sources.landing import LandingFolder
from tillroll.storage.files import HadoopFileSystem
from tillroll.streaming.uploads import update_spending_table

RECEIPT_A = json.dumps(
    {
        "header": make_header("2024-12-31T10:15:30.000Z"),
        "body": [make_sale("Masło 200g", "2", 1398), make_discount(300)],
    },
    indent=2,
)
RECEIPT_B = f"{CSV_HEADER}\nApples,0.5,2.5,0,no,09:00,2025-01-02\n"
ROW_A = [
    "10.98",
    "2.0",
    "0.4",
    "yes",
    "PLN",
    "1",
    "10.98",
    "Nabiał",
    'Butter, "extra"',
    "12/31/2024",
    "10:15",
    "A",
]
ROW_B = [
    "2.5",
    "0.0",
    "0.5",
    "no",
    "PLN",
    "1",
    "2.5",
    "Other",
    "Other",
    "01/02/2025",
    "09:00",
    "B",
]


class HouseholdFolders:
    """Directory layout and test helpers for a single installation."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.landing = root / "landing"
        self.output = root / "output"
        self.sheet = root / "sheet"
        self.dictionary = root / "categories.json"
        self.dictionary.write_text(
            json.dumps(
                [
                    {
                        "category": "Nabiał",
                        "type": 'Butter, "extra"',
                        "keywords": ["masło"],
                    }
                ],
                indent=2,
            )
        )
        self.paths = (str(self.landing), str(self.dictionary), str(self.output))
        self.store = SpendingStore(spark, str(self.output))

    def land(self, files: dict[str, str]) -> None:
        for name, content in files.items():
            (self.landing / name).parent.mkdir(parents=True, exist_ok=True)
            (self.landing / name).write_text(content, encoding="utf-8")

    def run(self, **options):
        return ingest_receipts(self.spark, *self.paths, **options)

    def waiting(self) -> set[str]:
        return {path.name for path in self.landing.rglob("*") if path.is_file()}

    def archived(self) -> set[str]:
        return {
            path.name for path in (self.output / "archive").rglob("*") if path.is_file()
        }

    def exported(self) -> list[list[list[str]]]:
        files = sorted((self.output / "export" / "current").glob("*.csv"))
        return [
            list(csv.reader(path.read_text(encoding="utf-8").splitlines()))
            for path in files
        ]

    def places(self) -> list[str]:
        return sorted(row.place for row in self.store.spending.read().collect())


@pytest.fixture
def home(spark, tmp_path):
    return HouseholdFolders(spark, tmp_path)


def test_ingest_exports_appends_quarantines_and_archives(home):
    receipts = {
        "json/a [1] 100%.JSON": RECEIPT_A,
        "household_id=7/b,{ż}.csv": "\N{BYTE ORDER MARK}" + RECEIPT_B,
    }
    home.land(
        receipts
        | {"cut.json": RECEIPT_A[:40], ".hidden.json": RECEIPT_A, "photo.png": ""}
    )

    assert home.run(single_file=True).count() == 2
    assert home.exported() == [[SPENDING_COLUMNS, ROW_B, ROW_A]]
    assert dict(
        home.store.spending.read().select("place", "household_id").collect()
    ) == {"A": 0, "B": 7}
    assert home.store.quarantine.read().select("content", "reason").collect() == [
        (RECEIPT_A[:40], "malformed")
    ]
    assert home.waiting() == {".hidden.json", "photo.png"}
    assert home.archived() == {"a [1] 100%.JSON", "b,{ż}.csv", "cut.json"}


def test_scanning_landing_folder_is_read_only(spark, home):
    home.land(
        {
            "a.json": RECEIPT_A,
            "b.csv": RECEIPT_B,
            "reordered.csv": RECEIPT_B.replace("time,date", "date,time"),
        }
    )
    assert sorted(
        row.kind for row in scan_json_receipts(spark, str(home.landing)).collect()
    ) == ["discount", "sell"]
    assert scan_csv_receipts(spark, str(home.landing)).select(
        "item_name", "price"
    ).collect() == [("Apples", 2.5)]
    errors_df = upload_error_report(spark, str(home.landing)).select(
        "file_name", "reason"
    )
    assert errors_df.collect() == [("reordered.csv", "bad_header")]
    assert len(home.waiting()) == 3


def test_ingest_appends_to_table_and_overwrites_export(home):
    home.land({"a.json": RECEIPT_A})
    home.run(single_file=True)
    home.land({"b.csv": RECEIPT_B})
    home.run(single_file=True)
    assert home.exported() == [[SPENDING_COLUMNS, ROW_B]]
    assert home.places() == ["A", "B"]


def test_no_results_are_written_without_valid_files(home):
    assert home.run().columns == SPENDING_COLUMNS
    assert not home.output.exists()
    home.land({"empty.csv": "", "page.json": "<html>"})
    assert home.run().isEmpty()
    assert not home.store.spending.exists()
    assert home.exported() == []
    assert dict(
        home.store.quarantine.read().select("file_name", "reason").collect()
    ) == {
        "empty.csv": "empty",
        "page.json": "malformed",
    }
    assert home.waiting() == set()


@pytest.mark.parametrize(
    ("owner", "function", "call", "still_landed"),
    [
        (GrowingTable, "append", 2, True),
        (ingest, "write_export", 1, True),
        (LandingFolder, "archive", 1, True),
        (RunLog, "close_run", 1, False),
    ],
)
def test_rerun_after_failure_does_not_lose_or_duplicate_rows(
    home, owner, function, call, still_landed
):
    home.land({"a.json": RECEIPT_A, "b.csv": RECEIPT_B, "bad.json": "{"})
    options = {"single_file": True, "sheet": str(home.sheet)}
    with stopped_at(owner, function, call):
        home.run(**options)
    assert len(home.waiting()) == (3 if still_landed else 0)

    home.run(**options)
    assert home.places() == ["A", "B"]
    assert home.exported() == [[SPENDING_COLUMNS, ROW_B, ROW_A]]
    assert dict(
        Sheet(home.spark, str(home.sheet)).read().select("row_no", "place").collect()
    ) == {1: "B", 2: "A"}
    assert home.store.quarantine.read().count() == 1
    assert home.waiting() == set()


def test_ingest_can_recover_csv_embedded_in_text(home):
    home.land(
        {
            "wrapped.csv": f"Here it is:\n```\n{RECEIPT_B.replace(',', ';')}```\n",
            "memo.csv": "buy apples",
        }
    )
    main(["ingest", *home.paths, "--single-file", "--recover-csv"])
    assert home.exported() == [[SPENDING_COLUMNS, ROW_B]]
    assert home.store.quarantine.read().select("file_name").collect() == [("memo.csv",)]


def test_fail_fast_leaves_all_files_in_landing_folder(home):
    home.land({"a.json": RECEIPT_A, "bad.json": "{"})
    with pytest.raises(ValueError, match="bad.json cannot be used: malformed"):
        home.run(rules=Rules(fail_fast=True))
    assert home.waiting() == {"a.json", "bad.json"}
    assert not home.store.spending.exists()


def test_ingest_fails_on_malformed_dictionary(home):
    home.land({"a.json": RECEIPT_A})
    home.dictionary.write_text('[{"category": "Dairy", "keywords": "milk"')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        home.run()
    assert home.waiting() == {"a.json"}


def test_stream_ingests_each_file_exactly_once_regardless_of_age(home):
    assert update_spending_table(home.spark, *home.paths).isEmpty()
    home.land({"a.json": RECEIPT_A, "bad.csv": "no receipt"})
    with stopped_at(SpendingStore, "add", after=True):
        update_spending_table(home.spark, *home.paths)
    assert home.archived() == set()
    update_spending_table(home.spark, *home.paths)
    assert home.places() == ["A"]

    home.land({"old.csv": RECEIPT_B, "copy.json": RECEIPT_A})
    os.utime(home.landing / "old.csv", (1e9, 1e9))
    for _ in range(2):
        main(["stream", *home.paths, "--files-per-batch", "1"])
        assert home.places() == ["A", "A", "B"]
    assert home.store.quarantine.read().count() == 1
    assert home.archived() == {"a.json", "bad.csv", "old.csv", "copy.json"}
    assert home.waiting() == set()


def test_stream_ingests_file_reuploaded_with_same_name(home):
    for run_count in (1, 2):
        home.land(
            {
                "delivery-note.json": RECEIPT_A,
                "household_id=7/b [1] 100%.csv": RECEIPT_B,
                "empty.csv": "",
            }
        )
        spending_df = update_spending_table(home.spark, *home.paths)
        assert (
            sorted(spending_df.select("place", "household_id").collect())
            == [("A", 0)] * run_count + [("B", 7)] * run_count
        )
        assert (
            home.store.quarantine.read().select("file_name", "reason").collect()
            == [("empty.csv", "empty")] * run_count
        )


def test_cli_forwards_normalization_rules(home):
    home.land({"a.json": RECEIPT_A, "b.csv": RECEIPT_B})
    main(
        [
            "ingest",
            *home.paths,
            "--single-file",
            "--chronological",
            "--place-a=Corner",
            "--time-zone=Europe/Warsaw",
        ]
    )
    assert home.exported() == [
        [SPENDING_COLUMNS, [*ROW_A[:-2], "11:15", "Corner"], ROW_B]
    ]


@pytest.mark.parametrize(
    ("owner", "function"), [(ingest, "write_export"), (RunLog, "close_run")]
)
def test_stream_writes_export_and_sheet_exactly_once_when_files_arrive_after_failure(
    home, owner, function
):
    command = ["stream", *home.paths, "--single-file", "--sheet", str(home.sheet)]
    home.land({"a.json": RECEIPT_A})
    with stopped_at(owner, function):
        main(command)
    assert home.archived() == set()
    for new_files in ({"_b.csv": RECEIPT_B}, {"bad.json": "{"}):
        home.land(new_files)
        main(command)
        assert home.exported() == [[SPENDING_COLUMNS, ROW_B]]
    assert home.waiting() == set()

    main(
        ["export-sheet", str(home.sheet), str(home.output / "export"), "--single-file"]
    )
    sheet_row_a = ["1", ROW_A[0], "2", *ROW_A[2:]]
    sheet_row_b = ["2", ROW_B[0], "0", *ROW_B[2:]]
    assert home.exported() == [
        [["row_no", *SPENDING_COLUMNS], sheet_row_a, sheet_row_b]
    ]


def test_files_are_claimed_and_archived_without_per_file_renames(home, monkeypatch):
    moved_paths = []
    original_move = HadoopFileSystem.move
    monkeypatch.setattr(
        HadoopFileSystem,
        "move",
        lambda fs, source, target: moved_paths.append(source)
        or original_move(fs, source, target),
    )
    home.land(
        {f"household_id={index % 7}/{index}.csv": RECEIPT_B for index in range(60)}
    )
    assert home.run().count() == len(home.archived()) == 60
    assert len(moved_paths) < 10 and not [
        source for source in moved_paths if source.endswith(".csv")
    ]


def test_reports_skipped_files_and_missing_stores_without_moving_files(
    spark, home, caplog
):
    assert report_skipped_files(spark, str(home.landing)).collect() == []
    assert "no uploads" in caplog.text
    home.land(
        {
            "household_id=1/_a.JSON": "",
            "household_id=1/.b.csv": "ż",
            "household_id=1/old/c.csv ": "abc",
        }
    )
    home.land({"household_id=2/photo.png": "", "household_id=2/again/photo.png": ""})
    main(["skipped", str(home.landing), "--output", str(home.output)])
    skipped_files = [
        (1, "hidden", ".b.csv", 2),
        (1, "unsupported", "c.csv ", 3),
        *[(2, "unsupported", "photo.png", 0)] * 2,
    ]
    missing_stores = [
        (1, "no_store_b", None, None),
        (2, "no_store_a", None, None),
        (2, "no_store_b", None, None),
    ]
    assert_same_rows(
        StoredTable(spark, str(home.output)).read(), skipped_files + missing_stores
    )
    assert len(home.waiting()) == 4
