"""Scheduled ingestion from a landing folder into the spending table and its CSV export.

All output is written under one folder::

    spending/     append-only spending table, one part per run
    quarantine/   invalid files, with content and rejection reason
    export/       current/ holds the latest run's rows as sorted CSV
    archive/      deliveries processed by each completed run
    runs/         each run's delivery manifest and completion marker
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import empty_as_null
from tillroll.operators.keywords import KeywordDictionary
from tillroll.plans.intake.files import deliver
from tillroll.plans.sheet.appends import APPEND_ORDER
from tillroll.plans.spending.exports import EXPORT_ORDER, sort_for_export
from tillroll.plans.spending.normalize import DEFAULT_RULES, Rules, normalize_all_stores
from tillroll.schemas import SPENDING_SCHEMA, SPENDING_FIELDS
from tillroll.sinks.csv_export import read_export, write_export
from tillroll.sinks.growing import GrowingTable
from tillroll.sinks.sheet import Sheet
from tillroll.sources import uploads
from tillroll.sources.dictionary import read_dictionary
from tillroll.sources.landing import LandingFolder
from tillroll.sources.tables import read_repartitioned, table_path
from tillroll.storage.files import HadoopFileSystem
from tillroll.storage.scratch import scratch_path

log = logging.getLogger(__name__)

# Approximate receipt count at which pre-matching frequent item names outweighs the cost of the extra pass.
MANY_RECEIPTS = 20_000


class SpendingStore:
    """The spending and quarantine tables in an output folder, with exactly-once writes per batch of uploads."""

    def __init__(self, spark: SparkSession, output: str):
        self.spending = GrowingTable(spark, f"{output}/spending")
        self.quarantine = GrowingTable(spark, f"{output}/quarantine")

    def add(
        self,
        files: DataFrame,
        dictionary: KeywordDictionary,
        label: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        """Quarantine invalid files and append the rows from valid ones. Idempotent for a given ``label``."""
        if label in self.spending.labels():
            return
        validated = uploads.validate_and_materialize(files)
        rejected = uploads.filter_rejected(validated)
        store_b_lines = uploads.extract_store_b_lines(validated)
        if rules.recover_csv:
            store_b_lines = store_b_lines.unionByName(
                uploads.recover_store_b_lines(rejected)
            )
            rejected = uploads.filter_unrecoverable(rejected)
        if rules.fail_fast and (
            first_rejected := rejected.select("file_name", "reason").first()
        ):
            raise ValueError(
                f"{first_rejected.file_name} cannot be used: {first_rejected.reason}"
            )
        self.quarantine.append(rejected.hint("rebalance"), label)
        receipt_count = validated.filter(uploads.is_accepted()).count()
        log.info("%s holds %d valid receipts", label, receipt_count)
        if not receipt_count and store_b_lines.isEmpty():
            return
        if receipt_count >= MANY_RECEIPTS:
            dictionary = dictionary.expecting(uploads.extract_likely_names(validated))

        rows = normalize_all_stores(
            uploads.extract_store_a_receipts(validated),
            store_b_lines,
            dictionary,
            rules,
        )
        # CSV cannot distinguish empty strings from nulls, so store nulls to keep the table and export consistent.
        string_cols = {
            name: empty_as_null(F.col(name))
            for name, dtype in SPENDING_FIELDS.items()
            if dtype == "string"
        }
        self.spending.append(rows.withColumns(string_cols), label)

    def tidy(self) -> None:
        """Compact both tables. Call only between runs: compacted rows can no longer be read by label."""
        self.spending.tidy()
        self.quarantine.tidy()


class RunLog:
    """Write-ahead log of each run's inputs, so that a retry resumes the same run."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFileSystem(spark, folder)
        self._folder = folder

    def finished(self) -> list[str]:
        """Return the labels of completed runs, oldest first."""
        return [
            name.removesuffix(".done")
            for name in self._files.names(self._folder, "*.done")
        ]

    def claim_of(self, label: str) -> list[str]:
        return json.loads(self._files.read_text(f"{self._folder}/{label}.json"))

    def open_run(self, list_inputs: Callable[[], list[str]]) -> str | None:
        """Resume the unfinished run or start one from ``list_inputs``. Return its label, or None if there is no work."""
        label = f"run-{len(self.finished()) + 1:06d}"
        if not self._files.exists(f"{self._folder}/{label}.json"):
            if not (inputs := list_inputs()):
                return None
            self._files.create_text(f"{self._folder}/{label}.json", json.dumps(inputs))
        return label

    def close_run(self, label: str) -> None:
        self._files.create_text(f"{self._folder}/{label}.done", "")


@dataclass(frozen=True)
class Handover:
    """Exports a run's rows as CSV to its output folder and optionally appends them to a stored sheet."""

    single_file: bool = False
    chronological: bool = False
    sheet: str | None = None

    def send(self, rows: DataFrame, output: str, run: str) -> None:
        """Export the rows. Idempotent for a given ``run``."""
        spark = rows.sparkSession
        tiebreakers = APPEND_ORDER[len(EXPORT_ORDER) :]
        write_export(
            sort_for_export(rows, tiebreakers, self.chronological),
            f"{output}/export",
            self.single_file,
        )
        if self.sheet:
            Sheet(spark, self.sheet).append(
                rows, APPEND_ORDER, get_delivery_name(spark, output, run)
            )


def get_delivery_name(spark: SparkSession, output: str, run: str) -> str:
    """Return the fully qualified name that identifies this run in a sheet, which several jobs may share."""
    return f"{HadoopFileSystem(spark, output).qualified(output)}/{run}"


def ingest_receipts(
    spark: SparkSession,
    landing: str,
    dictionary: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    single_file: bool = False,
    chronological: bool = False,
    sheet: str | None = None,
) -> DataFrame:
    """Process the files in ``landing`` and return this run's rows, read back from the export.

    Rows are appended to the spending table and, if given, to the stored ``sheet``. If there are no valid files, the
    result is empty and the table, sheet and export are unchanged. Files are moved from the landing folder to the
    archive only after all writes succeed. If a run is interrupted at any point, the next call resumes it; files that
    arrive in the meantime are deferred to the following call.
    """
    folder = LandingFolder(spark, landing)
    store = SpendingStore(spark, output)
    run_log = RunLog(spark, f"{output}/runs")
    label = run_log.open_run(folder.gather)
    if label is None:
        log.info("nothing has landed in %s", landing)
        return spark.createDataFrame([], SPENDING_SCHEMA)

    deliveries = run_log.claim_of(label)
    store.add(
        folder.read(deliveries),
        KeywordDictionary(read_dictionary(spark, dictionary)),
        label,
        rules,
    )
    if has_results := label in store.spending.labels():
        Handover(single_file, chronological, sheet).send(
            store.spending.read([label]), output, label
        )
    folder.archive(deliveries, f"{output}/archive/{label}")
    run_log.close_run(label)
    store.tidy()
    return (
        read_export(spark, f"{output}/export", SPENDING_SCHEMA)
        if has_results
        else spark.createDataFrame([], SPENDING_SCHEMA)
    )


def receipts_to_spending(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize both stores' uploads, append the rows to the 12-column spending table and export them."""
    output = output or scratch_path(spark, "ingest")
    deliver(
        read_repartitioned(spark, data_dir, "landing_files"),
        f"{output}/landing",
        f"{output}/archive",
    )
    return ingest_receipts(
        spark, f"{output}/landing", table_path(data_dir, "category_map"), output
    )
