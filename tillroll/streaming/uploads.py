"""Streaming jobs over uploaded files: ingestion into the spending table and upload monitoring."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keywords import KeywordDictionary
from tillroll.operators.sessions import time_slot, sessionize
from tillroll.plans.intake.files import deliver
from tillroll.plans.intake.ingest import (
    Handover,
    RunLog,
    SpendingStore,
    get_delivery_name,
)
from tillroll.plans.intake.monitoring import run_window
from tillroll.plans.spending.normalize import DEFAULT_RULES, LINEAGE_COLUMNS, Rules
from tillroll.schemas import SPENDING_SCHEMA, SPENDING_COLUMNS
from tillroll.sinks.sheet import Sheet
from tillroll.sources.dictionary import read_dictionary
from tillroll.sources.landing import LandingFolder
from tillroll.sources.tables import read_repartitioned, read_table, table_path
from tillroll.sources.uploads import is_receipt_file, with_route
from tillroll.storage.files import HadoopFileSystem
from tillroll.storage.scratch import scratch_path
from tillroll.streaming.runner import (
    MIN_BATCHES,
    compute_files_per_batch,
    read_backfill_stream,
    run_available,
    upsert_available,
)

SESSION_GAP = timedelta(minutes=30)


def update_spending_table(
    spark: SparkSession,
    landing_dir: str,
    dictionary_path: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int | None = None,
    handover: Handover | None = None,
) -> DataFrame:
    """Append the spending rows of every newly landed file exactly once, and return the whole table.

    If ``handover`` is given, rows added since the last run are also exported and sent to its sheet; with no new rows,
    neither changes. Invalid files go to ``<output>/quarantine``, and all files end up in ``<output>/archive``.
    """
    store = SpendingStore(spark, output)
    dictionary = KeywordDictionary(read_dictionary(spark, dictionary_path))
    landing_folder = LandingFolder(spark, landing_dir)
    run_log = RunLog(spark, f"{output}/runs")
    deliveries = landing_folder.gather()
    uploads = landing_folder.stream(files_per_batch)
    run_available(
        uploads,
        output,
        lambda batch_df, batch_id: store.add(
            batch_df, dictionary, f"batch-{batch_id:06d}", rules
        ),
    )

    def get_pending_batches() -> list[str]:
        labels = store.spending.labels()
        if finished_runs := run_log.finished():
            labels = labels[labels.index(run_log.claim_of(finished_runs[-1])[-1]) + 1 :]
        return labels if labels and not store.spending.read(labels).isEmpty() else []

    while run := run_log.open_run(get_pending_batches):
        if handover:
            handover.send(store.spending.read(run_log.claim_of(run)), output, run)
        run_log.close_run(run)
    landing_folder.archive(deliveries, f"{output}/archive")
    store.tidy()
    if store.spending.exists():
        return store.spending.read()
    return spark.createDataFrame(
        [], f"file_id bigint, line_no int, household_id bigint, {SPENDING_SCHEMA}"
    )


def update_run_summary(uploads: DataFrame, output: str) -> DataFrame:
    """Upsert file counts and sizes per eight-hour window and route."""
    totals = (
        with_route(uploads)
        .groupBy(run_window(), "route")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
        )
    )
    summary = totals.select(
        F.col("window.start").alias("window_start"), *totals.drop("window").columns
    )
    return upsert_available(summary, output, ["window_start", "route"])


def update_upload_sessions(
    uploads: DataFrame, output: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each household's uploads, starting a new session after more than ``gap`` of inactivity.

    Spark's session windows would need a watermark, which drops late files. Instead, the stream upserts time slot
    aggregates and sessions are derived from those: a late file updates one slot, even if that merges two sessions.
    """
    uploaded_at = F.col("uploaded_at")
    slots = (
        with_route(uploads)
        .groupBy("household_id", time_slot(uploaded_at, gap).alias("slot"))
        .agg(
            F.min(uploaded_at).alias("started_at"),
            F.max(uploaded_at).alias("ended_at"),
            F.count("*").alias("files"),
            F.count_if(is_receipt_file()).alias("receipt_files"),
        )
    )
    return (
        sessionize(
            upsert_available(slots, output, ["household_id", "slot"]),
            "household_id",
            gap,
        )
        .groupBy("household_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in ("files", "receipt_files")),
        )
        .drop("session")
    )


def stream_ingest_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest uploaded receipt files incrementally, and append their spending rows exactly once."""
    output = output or scratch_path(spark, "stream-ingest")
    landing_dir = f"{output}/landing"
    dictionary_path = table_path(data_dir, "category_map")
    deliver(
        read_repartitioned(spark, data_dir, "landing_files"),
        landing_dir,
        f"{output}/archive",
    )
    files_per_batch = compute_files_per_batch(
        HadoopFileSystem(spark, landing_dir).file_count(landing_dir)
    )
    return update_spending_table(
        spark, landing_dir, dictionary_path, output, files_per_batch=files_per_batch
    )


def stream_receipts_to_sheet(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = MIN_BATCHES,
) -> DataFrame:
    """Ingest uploaded files in several deliveries, writing each delivery's rows to the export and the sheet."""
    output = output or scratch_path(spark, "stream-to-sheet")
    landing_dir = f"{output}/landing"
    dictionary_path = table_path(data_dir, "category_map")
    exporter = Handover(sheet=f"{output}/sheet")
    sheet = Sheet(spark, exporter.sheet)
    sheet.start_from(read_table(spark, data_dir, "sheet_rows"))
    uploads = read_repartitioned(spark, data_dir, "landing_files")
    for delivery_no in range(deliveries):
        deliver(
            uploads.filter(
                F.pmod(F.xxhash64("file_id"), F.lit(deliveries)) == delivery_no
            ),
            landing_dir,
            f"{output}/archive",
        )
        update_spending_table(
            spark, landing_dir, dictionary_path, output, handover=exporter
        )

    exported_rows = sheet.delivered(
        *(
            get_delivery_name(spark, output, run)
            for run in RunLog(spark, f"{output}/runs").finished()
        )
    )
    run_no = F.substring_index("delivery", "-", -1).cast("bigint")
    return exported_rows.select(
        "row_no",
        run_no.alias("run_no"),
        "batch_no",
        *LINEAGE_COLUMNS,
        *SPENDING_COLUMNS,
    )


def stream_run_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return file counts and sizes per route for each eight-hour window."""
    output = output or scratch_path(spark, "run-summary")
    return update_run_summary(
        read_backfill_stream(spark, data_dir, "landing_files", output), output
    )


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each household's upload sessions, so it can be notified once per session instead of once per file."""
    output = output or scratch_path(spark, "upload-sessions")
    return update_upload_sessions(
        read_backfill_stream(spark, data_dir, "landing_files", output), output
    )
