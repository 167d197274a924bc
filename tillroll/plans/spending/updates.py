"""Upserts and backfills for replaced and late-arriving receipts. Only affected month partitions are rewritten."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.filters import split_by_bloom_filter
from tillroll.operators.joins import lookup_anti_join
from tillroll.plans.spending.purchases import (
    LINE_KEY,
    monthly_table,
    collect_distinct_months,
    read_classified_purchases,
    read_purchases,
    with_month,
)
from tillroll.schemas import STORE_A, STORE_B
from tillroll.sinks.tables import StoredTable
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import materialize, scratch_path, materialize_to_parquet

BOOKS_CLOSED_AT = datetime(2025, 7, 1, tzinfo=UTC)
# Files that share this key are versions of the same receipt.
RECEIPT_NATURAL_KEY = ["place", "household_id", "file_name"]
_CLOSED_MONTH_COLUMNS = [
    "household_id",
    "month",
    "closed_lines",
    "closed_cents",
    "cents",
]


def get_uploaded_versions(receipts_a: DataFrame, lines_b: DataFrame) -> DataFrame:
    """Return the receipt key, upload time and file ID of both stores' source rows, including files without sales."""
    columns = [*RECEIPT_NATURAL_KEY, "uploaded_at", "file_id"]
    versions_a = receipts_a.withColumn("place", F.lit(STORE_A)).select(columns)
    return versions_a.union(lines_b.withColumn("place", F.lit(STORE_B)).select(columns))


class CurrentSpendingTable:
    """Stores the lines of each receipt's latest version, chosen by upload time with ties going to the highest file ID.

    A second table tracks the accepted versions, so that a version without lines still supersedes older ones.
    That table is committed last, so an interrupted merge loses no data and is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.lines = monthly_table(spark, f"{path}/lines")
        self.versions = StoredTable(spark, f"{path}/versions")

    def read(self) -> DataFrame:
        return self.lines.read().drop("month")

    def merge(self, versions: DataFrame, lines: DataFrame) -> None:
        """Upsert the files listed by ``get_uploaded_versions``, which may arrive out of order.

        ``lines`` must contain all lines of those files. It is scanned several times to avoid a shuffle, so it should
        be cheap to read.
        """
        newer_versions = materialize(self._newer_than_stored(versions))
        # Nearly all files are accepted, so anti-join the lines against the much smaller set of rejected files.
        file_key = [*RECEIPT_NATURAL_KEY, "file_id"]
        accepted_files = newer_versions.select(
            F.struct(*RECEIPT_NATURAL_KEY, "version.file_id").alias("file")
        )
        rejected_files = (
            lines.groupBy(file_key)
            .count()
            .join(accepted_files, F.struct(*file_key) == F.col("file"), "left_anti")
        )
        incoming_lines = with_month(
            lookup_anti_join(lines, rejected_files, file_key, "count")
        )
        if not self.lines.exists():
            self.lines.replace(incoming_lines, bulk=True)
        elif not newer_versions.isEmpty():
            self._replace_receipts(
                newer_versions.select(RECEIPT_NATURAL_KEY), incoming_lines
            )
        self.versions.append(newer_versions)

    def _newer_than_stored(self, versions: DataFrame) -> DataFrame:
        """Return each receipt's latest incoming ``version``, unless the same or a newer one is already stored."""
        # Taking the max of a struct requires a sort, so first aggregate to one row per file.
        latest_version = F.max(F.struct("uploaded_at", "file_id")).alias("version")
        incoming_versions = versions.groupBy(*RECEIPT_NATURAL_KEY, "file_id").agg(
            F.max("uploaded_at").alias("uploaded_at")
        )
        incoming_versions = incoming_versions.groupBy(RECEIPT_NATURAL_KEY).agg(
            latest_version
        )
        if not self.versions.exists():
            return incoming_versions
        stored_versions = (
            self.versions.read()
            .groupBy(RECEIPT_NATURAL_KEY)
            .agg(F.max("version").alias("stored"))
        )
        is_newer = F.col("stored").isNull() | (F.col("version") > F.col("stored"))
        return (
            incoming_versions.join(stored_versions, RECEIPT_NATURAL_KEY, "left")
            .filter(is_newer)
            .drop("stored")
        )

    def _replace_receipts(
        self, receipt_keys: DataFrame, incoming_lines: DataFrame
    ) -> None:
        stored_receipts = (
            self.lines.read().groupBy(*RECEIPT_NATURAL_KEY, "month").count()
        )
        outdated_receipts = materialize(
            stored_receipts.join(receipt_keys, RECEIPT_NATURAL_KEY)
        )
        months = collect_distinct_months(
            incoming_lines.select("month").union(outdated_receipts.select("month"))
        )
        unchanged_lines = lookup_anti_join(
            self.lines.read(months),
            outdated_receipts,
            [*RECEIPT_NATURAL_KEY, "month"],
            "count",
        )
        self.lines.replace(
            incoming_lines.unionByName(unchanged_lines), months, bulk=True
        )


def compute_monthly_totals(lines: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Count lines and sum cents by household, purchase month and any ``extra_group_columns``."""
    grouped = with_month(lines).groupBy("household_id", "month", *extra_group_columns)
    return grouped.agg(F.count("*").alias("lines"), F.sum("cents").alias("cents"))


def close_months(table: StoredTable, totals: DataFrame) -> None:
    """Write the output of ``compute_monthly_totals`` as the closing totals.

    The ``closed_`` columns preserve the values at close, while ``cents`` may be restated later.
    """
    table.replace(
        totals.withColumns(
            {"closed_lines": F.col("lines"), "closed_cents": F.col("cents")}
        ).select(_CLOSED_MONTH_COLUMNS)
    )


def restate_months(table: StoredTable, totals: DataFrame) -> DataFrame:
    """Restate the table from ``compute_monthly_totals`` over all currently known lines, and return the changes.

    A line is late if it is missing from the closing totals, regardless of upload time. Restating is idempotent.
    """
    joined = table.read().drop("cents").join(totals, ["household_id", "month"], "full")
    restated = materialize(
        joined.withColumn("cents", F.coalesce("cents", "closed_cents")).fillna(0)
    )
    changes = restated.filter(F.col("lines") > F.col("closed_lines")).select(
        "household_id",
        "month",
        (F.col("lines") - F.col("closed_lines")).alias("late_lines"),
        F.col("closed_cents").alias("old_cents"),
        F.col("cents").alias("new_cents"),
    )
    months = collect_distinct_months(changes)
    table.replace(
        restated.filter(F.col("month").isin(months)).select(_CLOSED_MONTH_COLUMNS),
        months,
    )
    return changes


def upsert_replaced_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_before: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Load uploads before ``first_load_before``, then upsert the rest so that re-uploaded files replace their old lines."""
    table = CurrentSpendingTable(
        spark, output or scratch_path(spark, "current-spending")
    )
    receipts_a = read_table(spark, data_dir, "receipts_a")
    lines_b = read_table(spark, data_dir, "receipt_lines_b")
    versions = get_uploaded_versions(receipts_a, lines_b)
    columns = [*LINE_KEY, "household_id", "file_name", "day", "cents", "category"]
    lines = materialize_to_parquet(
        read_classified_purchases(spark, data_dir).select(*columns, "uploaded_at")
    )
    is_initial_load = F.col("uploaded_at") < first_load_before
    table.merge(
        versions.filter(is_initial_load), lines.filter(is_initial_load).select(columns)
    )
    # A file may have been uploaded in parts, so a late file can also have lines from before the cutoff.
    is_late = is_initial_load.eqNullSafe(False)
    files = versions.groupBy("place", "file_id").agg(
        (F.bool_or(is_late) & F.bool_or(~is_late)).alias("in_parts")
    )
    pre_cutoff_lines, _ = split_by_bloom_filter(
        lines.filter(~is_late), files.filter("in_parts"), ["place", "file_id"]
    )
    table.merge(
        versions.filter(is_late),
        lines.filter(is_late)
        .union(materialize_to_parquet(pre_cutoff_lines))
        .select(columns),
    )
    return table.read()


def backfill_late_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    closed_at: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Close the monthly totals, restate them for late-arriving receipts, and return the changes."""
    table = monthly_table(spark, output or scratch_path(spark, "monthly-totals"))
    lines = read_purchases(spark, data_dir).filter(F.col("day") < closed_at.date())
    totals = materialize(
        compute_monthly_totals(
            lines.withColumn("late", F.col("uploaded_at") >= closed_at), "late"
        )
    )
    if not table.exists():
        close_months(table, totals.filter(~F.col("late")))
    current_totals = totals.groupBy("household_id", "month").agg(
        F.sum("lines").alias("lines"), F.sum("cents").alias("cents")
    )
    return restate_months(table, current_totals)
