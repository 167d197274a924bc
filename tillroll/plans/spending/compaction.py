"""Incremental appends to the spending table and small-file compaction of its monthly partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import month_text, to_utc_date
from tillroll.plans.spending.purchases import (
    LINE_KEY,
    SPENDING_LINE_COLUMNS,
    read_classified_purchases,
)
from tillroll.sinks.growing import ROWS_PER_FILE, GrowingTable
from tillroll.sinks.tables import StoredTable
from tillroll.storage.scratch import materialize, scratch_path

UNKNOWN_MONTH = "unknown"


def append_by_quarter(table: GrowingTable, classified: DataFrame) -> None:
    """Append the lines not yet in the table, with one append per upload quarter."""
    spark = classified.sparkSession
    upload_date = to_utc_date(F.col("uploaded_at"))
    lines = classified.select(
        *SPENDING_LINE_COLUMNS,
        F.coalesce(month_text(F.col("day")), F.lit(UNKNOWN_MONTH)).alias("month"),
        F.concat_ws("-Q", F.year(upload_date), F.quarter(upload_date)).alias("quarter"),
    )
    if table.exists():
        lines = lines.join(table.read(), LINE_KEY, "left_anti")
    # Stage the lines partitioned by quarter so each append reads only its own partition.
    staging_table = StoredTable(
        spark, scratch_path(spark, "quarters"), partition_by="quarter"
    )
    staging_table.replace(lines, bulk=True)
    for quarter in sorted(staging_table.parts()):
        table.append(
            staging_table.read([quarter]), f"{quarter}#{len(table.labels())}", bulk=True
        )
    if not table.exists():
        table.append(lines.limit(0), "empty")


def compact_months(table: GrowingTable, max_rows: int) -> DataFrame:
    """Compact the table and return monthly totals with file counts before and after compaction."""

    def count_files(alias: str) -> DataFrame:
        return (
            table.file_sizes()
            .groupBy(F.col("partition").alias("month"))
            .agg(F.count("*").alias(alias))
        )

    files_before = materialize(count_files("files_before"))
    table.compact(max_rows)
    append_count = F.count_distinct("quarter").alias("appends")
    totals = (
        table.read()
        .groupBy("month")
        .agg(F.count("*").alias("lines"), F.sum("cents").alias("cents"), append_count)
    )
    return totals.join(files_before, "month").join(count_files("files_after"), "month")


def compact_spending_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rows: int = ROWS_PER_FILE,
) -> DataFrame:
    """Append spending lines by upload quarter, then compact the small files in each monthly partition."""
    table = GrowingTable(
        spark, output or scratch_path(spark, "growing-spending"), partition_by="month"
    )
    append_by_quarter(table, read_classified_purchases(spark, data_dir))
    return compact_months(table, max_rows)
