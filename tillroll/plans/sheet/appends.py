"""Append rows to the sheet and detect duplicates left by non-idempotent reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import fingerprint
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import with_run_positions
from tillroll.plans.sheet.rows import is_entry
from tillroll.plans.spending.normalize import read_normalized_rows
from tillroll.plans.spending.purchases import LINE_KEY
from tillroll.schemas import SPENDING_COLUMNS
from tillroll.sinks.sheet import Sheet
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import materialize, scratch_path

APPEND_ORDER = ["date", "time", "place", "file_id", "line_no", "category", "type"]
# Consecutive rows that match on these columns are treated as one receipt.
BLOCK_KEY = ["household_id", "date", "time", "place"]


def find_duplicate_blocks(sheet: DataFrame) -> DataFrame:
    """Find row blocks that duplicate an earlier block of the same household, in both values and row order.

    The digest aggregates hashes of each row and its offset, which avoids collecting a whole block in one task.
    """
    runs = with_run_positions(sheet.filter(is_entry()), ["row_no"], BLOCK_KEY)
    hashed_rows = runs.withColumn("cells", fingerprint(*SPENDING_COLUMNS))
    digest_parts = (
        F.bit_xor(F.xxhash64(F.lit(part), "run_offset", "cells")).alias(part)
        for part in ("high", "low")
    )
    digest = F.struct(*digest_parts)
    blocks = materialize(
        hashed_rows.groupBy("run_start", "household_id").agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count("*").alias("row_count"),
            digest.alias("digest"),
        )
    )
    content_key = ["household_id", "row_count", "digest"]
    originals = (
        blocks.groupBy(content_key)
        .agg(
            F.min("first_row_no").alias("original_row_no"), F.count("*").alias("copies")
        )
        .filter(F.col("copies") > 1)
    )
    return (
        lookup_join(blocks, originals, content_key, "copies")
        .filter(F.col("first_row_no") > F.col("original_row_no"))
        .select(
            "first_row_no",
            "last_row_no",
            "household_id",
            "row_count",
            "original_row_no",
        )
    )


def append_to_sheet(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = "receipts",
) -> DataFrame:
    """Append both stores' new spending rows after the sheet's last row, in batches of 500.

    Returns all rows appended from ``source``, including those from earlier runs.
    """
    sheet = Sheet(spark, output or scratch_path(spark, "sheet"))
    sheet.start_from(read_table(spark, data_dir, "sheet_rows"))
    deliveries = sheet.catch_up(
        read_normalized_rows(spark, data_dir), LINE_KEY, APPEND_ORDER, source
    )
    return sheet.delivered(*deliveries).select("row_no", "batch_no", *SPENDING_COLUMNS)


def sheet_repeated_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate receipts in the sheet. Identical lines within one receipt do not count as duplicates."""
    return find_duplicate_blocks(read_table(spark, data_dir, "sheet_rows"))
