"""Sorted spending outputs: the CSV export, the chronological ledger and per-household files."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import sheet_day
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import (
    ROW_ID,
    number_rows,
    number_stored_rows,
    sort_stored_rows,
)
from tillroll.operators.partitioning import get_task_count, repartition_by_task
from tillroll.plans.spending.normalize import (
    SUMMABLE_RULES,
    read_normalized_rows,
    normalize_all_stores,
)
from tillroll.plans.spending.purchases import (
    BOTH_STORES,
    LINE_KEY,
    SPENDING_LINE_COLUMNS,
    read_classified_purchases,
    read_purchases,
    read_shared_dictionary,
)
from tillroll.schemas import SPENDING_SCHEMA, SPENDING_COLUMNS
from tillroll.sinks.csv_export import (
    is_local_filesystem,
    read_export,
    write_export,
    write_partitioned_export,
    write_partitioned_export_local,
)
from tillroll.sinks.sheet import BATCH_ROWS
from tillroll.sources.tables import read_deduplicated
from tillroll.storage.scratch import scratch_path, materialize_to_parquet

# The export is sorted lexicographically, as a spreadsheet would sort it: 01/02/2025 precedes 12/31/2024.
EXPORT_ORDER = ["date", "time"]
LEDGER_ORDER = ["day", "time", *LINE_KEY]
# At this many files or more, file creation overhead dominates Spark's write time.
MANY_FILES = 100
# Households above this line count are sorted and written by multiple tasks.
LARGE_HOUSEHOLD = 250_000
_MANIFEST_SCHEMA = pa.schema(
    dict.fromkeys(["household_id", "batch_no", "row_count", "cents"], pa.int64())
    | {"first_day": pa.date32(), "last_day": pa.date32(), "categories": pa.int64()}
)


def sort_for_export(
    rows: DataFrame, tiebreakers: Sequence[str], chronological: bool = False
) -> DataFrame:
    """Return the spending columns sorted by date and time, nulls first. Dates sort as text unless ``chronological``.

    ``tiebreakers`` orders rows within a minute, which lets the sort split a skewed minute across tasks.
    """
    date = sheet_day(F.col("date")) if chronological else F.col("date")
    projected = rows.select(
        *dict.fromkeys([*SPENDING_COLUMNS, *tiebreakers]), date.alias("_date")
    )
    return sort_stored_rows(projected, ["_date", "time", *tiebreakers]).select(
        SPENDING_COLUMNS
    )


def export_with_ranks(
    rows: DataFrame, export: str, single_file: bool = False
) -> DataFrame:
    """Export the sorted rows and return them with ``sort_rank``: 1 plus the number of strictly earlier rows."""
    materialized = materialize_to_parquet(
        rows.select(*SPENDING_COLUMNS, F.monotonically_increasing_id().alias(ROW_ID))
    )
    write_export(sort_for_export(materialized, [ROW_ID]), export, single_file)
    minute_counts = number_rows(
        materialized.groupBy(EXPORT_ORDER).count(), EXPORT_ORDER, {"so_far": "count"}
    )
    ranks = minute_counts.select(
        *EXPORT_ORDER,
        "count",
        (F.col("so_far") - F.col("count") + 1).alias("sort_rank"),
    )

    # Pack each hour's per-minute ranks into one array so several years of ranks are small enough to broadcast.
    time, hour_key = F.col("time"), ["date", "_hour"]
    has_minute = time.rlike(r"\A\d\d:[0-5]\d")
    time_parts = {
        "_hour": F.when(has_minute, F.overlay(time, F.lit("00"), 4)).otherwise(time),
        "_minute": F.when(has_minute, time.substr(4, 2).try_cast("int")).otherwise(0),
    }
    rank_by_minute = F.map_from_entries(
        F.collect_list(F.struct("_minute", "sort_rank"))
    ).alias("_ranks")
    hourly_ranks = (
        ranks.withColumns(time_parts)
        .groupBy(hour_key)
        .agg(F.sum("count").alias("count"), rank_by_minute)
    )
    rank_array = F.transform(
        F.sequence(F.lit(0), F.array_max(F.map_keys("_ranks"))),
        lambda minute: F.col("_ranks")[minute],
    )
    ranked = lookup_join(
        materialized.withColumns(time_parts),
        hourly_ranks.withColumn("_ranks", rank_array),
        hour_key,
        "count",
    )
    return ranked.select(
        F.get("_ranks", "_minute").alias("sort_rank"), *SPENDING_COLUMNS
    )


def ledger(lines: DataFrame) -> DataFrame:
    """Number all purchases chronologically, undated ones first, and add a running total."""
    columns = [*LINE_KEY, "day", "time", "cents"]
    numbered = number_rows(
        lines.select(columns), LEDGER_ORDER, {"running_cents": "cents"}
    )
    return numbered.select("seq_no", *columns, "running_cents")


def export_by_household(
    classified: DataFrame, export: str, rows_per_file: int = BATCH_ROWS
) -> DataFrame:
    """Write lines in chronological order, partitioned by household, and return a manifest of the written files."""
    spark = classified.sparkSession
    materialized = materialize_to_parquet(classified.select(SPENDING_LINE_COLUMNS))
    line_count = F.col("count")
    household_counts = materialized.groupBy("household_id").count()
    large_ids_agg = F.collect_list(
        F.when(line_count > LARGE_HOUSEHOLD, F.col("household_id"))
    )
    num_rows, num_files, large_ids = household_counts.agg(
        F.sum(line_count), F.sum(F.ceil(line_count / rows_per_file)), large_ids_agg
    ).first()
    if (num_files or 0) < MANY_FILES or not is_local_filesystem(spark, export):
        return _export_through_hadoop(
            _assign_batches(materialized, rows_per_file), export, rows_per_file
        )

    # Each household goes to a single task, which splits it into files. Only large households are split beforehand.
    is_large = F.col("household_id").isin(large_ids).eqNullSafe(True)
    rows = materialized.filter(~is_large).withColumn(
        "first_file", F.lit(0).cast("bigint")
    )
    if large_ids:
        rows = rows.union(
            _assign_batches(materialized.filter(is_large), rows_per_file).select(
                *materialized.columns, "batch_no"
            )
        )
    task_id = F.pmod(
        F.hash("household_id", "first_file"), F.lit(get_task_count(spark, num_rows))
    )
    repartitioned = repartition_by_task(
        rows.withColumn("_task", task_id), "_task", num_rows
    ).drop("_task")
    sorted_rows = repartitioned.sortWithinPartitions(
        "household_id", "first_file", *LEDGER_ORDER
    )
    manifest_input_columns = ["household_id", "cents", "day", "category"]
    return write_partitioned_export_local(
        sorted_rows,
        export,
        "household_id",
        rows_per_file,
        _build_manifest_entry,
        manifest_input_columns,
        _MANIFEST_SCHEMA,
    )


def _assign_batches(materialized: DataFrame, rows_per_file: int) -> DataFrame:
    numbered = number_stored_rows(materialized, LEDGER_ORDER, ["household_id"])
    return numbered.withColumn("batch_no", F.expr(f"(seq_no - 1) div {rows_per_file}"))


def _build_manifest_entry(batch_no: int, lines: pa.Table) -> dict:
    date_range = pc.min_max(lines["day"]).as_py()
    return {
        "household_id": lines["household_id"][0].as_py(),
        "batch_no": batch_no,
        "row_count": len(lines),
        "cents": pc.sum(lines["cents"]).as_py(),
        "first_day": date_range["min"],
        "last_day": date_range["max"],
        "categories": pc.count_distinct(lines["category"]).as_py(),
    }


def _export_through_hadoop(
    batched: DataFrame, export: str, rows_per_file: int
) -> DataFrame:
    # Each task receives complete, sorted batches, so file boundaries align with batch boundaries and a
    # household's file names sort in batch order. Large households are written by multiple tasks.
    sorted_rows = batched.repartitionByRange(
        "household_id", "batch_no"
    ).sortWithinPartitions("household_id", "seq_no")
    write_partitioned_export(
        sorted_rows.select(SPENDING_LINE_COLUMNS), export, "household_id", rows_per_file
    )
    return batched.groupBy("household_id", "batch_no").agg(
        F.count("*").alias("row_count"),
        F.sum("cents").alias("cents"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("category").alias("categories"),
    )


def unified_spending(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
    places: Sequence[str] = BOTH_STORES,
) -> DataFrame:
    """Union both stores' spending rows, sort them by date and time, and write the CSV export."""
    rows = read_normalized_rows(spark, data_dir, places)
    return export_with_ranks(rows, output or scratch_path(spark, "export"), single_file)


def corrected_spending(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export deduplicated spending rows in chronological order, so that costs sum to the amount paid."""
    export = output or scratch_path(spark, "corrected-export")
    receipts_a = read_deduplicated(spark, data_dir, "receipts_a")
    lines_b = read_deduplicated(spark, data_dir, "receipt_lines_b")
    rows = materialize_to_parquet(
        normalize_all_stores(
            receipts_a, lines_b, read_shared_dictionary(spark, data_dir), SUMMABLE_RULES
        )
    )
    write_export(
        sort_for_export(rows, LINE_KEY, chronological=True), export, single_file
    )
    return read_export(spark, export, SPENDING_SCHEMA)


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chronological ledger of all purchases with a running total."""
    return ledger(read_purchases(spark, data_dir))


def export_household_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each household's lines in chronological order as CSV files of at most 500 rows."""
    export = output or scratch_path(spark, "household-export")
    return export_by_household(read_classified_purchases(spark, data_dir), export)
