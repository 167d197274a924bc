"""Streaming jobs over receipts: running totals, budget alerts and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import array_total
from tillroll.functions.text import fingerprint
from tillroll.functions.times import month_text
from tillroll.operators.copies import build_line_bitmaps, filter_unseen_lines
from tillroll.operators.keywords import KeywordDictionary
from tillroll.plans.spending.purchases import (
    LINE_KEY,
    extract_purchases_a,
    extract_purchases_b,
    read_shared_dictionary,
    filter_dated_lines,
)
from tillroll.plans.spending.receipts import printed_dates, receipt_parts
from tillroll.schemas import UNCLASSIFIED
from tillroll.sinks.growing import GrowingTable
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import materialize, scratch_path
from tillroll.streaming.runner import (
    StagingTable,
    append_available,
    read_backfill_stream,
    run_available,
    upsert_available,
)

_DAILY_KEY = ["household_id", "day", "category"]
_TOTALS_SCHEMA = "household_id bigint, day date, category string, lines bigint, cents bigint, saved_cents bigint"


def stream_spending_deltas(
    receipts_a: DataFrame,
    lines_b: DataFrame,
    dictionary: KeywordDictionary | None,
    output: str,
) -> DataFrame:
    """Process available input and return a stream of spending deltas per household, day and, if classified, category.

    Duplicate lines count once. The only deduplication state is one bitmap of seen lines per file.
    """
    spark = lines_b.sparkSession
    staging = StagingTable(spark, f"{output}/feed", _TOTALS_SCHEMA)
    seen_lines = GrowingTable(spark, f"{output}/seen")

    def compute_deltas(lines: DataFrame) -> DataFrame:
        new_lines = (
            filter_unseen_lines(lines, seen_lines.read())
            if seen_lines.exists()
            else lines
        ).withColumn("lines", F.lit(1))
        if dictionary:
            return _aggregate_daily_totals(
                dictionary.expecting(lines).classify(new_lines)
            )
        return _aggregate_daily_totals(
            new_lines.withColumn("category", F.lit(UNCLASSIFIED))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(batch_df.dropDuplicates(LINE_KEY))
        # Stage the deltas before marking lines as seen, so a replayed batch never drops its own lines as duplicates.
        staging.add(batch_id, lambda: compute_deltas(lines))
        seen_lines.append(build_line_bitmaps(lines), f"batch-{batch_id:06d}")
        seen_lines.tidy()

    purchases = filter_dated_lines(
        extract_purchases_a(receipt_parts(receipts_a)).unionByName(
            extract_purchases_b(lines_b)
        )
    )
    required_columns = [
        *LINE_KEY,
        "household_id",
        "day",
        "cents",
        "saved_cents",
        *(["item_name"] if dictionary else []),
    ]
    run_available(purchases.select(required_columns), f"{output}/feed", process_batch)
    return staging.stream()


def update_daily_spend(
    receipts_a: DataFrame,
    lines_b: DataFrame,
    dictionary: KeywordDictionary,
    output: str,
) -> DataFrame:
    """Upsert line counts, spending and savings per household, purchase day and category."""
    return upsert_available(
        _aggregate_daily_totals(
            stream_spending_deltas(receipts_a, lines_b, dictionary, output)
        ),
        output,
        _DAILY_KEY,
    )


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(_DAILY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("lines", "cents", "saved_cents"))
    )


def update_budget_alerts(
    receipts_a: DataFrame, lines_b: DataFrame, households: DataFrame, output: str
) -> DataFrame:
    """Return the months in which a household's running total exceeded its budget, with the day it first did.

    The state holds a month's 31 daily sums in one row, so any change to the month recomputes its alert. The stored
    table includes every month with a budget, so a late-arriving refund can retract an alert by nulling ``crossed_on``.
    """
    daily_totals = F.array(
        *(F.expr(f"sum(if(day_no = {day_no}, cents, NULL))") for day_no in range(1, 32))
    )
    monthly_spend = (
        stream_spending_deltas(receipts_a, lines_b, None, output)
        .withColumn("day_no", F.dayofmonth("day"))
        .groupBy("household_id", F.trunc("day", "month").alias("month_start"))
        .agg(daily_totals.alias("by_day"))
        .join(households.filter(F.col("budget_cents").isNotNull()), "household_id")
    )
    running_totals = F.transform(
        "by_day",
        lambda cents, index: F.when(
            cents.isNotNull(), array_total(F.slice("by_day", 1, index + 1))
        ),
    )
    over_budget = F.transform("running", lambda total: total > F.col("budget_cents"))
    first_over_budget_index = (
        F.nullif(F.array_position(over_budget, True), F.lit(0)) - 1
    ).cast("int")
    alerts = monthly_spend.withColumn("running", running_totals).select(
        "household_id",
        month_text(F.col("month_start")).alias("month"),
        "budget_cents",
        F.date_add("month_start", first_over_budget_index).alias("crossed_on"),
        F.get("running", first_over_budget_index).alias("cents_then"),
        array_total(F.col("by_day")).alias("month_cents"),
    )
    return upsert_available(alerts, output, ["household_id", "month"]).filter(
        F.col("crossed_on").isNotNull()
    )


def append_distinct_receipts(receipts_a: DataFrame, output: str) -> DataFrame:
    """Append store A receipts, deduplicated per household. The state holds content hashes, not full receipts.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle, so a heavily
    duplicated receipt does not cause skew. A receipt is new as long as it has appeared in only one batch.
    """
    receipts = receipts_a.select(
        "household_id",
        "file_id",
        F.get(printed_dates(), 0).alias("first_date"),
        F.coalesce(F.array_size(F.array_compact("body.sellLine")), F.lit(0))
        .cast("bigint")
        .alias("sell_lines"),
        array_total(F.col("body.sellLine.total")).alias("gross_cents"),
        fingerprint("header", "body").alias("content"),
        F.current_timestamp().alias("batch_time"),
    )
    summary_columns = ["first_date", "sell_lines", "gross_cents"]
    deduplicated = receipts.groupBy("household_id", "content", *summary_columns).agg(
        F.min("file_id").alias("file_id"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return append_available(
        deduplicated.filter("is_new").select(
            "household_id", "file_id", *summary_columns
        ),
        output,
    )


def stream_daily_spend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each household's daily spending per category as receipts arrive from both stores."""
    output = output or scratch_path(spark, "daily-spend")
    receipts_a, lines_b = (
        read_backfill_stream(spark, data_dir, table, output)
        for table in ("receipts_a", "receipt_lines_b")
    )
    return update_daily_spend(
        receipts_a, lines_b, read_shared_dictionary(spark, data_dir, places=()), output
    )


def stream_budget_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return an alert for each month in which a household exceeds its budget, corrected for late-arriving receipts."""
    output = output or scratch_path(spark, "budget-alerts")
    receipts_a, lines_b = (
        read_backfill_stream(spark, data_dir, table, output)
        for table in ("receipts_a", "receipt_lines_b")
    )
    return update_budget_alerts(
        receipts_a, lines_b, read_table(spark, data_dir, "households"), output
    )


def stream_dedup_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate store A receipts per household across re-fetched and re-uploaded files."""
    output = output or scratch_path(spark, "distinct-receipts")
    return append_distinct_receipts(
        read_backfill_stream(spark, data_dir, "receipts_a", output), output
    )
