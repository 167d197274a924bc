"""Streaming jobs over store B receipt lines: latest prices and products missing from the keyword dictionary.

Both use only min/max aggregations, so duplicate rows and arrival order do not affect the results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import plain_name
from tillroll.functions.times import iso_day, to_utc_date
from tillroll.operators.keywords import KeywordDictionary
from tillroll.operators.ordering import top_n_per_group
from tillroll.plans.quality.store_b import with_unit_price
from tillroll.plans.spending.purchases import read_shared_dictionary
from tillroll.sinks.tables import KeyedTable
from tillroll.storage.scratch import materialize, scratch_path
from tillroll.streaming.runner import (
    StagingTable,
    read_backfill_stream,
    run_available,
    upsert_available,
)

MIN_HOUSEHOLDS_FOR_REVIEW = 3
_BUYERS_SCHEMA = "name string, households bigint, earliest array<struct<seen_at timestamp, household_id bigint>>, batch_no int"


def update_latest_prices(lines_b: DataFrame, output: str) -> DataFrame:
    """Upsert each product's latest unit price. Lines dated after their upload are ignored as parsing errors."""
    latest_record = F.max(
        F.struct("day", "uploaded_at", "file_id", "line_no", "unit_price")
    )
    prices = (
        with_unit_price(lines_b)
        .withColumn("day", iso_day(F.col("date")))
        .filter(F.col("day") <= to_utc_date(F.col("uploaded_at")))
        .groupBy("item_name")
        .agg(latest_record.alias("newest"))
        .select("item_name", "newest.day", "newest.file_id", "newest.unit_price")
    )
    return upsert_available(prices, output, ["item_name"])


def stream_unmatched_purchases(
    lines_b: DataFrame, dictionary: KeywordDictionary, output: str
) -> DataFrame:
    """Stage available purchases that match no keyword, and return a stream of their name, household and upload time."""
    staging = StagingTable(
        lines_b.sparkSession,
        f"{output}/feed",
        "name string, household_id bigint, seen_at timestamp",
    )

    def find_unmatched(lines: DataFrame) -> DataFrame:
        purchases = materialize(
            lines.groupBy("item_name", "household_id").agg(
                F.min("uploaded_at").alias("seen_at")
            )
        )
        unmatched = dictionary.expecting(purchases).unmatched(purchases)
        return unmatched.select(
            plain_name(F.col("item_name")).alias("name"), "household_id", "seen_at"
        ).dropna()

    input_stream = lines_b.select("item_name", "household_id", "uploaded_at")
    run_available(
        input_stream,
        f"{output}/feed",
        lambda lines, batch_id: staging.add(batch_id, lambda: find_unmatched(lines)),
    )
    return staging.stream()


def merge_buyer_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into ``existing``, returning each name's ``households`` count and ``earliest`` buyers.

    Each change is a household's first-seen time for a name: either a new pair (``is_new``) or an earlier timestamp.
    """
    candidates = existing.select("name", F.inline("earliest")).unionByName(
        changes.drop("is_new")
    )
    household_first_seen = candidates.groupBy("name", "household_id").agg(
        F.min("seen_at").alias("seen_at")
    )
    earliest_buyers = top_n_per_group(
        household_first_seen,
        ["name"],
        ["seen_at", "household_id"],
        MIN_HOUSEHOLDS_FOR_REVIEW,
    )
    sorted_buyers = F.sort_array(F.collect_list(F.struct("seen_at", "household_id")))
    partial_counts = existing.select("name", "households").union(
        changes.select("name", F.col("is_new").cast("bigint"))
    )
    counts = partial_counts.groupBy("name").agg(F.sum("households").alias("households"))
    return counts.join(
        earliest_buyers.groupBy("name").agg(sorted_buyers.alias("earliest")), "name"
    )


def update_review_queue(
    lines_b: DataFrame, dictionary: KeywordDictionary, output: str
) -> DataFrame:
    """Return unmatched names that meet the household threshold, with when each was first seen and when it qualified.

    The stored table has one row per name and is updated incrementally, without rereading past purchases.
    """
    spark = lines_b.sparkSession
    buyers = KeyedTable(spark, f"{output}/table", ["name"])
    empty_df = spark.read.schema(_BUYERS_SCHEMA).parquet()
    household_first_seen = (
        stream_unmatched_purchases(lines_b, dictionary, output)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("name", "household_id")
        .agg(
            F.min("seen_at").alias("seen_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def upsert_buyers(changes: DataFrame, batch_id: int) -> None:
        changes = materialize(changes)
        existing = (
            materialize(buyers.read(matching=changes.select("name").distinct()))
            if buyers.exists()
            else empty_df
        )
        if existing.filter(F.col("batch_no") == batch_id).isEmpty():
            buyers.upsert(
                merge_buyer_changes(existing, changes).withColumn(
                    "batch_no", F.lit(batch_id)
                ),
                batch_id,
            )

    run_available(household_first_seen, output, upsert_buyers)
    queued = (buyers.read() if buyers.exists() else empty_df).filter(
        F.col("households") >= MIN_HOUSEHOLDS_FOR_REVIEW
    )
    first_seen = F.array_min("earliest.seen_at")
    queued_at = F.array_max("earliest.seen_at")
    return queued.select(
        "name",
        "households",
        first_seen.alias("first_seen"),
        queued_at.alias("queued_at"),
    )


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest known price of each store B product, handling out-of-order lines."""
    output = output or scratch_path(spark, "latest-prices")
    return update_latest_prices(
        read_backfill_stream(spark, data_dir, "receipt_lines_b", output), output
    )


def stream_unmatched_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a review queue of new store B products that several households bought and no keyword matches."""
    output = output or scratch_path(spark, "review-queue")
    dictionary = read_shared_dictionary(spark, data_dir, places=())
    return update_review_queue(
        read_backfill_stream(spark, data_dir, "receipt_lines_b", output),
        dictionary,
        output,
    )
