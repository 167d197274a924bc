"""Shopping behavior reports: local receipt times, shopping hours, trips and repurchase intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import array_median
from tillroll.functions.times import (
    format_sheet_date,
    first_valid_timestamp,
    iana_zone,
    format_hour_minute,
    to_utc_timestamp_ntz,
    make_utc_timestamp,
)
from tillroll.operators.sessions import time_slot, sessionize
from tillroll.plans.spending.purchases import (
    BOTH_STORES,
    read_classified_purchases,
    read_purchases,
    filter_paid_known_types,
)
from tillroll.sources.tables import read_table

TRIP_GAP = timedelta(minutes=90)
MIN_PURCHASE_DAYS = 3


def convert_to_local_time(receipts: DataFrame, households: DataFrame) -> DataFrame:
    """Convert each store A receipt's date and time to its household's time zone, falling back to UTC."""
    zones = households.select(
        "household_id", iana_zone(F.col("time_zone")).alias("zone")
    )
    timestamp = first_valid_timestamp(F.col("header.headerData.date"))
    utc, local = F.col("utc"), F.col("local")
    # Spark broadcasts the zones if they are small enough, and otherwise splits skewed household partitions.
    return (
        receipts.select(
            "file_id", "household_id", to_utc_timestamp_ntz(timestamp).alias("utc")
        )
        .distinct()
        .join(zones, "household_id", "left")
        .fillna({"zone": "UTC"})
        .withColumn("local", F.convert_timezone(F.lit("UTC"), F.col("zone"), utc))
        .select(
            "file_id",
            "zone",
            format_sheet_date(local.cast("date")).alias("date"),
            format_hour_minute(local).alias("time"),
            (local.cast("date") != utc.cast("date")).alias("other_day"),
        )
    )


def weekly_hours(lines: DataFrame) -> DataFrame:
    """Aggregate receipts, households and spending by store, weekday (1 is Monday) and hour, including empty groups."""
    group_keys = ["place", "weekday", "hour"]
    grid = (
        lines.sparkSession.range(1)
        .select(F.explode(F.lit(list(BOTH_STORES))).alias("place"))
        .withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    # Pre-aggregate by receipt so the two distinct counts process far fewer rows.
    totals = (
        lines.withColumns(
            {
                "weekday": F.weekday("day") + 1,
                "hour": F.col("time").substr(1, 2).cast("int"),
            }
        )
        .groupBy(*group_keys, "household_id", "file_id")
        .agg(F.sum("cents").alias("cents"))
        .groupBy(group_keys)
        .agg(
            F.count_distinct("file_id").alias("receipts"),
            F.count_distinct("household_id").alias("households"),
            F.sum("cents").alias("cents"),
        )
    )
    return (
        grid.join(totals, group_keys, "left")
        .fillna(0)
        .withColumn("mean_receipt_cents", F.try_divide("cents", "receipts"))
    )


def trips(lines: DataFrame, gap: timedelta = TRIP_GAP) -> DataFrame:
    """Sessionize each household's purchases into trips, starting a new trip after more than ``gap`` of inactivity."""
    receipt_key = ["household_id", "place", "file_id"]
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    total_cents = F.sum("cents").alias("cents")
    started_at = F.col("started_at")
    receipt_slots = (
        lines.withColumn("started_at", make_utc_timestamp(F.col("day"), F.col("time")))
        .withColumns({"ended_at": started_at, "slot": time_slot(started_at, gap)})
        .groupBy(*receipt_key, "slot")
        .agg(*time_bounds, total_cents)
        .filter(started_at.isNotNull())
    )
    # A misparsed receipt can span several slots. Count only its first occurrence in each trip.
    slot_totals = (
        receipt_slots.withColumn(
            "seen_in",
            F.lag("slot").over(Window.partitionBy(receipt_key).orderBy("slot")),
        )
        .groupBy("household_id", "slot", "place", "seen_in")
        .agg(*time_bounds, total_cents, F.count("*").alias("receipts"))
    )
    new_receipts = F.when(F.col("seen_in") >= F.col("session"), 0).otherwise(
        F.col("receipts")
    )
    return (
        sessionize(slot_totals, "household_id", gap)
        .groupBy("household_id", "session")
        .agg(
            *time_bounds,
            F.sum(new_receipts).alias("receipts"),
            F.count_distinct("place").cast("int").alias("stores"),
            total_cents
        )
        .drop("session")
    )


def purchase_rhythms(classified: DataFrame) -> DataFrame:
    """Compute repurchase intervals and the next due date per household and type bought on at least three days."""
    days, num_days = F.col("days"), F.size("days")
    gaps = F.zip_with(
        F.slice(days, 2, num_days - 1), F.slice(days, 1, num_days - 1), F.datediff
    )
    # collect_set is bounded by the number of calendar days and is partially aggregated before the shuffle.
    return (
        filter_paid_known_types(classified)
        .groupBy("household_id", "type")
        .agg(F.sort_array(F.collect_set("day")).alias("days"))
        .filter(num_days >= MIN_PURCHASE_DAYS)
        .withColumn("gaps", gaps)
        .select(
            "household_id",
            "type",
            num_days.cast("bigint").alias("purchase_days"),
            array_median(F.col("gaps")).alias("median_gap_days"),
            F.array_max("gaps").alias("longest_gap_days"),
            F.array_max(days).alias("last_day"),
        )
        .withColumn(
            "due_day", F.date_add("last_day", F.ceil("median_gap_days").cast("int"))
        )
    )


def receipt_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store A receipt's date and time in its household's time zone, keeping undated receipts."""
    return convert_to_local_time(
        read_table(spark, data_dir, "receipts_a"),
        read_table(spark, data_dir, "households"),
    )


def shopping_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shopping activity and spending by store, weekday and hour."""
    return weekly_hours(read_purchases(spark, data_dir))


def shopping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each household's receipts from both stores into shopping trips."""
    return trips(read_purchases(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repurchase intervals and the next expected purchase date per household and product type."""
    return purchase_rhythms(read_classified_purchases(spark, data_dir))
