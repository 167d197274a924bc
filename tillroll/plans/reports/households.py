"""Reports on household spending over time.

Lines are aggregated before applying window functions, so window partitions hold daily or monthly totals, not raw lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import plain_name
from tillroll.functions.times import month_text
from tillroll.operators.ordering import top_n_per_group
from tillroll.plans.sheet.rows import read_converted_rows
from tillroll.plans.spending.purchases import (
    read_classified_purchases,
    read_purchases,
    filter_dated_lines,
)

TOP_N_ITEMS = 10
ROLLING_DAYS = 30


def category_months(classified: DataFrame) -> DataFrame:
    """Aggregate spending by household, month and category, with its monthly share and month-over-month change."""
    cents = F.col("cents")
    month_start = F.col("month_start")
    totals = (
        filter_dated_lines(classified)
        .groupBy(
            "household_id", F.trunc("day", "month").alias("month_start"), "category"
        )
        .agg(F.count("*").alias("lines"), F.sum(cents).alias("cents"))
        .repartition("household_id")
    )
    window = Window.partitionBy("household_id", "category").orderBy(month_start)
    prev_month_cents = F.when(
        F.lag(month_start).over(window) == F.add_months(month_start, -1),
        F.lag(cents).over(window),
    ).otherwise(0)
    return totals.select(
        "household_id",
        month_text(month_start).alias("month"),
        "category",
        "lines",
        cents,
        F.try_divide(
            cents, F.sum(cents).over(Window.partitionBy("household_id", month_start))
        ).alias("share"),
        (cents - prev_month_cents).alias("change_cents"),
    )


def daily_series(lines: DataFrame) -> DataFrame:
    """Return one row per household and day from first to last purchase, with 30-day and month-to-date totals."""
    day, running_total = F.col("day"), F.col("total")
    window = Window.partitionBy("household_id").orderBy(day)
    purchase_days = (
        filter_dated_lines(lines)
        .groupBy("household_id", day)
        .agg(F.sum("cents").alias("cents"))
        .withColumns(
            {
                "total": F.sum("cents").over(window),
                "days_to_next": F.datediff(F.lead(day).over(window), day),
            }
        )
    )
    day_offset = F.col("days_later")
    gap_filled = purchase_days.withColumn(
        "days_later",
        F.explode(
            F.sequence(F.lit(0), F.coalesce(F.col("days_to_next") - 1, F.lit(0)))
        ),
    ).select(
        "household_id",
        F.date_add(day, day_offset).alias("day"),
        F.when(day_offset == 0, F.col("cents")).otherwise(0).alias("cents"),
        running_total,
    )
    total_before_month = F.last(
        F.when(F.dayofmonth(day) == 1, running_total - F.col("cents")), ignorenulls=True
    ).over(window)
    return gap_filled.withColumns(
        {
            "cents_30d": running_total
            - F.lag(running_total, ROLLING_DAYS, 0).over(window),
            "month_to_date_cents": running_total
            - F.coalesce(total_before_month, F.lit(0)),
        }
    ).drop("total")


def top_items(lines: DataFrame, count: int = TOP_N_ITEMS) -> DataFrame:
    """Return each household's top ``count`` item names by spending across both stores."""
    totals = (
        lines.withColumn("name", plain_name(F.col("item_name")))
        .filter(F.trim("item_name") != "")
        .groupBy("household_id", "name")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("place", "file_id").alias("receipts"),
            F.sum("cents").alias("cents"),
            F.max("day").alias("last_day"),
        )
    )
    ranked = top_n_per_group(
        totals, ["household_id"], [F.desc("cents"), F.asc("name")], count
    )
    return ranked.select(
        "household_id", "rank_no", "name", "lines", "receipts", "cents", "last_day"
    )


def build_quarterly_statement(
    classified: DataFrame, converted_sheet: DataFrame
) -> DataFrame:
    """Aggregate combined receipt and sheet spending in PLN by household, year and category, pivoted by quarter."""
    key_columns = ["household_id", "day", "category"]
    amount_pln = F.col("worth")
    receipt_entries = classified.select(
        *key_columns, (F.col("cents") / 100).alias("worth")
    )
    entries = filter_dated_lines(
        receipt_entries.union(converted_sheet.select(*key_columns, "amount_pln"))
    )
    return (
        entries.groupBy("household_id", F.year("day").alias("year"), "category")
        .agg(
            *(
                F.sum(F.when(F.quarter("day") == quarter, amount_pln)).alias(
                    f"q{quarter}_pln"
                )
                for quarter in (1, 2, 3, 4)
            ),
            F.sum(amount_pln).alias("total_pln"),
            F.count("*").alias("entries"),
            F.count_if(amount_pln.isNull()).alias("unpriced"),
        )
        .fillna(0)
    )


def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spending by household, month and category, with its monthly share and month-over-month change."""
    return category_months(read_classified_purchases(spark, data_dir))


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily spending series per household, with rolling 30-day and month-to-date totals."""
    return daily_series(read_purchases(spark, data_dir))


def top_items_per_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's top ten products by spending."""
    return top_items(read_purchases(spark, data_dir))


def yearly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each household's yearly statement in PLN by category and quarter, combining receipts and sheet rows."""
    return build_quarterly_statement(
        read_classified_purchases(spark, data_dir), read_converted_rows(spark, data_dir)
    )
