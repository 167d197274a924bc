"""Spending rollups and discount savings across all households."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.spending.purchases import (
    read_classified_purchases,
    filter_dated_lines,
    with_month,
)

ROLLUP_LEVELS = ["year", "place", "category", "type"]


def rollup(classified: DataFrame) -> DataFrame:
    """Roll up totals by year, store, category and type, with exact distinct counts of receipts and households.

    The first aggregation produces one row per leaf group and entity (a receipt or a household). Each entity's rows
    are sorted, and a row contributes to the distinct count starting at the depth where it differs from the previous
    row. This way only the leaf totals are replicated across depths, rather than every input line.
    """
    lines = classified.withColumns(
        {
            "year": F.coalesce(F.year("day").cast("string"), F.lit("unknown")),
            "store": F.col("place"),
        }
    )
    entity_key = ["store", "file_id", "household_id"]
    entity_totals = lines.groupingSets(
        [[*ROLLUP_LEVELS, "store", "file_id"], [*ROLLUP_LEVELS, "household_id"]],
        *ROLLUP_LEVELS,
        *entity_key
    ).agg(
        F.count("*").alias("lines"),
        F.sum("cents").alias("cents"),
        F.sum("saved_cents").alias("saved_cents"),
    )

    window = Window.partitionBy(entity_key).orderBy(ROLLUP_LEVELS)
    first_distinct_depth = F.when(F.lag("year").over(window).isNull(), 0)
    for depth, level in enumerate(ROLLUP_LEVELS, start=1):
        first_distinct_depth = first_distinct_depth.when(
            F.lag(level).over(window) != F.col(level), depth
        )

    def sum_household_rows(name: str) -> Column:
        return F.sum(F.when(F.col("household_id").isNotNull(), F.col(name))).alias(name)

    def count_distinct_at_depth(name: str) -> Column:
        return F.sum(
            F.when(F.col("counts_from") <= F.col("depth"), F.col(name)).otherwise(0)
        ).alias(name)

    leaf_groups = entity_totals.withColumn("counts_from", first_distinct_depth).groupBy(
        *ROLLUP_LEVELS, "counts_from"
    )
    leaf_totals = leaf_groups.agg(
        sum_household_rows("lines"),
        F.count("file_id").alias("receipts"),
        F.count("household_id").alias("households"),
        sum_household_rows("cents"),
        sum_household_rows("saved_cents"),
    )
    level_labels = {
        level: F.when(F.col("depth") > i, F.col(level)).otherwise("*")
        for i, level in enumerate(ROLLUP_LEVELS)
    }
    return (
        leaf_totals.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(len(ROLLUP_LEVELS))))
        )
        .withColumns(level_labels)
        .groupBy("depth", *ROLLUP_LEVELS)
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct_at_depth("receipts"),
            count_distinct_at_depth("households"),
            F.sum("cents").alias("cents"),
            F.sum("saved_cents").alias("saved_cents"),
        )
    )


def savings(classified: DataFrame) -> DataFrame:
    """Aggregate discounted line counts and savings by store, month and category, excluding returned items."""
    saved = F.col("saved_cents")
    gross = F.col("cents") + saved
    return (
        with_month(filter_dated_lines(classified.filter(gross > 0)))
        .groupBy("place", "month", "category")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(saved > 0).alias("discounted_lines"),
            F.sum(gross).alias("gross_cents"),
            F.sum(saved).alias("saved_cents"),
            (F.sum(saved) / F.sum(gross)).alias("saved_share"),
            F.avg(F.when(saved > 0, saved / gross)).alias("mean_depth"),
        )
    )


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total spending by year, store, category and type, with subtotals at every level."""
    return rollup(read_classified_purchases(spark, data_dir))


def discount_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discount frequency and depth by store, month and category."""
    return savings(read_classified_purchases(spark, data_dir))
