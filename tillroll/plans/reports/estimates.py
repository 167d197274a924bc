"""Approximate aggregations using mergeable sketches. Each task shuffles a few kilobytes, not its distinct values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.spending.purchases import (
    read_classified_purchases,
    read_purchases,
    filter_dated_lines,
    with_month,
)
from tillroll.sinks.tables import StoredTable
from tillroll.storage.scratch import scratch_path

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a name's count is at most 0.022% of all lines. A 0.15% threshold
# therefore includes every name above 0.2% and none below 0.1%.
NAME_COUNTERS = 10_000
FREQUENT_SHARE = 0.0015


def build_monthly_sketches(classified_lines: DataFrame) -> DataFrame:
    """Compute line counts and HyperLogLog sketches of households and item names per category and month."""
    # Hash the names because the sketch would otherwise ignore empty strings.
    name_hash = F.when(F.col("item_name").isNotNull(), F.xxhash64("item_name"))
    return (
        with_month(filter_dated_lines(classified_lines))
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("household_id", HLL_PRECISION).alias("households"),
            F.hll_sketch_agg(name_hash, HLL_PRECISION).alias("names"),
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct households and names per category for each month, year and 'all'."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("lines").alias("lines"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("households", "names")
            ),
        )
    )


def receipt_cost_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of receipt totals per store and month."""
    percentiles = (50, 90, 99)
    receipts = lines.groupBy("place", "file_id").agg(
        F.min("day").alias("day"), F.sum("cents").alias("cents")
    )
    quantiles = F.percentile_approx(
        "cents", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_month(filter_dated_lines(receipts))
        .groupBy("place", "month")
        .agg(
            F.count("*").alias("receipts"),
            *(
                quantiles[index].alias(f"p{percentile}_cents")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def frequent_names(lines: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Use a frequent-items sketch to find names that make up at least ``share`` of a store's non-null item names."""
    top_k = F.expr(f"approx_top_k(item_name, {int(1.5 / share)}, {NAME_COUNTERS})")
    return (
        lines.filter(F.col("item_name").isNotNull())
        .groupBy("place")
        .agg(top_k.alias("leaders"), F.count("*").alias("total_lines"))
        .select("place", F.inline("leaders").alias("item_name", "lines"), "total_lines")
        .filter(F.col("lines") >= F.col("total_lines") * share)
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches, then estimate distinct households and names per category by month, year and all time."""
    table = StoredTable(spark, output or scratch_path(spark, "monthly-sketches"))
    table.replace(build_monthly_sketches(read_classified_purchases(spark, data_dir)))
    return estimate_distinct_by_period(table.read())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of receipt totals per store and month."""
    return receipt_cost_quantiles(read_purchases(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's most frequently purchased item names, using a sketch to handle the long tail of OCR variants."""
    return frequent_names(read_purchases(spark, data_dir))
