"""Receipt upload latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import to_utc_date
from tillroll.operators.quantiles import percentile_value, with_positions
from tillroll.plans.spending.purchases import (
    read_purchases,
    filter_dated_lines,
    with_month,
)


def delay_statistics(lines: DataFrame) -> DataFrame:
    """Compute exact quantiles of the days from purchase to upload, per store and purchase month."""
    receipts = lines.groupBy("place", "file_id").agg(
        F.min("day").alias("day"), to_utc_date(F.min("uploaded_at")).alias("uploaded")
    )
    histogram = (
        with_month(filter_dated_lines(receipts))
        .groupBy("place", "month", F.datediff("uploaded", "day").alias("days"))
        .agg(
            F.count("*").alias("receipts"),
            F.count_if(F.col("uploaded") > F.last_day("day")).alias("late"),
        )
    )
    return (
        with_positions(histogram, ["place", "month"], "days", "receipts")
        .groupBy("place", "month")
        .agg(
            F.sum("receipts").alias("receipts"),
            percentile_value("days", 50).alias("median_days"),
            percentile_value("days", 95).alias("p95_days"),
            F.max("days").alias("max_days"),
            F.sum("late").alias("after_month_end"),
        )
    )


def upload_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report receipt upload latency, which indicates when a month's data can be considered complete."""
    return delay_statistics(read_purchases(spark, data_dir))
