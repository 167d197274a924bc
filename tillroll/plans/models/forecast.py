"""Top-down weekly spending forecasts: the recent overall total is allocated to categories by their share of spend.

The total varies with prices and household count, so its level is estimated from recent weeks only. A category's recent
share is noisy and mean-reverting, so it is averaged with its share over the last year and in the same weeks a year ago.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.spending.purchases import (
    read_classified_purchases,
    filter_dated_lines,
)
from tillroll.storage.scratch import materialize

FIRST_FORECAST_MONDAY = date(2025, 11, 3)
HORIZON_WEEKS = 8
RECENT_WEEKS = 8
YEAR_WEEKS = 52


def forecast_weekly_spending(
    classified: DataFrame,
    start: date = FIRST_FORECAST_MONDAY,
    horizon_weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Return forecast and actual spend per category and week from ``start``. Forecasts use only earlier data."""
    week = F.col("week")

    def sum_spend(first_week: int, last_week: int) -> Column:
        return F.sum(
            F.when(week.between(first_week, last_week), F.col("cents")).otherwise(0)
        )

    # Week numbers are relative to ``start``, so training weeks are negative.
    periods = {
        "recent": sum_spend(-RECENT_WEEKS, -1),
        "last_year": sum_spend(-YEAR_WEEKS, -1),
        "same_season": sum_spend(
            -YEAR_WEEKS, min(horizon_weeks, YEAR_WEEKS) - YEAR_WEEKS - 1
        ),
    }
    category_spend = materialize(
        filter_dated_lines(classified)
        .withColumn("week", F.floor(F.datediff("day", F.lit(start)) / 7))
        .groupBy("category")
        .agg(
            (-F.min(week)).alias("weeks_known"),
            *(
                F.greatest(cents, F.lit(0)).alias(name)
                for name, cents in periods.items()
            ),
            F.array(
                *(sum_spend(offset, offset) for offset in range(horizon_weeks))
            ).alias("actuals"),
        )
        .filter(F.col("weeks_known") > 0)
    )
    totals = category_spend.agg(
        F.max("weeks_known").alias("weeks"),
        *(F.sum(name).alias(name) for name in periods),
    ).first()

    forecast = F.lit(0.0)
    if totals.recent:
        shares = [F.col(name) / totals[name] for name in periods if totals[name]]
        forecast = (
            sum(shares) / len(shares) * totals.recent / min(totals.weeks, RECENT_WEEKS)
        )
    return category_spend.select(
        "*", F.posexplode("actuals").alias("week", "actual_cents")
    ).select(
        "category",
        F.date_add(F.lit(start), week * 7).alias("week_start"),
        "actual_cents",
        forecast.alias("forecast_cents"),
    )


def forecast_weekly_spend(
    spark: SparkSession, data_dir: str, start: date = FIRST_FORECAST_MONDAY
) -> DataFrame:
    """Forecast each category's spend for the next eight weeks and return it alongside the actuals."""
    return forecast_weekly_spending(read_classified_purchases(spark, data_dir), start)
