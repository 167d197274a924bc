"""Daily shelf prices and derived metrics. A product is keyed by store and exact item name.

Window partitions by product contain one row per day or month, regardless of sales volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import array_median, is_whole_number
from tillroll.operators.filters import filter_without_pushdown
from tillroll.operators.quantiles import percentile_value, with_positions
from tillroll.plans.spending.purchases import read_purchases

PRODUCT_KEY = ["place", "item_name"]


def prices_by_day(lines: DataFrame) -> DataFrame:
    """Compute the daily lower median pre-discount unit price and sales counts for products sold in whole units."""
    gross = F.col("cents") + F.col("saved_cents")
    quantity = F.col("quantity")
    sales = lines.withColumns(
        {
            "gross": gross,
            "pieces": F.when(is_whole_number(quantity), quantity.try_cast("bigint")),
        }
    )
    is_valid_sale = (
        F.col("day").isNotNull() & (F.col("gross") > 0) & (F.col("pieces") > 0)
    )
    histogram = (
        filter_without_pushdown(
            sales.filter(F.col("item_name").isNotNull()), is_valid_sale
        )
        .groupBy(*PRODUCT_KEY, "day", F.expr("gross div pieces").alias("price"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("pieces").alias("pieces"),
            F.count_if(F.col("saved_cents") > 0).alias("discounted_lines"),
        )
    )
    return (
        with_positions(histogram, [*PRODUCT_KEY, "day"], "price", "lines")
        .groupBy(*PRODUCT_KEY, "day")
        .agg(
            percentile_value("price", 50).alias("unit_cents"),
            *(
                F.sum(name).alias(name)
                for name in ("lines", "pieces", "discounted_lines")
            ),
        )
    )


def compute_monthly_prices(daily: DataFrame) -> DataFrame:
    """Compute the median ``price`` per product and ``month_start``. Each group collects at most 31 daily prices."""
    by_month = daily.groupBy(*PRODUCT_KEY, F.trunc("day", "month").alias("month_start"))
    return by_month.agg(array_median(F.collect_list("unit_cents")).alias("price"))


def build_price_history(daily: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product. ``valid_to`` is exclusive, and null for the current price."""
    window = Window.partitionBy(PRODUCT_KEY).orderBy("day")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily.withColumns(
        {
            "previous_cents": F.lag("unit_cents").over(window),
            "day_no": F.row_number().over(window),
            "days": F.count("*").over(unbounded_window),
        }
    ).filter(~F.col("unit_cents").eqNullSafe(F.col("previous_cents")))
    return price_changes.select(
        *PRODUCT_KEY,
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_to"),
        "unit_cents",
        "previous_cents",
        (
            F.coalesce(F.lead("day_no").over(window), F.col("days") + 1)
            - F.col("day_no")
        ).alias("seen_days"),
    )


def compute_promotion_uplift(daily: DataFrame) -> DataFrame:
    """Compare each product's mean weekly units sold in promotion weeks and regular weeks.

    A promotion week is one in which more than half of the product's lines were discounted.
    """
    is_promo_week = F.col("promoted")
    units = F.col("pieces")
    return (
        daily.groupBy(*PRODUCT_KEY, F.trunc("day", "week"))
        .agg(
            F.sum(units).alias("pieces"),
            (F.sum("discounted_lines") * 2 > F.sum("lines")).alias("promoted"),
        )
        .groupBy(PRODUCT_KEY)
        .agg(
            F.count_if(is_promo_week).alias("promo_weeks"),
            F.count_if(~is_promo_week).alias("regular_weeks"),
            F.avg(F.when(is_promo_week, units)).alias("promo_pieces"),
            F.avg(F.when(~is_promo_week, units)).alias("regular_pieces"),
        )
        .filter((F.col("promo_weeks") > 0) & (F.col("regular_weeks") > 0))
        .withColumn("uplift", F.col("promo_pieces") / F.col("regular_pieces"))
    )


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily shelf price for every product sold in whole units."""
    return prices_by_day(read_purchases(spark, data_dir))


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity intervals."""
    return build_price_history(daily_prices(spark, data_dir))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sales volume in weeks with and without a promotion."""
    return compute_promotion_uplift(daily_prices(spark, data_dir))
