"""Data quality checks for store B lines, which are extracted from images and often contain OCR errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import finite
from tillroll.functions.times import is_hour_minute, iso_day, month_text, to_utc_date
from tillroll.operators.joins import lookup_join
from tillroll.operators.quantiles import exact_quantiles
from tillroll.schemas import CSV_FIELDS
from tillroll.sources.tables import read_deduplicated, read_table
from tillroll.storage.scratch import materialize

OUTLIER_FACTOR = 5
MIN_LINES_FOR_MEDIAN = 10


def build_quality_profile(lines: DataFrame) -> DataFrame:
    """Count distinct lines, duplicate rows and violations of each quality rule per upload month."""
    # Rows for the same line are exact duplicates, so grouping by all checked columns counts each line once.
    deduplicated = lines.groupBy("file_id", "line_no", "uploaded_at", *CSV_FIELDS).agg(
        F.count("*").alias("rows")
    )
    quantity, price, discount_value = (
        finite(F.col(name)) for name in ("quantity", "price", "discount_value")
    )
    day = iso_day(F.col("date"))
    upload_day = to_utc_date(F.col("uploaded_at"))
    violations = {
        "no_name": F.coalesce(F.trim("item_name"), F.lit("")) == "",
        "bad_quantity": F.coalesce(quantity, F.lit(0)) == 0,
        "bad_price": F.coalesce(price, F.lit(0)) == 0,
        "zeroed_cost": price.isNotNull() & discount_value.isNull(),
        "bad_date": day.isNull(),
        "future_date": day > upload_day,
        "bad_time": ~is_hour_minute(F.col("time")).eqNullSafe(True),
        "bad_flag": ~F.col("discount").eqNullSafe(
            F.when(discount_value != 0, "yes").otherwise("no")
        ),
    }
    return deduplicated.groupBy(month_text(upload_day).alias("month")).agg(
        F.count("*").alias("lines"),
        F.sum(F.col("rows") - 1).alias("repeats"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )


def with_unit_price(lines: DataFrame) -> DataFrame:
    """Keep lines with an item name and a positive price and quantity, and add the pre-discount ``unit_price``."""
    price = F.col("price")
    quantity = F.col("quantity")
    valid_lines = lines.filter(
        F.col("item_name").isNotNull() & (finite(price) > 0) & (finite(quantity) > 0)
    )
    return valid_lines.withColumn("unit_price", price / quantity)


def find_price_outliers(
    lines: DataFrame,
    factor: float = OUTLIER_FACTOR,
    min_lines: int = MIN_LINES_FOR_MEDIAN,
) -> DataFrame:
    """Find lines whose unit price is more than ``factor`` times above or below the item's exact median."""
    unit_prices = materialize(
        with_unit_price(lines).select("file_id", "line_no", "item_name", "unit_price")
    )
    histogram = materialize(unit_prices.groupBy("item_name", "unit_price").count())
    medians = exact_quantiles(
        histogram, ["item_name"], "unit_price", {"median_price": 0.5}
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        lookup_join(
            unit_prices,
            medians.filter(F.col("group_size") >= min_lines),
            ["item_name"],
            "group_size",
        )
        .filter((price > median * factor) | (price < median / factor))
        .drop("group_size")
    )


def profile_store_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of store B's scanned lines per upload month."""
    return build_quality_profile(read_table(spark, data_dir, "receipt_lines_b"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store B lines whose price is a likely OCR error, based on the item's median price."""
    return find_price_outliers(read_deduplicated(spark, data_dir, "receipt_lines_b"))
