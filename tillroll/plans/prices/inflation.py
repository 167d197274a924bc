"""Price inflation and shrinkflation analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import pack_kg, without_pack_size
from tillroll.functions.times import month_text
from tillroll.operators.filters import filter_without_pushdown
from tillroll.operators.joins import precedence_join
from tillroll.operators.keywords import KeywordDictionary
from tillroll.plans.prices.shelf import (
    PRODUCT_KEY,
    daily_prices,
    prices_by_day,
    compute_monthly_prices,
)
from tillroll.plans.spending.purchases import read_purchases, read_shared_dictionary
from tillroll.schemas import STORE_A
from tillroll.storage.scratch import materialize

# Month-over-month price changes beyond this factor are treated as OCR errors.
MAX_PRICE_JUMP = 3
COMPARED_YEAR = 2025


def compute_chained_index(daily: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Compute a monthly chained Jevons index (base 100) per category from products priced in consecutive months."""
    price = F.col("price")
    month = F.col("month_start")
    window = Window.partitionBy(PRODUCT_KEY).orderBy(month)
    previous_price = F.when(
        F.lag(month).over(window) == F.add_months(month, -1), F.lag(price).over(window)
    )
    is_valid = (
        (price > 0)
        & (price <= F.col("before") * MAX_PRICE_JUMP)
        & (F.col("before") <= price * MAX_PRICE_JUMP)
    )
    price_change = F.struct(
        month, F.when(is_valid, F.log(price / F.col("before"))).alias("log_ratio")
    )
    # Collect each product's months into one row so that its name is classified only once.
    by_product = (
        compute_monthly_prices(daily)
        .withColumn("before", previous_price)
        .groupBy(PRODUCT_KEY)
    )
    chain_links = (
        dictionary.classify(
            by_product.agg(F.collect_list(price_change).alias("months"))
        )
        .select("category", F.inline("months"))
        .groupBy("category", month)
        .agg(
            F.count("log_ratio").alias("products"),
            F.coalesce(F.avg("log_ratio"), F.lit(0.0)).alias("log_link"),
        )
    )
    return chain_links.select(
        "category",
        month_text(month).alias("month"),
        "products",
        F.exp("log_link").alias("link"),
        (
            F.exp(F.sum("log_link").over(Window.partitionBy("category").orderBy(month)))
            * 100
        ).alias("index_value"),
    )


def detect_shrinkflation(daily: DataFrame) -> DataFrame:
    """Find name pairs differing only in pack size, where the smaller pack first sold after the larger one last sold.

    Expects daily prices for a single store.
    """
    name = F.col("item_name")
    packs = materialize(
        daily.groupBy(name)
        .agg(
            F.min("day").alias("first_day"),
            F.min_by("unit_cents", "day").alias("first_cents"),
            F.max("day").alias("last_day"),
            F.max_by("unit_cents", "day").alias("last_cents"),
        )
        .withColumns({"kg": pack_kg(name), "stem": without_pack_size(name)})
    ).filter(F.col("kg") > 0)
    old = packs.selectExpr(
        "stem",
        "item_name AS old_name",
        "kg AS old_kg",
        "last_day AS old_last_day",
        "last_cents",
    )
    new = packs.selectExpr(
        "stem",
        "item_name AS new_name",
        "kg AS new_kg",
        "first_day AS new_first_day",
        "first_cents",
    )
    kg_price_ratio = F.try_divide(
        F.col("first_cents") / F.col("new_kg"), F.col("last_cents") / F.col("old_kg")
    )
    return (
        precedence_join(old, new, ["stem"], "old_last_day", "new_first_day")
        .filter(F.col("new_kg") < F.col("old_kg"))
        .withColumn("kg_price_ratio", kg_price_ratio)
        .select(
            "old_name",
            "new_name",
            "old_kg",
            "new_kg",
            "old_last_day",
            "new_first_day",
            "kg_price_ratio",
        )
    )


def decompose_spending_change(
    lines: DataFrame, dictionary: KeywordDictionary, years: tuple[int, int]
) -> DataFrame:
    """Decompose each category's spending change between two years into price, volume, new and dropped products."""
    year = F.year("day")
    is_eligible = year.isin(*years) & (F.col("cents") > 0) & (F.col("amount_ps") > 0)
    products = (
        filter_without_pushdown(
            lines.filter(F.col("item_name").isNotNull()), is_eligible
        )
        .groupBy(PRODUCT_KEY)
        .agg(
            *(
                F.sum(F.when(year == target_year, F.col(measure))).alias(
                    f"{measure}_{suffix}"
                )
                for measure in ("cents", "amount_ps")
                for suffix, target_year in zip(("old", "new"), years, strict=True)
            )
        )
    )
    old_cents = F.col("cents_old")
    new_cents = F.col("cents_new")
    old_quantity = F.col("amount_ps_old")
    new_quantity = F.col("amount_ps_new")
    metrics: dict[str, Column] = {
        f"cents_{years[0]}": old_cents,
        f"cents_{years[1]}": new_cents,
        "new_cents": F.when(old_cents.isNull(), new_cents),
        "dropped_cents": F.when(new_cents.isNull(), old_cents),
        "volume_cents": (new_quantity - old_quantity) * old_cents / old_quantity,
        "price_cents": new_cents - new_quantity * old_cents / old_quantity,
    }
    totals = (F.sum(metric).alias(name) for name, metric in metrics.items())
    return dictionary.classify(products).groupBy("category").agg(*totals).fillna(0)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grocery inflation per category as a chained monthly index over matched products."""
    return compute_chained_index(
        daily_prices(spark, data_dir),
        read_shared_dictionary(spark, data_dir, places=()),
    )


def pack_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store A products replaced by a smaller pack and report the change in price per kilogram."""
    return detect_shrinkflation(
        prices_by_day(read_purchases(spark, data_dir, [STORE_A]))
    )


def spend_change_split(
    spark: SparkSession, data_dir: str, year: int = COMPARED_YEAR
) -> DataFrame:
    """Break down each category's year-over-year spending change by price, volume, new and dropped products."""
    dictionary = read_shared_dictionary(spark, data_dir, places=())
    return decompose_spending_change(
        read_purchases(spark, data_dir), dictionary, (year - 1, year)
    )
