"""Price comparisons between stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import month_text
from tillroll.operators.filters import filter_without_pushdown
from tillroll.operators.quantiles import exact_quantiles
from tillroll.plans.names.across_stores import match_names_across_stores
from tillroll.plans.prices.shelf import daily_prices, compute_monthly_prices
from tillroll.plans.spending.purchases import read_classified_purchases
from tillroll.schemas import STORE_A, STORE_B
from tillroll.storage.scratch import materialize


def kilogram_prices(classified: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of the post-discount price per kilogram by store, category and type."""
    group_cols = ["place", "category", "type"]
    cents, mass = F.col("cents"), F.col("mass_kg")
    prices = materialize(
        filter_without_pushdown(classified, (cents > 0) & (mass > 0))
        .groupBy(*group_cols, (cents / 100 / mass).alias("price"))
        .agg(
            F.count("*").alias("count"),
            F.sum(cents).alias("cents"),
            F.sum(mass).alias("mass_kg"),
        )
    )
    totals = prices.groupBy(group_cols).agg(
        F.sum("count").alias("lines"),
        F.sum(mass).alias("total_kg"),
        (F.sum(cents) / 100 / F.sum(mass)).alias("mean_pln"),
    )
    quartiles = exact_quantiles(
        prices,
        group_cols,
        "price",
        {"p25_pln": 0.25, "median_pln": 0.5, "p75_pln": 0.75},
    )
    return totals.join(quartiles, group_cols).drop("group_size")


def compare_store_prices(name_pairs: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the median prices and the cheaper store for each name pair and month in which both items were sold."""
    monthly_prices = compute_monthly_prices(daily)

    def select_store_prices(place: str, name_col: str, price_col: str) -> DataFrame:
        store_prices = monthly_prices.filter(F.col("place") == place)
        return store_prices.select(
            F.col("item_name").alias(name_col),
            "month_start",
            F.col("price").alias(price_col),
        )

    a_cents = F.col("a_cents")
    b_cents = F.col("b_cents")
    return (
        name_pairs.join(select_store_prices(STORE_B, "name_b", "b_cents"), "name_b")
        .join(
            select_store_prices(STORE_A, "name_a", "a_cents"), ["name_a", "month_start"]
        )
        .select(
            "name_b",
            month_text(F.col("month_start")).alias("month"),
            "name_a",
            a_cents,
            b_cents,
            F.try_divide(b_cents, a_cents).alias("ratio"),
            F.when(a_cents < b_cents, STORE_A)
            .when(b_cents < a_cents, STORE_B)
            .otherwise("same")
            .alias("cheaper"),
        )
    )


def price_per_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per kilogram or litre of each product type in each store."""
    return kilogram_prices(read_classified_purchases(spark, data_dir))


def store_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cheaper store per product and month, using fuzzy name matching to pair products across stores."""
    return compare_store_prices(
        match_names_across_stores(spark, data_dir), daily_prices(spark, data_dir)
    )
