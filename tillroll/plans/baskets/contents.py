"""Per-receipt basket summaries and product type co-occurrence."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.plans.spending.purchases import (
    read_classified_purchases,
    filter_paid_known_types,
)
from tillroll.storage.scratch import materialize

RECEIPT_KEY = ["place", "file_id"]
MIN_PAIR_BASKETS = 5
MIN_SET_BASKETS = 10
MIN_SET_PERCENT = 1


def summaries(classified: DataFrame) -> DataFrame:
    """Compute each receipt's size, cost, savings and top category by spend."""
    receipt_attrs = [F.min(name).alias(name) for name in ("household_id", "day")]
    amount_sums = [F.sum(name).alias(name) for name in ("cents", "saved_cents")]
    by_category = classified.groupBy(*RECEIPT_KEY, "category").agg(
        *receipt_attrs,
        F.count("*").alias("lines"),
        F.count_distinct("item_name").alias("names"),
        *amount_sums,
    )
    # Each name belongs to one category, so the per-category distinct counts are additive.
    return by_category.groupBy(RECEIPT_KEY).agg(
        *receipt_attrs,
        F.sum("lines").alias("lines"),
        F.sum("names").alias("names"),
        *amount_sums,
        F.min(F.struct(-F.col("cents"), "category"))["category"].alias("top_category"),
        F.max("cents").alias("top_cents"),
    )


def build_type_baskets(classified: DataFrame) -> DataFrame:
    """Collect each receipt's known, paid-for types into the sorted set ``types``. The dictionary bounds its size."""
    types = F.sort_array(F.collect_set("type"))
    return (
        filter_paid_known_types(classified)
        .groupBy(RECEIPT_KEY)
        .agg(types.alias("types"))
        .select("types")
    )


def compute_pair_lift(
    baskets: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Compute confidence and lift for type pairs that co-occur in at least ``min_baskets`` baskets."""
    baskets = materialize(baskets)
    total_baskets = baskets.count()
    itemsets = find_frequent_itemsets(baskets, "types", min_baskets, max_size=2)
    singletons = itemsets.filter(F.size("subset") == 1).select(
        F.get("subset", 0), "count"
    )
    pairs = itemsets.filter(F.size("subset") == 2).select(
        F.get("subset", 0), F.get("subset", 1), "count"
    )
    pair_count = F.col("baskets")
    first_count = F.col("first_baskets")
    second_count = F.col("second_baskets")
    return (
        pairs.toDF("first_type", "second_type", "baskets")
        .join(singletons.toDF("first_type", "first_baskets"), "first_type")
        .join(singletons.toDF("second_type", "second_baskets"), "second_type")
        .select(
            "first_type",
            "second_type",
            pair_count,
            first_count,
            second_count,
            (pair_count / first_count).alias("confidence"),
            (
                pair_count.cast("double")
                * total_baskets
                / (first_count.cast("double") * second_count)
            ).alias("lift"),
        )
    )


def find_frequent_type_sets(
    baskets: DataFrame,
    min_baskets: int = MIN_SET_BASKETS,
    min_percent: int = MIN_SET_PERCENT,
) -> DataFrame:
    """Find all type sets that occur in at least ``min_baskets`` baskets and ``min_percent`` percent of all baskets."""
    baskets = materialize(baskets)
    total_baskets = baskets.count()
    min_support_count = max(
        min_baskets, math.ceil(Fraction(total_baskets * min_percent, 100))
    )
    return find_frequent_itemsets(baskets, "types", min_support_count).select(
        F.col("subset").alias("types"),
        F.size("subset").alias("set_size"),
        F.col("count").alias("baskets"),
        F.try_divide("count", F.lit(total_baskets)).alias("support"),
    )


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each receipt's size, cost, savings and top category by spend."""
    return summaries(read_classified_purchases(spark, data_dir))


def type_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often pairs of product types are bought together relative to chance."""
    return compute_pair_lift(
        build_type_baskets(read_classified_purchases(spark, data_dir))
    )


def frequent_type_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all sets of product types, of any size, that frequently appear on the same receipt."""
    return find_frequent_type_sets(
        build_type_baskets(read_classified_purchases(spark, data_dir))
    )
