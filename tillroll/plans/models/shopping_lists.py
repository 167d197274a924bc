"""Next-purchase prediction from each household's recency-weighted history, smoothed by global popularity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.constants import nested_literal
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import top_n_per_group
from tillroll.plans.spending.purchases import (
    read_classified_purchases,
    filter_dated_lines,
    filter_paid_known_types,
)
from tillroll.storage.scratch import materialize

LIST_DATE = date(2025, 10, 1)
LIST_LENGTH = 10
HALF_LIFE_DAYS = 365
# Weight of the global popularity prior, as an equivalent number of a household's own recent purchases.
PRIOR_PURCHASES = 60
# Weights are scaled to integers so that their sums do not depend on row order.
_SCALE = 10_000


def build_shopping_lists(
    classified: DataFrame, as_of: date = LIST_DATE, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Rank each household's top product types using data before ``as_of``, and flag those bought on or after it."""
    age_days = F.datediff(F.lit(as_of), "day")
    weight = F.col("weight")
    type_weights = materialize(
        filter_dated_lines(filter_paid_known_types(classified))
        .select("household_id", "type", "day")
        .distinct()
        .groupBy("household_id", "type")
        .agg(
            F.sum(
                F.when(
                    age_days > 0, F.ceil(F.pow(0.5, age_days / HALF_LIFE_DAYS) * _SCALE)
                ).otherwise(0)
            ).alias("weight"),
            F.bool_or(age_days <= 0).alias("bought_later"),
        )
    )
    history = type_weights.filter(weight > 0)
    popularity = materialize(
        history.groupBy("type").agg(
            F.sum(weight).alias("shared"), F.count("*").alias("buyers")
        )
    )
    prior = (
        F.col("shared")
        * PRIOR_PURCHASES
        / (popularity.agg(F.sum("shared")).first()[0] or 1)
    )

    # Of the types a household has never bought, only the most popular can rank in its top N.
    popular_types = [
        row.type for row in popularity.orderBy(F.desc("shared"), "type").take(top_n)
    ]
    popular_type = F.explode(nested_literal(popular_types, "array<string>"))
    fallback_candidates = (
        history.select("household_id")
        .distinct()
        .select("*", popular_type, F.lit(0), F.lit(False))
    )
    candidates = (
        type_weights.withColumn("eligible", weight > 0)
        .union(fallback_candidates.withColumn("eligible", F.lit(True)))
        .groupBy("household_id", "type")
        .agg(
            F.sum(weight).alias("weight"),
            *(F.bool_or(flag).alias(flag) for flag in ("bought_later", "eligible")),
        )
        .filter("eligible")
    )
    scored = lookup_join(candidates, popularity, ["type"], "buyers").withColumn(
        "score", weight / _SCALE + prior
    )
    ranked = top_n_per_group(
        scored, ["household_id"], [F.desc("score"), F.asc("type")], top_n
    )
    return ranked.select("household_id", "rank_no", "type", "score", "bought_later")


def predict_next_purchases(
    spark: SparkSession, data_dir: str, as_of: date = LIST_DATE
) -> DataFrame:
    """Suggest a shopping list of the ten product types each household is most likely to buy next."""
    return build_shopping_lists(read_classified_purchases(spark, data_dir), as_of)
