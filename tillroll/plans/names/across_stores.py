"""Fuzzy matching of item names across stores."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import character_ngrams
from tillroll.operators.ordering import ROW_ID, with_row_id
from tillroll.operators.partitioning import repartition_evenly
from tillroll.operators.similarity import jaccard_similarity_join
from tillroll.plans.spending.purchases import read_item_names
from tillroll.schemas import STORE_A, STORE_B
from tillroll.storage.scratch import materialize

MIN_SIMILARITY = Fraction(1, 2)


def find_best_matches(
    names_a: DataFrame, names_b: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Match each store B name to the store A name with the highest trigram Jaccard similarity.

    Names are normalized to lowercase letters and digits, then deduplicated before the similarity join. Matches below
    ``threshold`` are dropped.
    """
    tagged = names_b.select(F.lit(True).alias("is_left"), "item_name").union(
        names_a.select(F.lit(False), "item_name")
    )
    normalized_name = F.regexp_replace(F.lower("item_name"), r"[^\p{L}0-9]+", "")
    names = materialize(tagged.distinct().withColumn("text", normalized_name))
    distinct_texts = names.groupBy("is_left", "text").agg(
        F.min("item_name").alias("name_a")
    )
    trigrams = F.array_distinct(character_ngrams(F.col("text"), 3))
    texts = with_row_id(
        repartition_evenly(distinct_texts).withColumn("tokens", trigrams)
    ).withColumnRenamed(ROW_ID, "id")

    most_similar_name = F.min(F.struct(-F.col("similarity"), "name_a"))["name_a"]
    best_matches = (
        jaccard_similarity_join(texts, threshold)
        .join(texts.select(F.col("id").alias("right_id"), "name_a"), "right_id")
        .groupBy(F.col("left_id").alias("id"))
        .agg(most_similar_name.alias("name_a"), F.max("similarity").alias("similarity"))
    )
    return (
        names.filter("is_left")
        .join(best_matches.join(texts.select("id", "text"), "id"), "text")
        .select(F.col("item_name").alias("name_b"), "name_a", "similarity")
    )


def match_names_across_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each store B item name to the store A name that most likely refers to the same product."""
    return find_best_matches(
        read_item_names(spark, data_dir, [STORE_A]),
        read_item_names(spark, data_dir, [STORE_B]),
    )
