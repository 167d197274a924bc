"""A classifier that predicts an item's category from its name.

Receipt names contain abbreviations, merged words and misread letters, so the model uses character 5-grams instead of
words. Each n-gram votes for the categories it appeared in during training, weighted by their squared share. Brands
and adjectives occur in all categories and so get little weight, whereas naive Bayes on the same n-grams is misled by
them. Training is one aggregation, prediction is one join, and votes are integers, so results are deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import character_ngrams
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import repartition_evenly
from tillroll.plans.categories.classify import classify_longest
from tillroll.schemas import UNCLASSIFIED
from tillroll.sinks.tables import StoredTable
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import materialize, scratch_path

NGRAM_LENGTH = 5
# Pseudo-count added to the denominator of each category share to down-weight rare n-grams.
VOTE_SMOOTHING = 2
HOLDOUT_MODULUS = 5
_VOTE_SCALE = 1_000_000
# Added to every name as a weak prior, so names with no known n-grams fall back to the largest category.
_PRIOR_NGRAM = ""


def most_frequent_category(examples: DataFrame, key: str) -> DataFrame:
    """Return the most frequent ``category`` per ``key``, breaking ties by ascending category."""
    counts = examples.groupBy(key, "category").count()
    return counts.groupBy(key).agg(
        F.min(F.struct(-F.col("count"), "category"))["category"].alias("category")
    )


def train(examples: DataFrame) -> DataFrame:
    """Train on ``item_name`` and ``category`` rows, returning ``votes`` and a ``names`` count per ``fragment``.

    Names are deduplicated to their most frequent label, so neither best sellers nor label noise dominate.
    """
    names = most_frequent_category(
        examples.withColumn("text", _normalize_name(F.col("item_name"))), "text"
    )
    counts = _explode_ngrams(names).groupBy("fragment", "category").count()
    ngram_total = F.sum("count").over(Window.partitionBy("fragment"))
    weight = F.ceil(
        F.pow(F.col("count") / (ngram_total + VOTE_SMOOTHING), 2) * _VOTE_SCALE
    )
    return (
        counts.withColumn("weight", weight)
        .groupBy("fragment")
        .agg(
            F.collect_list(F.struct("category", "weight")).alias("votes"),
            F.sum("count").alias("names"),
        )
    )


def predict(model: DataFrame, names: DataFrame) -> DataFrame:
    """Return the ``predicted`` category per distinct ``item_name``, with its vote share as ``confidence``."""
    ngrams = _explode_ngrams(
        names.select("item_name")
        .distinct()
        .withColumn("text", _normalize_name(F.col("item_name")))
    )
    weight = F.col("weight")
    return (
        lookup_join(ngrams, model, ["fragment"], "names")
        .select("item_name", F.inline("votes"))
        .groupBy("item_name", "category")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("item_name")
        .agg(
            F.min(F.struct(-weight, "category"))["category"].alias("predicted"),
            (F.max(weight) / F.sum(weight)).alias("confidence"),
        )
    )


def train_and_predict_holdout(name_labels: DataFrame, model: StoredTable) -> DataFrame:
    """Train on 80% of the labels, save the model, and use the saved model to predict the 20% holdout set."""
    valid_labels = name_labels.dropna(subset=["item_name", "category"])
    is_holdout = F.col("label_id") % HOLDOUT_MODULUS == 0
    model.replace(train(valid_labels.filter(~is_holdout)))
    holdout = valid_labels.filter(is_holdout)
    predictions = materialize(predict(model.read(), holdout))
    return holdout.join(predictions, "item_name", "left").select(
        "label_id", F.col("category").alias("labelled"), "predicted", "confidence"
    )


def suggest_categories(matched_names: DataFrame, name_labels: DataFrame) -> DataFrame:
    """Train on matched names and predict categories for unmatched ones. Manual labels are for comparison only."""
    names = materialize(matched_names.select("item_name", "matches", "category"))
    unmatched = names.filter(F.col("matches") == 0).select("item_name")
    predictions = predict(
        train(names.filter(F.col("category") != UNCLASSIFIED)), unmatched
    )
    labelled = most_frequent_category(
        name_labels.dropna(subset="category"), "item_name"
    ).toDF("item_name", "labelled")
    return unmatched.join(predictions, "item_name", "left").join(
        labelled, "item_name", "left"
    )


def _normalize_name(item_name: Column) -> Column:
    """Lowercase the name, pad both ends with a space and collapse each run of non-letters to one space."""
    return F.regexp_replace(
        F.concat(F.lit(" "), F.lower(item_name), F.lit(" ")), r"\P{L}+", " "
    )


def _explode_ngrams(names: DataFrame) -> DataFrame:
    ngrams = F.array_append(
        F.array_distinct(character_ngrams(F.col("text"), NGRAM_LENGTH)), _PRIOR_NGRAM
    )
    return (
        repartition_evenly(names).withColumn("fragment", F.explode(ngrams)).drop("text")
    )


def learn_item_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the category model on manually labelled item names and evaluate it on a holdout set."""
    model = StoredTable(spark, output or scratch_path(spark, "category-model"))
    return train_and_predict_holdout(read_table(spark, data_dir, "name_labels"), model)


def classify_new_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a suggested category for each product with no keyword match. The dictionary is not modified."""
    table = StoredTable(spark, output or scratch_path(spark, "category-proposals"))
    table.replace(
        suggest_categories(
            classify_longest(spark, data_dir),
            read_table(spark, data_dir, "name_labels"),
        )
    )
    return table.read()
