"""Evaluation of the keyword dictionary against manually labelled categories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keywords import KeywordDictionary, labels
from tillroll.plans.spending.purchases import read_shared_dictionary
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import materialize


def build_confusion_matrix(
    name_labels: DataFrame, dictionary: KeywordDictionary
) -> DataFrame:
    """Count names by their most frequent manual ``label``, ``assigned`` category and ``is_matched``."""
    votes = (
        name_labels.dropna(subset=["item_name", "category"])
        .groupBy("item_name", "category")
        .count()
    )
    names = dictionary.with_best_match(
        votes.groupBy("item_name").agg(_most_frequent(F.col("category")).alias("label"))
    )
    match = F.col("match")
    prediction_cols = labels(match)["category"].alias(
        "assigned"
    ), match.isNotNull().alias("is_matched")
    return names.groupBy("label", *prediction_cols).count()


def compute_category_metrics(confusion_matrix: DataFrame) -> DataFrame:
    """Compute each category's precision, recall and most common misclassification from the confusion matrix."""
    is_correct = F.col("label") == F.col("assigned")
    assigned = F.col("assigned")

    def count_names_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    by_label = confusion_matrix.groupBy(F.col("label").alias("category")).agg(
        F.sum("count").alias("labelled"),
        count_names_where(is_correct).alias("agreed"),
        count_names_where(~F.col("is_matched")).alias("unmatched"),
        _most_frequent(F.when(F.col("is_matched") & ~is_correct, assigned)).alias(
            "mistaken_for"
        ),
    )
    by_assigned = confusion_matrix.groupBy(assigned.alias("category")).agg(
        F.sum("count").alias("assigned")
    )
    count_cols = ["labelled", "assigned", "agreed", "unmatched"]
    precision = F.try_divide("agreed", "assigned").alias("precision_share")
    recall = F.try_divide("agreed", "labelled").alias("recall_share")
    category_counts = by_label.join(by_assigned, "category", "full").fillna(
        0, count_cols
    )
    return category_counts.select(
        "category", *count_cols, precision, recall, "mistaken_for"
    )


def score_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per category, how often the dictionary's classification matches the manual label."""
    dictionary = read_shared_dictionary(spark, data_dir, places=())
    return compute_category_metrics(
        materialize(
            build_confusion_matrix(
                read_table(spark, data_dir, "name_labels"), dictionary
            )
        )
    )


def _most_frequent(value: Column) -> Column:
    """Aggregate to the non-null value with the highest ``count``, breaking ties by the smallest value."""
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col("count"), value.alias("value")))
    )["value"]
