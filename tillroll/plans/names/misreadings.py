"""OCR variants of store B item names, modeled as a graph with an edge between lowercased names at edit distance 1."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.graph import connected_components, find_nearest_sources
from tillroll.operators.joins import lookup_join
from tillroll.operators.keywords import KeywordDictionary, labels
from tillroll.operators.ordering import number_rows
from tillroll.operators.similarity import find_one_edit_cliques
from tillroll.plans.spending.purchases import read_shared_dictionary
from tillroll.sources.tables import read_deduplicated
from tillroll.storage.scratch import materialize

# Shorter names are too likely to be within one edit of a different product.
MIN_NAME_LENGTH = 8


def rank_spellings(lines: DataFrame) -> DataFrame:
    """Count the lines for each lowercased name of at least ``MIN_NAME_LENGTH`` characters.

    ``id`` is the name's rank by descending line count, with ties broken by code point order.
    """
    name_counts = (
        lines.groupBy(F.lower("item_name").alias("name"))
        .agg(F.count("*").alias("lines"))
        .filter(F.length("name") >= MIN_NAME_LENGTH)
    )
    return number_rows(name_counts, [F.desc("lines"), "name"]).withColumnRenamed(
        "seq_no", "id"
    )


def cluster_name_variants(lines: DataFrame) -> DataFrame:
    """Cluster names by connected component, adding the cluster's size and canonical (most frequent) name."""
    names = rank_spellings(lines)
    components = connected_components(find_one_edit_cliques(names))
    members = materialize(
        names.join(components, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min_by("name", "id").alias("standard_name"), F.count("*").alias("group_size")
    )
    clustered_names = lookup_join(members, clusters, ["component"], "group_size")
    return clustered_names.select("name", "lines", "standard_name", "group_size")


def propagate_categories(lines: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Return names without a keyword match, with labels propagated from the nearest matched name by hop count."""
    names = materialize(
        dictionary.with_best_match(
            rank_spellings(lines).withColumn("item_name", F.col("name"))
        )
    )
    has_match = F.col("match").isNotNull()
    sources = names.filter(has_match).select(
        "id", F.struct("name", "match.category", "match.type").alias("source")
    )
    return (
        names.filter(~has_match)
        .join(find_nearest_sources(find_one_edit_cliques(names), sources), "id", "left")
        .withColumns(labels(F.col("source")))
        .select(
            "name",
            "hops",
            F.col("source.name").alias("source_name"),
            "category",
            "type",
        )
    )


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster OCR variants of store B item names and pick a canonical spelling for each cluster."""
    return cluster_name_variants(read_deduplicated(spark, data_dir, "receipt_lines_b"))


def spread_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer categories for store B names without a keyword match from the nearest categorized spelling."""
    dictionary = read_shared_dictionary(spark, data_dir, places=())
    return propagate_categories(
        read_deduplicated(spark, data_dir, "receipt_lines_b"), dictionary
    )
