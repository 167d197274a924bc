"""Household segmentation using k-means on the share of purchases in each category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.constants import nested_literal
from tillroll.plans.spending.purchases import read_classified_purchases
from tillroll.schemas import UNCLASSIFIED
from tillroll.storage.scratch import materialize

NUM_SEGMENTS = 6
MIN_LINES = 20
_SEED = 7
_PROFILES_PER_TASK = 100_000


def segments(classified: DataFrame, count: int = NUM_SEGMENTS) -> DataFrame:
    """Return the ``segment`` and ``distance`` to its centroid for each household with enough classified lines."""
    households = materialize(
        classified.filter((F.col("cents") > 0) & (F.col("category") != UNCLASSIFIED))
        .groupBy("household_id", "category")
        .count()
        .groupBy("household_id")
        .agg(
            F.sum("count").alias("lines"),
            F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias(
                "counts"
            ),
        )
        .filter(F.col("lines") >= MIN_LINES)
    )
    # Safe to collect: the number of categories is bounded by the dictionary.
    categories = sorted(
        row[0]
        for row in households.select(F.explode(F.map_keys("counts")))
        .distinct()
        .collect()
    )
    if not categories:
        return households.select(
            "household_id",
            "lines",
            F.lit(0).alias("segment"),
            F.lit(0.0).alias("distance"),
        )

    shares = F.transform(
        nested_literal(categories, "array<string>"),
        lambda category: F.coalesce(F.try_element_at("counts", category), F.lit(0))
        / F.col("lines"),
    )
    # K-means samples initial centroids by position, so partitioning and row order must depend only on the data.
    profiles = materialize(
        households.select("household_id", "lines", shares.alias("profile"))
        .repartition(households.count() // _PROFILES_PER_TASK + 2, "household_id")
        .sortWithinPartitions("household_id")
    ).withColumn("features", array_to_vector(F.col("profile")))
    clustered = (
        KMeans(k=count, seed=_SEED, maxIter=100, predictionCol="segment")
        .fit(profiles)
        .transform(profiles)
    )

    centroid = F.array(
        *(F.avg(F.get("profile", index)) for index in range(len(categories)))
    )
    centroids = clustered.groupBy("segment").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with(
        "profile",
        "mean",
        lambda share, mean_share: (share - mean_share) * (share - mean_share),
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    with_centroids = clustered.join(F.broadcast(centroids), "segment")
    return with_centroids.select(
        "household_id", "lines", "segment", distance.alias("distance")
    )


def household_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster households into six segments by their share of purchases in each category."""
    return segments(read_classified_purchases(spark, data_dir))
