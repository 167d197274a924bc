"""Near-duplicate detection for each household's store B receipts, using MinHash LSH banding (Broder 1997).

A scan is the set of (name, price) pairs in a file. Signatures use regular aggregations, so a scan's items are never
collected into an array. Only scans that match on an entire band are compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.filters import split_by_bloom_filter
from tillroll.operators.joins import tiled_join
from tillroll.sources.tables import read_repartitioned
from tillroll.storage.scratch import materialize

MIN_ITEMS = 5
MIN_SIMILARITY = 0.7
# The false negative rate at similarity s is (1 - s^4)^20: 0.4% at 0.7 and 0.003% at 0.8.
NUM_BANDS = 20
HASHES_PER_BAND = 4
# With all bands in one row, the aggregation's generated code is too large for the JVM to compile.
_BANDS_PER_ROW = 5

_SCAN_KEY = ["household_id", "file_id"]
# Items and whole scans are compared by a 128-bit hash, stored as two 64-bit halves.
_HASH_HALVES = ["high", "low"]


def find_rescanned_receipts(lines: DataFrame) -> DataFrame:
    """Find pairs of files within a household whose scans have a Jaccard similarity of at least ``MIN_SIMILARITY``.

    Identical scans are deduplicated first so that heavily duplicated scans do not slow down the similarity search.
    """
    item_hash = [
        F.xxhash64(F.lit(half), F.lower("item_name"), "price").alias(half)
        for half in _HASH_HALVES
    ]
    hashed = lines.filter(
        F.col("item_name").isNotNull() & F.col("price").isNotNull()
    ).select(*_SCAN_KEY, *item_hash)
    items = materialize(hashed.distinct())
    digest = F.struct(*(F.bit_xor(half).alias(half) for half in _HASH_HALVES))
    scans = materialize(
        items.groupBy(_SCAN_KEY)
        .agg(F.count("*").alias("size"), digest.alias("content"))
        .filter(F.col("size") >= MIN_ITEMS)
    )
    distinct_scans = scans.groupBy("household_id", "content", "size").agg(
        F.min("file_id").alias("file_id"), F.count("*").alias("copies")
    )
    signatures = materialize(
        distinct_scans.join(_build_minhash_signatures(hashed), _SCAN_KEY)
    )

    exact_matches = distinct_scans.filter(F.col("copies") > 1).select(
        "household_id",
        "content",
        F.col("content").alias("other_content"),
        F.lit(1.0).alias("similarity"),
    )
    matches = materialize(
        _verify_candidates(
            materialize(_find_candidate_pairs(signatures)), items
        ).unionByName(exact_matches)
    )

    files = scans.select("household_id", "content", "file_id")
    other_files = files.toDF("household_id", "other_content", "other_file_id")
    matched_files = materialize(tiled_join(files, matches, ["household_id", "content"]))
    file_id = F.col("file_id")
    other_file_id = F.col("other_file_id")
    return (
        tiled_join(matched_files, other_files, ["household_id", "other_content"])
        .filter(
            (F.col("content") != F.col("other_content")) | (file_id < other_file_id)
        )
        .select(
            "household_id",
            F.least(file_id, other_file_id).alias("first_file_id"),
            F.greatest(file_id, other_file_id).alias("second_file_id"),
            "similarity",
        )
    )


def _build_minhash_signatures(hashed_items: DataFrame) -> DataFrame:
    """Compute each scan's LSH ``bands``, split across several rows. Duplicate items do not affect MinHash values."""
    minhashes = [
        F.min(F.xxhash64("item", F.lit(seed)))
        for seed in range(_BANDS_PER_ROW * HASHES_PER_BAND)
    ]
    bands = F.array(
        *(
            F.xxhash64(*minhashes[band::_BANDS_PER_ROW])
            for band in range(_BANDS_PER_ROW)
        )
    )
    return (
        hashed_items.withColumn(
            "row_no",
            F.explode(F.sequence(F.lit(1), F.lit(NUM_BANDS // _BANDS_PER_ROW))),
        )
        .withColumn("item", F.xxhash64("high", "row_no"))
        .groupBy(*_SCAN_KEY, "row_no")
        .agg(bands.alias("bands"))
    )


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Find pairs of distinct scans that share a band and have a size ratio of at least ``MIN_SIMILARITY``."""
    bands = signatures.select(
        "household_id", F.explode("bands").alias("band"), "file_id", "size", "content"
    )
    # Nearly all band hashes are unique. Count them first so that scan data is shuffled only for colliding bands.
    keyed = bands.withColumn("key", F.xxhash64("household_id", "band"))
    collisions, _ = split_by_bloom_filter(
        keyed, keyed.groupBy("key").count().filter(F.col("count") > 1), ["key"]
    )
    bands = materialize(collisions.drop("key"))
    other_bands = bands.toDF(
        "household_id", "band", "other_file_id", "other_size", "other_content"
    )
    has_similar_size = (
        F.least("size", "other_size") / F.greatest("size", "other_size")
        >= MIN_SIMILARITY
    )
    return (
        tiled_join(bands, other_bands, ["household_id", "band"])
        .filter((F.col("file_id") < F.col("other_file_id")) & has_similar_size)
        .drop("band")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Keep candidate pairs whose exact Jaccard similarity is at least ``MIN_SIMILARITY``."""
    candidate_keys = candidates.select(
        "household_id", F.explode(F.array("file_id", "other_file_id")).alias("file_id")
    )
    items = materialize(split_by_bloom_filter(items, candidate_keys, _SCAN_KEY)[0])
    intersection_size = F.count("*")
    return (
        items.join(candidates, _SCAN_KEY)
        .join(
            items.withColumnRenamed("file_id", "other_file_id"),
            ["household_id", "other_file_id", *_HASH_HALVES],
        )
        .groupBy(candidates.columns)
        .agg(
            (
                intersection_size
                / (F.col("size") + F.col("other_size") - intersection_size)
            ).alias("similarity")
        )
        .filter(F.col("similarity") >= MIN_SIMILARITY)
        .select("household_id", "content", "other_content", "similarity")
    )


def near_duplicate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store B receipts that a household scanned twice, even if the OCR differs in some lines or the date."""
    return find_rescanned_receipts(
        read_repartitioned(spark, data_dir, "receipt_lines_b")
    )
