"""Coverage reports for the keyword dictionary. Lines are pre-aggregated by name so each name is matched once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import plain_name
from tillroll.operators.keywords import KeywordDictionary, labels
from tillroll.operators.ordering import top_n_per_group
from tillroll.operators.sets import explode_pairs
from tillroll.plans.spending.purchases import read_purchases, read_shared_dictionary

TOP_N_UNMATCHED = 100


def aggregate_by_name(lines: DataFrame, *extra_keys: str) -> DataFrame:
    return lines.groupBy("item_name", *extra_keys).agg(
        F.count("*").alias("lines"), F.sum("cents").alias("cents")
    )


def find_conflicting_entries(
    lines: DataFrame, dictionary: KeywordDictionary
) -> DataFrame:
    """Return pairs of entries that match the same lines, with the affected line count, name count and spend."""
    matched_entries = F.transform(
        "matches",
        lambda match: F.struct(
            match["entry_no"].alias("no"), labels(match)["category"].alias("category")
        ),
    )
    # Aggregate names that match the same set of entries before exploding into pairs.
    entry_set_totals = (
        dictionary.with_matches(aggregate_by_name(lines))
        .groupBy(F.sort_array(F.array_distinct(matched_entries)).alias("entries"))
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("names"),
            F.sum("cents").alias("cents"),
        )
    )
    return (
        explode_pairs(entry_set_totals, "entries")
        .groupBy(
            F.col("first.no").alias("first_entry_no"),
            F.col("second.no").alias("second_entry_no"),
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "names", "cents")),
            F.bool_and(F.col("first.category") == F.col("second.category")).alias(
                "same_category"
            ),
        )
    )


def compute_keyword_usage(lines: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Count the lines, names and households each keyword matches, and the lines where it is the top match."""
    join_keys = ["entry_no", "keyword_no"]
    matched = dictionary.with_each_match(lines.select("household_id", "item_name"))
    usage = (
        matched.filter(F.col("match_no").isNotNull())
        .groupBy("match.entry_no", "match.keyword_no")
        .agg(
            F.count("*").alias("matched_lines"),
            F.count_distinct("item_name").alias("matched_names"),
            F.count_distinct("household_id").alias("households"),
            F.count_if(F.col("match_no") == 0).alias("won_lines"),
        )
    )
    return (
        dictionary.keywords.select(*join_keys, "keyword")
        .join(usage, join_keys, "left")
        .fillna(0)
    )


def compute_double_counting(
    lines: DataFrame, dictionary: KeywordDictionary
) -> DataFrame:
    """Compare spend per store and category when counting each line once versus once per matching keyword."""
    is_primary = F.coalesce("match_no", F.lit(0)) == 0
    return (
        dictionary.with_each_match(aggregate_by_name(lines, "place"))
        .groupBy("place", labels(F.col("match"))["category"].alias("category"))
        .agg(
            F.sum(F.when(is_primary, F.col("lines")).otherwise(0)).alias("rows_once"),
            F.sum("lines").alias("rows_all"),
            F.sum(F.when(is_primary, F.col("cents")).otherwise(0)).alias("cents_once"),
            F.sum("cents").alias("cents_all"),
        )
        .withColumn("excess_cents", F.col("cents_all") - F.col("cents_once"))
    )


def get_top_unmatched_by_spend(
    lines: DataFrame, dictionary: KeywordDictionary, top_n: int = TOP_N_UNMATCHED
) -> DataFrame:
    """Return the ``top_n`` unmatched names by spend for each store."""
    totals = (
        dictionary.unmatched(lines)
        .withColumn("name", plain_name(F.col("item_name")))
        .filter(F.col("name").isNotNull())
        .groupBy("place", "name")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("household_id").alias("households"),
            F.sum("cents").alias("cents"),
        )
    )
    ranked = top_n_per_group(totals, ["place"], [F.desc("cents"), F.asc("name")], top_n)
    return ranked.select("place", "rank_no", "name", "lines", "households", "cents")


def keyword_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of dictionary entries that match the same purchases, and the spend affected."""
    return find_conflicting_entries(
        read_purchases(spark, data_dir),
        read_shared_dictionary(spark, data_dir, places=()),
    )


def keyword_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each keyword matches and ranks first, to find unused and overly broad keywords."""
    return compute_keyword_usage(
        read_purchases(spark, data_dir), read_shared_dictionary(spark, data_dir)
    )


def double_counted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the one-row-per-keyword rule overstates spending in each category."""
    return compute_double_counting(
        read_purchases(spark, data_dir),
        read_shared_dictionary(spark, data_dir, places=()),
    )


def top_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 unmatched item names by spend for each store."""
    return get_top_unmatched_by_spend(
        read_purchases(spark, data_dir), read_shared_dictionary(spark, data_dir)
    )
