"""Purchase classification using the shared dictionary, custom household entries, or the dictionary at upload time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.keywords import (
    KeywordDictionary,
    join_keywords_by_owner,
    explode_keywords,
    labels,
)
from tillroll.plans.spending.purchases import (
    LINE_KEY,
    read_item_names,
    read_purchases,
    read_shared_dictionary,
)
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import materialize


def find_all_matches(names: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Return one row per distinct ``item_name`` and matching keyword, best first, or one 'Other' row if none match."""
    match = F.col("match")
    return (
        dictionary.with_each_match(names.select("item_name").distinct())
        .withColumns(
            {
                "entry_no": match["entry_no"],
                "keyword": match["keyword"],
                **labels(match),
            }
        )
        .drop("match")
    )


def find_longest_matches(names: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Return the match count, the longest matching keyword and its labels for each distinct ``item_name``."""
    best_match = F.get("matches", 0)
    return (
        dictionary.with_matches(names.select("item_name").distinct())
        .withColumns(
            {
                "entry_no": best_match["entry_no"],
                "keyword": best_match["keyword"],
                **labels(best_match),
            }
        )
        .withColumn("matches", F.size("matches").cast("bigint"))
    )


def classify_per_household(
    lines: DataFrame, custom_entries: DataFrame, shared_dictionary: KeywordDictionary
) -> DataFrame:
    """Classify each household's item names using its custom entries, falling back to the shared dictionary.

    Custom entries grow with the number of households, so they are joined without a broadcast hint.
    """
    key = ["household_id", "item_name"]
    items = materialize(
        lines.filter(F.col("item_name").isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("lines"))
    )
    # Deduplicate keywords per household, since only the first occurrence can be the best match.
    custom_keywords = (
        explode_keywords(custom_entries)
        .groupBy("household_id", "keyword")
        .agg(
            F.min(
                F.struct(
                    (-F.length("keyword")).alias("brevity"),
                    "custom_id",
                    "category",
                    "type",
                )
            ).alias("own")
        )
    )
    candidates = join_keywords_by_owner(
        items.select(key), custom_keywords, "household_id"
    )
    custom_matches = candidates.groupBy(key).agg(F.min("own").alias("own"))

    custom_match = F.col("own")
    shared_match = F.col("match")
    source = (
        F.when(custom_match.isNotNull(), "custom")
        .when(shared_match.isNotNull(), "shared")
        .otherwise("none")
    )
    custom_labels = F.struct("own.category", "own.type")
    shared_labels = F.struct("match.category", "match.type")
    resolved_labels = F.when(custom_match.isNotNull(), custom_labels).otherwise(
        shared_labels
    )
    return (
        shared_dictionary.with_best_match(items)
        .join(custom_matches, key, "left")
        .withColumns({"source": source, **labels(resolved_labels)})
        .drop("own", "match")
    )


def build_entry_history(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each entry's SCD Type 2 history, with ``valid_from`` (inclusive) and ``valid_to`` (exclusive).

    Both are microseconds since the Unix epoch, or null where the interval is unbounded.
    """
    history = entries.withColumn("deleted", F.lit(False)).unionByName(
        edits.dropDuplicates(["edit_id"]), allowMissingColumns=True
    )
    valid_from = F.unix_micros("edited_at")
    valid_to = F.lead(valid_from).over(
        Window.partitionBy("entry_no").orderBy("edited_at", "edit_id")
    )
    return (
        history.withColumns({"valid_from": valid_from, "valid_to": valid_to})
        .filter(~F.col("deleted"))
        .select(*entries.columns, "valid_from", "valid_to")
    )


def classify_at_upload(
    lines: DataFrame, versioned_dictionary: KeywordDictionary
) -> DataFrame:
    """Classify each line by its best match among the ``build_entry_history`` versions valid at upload time."""
    upload_ts = F.unix_micros("uploaded_at")

    def is_valid_at_upload(match: Column) -> Column:
        return (F.coalesce(match["valid_from"], upload_ts) <= upload_ts) & (
            upload_ts < F.coalesce(match["valid_to"], upload_ts + 1)
        )

    best_match = F.col("best")
    return (
        versioned_dictionary.with_matches(lines)
        .select(
            *LINE_KEY, F.get(F.filter("matches", is_valid_at_upload), 0).alias("best")
        )
        .withColumns({"entry_no": best_match["entry_no"], **labels(best_match)})
        .drop("best")
    )


def classify_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all keyword matches for each distinct item name, corresponding to its rows in the spending table."""
    return find_all_matches(
        read_item_names(spark, data_dir),
        read_shared_dictionary(spark, data_dir, places=()),
    )


def classify_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one category and type to each distinct item name using its longest matching keyword."""
    return find_longest_matches(
        read_item_names(spark, data_dir),
        read_shared_dictionary(spark, data_dir, places=()),
    )


def classify_with_custom_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each household's purchases, giving its custom entries precedence over the shared dictionary."""
    custom_entries = read_table(spark, data_dir, "custom_categories")
    shared_dictionary = read_shared_dictionary(spark, data_dir)
    return classify_per_household(
        read_purchases(spark, data_dir), custom_entries, shared_dictionary
    )


def classify_as_of_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line using the dictionary as of the time its file was uploaded."""
    entries = read_table(spark, data_dir, "category_map")
    edits = read_table(spark, data_dir, "category_edits")
    versioned_dictionary = KeywordDictionary(
        build_entry_history(entries, edits)
    ).expecting(read_item_names(spark, data_dir))
    return classify_at_upload(read_purchases(spark, data_dir), versioned_dictionary)
