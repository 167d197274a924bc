"""Dictionary validation and updates, and reclassification of stored spending after changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keywords import KeywordDictionary, explode_keywords
from tillroll.plans.spending.purchases import (
    LINE_KEY,
    monthly_table,
    collect_distinct_months,
    read_classified_purchases,
    insert_new_spending_lines,
)
from tillroll.sinks.tables import StoredTable
from tillroll.sources.dictionary import (
    ENTRY_COLUMNS,
    read_dictionary,
    write_json_dictionary,
)
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import scratch_path, materialize_to_parquet


def validate_keywords(entries: DataFrame) -> DataFrame:
    """Return one row per keyword, or per entry without keywords, with its first failed validation check, if any."""
    keywords = entries.select(
        "*", F.posexplode_outer("keywords").alias("keyword_no", "keyword")
    ).fillna(-1, "keyword_no")

    # Match the dictionary against its own keywords to find those that are substrings of others.
    outer_keywords = (
        explode_keywords(entries)
        .select(F.struct("entry_no", "keyword_no"), "keyword")
        .toDF("place", "item_name")
    )
    is_same_text = F.lower("inner.keyword") == F.lower("item_name")
    overlaps = (
        KeywordDictionary(entries)
        .with_each_match(outer_keywords)
        .withColumnRenamed("match", "inner")
        .groupBy("inner.entry_no", "inner.keyword_no")
        .agg(
            F.bool_or(
                is_same_text
                & (F.col("place") < F.struct("inner.entry_no", "inner.keyword_no"))
            ).alias("repeated"),
            F.bool_or(~is_same_text).alias("nested"),
        )
    )
    problem = (
        F.when(F.col("keyword").isNull(), "no_keyword")
        .when(F.col("keyword") == "", "empty_keyword")
        .when(F.col("repeated"), "repeated")
        .when(F.col("nested"), "nested")
        .when(F.col("category").isNull() | F.col("type").isNull(), "no_label")
    )
    return keywords.join(overlaps, ["entry_no", "keyword_no"], "left").select(
        "entry_no",
        "keyword_no",
        "keyword",
        "category",
        "type",
        problem.alias("problem"),
    )


def store_dictionary(table: StoredTable, entries: DataFrame) -> None:
    """Initialize the dictionary table that ``apply_edits`` updates and ``read_dictionary`` reads."""
    edit_defaults = {
        "edited_at": F.lit(None).cast("timestamp"),
        "edit_id": F.lit(None).cast("bigint"),
        "deleted": F.lit(False),
    }
    table.replace(entries.select(ENTRY_COLUMNS).withColumns(edit_defaults))


def apply_edits(table: StoredTable, edits: DataFrame) -> None:
    """Upsert or soft-delete each entry according to its latest edit.

    Entries keep their latest edit's timestamp and ID even when deleted, so duplicate or out-of-order edits are safe.
    """
    existing = table.read()
    latest = F.max_by(F.struct(*existing.columns), F.struct("edited_at", "edit_id"))
    table.replace(
        existing.unionByName(edits)
        .groupBy("entry_no")
        .agg(latest.alias("last"))
        .select("last.*")
    )


def reclassify(table: StoredTable, entries: DataFrame) -> DataFrame:
    """Reclassify stored spending lines, rewrite the month partitions with changed labels, and return the changes."""
    existing = table.read()
    dictionary = KeywordDictionary(entries).expecting(existing)
    old_lines = existing.withColumnsRenamed(
        {"category": "old_category", "type": "old_type"}
    )
    changes = materialize_to_parquet(
        dictionary.classify(old_lines)
        .withColumnsRenamed({"category": "new_category", "type": "new_type"})
        .filter(
            (F.col("old_category") != F.col("new_category"))
            | (F.col("old_type") != F.col("new_type"))
        )
        .select(
            *LINE_KEY,
            "old_category",
            "old_type",
            "new_category",
            "new_type",
            "cents",
            "month",
        )
    )
    if months := collect_distinct_months(changes):
        table.update(dictionary.classify, months)
    return changes.drop("month")


def scan_category_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the dictionary to a JSON file, read it back, and validate its keywords."""
    path = f"{output or scratch_path(spark, 'dictionary')}/categories.json"
    write_json_dictionary(read_table(spark, data_dir, "category_map"), path)
    return validate_keywords(read_dictionary(spark, path))


def merge_category_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored dictionary, and count each entry's edits."""
    table = StoredTable(spark, output or scratch_path(spark, "dictionary"))
    if not table.exists():
        store_dictionary(table, read_table(spark, data_dir, "category_map"))
    edits = read_table(spark, data_dir, "category_edits")
    apply_edits(table, edits)
    edit_counts = edits.groupBy("entry_no").agg(
        F.count_distinct("edit_id").alias("edits")
    )
    return (
        read_dictionary(spark, table.path)
        .join(edit_counts, "entry_no", "left")
        .fillna(0, "edits")
    )


def reclassify_spending(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reclassify stored spending after applying the dictionary edits, and report each changed line."""
    output = output or scratch_path(spark, "reclassified")
    table = monthly_table(spark, f"{output}/spending_lines")
    insert_new_spending_lines(read_classified_purchases(spark, data_dir), table.path)
    return reclassify(
        table,
        merge_category_edits(spark, data_dir, f"{output}/dictionary").drop("edits"),
    )
