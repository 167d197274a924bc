"""The spending fact table: one row per purchase line, with a typed date and amounts in integer cents."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import mass_a, pieces_a, pieces_b, weighed_kg
from tillroll.functions.money import paid_and_saved_cents, to_cents
from tillroll.functions.numbers import finite
from tillroll.functions.times import (
    first_valid_timestamp,
    hour_minute,
    iso_day,
    month_text,
    format_hour_minute,
    to_utc_timestamp_ntz,
)
from tillroll.operators.keywords import KeywordDictionary
from tillroll.plans.spending.receipts import receipt_parts, extract_sale_lines
from tillroll.schemas import STORE_A, STORE_B, UNCLASSIFIED
from tillroll.sinks.tables import StoredTable
from tillroll.sources.tables import read_deduplicated, read_table
from tillroll.storage.scratch import scratch_path, materialize_to_parquet

BOTH_STORES = (STORE_A, STORE_B)
STORE_TABLES = {STORE_A: "receipts_a", STORE_B: "receipt_lines_b"}
LINE_KEY = ["place", "file_id", "line_no"]
UNDATED = "undated"

_UPLOAD_COLUMNS = ["household_id", "file_name", "uploaded_at"]
_MEASURES = ["day", "time", "amount_ps", "mass_kg", "cents", "saved_cents"]
_COLUMNS = [*LINE_KEY, *_UPLOAD_COLUMNS, "item_name", "quantity", *_MEASURES]
SPENDING_LINE_COLUMNS = [
    *LINE_KEY,
    "household_id",
    "item_name",
    *_MEASURES,
    "category",
    "type",
]


def extract_purchases_a(receipts: DataFrame) -> DataFrame:
    """Extract store A purchases from ``receipt_parts``, dated by the first valid timestamp in UTC. Supports streaming."""
    utc_timestamp = F.col("clock")
    dated_receipts = receipts.withColumn(
        "clock", to_utc_timestamp_ntz(first_valid_timestamp(F.col("dates")))
    ).withColumns(
        {"day": utc_timestamp.cast("date"), "time": format_hour_minute(utc_timestamp)}
    )
    quantity = F.col("quantity")
    measures = {
        "place": F.lit(STORE_A),
        "amount_ps": pieces_a(quantity),
        "mass_kg": mass_a(F.col("item_name"), quantity),
        **paid_and_saved_cents(F.col("total"), F.col("discount_value")),
    }
    return (
        extract_sale_lines(dated_receipts, ["file_id", *_UPLOAD_COLUMNS, "day", "time"])
        .withColumns(measures)
        .select(_COLUMNS)
    )


def extract_purchases_b(lines: DataFrame) -> DataFrame:
    """Extract store B purchases, setting invalid dates and times to null. Supports streaming."""
    amounts = lines.withColumns(
        {
            "quantity": finite(F.col("quantity")),
            "gross": to_cents(F.col("price")),
            "saving": to_cents(F.abs("discount_value")),
        }
    )
    quantity = F.col("quantity")
    measures = {
        "place": F.lit(STORE_B),
        "day": iso_day(F.col("date")),
        "time": hour_minute(F.col("time")),
        "amount_ps": pieces_b(quantity),
        "mass_kg": weighed_kg(quantity),
        **paid_and_saved_cents(F.col("gross"), F.col("saving")),
    }
    return amounts.withColumns(measures).select(_COLUMNS)


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null purchase date."""
    return lines.filter(F.col("day").isNotNull())


def filter_paid_known_types(classified_lines: DataFrame) -> DataFrame:
    """Return the lines with a positive amount and a known type."""
    return classified_lines.filter(
        (F.col("cents") > 0) & (F.col("type") != UNCLASSIFIED)
    )


def with_month(lines: DataFrame) -> DataFrame:
    """Add the ``month`` partition column: the purchase date as ``yyyy-MM``, or 'undated'."""
    return lines.withColumn(
        "month", F.coalesce(month_text(F.col("day")), F.lit(UNDATED))
    )


def collect_distinct_months(df: DataFrame) -> list[str]:
    """Collect the distinct ``month`` values to the driver. This is safe because their cardinality is low."""
    return [row.month for row in df.select("month").distinct().collect()]


def monthly_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, partition_by="month")


def read_purchases(
    spark: SparkSession, data_dir: str, places: Sequence[str] = BOTH_STORES
) -> DataFrame:
    """Read the deduplicated purchase lines of the given stores, with upload metadata but no categories."""
    store_dfs = []
    if STORE_A in places:
        store_dfs.append(
            extract_purchases_a(
                read_deduplicated(spark, data_dir, STORE_TABLES[STORE_A], receipt_parts)
            )
        )
    if STORE_B in places:
        store_dfs.append(
            extract_purchases_b(
                read_deduplicated(spark, data_dir, STORE_TABLES[STORE_B])
            )
        )
    return reduce(DataFrame.unionByName, store_dfs)


def read_item_names(
    spark: SparkSession, data_dir: str, places: Sequence[str] = BOTH_STORES
) -> DataFrame:
    """Read every non-null ``item_name`` from the source tables, scanning only that field."""
    name_columns = {
        STORE_A: F.explode("body.sellLine.name").alias("item_name"),
        STORE_B: F.col("item_name"),
    }
    store_dfs = [
        read_table(spark, data_dir, STORE_TABLES[place]).select(name_columns[place])
        for place in places
    ]
    return reduce(DataFrame.union, store_dfs).filter(F.col("item_name").isNotNull())


def read_shared_dictionary(
    spark: SparkSession, data_dir: str, places: Sequence[str] = BOTH_STORES
) -> KeywordDictionary:
    """Read the shared keyword dictionary and prepare it for the item names in ``places``.

    Pass an empty ``places`` to classify rows that are already aggregated by name.
    """
    dictionary = KeywordDictionary(read_table(spark, data_dir, "category_map"))
    return (
        dictionary.expecting(read_item_names(spark, data_dir, places))
        if places
        else dictionary
    )


def read_classified_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase lines and assign one ``category`` and ``type`` to each."""
    return read_shared_dictionary(spark, data_dir).classify(
        read_purchases(spark, data_dir)
    )


def write_spending_lines(classified_lines: DataFrame, path: str) -> StoredTable:
    """Overwrite the table with the given lines, partitioned by purchase month.

    The printed quantity and upload time are also stored, so that reports can be computed from this table.
    """
    table = monthly_table(classified_lines.sparkSession, path)
    table.replace(
        with_month(
            classified_lines.select(*SPENDING_LINE_COLUMNS, "quantity", "uploaded_at")
        ),
        bulk=True,
    )
    return table


def insert_new_spending_lines(classified_lines: DataFrame, path: str) -> StoredTable:
    """Insert lines whose key is not in the table. Existing rows and partitions without new lines are unchanged."""
    table = monthly_table(classified_lines.sparkSession, path)
    if not table.exists():
        return write_spending_lines(classified_lines, path)
    existing_lines = table.read()
    new_lines = materialize_to_parquet(
        with_month(classified_lines)
        .select(existing_lines.columns)
        .join(existing_lines, LINE_KEY, "left_anti")
    )
    if months := collect_distinct_months(new_lines):
        table.replace(table.read(months).unionByName(new_lines), months, bulk=True)
    return table


def spending_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the deduplicated purchase lines, each with one category, a typed date and amounts in cents."""
    path = output or scratch_path(spark, "spending-lines")
    return (
        write_spending_lines(read_classified_purchases(spark, data_dir), path)
        .read()
        .select(SPENDING_LINE_COLUMNS)
    )
