"""Audit queries that trace each step from receipt line to spending row and show its effect on the totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import pack_kg
from tillroll.functions.money import (
    discount_flag,
    paid_and_saved_cents,
    shown_cents_a,
    to_cents,
)
from tillroll.functions.numbers import is_whole_number
from tillroll.operators.keywords import KeywordDictionary
from tillroll.plans.spending.normalize import with_date_and_time
from tillroll.plans.spending.purchases import (
    LINE_KEY,
    read_purchases,
    read_shared_dictionary,
)
from tillroll.plans.spending.receipts import (
    printed_dates,
    receipt_parts,
    extract_sale_lines,
)
from tillroll.schemas import STORE_A, STORE_B
from tillroll.sources.tables import read_deduplicated, read_repartitioned, read_table


def trace_discounts(receipts: DataFrame) -> DataFrame:
    """Return each sale in the output of ``receipt_parts`` with its applied discount and net cost."""
    sales = extract_sale_lines(receipts, ["file_id"])
    total = F.col("total")
    is_discounted = F.col("discounted")
    discount_value = F.col("discount_value")
    return sales.select(
        "file_id",
        "line_no",
        "item_name",
        total,
        discount_value,
        discount_flag(is_discounted).alias("discount"),
        (shown_cents_a(total, is_discounted, discount_value) / 100).alias("cost"),
    )


def trace_receipt_dates(receipts: DataFrame) -> DataFrame:
    """Return every store A header date, raw and formatted. An undated receipt yields one row with null date fields."""
    headers = receipts.select("file_id", printed_dates().alias("dates")).distinct()
    return with_date_and_time(
        headers.select(
            "file_id", F.posexplode_outer("dates").alias("date_no", "printed_date")
        )
    )


def trace_line_measures(lines: DataFrame) -> DataFrame:
    """Return each line's piece count, mass and ``mass_source``.

    The source is 'pack' (pack size in the item name), 'weighed' (fractional quantity) or 'none'.
    """
    mass_source = F.when(F.col("pack_kg").isNotNull(), "pack").when(
        ~is_whole_number(F.col("quantity")), "weighed"
    )
    return (
        lines.withColumn(
            "pack_kg", F.when(F.col("place") == STORE_A, pack_kg(F.col("item_name")))
        )
        .withColumn("mass_source", mass_source.otherwise("none"))
        .select(
            *LINE_KEY,
            "item_name",
            "quantity",
            "pack_kg",
            "amount_ps",
            "mass_kg",
            "mass_source"
        )
    )


def build_spending_bridge(
    receipts_a: DataFrame, lines_b: DataFrame, dictionary: KeywordDictionary
) -> DataFrame:
    """Reconcile the amount paid with the total in the twelve-column spending table, per store and in cents.

    In that table, missing amounts become 0, undated receipts are dropped, and a line is duplicated for each extra
    header date, keyword match and fetch of its file. The components sum to ``shown_cents``.
    """
    total = F.col("total")
    discount_value = F.col("discount_value")
    dates = F.col("dates")
    sales = extract_sale_lines(
        receipt_parts(receipts_a).withColumn("dates", F.size(dates)),
        ["file_id", "dates"],
    )
    price_cents = to_cents(F.col("price"))
    discount_cents = to_cents(F.abs(discount_value))
    columns_a = {
        "place": F.lit(STORE_A),
        "shown": shown_cents_a(total, F.col("discounted"), discount_value),
    }
    columns_b = {
        "place": F.lit(STORE_B),
        "shown": F.coalesce(price_cents - discount_cents, F.lit(0)),
        "dates": F.lit(1),
    }
    columns = [*LINE_KEY, "item_name", "dates", "cents", "shown"]
    lines = sales.withColumns(
        columns_a | paid_and_saved_cents(total, discount_value)
    ).select(columns)
    lines = lines.union(
        lines_b.withColumns(
            columns_b | paid_and_saved_cents(price_cents, discount_cents)
        ).select(columns)
    )

    paid_cents = F.col("cents")
    shown_cents = F.col("shown")
    fetch_count = F.col("count")
    grouped = (
        lines.groupBy(columns).count().groupBy("place", "item_name", dates, fetch_count)
    )
    keyword_count = F.greatest(F.size("matches"), F.lit(1))
    components = {
        "paid_cents": paid_cents,
        "zeroed_cents": shown_cents - paid_cents,
        "undated_cents": F.when(dates == 0, -shown_cents).otherwise(0),
        "extra_date_cents": shown_cents * F.greatest(dates - 1, F.lit(0)),
        "extra_keyword_cents": shown_cents * dates * (keyword_count - 1),
        "refetched_cents": shown_cents * dates * keyword_count * (fetch_count - 1),
        "shown_cents": shown_cents * dates * keyword_count * fetch_count,
    }
    matched = dictionary.with_matches(
        grouped.agg(F.sum(paid_cents).alias("cents"), F.sum(shown_cents).alias("shown"))
    )
    return matched.groupBy("place").agg(
        *(F.sum(component).alias(name) for name, component in components.items())
    )


def attach_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every store A sale with the discount on the next line and the resulting net cost."""
    return trace_discounts(
        read_deduplicated(spark, data_dir, "receipts_a", receipt_parts)
    )


def header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store A's raw and formatted header dates, to help diagnose missing or duplicated receipts."""
    return trace_receipt_dates(read_table(spark, data_dir, "receipts_a"))


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the piece count and mass of every purchase line, with the quantity and pack size they derive from."""
    return trace_line_measures(read_purchases(spark, data_dir))


def reconcile_spending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between the twelve-column spending table's total and the amount paid, by cause."""
    receipts_a = read_repartitioned(spark, data_dir, "receipts_a")
    lines_b = read_repartitioned(spark, data_dir, "receipt_lines_b")
    return build_spending_bridge(
        receipts_a, lines_b, read_shared_dictionary(spark, data_dir, places=())
    )
