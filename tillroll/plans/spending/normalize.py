"""Normalize both stores' receipts to the twelve-column spending schema.

These rows mirror what a household sees in its sheet: duplicate uploads are retained, and a line appears once per
matching keyword. Use ``purchases`` instead to aggregate spending.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import mass_a, pieces_a, pieces_b, weighed_kg
from tillroll.functions.money import (
    discount_flag,
    shown_cents_a,
    shown_cents_b,
    shown_cost_b,
)
from tillroll.functions.numbers import finite
from tillroll.functions.times import (
    format_sheet_date,
    iso_day,
    iso_instant,
    format_hour_minute,
    to_utc_timestamp_ntz,
)
from tillroll.operators.keywords import KeywordDictionary
from tillroll.plans.spending.purchases import (
    BOTH_STORES,
    STORE_TABLES,
    read_shared_dictionary,
)
from tillroll.plans.spending.receipts import receipt_parts, extract_sale_lines
from tillroll.schemas import HOME_CURRENCY, SPENDING_FIELDS, STORE_A, STORE_B
from tillroll.sources.tables import empty_table, read_repartitioned

LINEAGE_COLUMNS = ["file_id", "line_no", "household_id"]


@dataclass(frozen=True)
class Rules:
    """Options for normalizing receipts into spending rows."""

    place_a: str = STORE_A
    place_b: str = STORE_B
    currency: str = HOME_CURRENCY
    ex_rate: int = 1
    # Output time zone for store A's timestamps. Store B's times are already local and are not converted.
    time_zone: str = "UTC"
    # Emit one row per matching keyword instead of only the longest match.
    every_match: bool = True
    # Emit a store A receipt once per header date instead of using only the first valid date.
    every_date: bool = True
    # Keep a store A receipt whose header has no date.
    keep_undated: bool = False
    # Treat a null discount value as zero, so the line costs its full price instead of 0.
    missing_discount_is_zero: bool = False
    # Round store B's price and discount to whole cents first to avoid float artifacts such as 3.8499999999999996.
    whole_cents: bool = False
    # Recover CSV files with reordered columns, semicolon delimiters or surrounding text instead of quarantining them.
    recover_csv: bool = False
    # Fail on an unparseable date or file instead of leaving the date null or quarantining the file.
    fail_fast: bool = False


DEFAULT_RULES = Rules()
# Under these rules no purchase is dropped, zeroed out, or duplicated by an additional keyword or date.
SUMMABLE_RULES = Rules(
    every_match=False,
    every_date=False,
    keep_undated=True,
    missing_discount_is_zero=True,
    whole_cents=True,
)


def with_date_and_time(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``date`` and ``time`` string columns from the ``printed_date`` timestamp, or nulls if it is invalid."""
    raw_date = F.col("printed_date")
    utc = to_utc_timestamp_ntz(_validate_date(iso_instant(raw_date), raw_date, rules))
    local = F.convert_timezone(F.lit("UTC"), F.lit(rules.time_zone), utc)
    return rows.withColumns(
        {
            "date": format_sheet_date(local.cast("date")),
            "time": format_hour_minute(local),
        }
    )


def store_a_rows(
    receipts: DataFrame, dictionary: KeywordDictionary, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``LINEAGE_COLUMNS`` and the spending columns for each sale, header date and matching keyword."""
    dated = with_date_and_time(
        receipt_parts(receipts).withColumn("printed_date", _explode_dates(rules)), rules
    )
    quantity = F.col("quantity")
    is_discounted = F.col("discounted")
    measures = {
        "cost": shown_cents_a(
            F.col("total"),
            is_discounted,
            _discount_amount(F.col("discount_value"), rules),
        )
        / 100,
        "amount_ps": pieces_a(quantity),
        "mass_kg": mass_a(F.col("item_name"), quantity),
        "discount": discount_flag(is_discounted),
    }
    lines = extract_sale_lines(
        dated, ["file_id", "household_id", "date", "time"]
    ).withColumns(measures)
    return _build_spending_rows(lines, dictionary, rules, rules.place_a)


def store_b_rows(
    lines: DataFrame, dictionary: KeywordDictionary, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``LINEAGE_COLUMNS`` and the spending columns for each line and matching keyword.

    ``price`` is the line total, not the unit price.
    """
    quantity = finite(F.col("quantity"))
    amounts = (F.col("price"), _discount_amount(finite(F.col("discount_value")), rules))
    measures = {
        "cost": (
            shown_cents_b(*amounts) / 100
            if rules.whole_cents
            else shown_cost_b(*amounts)
        ),
        "amount_ps": pieces_b(quantity),
        "mass_kg": weighed_kg(quantity),
        "date": format_sheet_date(
            _validate_date(iso_day(F.col("date")), F.col("date"), rules)
        ),
    }
    return _build_spending_rows(
        lines.withColumns(measures), dictionary, rules, rules.place_b
    )


def normalize_all_stores(
    receipts_a: DataFrame,
    lines_b: DataFrame,
    dictionary: KeywordDictionary,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Normalize and union both stores' rows. The schema is the same even if either input is empty."""
    return store_a_rows(receipts_a, dictionary, rules).unionByName(
        store_b_rows(lines_b, dictionary, rules)
    )


def _explode_dates(rules: Rules) -> Column:
    dates = F.col("dates")
    if not rules.every_date:
        valid_dates = F.filter(
            dates, lambda raw_date: iso_instant(raw_date).isNotNull()
        )
        dates = F.slice(F.concat(valid_dates, dates), 1, 1)
    return F.explode_outer(dates) if rules.keep_undated else F.explode(dates)


def _discount_amount(discount_value: Column, rules: Rules) -> Column:
    return (
        F.coalesce(discount_value, F.lit(0))
        if rules.missing_discount_is_zero
        else discount_value
    )


def _validate_date(parsed: Column, raw: Column, rules: Rules) -> Column:
    if not rules.fail_fast:
        return parsed
    return F.coalesce(
        parsed,
        F.when(
            raw.isNotNull(), F.raise_error(F.concat(F.lit("unreadable date: "), raw))
        ),
    )


def _build_spending_rows(
    lines: DataFrame, dictionary: KeywordDictionary, rules: Rules, place: str
) -> DataFrame:
    common_columns = {
        "currency": F.lit(rules.currency),
        "ex_rate": F.lit(rules.ex_rate),
        "amount_pln": F.col("cost") * rules.ex_rate,
        "place": F.lit(place),
    }
    return (
        dictionary.classify(lines, rules.every_match)
        .withColumns(common_columns)
        .select(*LINEAGE_COLUMNS, *SPENDING_FIELDS)
    )


def read_normalized_rows(
    spark: SparkSession, data_dir: str, places: Sequence[str] = BOTH_STORES
) -> DataFrame:
    """Read and normalize rows for the stores in ``places``. Tables for other stores need not exist."""
    store_dfs = [
        (
            read_repartitioned(spark, data_dir, table)
            if place in places
            else empty_table(spark, table)
        )
        for place, table in STORE_TABLES.items()
    ]
    return normalize_all_stores(
        *store_dfs, read_shared_dictionary(spark, data_dir, places)
    )


def normalize_store_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize store A's nested receipts into spending rows with discounts, pieces, mass, date and categories."""
    dictionary = read_shared_dictionary(spark, data_dir, [STORE_A])
    return store_a_rows(
        read_repartitioned(spark, data_dir, "receipts_a"), dictionary
    ).drop("household_id")


def normalize_store_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize store B's flat lines into spending rows with cost, pieces, mass, date and categories."""
    dictionary = read_shared_dictionary(spark, data_dir, [STORE_B])
    return store_b_rows(
        read_repartitioned(spark, data_dir, "receipt_lines_b"), dictionary
    ).drop("household_id")
