"""Parse the sheet's text cells into typed spending rows and convert amounts to the home currency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import cell_number, finite
from tillroll.functions.text import empty_as_null
from tillroll.functions.times import sheet_day
from tillroll.schemas import HOME_CURRENCY, SPENDING_COLUMNS, UNCLASSIFIED
from tillroll.sources.tables import read_repartitioned, read_table

_NUMERIC_COLUMNS = ["cost", "amount_ps", "mass_kg", "ex_rate", "amount_pln"]


def is_entry() -> Column:
    """Return a predicate that excludes blank rows and header rows."""
    is_non_blank = F.trim(F.concat_ws("", *SPENDING_COLUMNS)) != ""
    return is_non_blank & ~F.lower(F.trim("cost")).eqNullSafe("cost")


def parse_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Parse entries into typed columns. ``bad_cells`` counts non-blank numbers and dates that fail to parse."""
    trimmed = sheet.filter(is_entry()).withColumns(
        {name: empty_as_null(F.trim(name)) for name in SPENDING_COLUMNS}
    )
    parsed = {name: cell_number(F.col(name)) for name in _NUMERIC_COLUMNS} | {
        "date": sheet_day(F.col("date"))
    }
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in parsed)
    return (
        trimmed.withColumns(
            {**parsed, "currency": F.upper("currency"), "bad_cells": non_null_count}
        )
        .withColumn("bad_cells", F.col("bad_cells") - non_null_count)
        .fillna(
            {"currency": HOME_CURRENCY, "category": UNCLASSIFIED, "type": UNCLASSIFIED}
        )
        .withColumnRenamed("date", "day")
    )


def convert_to_home_currency(rows: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Set ``ex_rate``, ``amount_pln`` and ``rate_source`` on the output of ``parse_sheet_rows``.

    A foreign-currency row uses its own rate, or else the latest rate as of its day (``rate_date``), regardless of age.
    Rates are forward-filled by day, which turns the as-of lookup into two equi-joins against tables whose size is
    bounded by the date range. Spark broadcasts them as long as the rate table is small.
    """
    rates = fx_rates.filter(finite(F.col("rate")) > 0).distinct()
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = rates.withColumn(
        "until", F.coalesce(F.date_sub(next_rate_date, 1), "rate_date")
    ).select(
        "currency",
        "rate_date",
        "rate",
        F.explode(F.sequence("rate_date", "until")).alias("rate_day"),
    )
    latest_rate_dates = rates.groupBy("currency").agg(
        F.max("rate_date").alias("newest")
    )

    is_home_currency = F.col("currency") == HOME_CURRENCY
    has_own_rate = F.col("ex_rate") > 0
    rate_day = F.when(is_home_currency | has_own_rate, None).when(
        F.col("day").isNotNull(), F.least("day", "newest")
    )
    ex_rate = (
        F.when(is_home_currency, 1.0)
        .when(has_own_rate, F.col("ex_rate"))
        .otherwise(F.col("rate"))
    )
    rate_source = (
        F.when(is_home_currency, "home")
        .when(has_own_rate, "own")
        .when(F.col("rate").isNotNull(), "table")
        .otherwise("none")
    )
    return (
        rows.join(latest_rate_dates, "currency", "left")
        .withColumn("rate_day", rate_day)
        .join(daily_rates, ["currency", "rate_day"], "left")
        .withColumns(
            {
                "ex_rate": ex_rate,
                "rate_source": rate_source,
                "amount_pln": F.col("cost") * ex_rate,
            }
        )
        .select(*rows.columns, "rate_source", "rate_date")
    )


def read_converted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_to_home_currency(
        clean_sheet_rows(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )


def clean_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sheet as typed spending rows, dropping blank rows and header rows."""
    return parse_sheet_rows(read_repartitioned(spark, data_dir, "sheet_rows"))


def convert_sheet_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sheet row to PLN using its own exchange rate or the latest one published as of its date."""
    columns = [
        "row_no",
        "currency",
        "ex_rate",
        "rate_source",
        "rate_date",
        "amount_pln",
    ]
    return read_converted_rows(spark, data_dir).select(columns)
