"""Export the full sheet as human-readable CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import format_decimal
from tillroll.operators.ordering import sort_stored_rows
from tillroll.plans.sheet.appends import append_to_sheet
from tillroll.schemas import SPENDING_COLUMNS, SPENDING_FIELDS, to_ddl
from tillroll.sinks.csv_export import read_export, write_export
from tillroll.sinks.sheet import Sheet
from tillroll.storage.scratch import scratch_path

_EXPORT_SCHEMA = to_ddl(
    {"row_no": "bigint"} | dict.fromkeys(SPENDING_COLUMNS, "string")
)


def format_export_rows(sheet: DataFrame) -> DataFrame:
    """Select ``row_no`` and the spending columns, formatting appended numbers as plain decimals.

    Manually entered values are left unchanged.
    """
    formatted_numbers = {
        name: F.when(F.col("delivery").isNull(), F.col(name)).otherwise(
            format_decimal(F.col(name).try_cast("double"))
        )
        for name, data_type in SPENDING_FIELDS.items()
        if data_type == "double"
    }
    return sheet.withColumns(formatted_numbers).select("row_no", *SPENDING_COLUMNS)


def export_sheet(
    spark: SparkSession, sheet_path: str, export_path: str, single_file: bool = False
) -> DataFrame:
    """Write a stored sheet to ``export_path`` as CSV in row order, and return the rows as written."""
    rows = (
        Sheet(spark, sheet_path).read().select("row_no", "delivery", *SPENDING_COLUMNS)
    )
    write_export(
        format_export_rows(sort_stored_rows(rows, ["row_no"])), export_path, single_file
    )
    return read_export(spark, export_path, _EXPORT_SCHEMA)


def export_whole_sheet(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Append both stores' new receipts to the sheet, then export all existing and appended rows."""
    output = output or scratch_path(spark, "whole-sheet")
    append_to_sheet(spark, data_dir, f"{output}/sheet")
    return export_sheet(spark, f"{output}/sheet", f"{output}/export", single_file)
