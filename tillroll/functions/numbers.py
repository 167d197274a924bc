"""Parsing and formatting helpers for numbers in receipts and spreadsheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept Java literals such as "2d", "1f" and "NaN".
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_CELL_NUMBER_PATTERN = r"\A-?\d+(?:[.,]\d+)?\z"


def finite(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite (infinity times zero is NaN)."""
    return F.nanvl(value + value * 0, F.lit(None))


def is_whole_number(value: Column) -> Column:
    return value == F.rint(value)


def comma_to_point(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))


def point_number(text: Column) -> Column:
    """Parse a finite number that uses a point as the decimal separator."""
    return finite(F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def comma_number(text: Column) -> Column:
    """Parse a finite number that uses a comma or point as the decimal separator."""
    return point_number(comma_to_point(text))


def cell_number(text: Column) -> Column:
    """Parse a spreadsheet number: an optional minus sign, digits, and optional decimals after a comma or point."""
    return F.when(
        text.rlike(_CELL_NUMBER_PATTERN), comma_to_point(text).try_cast("double")
    )


def format_decimal(value: Column) -> Column:
    """Format a number rounded to six decimal places, with no exponent, trailing zeros or negative zero."""
    fixed_point = F.coalesce(
        value.try_cast("decimal(38, 6)").cast("string"), F.format_string("%.6f", value)
    )
    return F.when(
        value.isNotNull(), F.rtrim(F.rtrim(fixed_point, F.lit("0")), F.lit("."))
    )


def array_median(values: Column) -> Column:
    """Return the median of a short non-empty array, averaging the middle two values if its length is even."""
    sorted_values = F.sort_array(values)
    count = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2


def array_total(values: Column) -> Column:
    """Sum an integer array, ignoring null elements. Return 0 for a null array."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(values, zero, lambda acc, value: acc + F.coalesce(value, zero)),
        zero,
    )
