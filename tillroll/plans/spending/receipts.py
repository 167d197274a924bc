"""Flatten store A's nested receipts. All transformations are row-local and need no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import comma_number


def printed_dates() -> Column:
    """Return the non-null date strings of a receipt header in order, or an empty array if the header is null."""
    return F.coalesce(F.array_compact("header.headerData.date"), F.array())


def receipt_parts(receipts: DataFrame) -> DataFrame:
    """Prune the header and body to the arrays needed for spending, so that no other field is read or shuffled.

    ``sales`` and ``discounts`` have one element per body line, which is null for other line types.
    """
    array_columns = {
        "dates": printed_dates(),
        "sales": F.col("body.sellLine"),
        "discounts": F.col("body.discountLine"),
    }
    return receipts.withColumns(array_columns).drop("header", "body")


def extract_sale_lines(
    receipts: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode the output of ``receipt_parts`` into one row per sale, paired with any discount on the next line.

    A discount applies if its flag is non-null, even when false; otherwise ``discount_value`` is null.
    """
    next_discounts = F.slice("discounts", 2, F.size("discounts")).alias("following")
    lines = receipts.select(
        *passthrough_columns,
        F.posexplode(F.arrays_zip("sales", next_discounts)).alias("line_no", "line"),
    )
    sale = F.col("line.sales")
    discount = F.col("line.following")
    is_discounted = discount["isDiscount"].isNotNull()
    return lines.filter(sale.isNotNull()).select(
        *passthrough_columns,
        "line_no",
        sale["name"].alias("item_name"),
        comma_number(sale["quantity"]).alias("quantity"),
        sale["total"].alias("total"),
        is_discounted.alias("discounted"),
        F.when(is_discounted, discount["value"]).alias("discount_value"),
    )
