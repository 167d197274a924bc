"""Piece count and mass expressions for receipt lines. One litre is treated as one kilogram."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import comma_to_point, is_whole_number

# Matches a pack size in an item name: a number immediately followed by a lowercase unit.
PACK_SIZE_PATTERN = r"(\d+(?:[.,]\d+)?)(g|kg|ml|l)"
# Also allows a multipack count and a space before the unit. The unit must not be followed by a letter.
LENIENT_PACK_SIZE_PATTERN = r"(?:(\d+)x)?(\d+(?:[.,]\d+)?) ?(g|kg|ml|l)(?!\p{L})"
# The first match never starts after a digit. Skipping those positions avoids quadratic time on long digit sequences.
_NO_PRECEDING_DIGIT = r"(?<!\d)"


def _parse_kilograms(pack_size: Column) -> Column:
    """Convert a pack size string such as ``1,5l`` or ``30 g`` to kilograms."""
    amount = comma_to_point(F.rtrim(pack_size, F.lit(" gkml"))).try_cast("double")
    unit = F.ltrim(pack_size, F.lit("0123456789., "))
    return amount / F.when(unit.isin("g", "ml"), 1000.0).otherwise(1.0)


def pack_kg(item_name: Column) -> Column:
    """Extract the first pack size in kg using the strict pattern: ``450G`` yields null and ``4x100g`` yields 0.1."""
    return _parse_kilograms(
        F.regexp_substr(item_name, F.lit(_NO_PRECEDING_DIGIT + PACK_SIZE_PATTERN))
    )


def lenient_pack_kg(item_name: Column) -> Column:
    """Extract the first pack size in kg, ignoring case and applying multipack counts: ``4x100g`` yields 0.4."""
    pack_size = F.regexp_substr(
        F.lower(item_name), F.lit(_NO_PRECEDING_DIGIT + LENIENT_PACK_SIZE_PATTERN)
    )
    pack_count = F.when(
        pack_size.contains("x"), F.substring_index(pack_size, "x", 1).try_cast("double")
    ).otherwise(1.0)
    return pack_count * _parse_kilograms(F.substring_index(pack_size, "x", -1))


def without_pack_size(item_name: Column) -> Column:
    """Remove the pack size matched by ``pack_kg`` from the item name."""
    return F.regexp_replace(
        item_name, rf"(?s)\A(.*?){_NO_PRECEDING_DIGIT}{PACK_SIZE_PATTERN}", "$1"
    )


def pieces_a(quantity: Column) -> Column:
    """Return the store A piece count. Goods sold by weight and unparseable quantities count as one piece."""
    return F.when(is_whole_number(quantity), quantity).otherwise(1.0)


def pieces_b(quantity: Column) -> Column:
    """Return the store B piece count. Quantities are rounded down, so 0.5 kg counts as zero pieces."""
    rounded = F.rint(quantity)
    return F.when(rounded > quantity, rounded - 1).otherwise(
        F.coalesce(rounded, F.lit(0.0))
    )


def weighed_kg(quantity: Column) -> Column:
    """Return the quantity as a weight in kg if it is fractional, otherwise 0."""
    return F.when(~is_whole_number(quantity), quantity).otherwise(0.0)


def mass_a(item_name: Column, quantity: Column) -> Column:
    """Return the store A mass in kg: piece count times pack size, falling back to the weighed quantity."""
    return F.coalesce(pack_kg(item_name) * pieces_a(quantity), weighed_kg(quantity))
