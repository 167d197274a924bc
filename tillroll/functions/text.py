"""Helpers for item names and file content."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def plain_name(item_name: Column) -> Column:
    """Normalise an item name for reports by trimming and lowercasing it. Return null if the result is empty."""
    return F.lower(empty_as_null(F.trim(item_name)))


def character_ngrams(text: Column, n: int) -> Column:
    """Extract all n-grams of ``n`` code points, in order. Runs in time linear in the text length."""
    return F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{n}}}))."), 1)


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 digest of the columns. Null, an empty string and an empty array all hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
