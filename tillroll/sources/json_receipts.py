"""Parsing of store A's JSON files: one object per receipt."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import RECEIPT_BODY_SCHEMA, RECEIPT_HEADER_SCHEMA

# Spark's parser ignores anything after the first JSON value. To detect trailing data, wrap the content in an array
# followed by a sentinel: it is exactly one object only if the sentinel is parsed next. The array and the sentinel
# use a random field name, so file content cannot spoof or collide with either.
_SENTINEL_FIELD = f"_{secrets.token_hex(16)}"
_OPENING = f'{{"{_SENTINEL_FIELD}": ['
_CLOSING = f', {{"{_SENTINEL_FIELD}": true}}]}}'
_DOCUMENT_SCHEMA = f"struct<header: {RECEIPT_HEADER_SCHEMA}, body: {RECEIPT_BODY_SCHEMA}, {_SENTINEL_FIELD}: boolean>"
_ENVELOPE_SCHEMA = f"{_SENTINEL_FIELD} array<{_DOCUMENT_SCHEMA}>, _corrupt string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse(content: Column) -> Column:
    """Parse file content with the declared schema, as input for ``extract_receipt`` and ``problem``."""
    return F.from_json(
        F.concat(F.lit(_OPENING), content, F.lit(_CLOSING)),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def extract_receipt(parsed: Column) -> Column:
    """Return the receipt as a struct with ``header`` and ``body``."""
    return F.get(parsed[_SENTINEL_FIELD], 0)


def problem(parsed: Column) -> Column:
    """Return the rejection reason: 'malformed', 'no_data', or null for a valid file."""
    values = parsed[_SENTINEL_FIELD]
    document = extract_receipt(parsed)
    is_single_object = (
        (F.size(values) == 2) & document.isNotNull() & F.get(values, 1)[_SENTINEL_FIELD]
    )
    is_well_formed = parsed["_corrupt"].isNull() & is_single_object
    has_data = document["header"].isNotNull() | document["body"].isNotNull()
    return F.when(is_well_formed, F.when(~has_data, "no_data")).otherwise("malformed")
