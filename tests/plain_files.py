"""Pure-Python reference for upload validation and parsing, using standard library parsers on one file at a time."""

import csv
import json
import math
import re
from pathlib import Path

from tests.comparison import query_definition
from tests.tables import CSV_HEADER, read_rows, write_tables
from tillroll.schemas import CSV_FIELDS

_RECEIPT_SCHEMA = {
    "header": [{"headerData": {"date": str}, "headerText": {"text": str}}],
    "body": [
        {
            "sellLine": {"name": str, "quantity": str, "total": int},
            "discountLine": {"value": int, "isDiscount": bool},
            "noteLine": {"text": str},
            "sumLine": {"total": int},
        }
    ],
}


def validate_uploads(data_dir: str) -> list[dict]:
    """Return every upload with its ``route``, rejection ``reason`` and ``accepted`` flag."""
    routes = {
        file_id: route
        for file_id, _, route, _ in query_definition(data_dir, "route_files")
    }
    files = read_rows(data_dir, "landing_files")
    for file in files:
        route = routes[file["file_id"]]
        reason = (
            _get_rejection_reason(route, file["content"])
            if route in ("json", "csv")
            else None
        )
        file.update(
            route=route, reason=reason, accepted=route in ("json", "csv") and not reason
        )
    return files


def filter_accepted_files(files: list[dict], route: str) -> list[dict]:
    return [file for file in files if file["accepted"] and file["route"] == route]


def document(content: str) -> dict:
    """Parse a JSON receipt into its ``header`` and ``body``. Raise ValueError if it is malformed."""
    parsed = json.loads(content)
    if parsed is None:
        raise ValueError("not an object")
    return _conform_to_schema(parsed, _RECEIPT_SCHEMA)


def parse_csv_content(content: str) -> list[tuple]:
    """Find the CSV header and return ``line_no``, the seven fields and a ``damaged`` flag for each data row."""
    lines = re.split(r"\r?\n", content)
    for index, line in enumerate(lines):
        for delimiter in ",;":
            column_names = line.lower().split(delimiter)
            if sorted(column_names) == sorted(CSV_FIELDS):
                data_lines = [*lines[index + 1 :], "```"]
                data_lines = data_lines[
                    : [line.startswith("```") for line in data_lines].index(True)
                ]
                return [
                    (line_no, *_parse_fields(line, column_names, delimiter))
                    for line_no, line in enumerate(filter(str.strip, data_lines))
                ]
    return []


def compute_expected_spending_rows(data_dir: str, staging_dir: Path) -> list[tuple]:
    """Return ``file_id``, ``line_no``, ``household_id`` and the twelve spending columns for the accepted files."""
    files = validate_uploads(data_dir)
    parsed_dir = write_tables(
        staging_dir,
        receipts_a=[
            file | document(file["content"])
            for file in filter_accepted_files(files, "json")
        ],
        receipt_lines_b=[
            file | dict(zip(["line_no", *CSV_FIELDS], values, strict=False))
            for file in filter_accepted_files(files, "csv")
            for values in parse_csv_content(file["content"])
        ],
        category_map=read_rows(data_dir, "category_map"),
    )
    household_by_file = {file["file_id"]: file["household_id"] for file in files}
    return [
        (
            file_id,
            line_no,
            household_by_file[file_id],
            *(None if value == "" else value for value in values),
        )
        for file_id, line_no, *values in query_definition(
            parsed_dir, "normalize_store_a"
        )
        + query_definition(parsed_dir, "normalize_store_b")
    ]


def _get_rejection_reason(route: str, content: str | None) -> str | None:
    if not (content or "").strip():
        return "empty"
    if route == "csv":
        header, *data_lines = re.split(r"\r?\n", content)
        if header.lower() != CSV_HEADER:
            return "bad_header"
        return None if "".join(data_lines).strip() else "no_data"
    try:
        return (
            "no_data" if document(content) == {"header": None, "body": None} else None
        )
    except ValueError:
        return "malformed"


def _conform_to_schema(value, schema):
    if value is None:
        return None
    if schema is str:
        return value if isinstance(value, str) else json.dumps(value)
    if type(value) is not (schema if isinstance(schema, type) else type(schema)):
        raise ValueError(f"{value!r} does not fit {schema}")
    if isinstance(schema, list):
        return [_conform_to_schema(element, schema[0]) for element in value]
    if isinstance(schema, dict):
        return {
            name: _conform_to_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        }
    return value


def _parse_fields(line: str, column_names: list[str], delimiter: str) -> tuple:
    fields = next(csv.reader([line], delimiter=delimiter))
    raw_values = dict(zip(column_names, fields, strict=False))
    values = {
        name: _parse_value(raw_values.get(name), data_type)
        for name, data_type in CSV_FIELDS.items()
    }
    has_parse_error = any(
        raw_values.get(name) and value is None for name, value in values.items()
    )
    return *values.values(), len(fields) != len(column_names) or has_parse_error


def _parse_value(text: str | None, data_type: str) -> str | float | None:
    if not text or data_type == "string":
        return text or None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None
