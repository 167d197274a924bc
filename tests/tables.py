"""Helpers for building small input tables in tests."""

from datetime import datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import CSV_FIELDS, SPENDING_COLUMNS

UPLOADED_AT = datetime(2025, 3, 10, 12)
PRINTED_AT = "2025-03-02T10:15:30.000Z"
CSV_HEADER = ",".join(CSV_FIELDS)


def make_sale(name="Milk 1l", quantity="1", total=399) -> dict:
    return {"sellLine": {"name": name, "quantity": quantity, "total": total}}


def make_discount(value=100, flag=True) -> dict:
    return {"discountLine": {"value": value, "isDiscount": flag}}


def make_note(text="Thank you") -> dict:
    return {"noteLine": {"text": text}}


def make_sum_line(total) -> dict:
    return {"sumLine": {"total": total}}


def make_header(*dates) -> list[dict]:
    return [{"headerData": {"date": date}} for date in dates]


def make_receipt(file_id, *body, **overrides) -> dict:
    """Build a ``receipts_a`` row."""
    return (
        _make_file_metadata(file_id, "json")
        | {"header": make_header(PRINTED_AT), "body": list(body)}
        | overrides
    )


def make_receipt_line(
    file_id, line_no=0, item_name="Milk 1l", price=3.99, **overrides
) -> dict:
    """Build a ``receipt_lines_b`` row."""
    defaults = {
        "quantity": 1.0,
        "discount_value": 0.0,
        "discount": "no",
        "time": "10:15",
        "date": "2025-03-02",
    }
    return (
        _make_file_metadata(file_id, "csv")
        | defaults
        | {"line_no": line_no, "item_name": item_name, "price": price}
        | overrides
    )


def make_upload(file_id, kind, content, **overrides) -> dict:
    """Build a ``landing_files`` row; ``kind`` is 'json' or 'csv'."""
    mime_type = {"json": "application/json", "csv": "text/csv"}[kind]
    return (
        _make_file_metadata(file_id, kind)
        | {"mime_type": mime_type, "trashed": False, "content": content}
        | overrides
    )


def make_category_entry(entry_no, category, *keywords, **overrides) -> dict:
    """Build a ``category_map`` row; ``type`` defaults to the first keyword."""
    labels = {"category": category, "type": keywords[0] if keywords else None}
    return {"entry_no": entry_no, **labels, "keywords": list(keywords)} | overrides


def make_edit(edit_id, edited_at, new_entry: dict, deleted=False) -> dict:
    return {"edit_id": edit_id, "edited_at": edited_at, "deleted": deleted} | new_entry


def make_sheet_row(row_no, **overrides) -> dict:
    defaults = [
        "3.99",
        "1",
        "0",
        "no",
        "PLN",
        "1",
        "3.99",
        "Dairy",
        "Milk",
        "03/02/2025",
        "10:15",
        "A",
    ]
    return (
        {"row_no": row_no, "household_id": 1}
        | dict(zip(SPENDING_COLUMNS, defaults, strict=True))
        | overrides
    )


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of input table ``table``."""
    fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if field.type == _TIMESTAMP_TYPE
            else field
        )
        for field in _schema(table)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(fields)))


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _schema(table)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in _get_column_types():
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _make_file_metadata(file_id: int, extension: str) -> dict:
    return {
        "file_id": file_id,
        "household_id": 1,
        "file_name": f"{file_id}.{extension}",
        "uploaded_at": UPLOADED_AT,
    }


_TIMESTAMP_TYPE = pa.timestamp("us")


def _schema(table: str) -> pa.Schema:
    return pa.schema(_get_column_types()[table])


@cache
def _get_column_types() -> dict[str, dict[str, pa.DataType]]:
    string = pa.string()
    int64 = pa.int64()
    float64 = pa.float64()
    boolean = pa.bool_()
    file_fields = {
        "file_id": int64,
        "household_id": int64,
        "file_name": string,
        "uploaded_at": _TIMESTAMP_TYPE,
    }
    category_fields = {"category": string, "type": string, "keywords": pa.list_(string)}
    header_fields = {
        "headerData": pa.struct({"date": string}),
        "headerText": pa.struct({"text": string}),
    }
    body_fields = {
        "sellLine": pa.struct({"name": string, "quantity": string, "total": int64}),
        "discountLine": pa.struct({"value": int64, "isDiscount": boolean}),
        "noteLine": pa.struct({"text": string}),
        "sumLine": pa.struct({"total": int64}),
    }
    csv_fields = {
        name: float64 if data_type == "double" else string
        for name, data_type in CSV_FIELDS.items()
    }
    return {
        "landing_files": file_fields
        | {"mime_type": string, "trashed": boolean, "content": string},
        "receipts_a": file_fields
        | {
            "header": pa.list_(pa.struct(header_fields)),
            "body": pa.list_(pa.struct(body_fields)),
        },
        "receipt_lines_b": file_fields | {"line_no": pa.int32()} | csv_fields,
        "sheet_rows": {"row_no": int64, "household_id": int64}
        | dict.fromkeys(SPENDING_COLUMNS, string),
        "category_map": {"entry_no": int64} | category_fields,
        "category_edits": {
            "edit_id": int64,
            "edited_at": _TIMESTAMP_TYPE,
            "entry_no": int64,
            "deleted": boolean,
        }
        | category_fields,
        "custom_categories": {"custom_id": int64, "household_id": int64}
        | category_fields,
        "name_labels": {"label_id": int64, "item_name": string, "category": string},
        "households": {
            "household_id": int64,
            "time_zone": string,
            "budget_cents": int64,
        },
        "fx_rates": {"rate_date": pa.date32(), "currency": string, "rate": float64},
    }
