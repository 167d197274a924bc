"""Explicit schemas for all inputs and the spending table.

Schema inference is never used, so types stay stable when a field is absent from a batch and no input needs an
extra scan. Timestamps are stored as UTC without a time zone; declaring them as ``timestamp`` reads the correct
instants regardless of the session time zone.
"""

RECEIPT_HEADER_SCHEMA = (
    "array<struct<headerData: struct<date: string>, headerText: struct<text: string>>>"
)
RECEIPT_BODY_SCHEMA = """array<struct<
    sellLine: struct<name: string, quantity: string, total: bigint>,
    discountLine: struct<value: bigint, isDiscount: boolean>,
    noteLine: struct<text: string>,
    sumLine: struct<total: bigint>>>"""

# The columns of a store B file, in file order.
CSV_FIELDS = {
    "item_name": "string",
    "quantity": "double",
    "price": "double",
    "discount_value": "double",
    "discount": "string",
    "time": "string",
    "date": "string",
}

# The twelve columns of the spending table, in export order.
SPENDING_FIELDS = {
    "cost": "double",
    "amount_ps": "double",
    "mass_kg": "double",
    "discount": "string",
    "currency": "string",
    "ex_rate": "int",
    "amount_pln": "double",
    "category": "string",
    "type": "string",
    "date": "string",
    "time": "string",
    "place": "string",
}
SPENDING_COLUMNS = list(SPENDING_FIELDS)

HOME_CURRENCY = "PLN"
STORE_A = "A"
STORE_B = "B"
UNCLASSIFIED = "Other"


def to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


SPENDING_SCHEMA = to_ddl(SPENDING_FIELDS)
_ENTRY_SCHEMA = "category string, type string, keywords array<string>"
_UPLOAD_SCHEMA = "household_id bigint, file_name string, uploaded_at timestamp"

TABLE_SCHEMAS = {
    "landing_files": f"file_id bigint, {_UPLOAD_SCHEMA}, mime_type string, trashed boolean, content string",
    "receipts_a": f"file_id bigint, {_UPLOAD_SCHEMA}, header {RECEIPT_HEADER_SCHEMA}, body {RECEIPT_BODY_SCHEMA}",
    "receipt_lines_b": f"file_id bigint, line_no int, {_UPLOAD_SCHEMA}, {to_ddl(CSV_FIELDS)}",
    "sheet_rows": f"row_no bigint, household_id bigint, {to_ddl(dict.fromkeys(SPENDING_FIELDS, 'string'))}",
    "category_map": f"entry_no bigint, {_ENTRY_SCHEMA}",
    "category_edits": f"edit_id bigint, edited_at timestamp, entry_no bigint, deleted boolean, {_ENTRY_SCHEMA}",
    "custom_categories": f"custom_id bigint, household_id bigint, {_ENTRY_SCHEMA}",
    "name_labels": "label_id bigint, item_name string, category string",
    "households": "household_id bigint, time_zone string, budget_cents bigint",
    "fx_rates": "rate_date date, currency string, rate double",
}
