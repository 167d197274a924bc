"""Routing and validation of uploaded files. Each file is validated independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_blank
from tillroll.sources import csv_receipts, json_receipts
from tillroll.storage.scratch import materialize

JSON, CSV = "json", "csv"
MIME_TYPES = {JSON: "application/json", CSV: "text/csv"}
_LINEAGE_COLUMNS = ["file_id", "household_id", "file_name", "uploaded_at"]


def route() -> Column:
    """Return an upload's reader ('json' or 'csv') or skip reason ('trashed', 'unsupported' or 'hidden')."""
    name = F.col("file_name")
    mime_type = F.col("mime_type")
    return (
        F.when(F.col("trashed"), "trashed")
        .when(~mime_type.isin(*MIME_TYPES.values()), "unsupported")
        .when(name.startswith("."), "hidden")
        .when((mime_type == MIME_TYPES[CSV]) | F.lower(name).endswith(".csv"), CSV)
        .otherwise(JSON)
    )


def is_receipt_file() -> Column:
    return F.col("route").isin(JSON, CSV)


def is_accepted() -> Column:
    return is_receipt_file() & F.col("reason").isNull()


def with_route(uploads: DataFrame) -> DataFrame:
    """Add ``route`` and ``size_bytes``."""
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
    return uploads.withColumns({"route": route(), "size_bytes": size})


def validate(uploads: DataFrame) -> DataFrame:
    """Add ``route``, the rejection ``reason`` (null unless rejected), and ``header`` and ``body`` for JSON files."""
    content = F.col("content")
    parsed = F.col("_parsed")
    is_json = F.col("route") == JSON
    reason = (
        F.when(~is_receipt_file(), None)
        .when(is_blank(content), "empty")
        .when(is_json, json_receipts.problem(parsed))
        .otherwise(csv_receipts.rejection_reason(content))
    )
    receipt = json_receipts.extract_receipt(parsed)
    # Use explode so each file is parsed once; in a plain projection, every filter on the result would re-parse it.
    return (
        uploads.withColumn("route", route())
        .withColumn(
            "_parsed", F.explode(F.array(F.when(is_json, json_receipts.parse(content))))
        )
        .withColumns(
            {"reason": reason, "header": receipt["header"], "body": receipt["body"]}
        )
        .drop("_parsed")
    )


def validate_and_materialize(uploads: DataFrame) -> DataFrame:
    """Run ``validate`` and materialize the result for reuse, keeping ``content`` only for CSV and rejected files."""
    needs_content = (F.col("route") == CSV) | F.col("reason").isNotNull()
    return materialize(
        validate(uploads).withColumn("content", F.when(needs_content, F.col("content")))
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected receipt files with their content and rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).drop("header", "body")


def extract_store_a_receipts(validated: DataFrame) -> DataFrame:
    """Return the accepted JSON files as nested receipts."""
    return _select_accepted(validated, JSON, "header", "body")


def extract_store_b_lines(validated: DataFrame) -> DataFrame:
    """Parse the lines of the accepted CSV files, including those flagged as ``damaged``."""
    return csv_receipts.read_lines(_select_accepted(validated, CSV, "content"))


def recover_store_b_lines(rejected_files: DataFrame) -> DataFrame:
    """Parse lines like ``extract_store_b_lines`` from rejected CSV files whose header row can be located."""
    return csv_receipts.recover_lines(
        rejected_files.filter(_has_bad_header()).select(*_LINEAGE_COLUMNS, "content")
    )


def filter_unrecoverable(rejected_files: DataFrame) -> DataFrame:
    """Return the rejected files that ``recover_store_b_lines`` cannot parse."""
    bad_header_files = csv_receipts.with_header_position(
        rejected_files.filter(_has_bad_header())
    )
    headerless_files = bad_header_files.filter(F.col("heading_no") == 0).drop(
        "heading_no"
    )
    return rejected_files.filter(~_has_bad_header()).unionByName(headerless_files)


def extract_likely_names(validated: DataFrame) -> DataFrame:
    """Extract the ``item_name`` of most lines without full CSV parsing, for ``Dictionary.expecting``."""
    first_fields = F.regexp_extract_all("content", F.lit(r"\n([^,\n]*+)[^\n]*+"), 1)
    return validated.select(
        F.explode(F.coalesce("body.sellLine.name", first_fields)).alias("item_name")
    )


def _select_accepted(
    validated: DataFrame, file_format: str, *columns: str
) -> DataFrame:
    files = validated.filter((F.col("route") == file_format) & F.col("reason").isNull())
    return files.select(*_LINEAGE_COLUMNS, *columns)


def _has_bad_header() -> Column:
    return F.col("reason") == "bad_header"
