"""Jobs that route, parse and quarantine uploaded files.

Jobs that read file content also accept a directory of raw JSON and CSV receipts as ``data_dir``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.plans.spending.receipts import printed_dates
from tillroll.sinks.tables import StoredTable
from tillroll.sources import uploads
from tillroll.sources.landing import LandingFolder, read_uploads
from tillroll.sources.tables import read_table
from tillroll.storage.files import published
from tillroll.storage.scratch import materialize, scratch_path

_UPLOAD_COLUMNS = ["household_id", "file_name", "uploaded_at"]


def deliver(files: DataFrame, landing: str, archive: str | None = None) -> None:
    """Write receipt files to the landing folder, skipping those already in ``landing`` or ``archive``.

    Each delivery is a new folder, published atomically, with ``route=json`` and ``route=csv`` partitions. Files are
    stored in Parquet bundles and keyed by file ID, so duplicate file names do not collide.
    """
    spark = files.sparkSession
    pending = files.withColumn("route", uploads.route()).filter(
        uploads.is_receipt_file()
    )
    ids_per_folder = [
        LandingFolder(spark, folder).bundled_ids()
        for folder in (landing, archive)
        if folder
    ]
    if delivered_ids := [ids for ids in ids_per_folder if ids is not None]:
        # Anti-join on IDs only, so a small set of new files can be selected without shuffling their content.
        new_ids = pending.select("file_id").join(
            reduce(DataFrame.union, delivered_ids), "file_id", "left_anti"
        )
        new_ids = materialize(new_ids.withColumn("_files", F.lit(1)))
        if new_ids.isEmpty():
            return
        pending = lookup_join(pending, new_ids, ["file_id"], "_files").drop("_files")
    with published(spark, LandingFolder(spark, landing).new_delivery()) as staging_path:
        pending.write.partitionBy("route").parquet(staging_path)


def explode_receipt_body(receipts: DataFrame) -> DataFrame:
    """Explode each receipt body into one row per element, including nulls, with the header's date columns."""
    dates = F.col("dates")
    sale = F.col("line.sellLine")
    discount = F.col("line.discountLine")
    return (
        receipts.withColumn("dates", printed_dates())
        .select(
            "file_id",
            "body",
            F.size(dates).alias("date_count"),
            F.get(dates, 0).alias("first_date"),
        )
        .select(
            "file_id",
            "date_count",
            "first_date",
            F.posexplode("body").alias("line_no", "line"),
        )
        .select(
            "file_id",
            "line_no",
            F.when(sale.isNotNull(), "sell")
            .when(discount.isNotNull(), "discount")
            .otherwise("other")
            .alias("kind"),
            "line.sellLine.*",
            discount["value"].alias("discount_value"),
            discount["isDiscount"].alias("is_discount"),
            "date_count",
            "first_date",
        )
    )


def recover_quarantined_files(quarantine: StoredTable, recovered: StoredTable) -> None:
    """Save the lines of quarantined CSV files with a detectable header, then remove those files from quarantine.

    Lines are committed first and no file is written twice, so an interrupted run is safe to retry.
    """
    quarantined = quarantine.read()
    pending = (
        quarantined.join(recovered.read(), "file_id", "left_anti")
        if recovered.exists()
        else quarantined
    )
    recovered.append(uploads.recover_store_b_lines(pending))
    quarantine.replace(uploads.filter_unrecoverable(quarantined))


def read_validated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.validate(read_uploads(spark, data_dir))


def route_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each upload to its store's landing folder, or report why it was skipped."""
    files = read_table(spark, data_dir, "landing_files")
    deliver(files, output or scratch_path(spark, "landing"))
    return uploads.with_route(files).select(
        "file_id", "household_id", "route", "size_bytes"
    )


def scan_json_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the body lines of store A's JSON files, with their position and file ID."""
    return explode_receipt_body(
        uploads.extract_store_a_receipts(read_validated_uploads(spark, data_dir))
    )


def scan_csv_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of store B's CSV files. Malformed lines are kept and flagged."""
    return uploads.extract_store_b_lines(read_validated_uploads(spark, data_dir)).drop(
        *_UPLOAD_COLUMNS
    )


def quarantine_bad_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid receipt files with their content and rejection reason."""
    quarantine = StoredTable(spark, output or scratch_path(spark, "quarantine"))
    quarantine.replace(uploads.filter_rejected(read_validated_uploads(spark, data_dir)))
    return quarantine.read().select("file_id", "household_id", "route", "reason")


def recover_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover lines from quarantined CSV files with reordered columns, semicolon delimiters or surrounding text."""
    output = output or scratch_path(spark, "recovery")
    quarantine = StoredTable(spark, f"{output}/quarantine")
    recovered = StoredTable(spark, f"{output}/recovered")
    rejected = uploads.filter_rejected(
        read_validated_uploads(spark, data_dir).filter(F.col("route") == uploads.CSV)
    )
    for table in filter(StoredTable.exists, (quarantine, recovered)):
        rejected = rejected.join(
            table.read().select("file_id").distinct(), "file_id", "left_anti"
        )
    quarantine.append(rejected)
    recover_quarantined_files(quarantine, recovered)
    return recovered.read().drop(*_UPLOAD_COLUMNS)
